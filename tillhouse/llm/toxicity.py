"""Score documents for toxicity using the clauses matched by a weighted grammar.

The grammar determines how much an insult or threat counts in context. Training extends the lexicon
with words and stems that indicate toxic documents in any language, and fits a weight per entry.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import grammar
from tillhouse.llm.balance import bounded_sample
from tillhouse.llm.batches import map_values
from tillhouse.llm.clauses import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    ClauseFinder,
    default_lexicon,
)
from tillhouse.llm.expressions import text_or_empty
from tillhouse.plans.scratch import Store, workspace

THRESHOLD = 0.5

_SCORE_SCHEMA = (
    "struct<score: double,"
    " clauses: array<struct<start: int, end: int, kind: string, weight: double>>>"
)
# A candidate entry must be at least this many times as frequent in toxic text as in clean text.
_MIN_LIFT = 15
_MIN_OCCURRENCES = 3
_CANDIDATES_PER_ENTRY = 20
_MAX_ENTRY_LENGTH = 64
# A toxic document with this many hits is covered and needs no more lexicon entries.
_MIN_HITS_TO_COVER = 2
# A new entry must match this many uncovered documents, plus one per two occurrences in clean ones.
_MIN_GAIN = 2


def _length_term(num_chars: int) -> float:
    return math.log1p(num_chars / 1000)


def _logistic(logit: float | np.ndarray) -> float | np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logit))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log-odds are the sum of ``bias``, clause weights and a length term.

    With the default weights, a single insult scores below the threshold, while two insults or one
    targeted insult exceed it.
    """

    insults: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=dict)
    bias: float = -3.0
    length_weight: float = 0.0
    usual_weight: float = 2.5

    def _judge(self, finder: ClauseFinder, text: str) -> tuple[float, list[tuple]]:
        clauses = [
            (
                start,
                end,
                kind,
                sum(self.weights.get(e, self.usual_weight) * n for e, n in hits),
            )
            for start, end, kind, hits in finder.clauses(text)
        ]
        logit = self.bias + self.length_weight * _length_term(len(text))
        return float(_logistic(logit + sum(weight for *_, weight in clauses))), clauses

    def _judged(self) -> Column:
        finder = ClauseFinder(self.insults)
        return map_values(
            text_or_empty(), lambda text: self._judge(finder, text), _SCORE_SCHEMA
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for each row.

        Each clause has zero-based character offsets, a kind and a weight. The score uses the full
        text and no other column. Null is treated as empty text, which has no clauses. There is no
        shuffle, so duplicate rows and null ids are scored like any other row.
        """
        return docs.select("doc_id", self._judged().alias("judged")).select(
            "doc_id", "judged.*"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` whose :meth:`score` is below ``threshold``, unchanged."""
        return docs.filter(self._judged()["score"] < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, store: Store, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash, deduplicated by text and label."""
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = bounded_sample(store(doc_labels), "doc_id", limit)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return deduplicated.select("text", "toxic").distinct()


def _explode_word_and_stems(word: Column) -> Column:
    stems = (
        when(length(word) > size, concat(left(word, lit(size)), lit(STEM_WILDCARD)))
        for size in STEM_LENGTHS
    )
    return explode(array(when(length(word) <= _MAX_ENTRY_LENGTH, word), *stems))


def _select_candidates(words: DataFrame, store: Store, limit: int) -> DataFrame:
    """Return the ``limit`` words and stems most strongly associated with the toxic label."""
    toxic = col("in_toxic")
    clean = col("in_clean")
    counts = store(
        words.groupBy("word").agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
    )
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    lift = toxic / (clean + 0.5) * ((total_clean or 0) / (total_toxic or 1))
    return (
        counts.select(_explode_word_and_stems(col("word")).alias("entry"), toxic, clean)
        .dropna()
        .groupBy("entry")
        .agg(F.sum(toxic).alias("in_toxic"), F.sum(clean).alias("in_clean"))
        .filter((toxic >= _MIN_OCCURRENCES) & (lift >= _MIN_LIFT))
        .select("entry", clean, (toxic * log(lift)).alias("strength"))
        .orderBy(desc("strength"), "entry")
        .limit(limit)
    )


def _learn_insults(examples: DataFrame, store: Store, limit: int) -> list[str]:
    """Greedily select the strongest candidates that match enough uncovered toxic documents.

    This excludes the ordinary words of a toxic text that has many near-duplicates.
    """
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    )
    words = examples.select(xxhash64("text").alias("example"), "toxic", "text").select(
        "example", "toxic", explode(distinct_words).alias("word")
    )
    occurrences = words.filter("toxic").select(
        "example", _explode_word_and_stems(col("word")).alias("entry")
    )
    candidates = (
        occurrences.join(
            broadcast(_select_candidates(words, store, limit * _CANDIDATES_PER_ENTRY)),
            "entry",
        )
        .groupBy("entry", "in_clean", "strength", "example")
        .count()
        .groupBy("entry", "in_clean", "strength")
        .agg(map_from_entries(collect_list(struct("example", "count"))).alias("hits"))
        .collect()
    )
    lexicon, coverage, selected = default_lexicon(), Counter(), {}
    # When entries match the same words, prefer the most specific to limit false positives.
    candidates.sort(
        key=lambda row: (
            -row.strength,
            -len(row.entry.rstrip(STEM_WILDCARD)),
            row.entry,
        )
    )
    for entry, clean_count, _, hits in candidates:
        if any(fnmatchcase(entry, pattern) for pattern in selected):
            continue
        subsumed_hits = (
            counts for other, counts in selected.items() if fnmatchcase(other, entry)
        )
        new_hits = Counter(hits) - sum(subsumed_hits, Counter())
        gain = sum(coverage[example] < _MIN_HITS_TO_COVER for example in new_hits)
        should_add = entry not in lexicon and gain >= _MIN_GAIN + clean_count / 2
        if should_add or lexicon.get(entry) == grammar.INSULT:
            selected[entry] = new_hits
            coverage += new_hits
    return [entry for entry in selected if entry not in lexicon][:limit]


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    prior_std: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with independent Gaussian priors using damped Newton steps."""
    weights = np.zeros(len(prior_mean))
    for _ in range(200):
        probs = _logistic(features @ weights)
        gradient = features.T @ (labels - probs) - (weights - prior_mean) / prior_std**2
        neg_hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            prior_std**-2
        )
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(step_norm, 1.0)
        if step_norm < 1e-9:
            break
    return weights.round(6)


def _fit_weights(examples: DataFrame, insults: Sequence[str]) -> ToxicityModel:
    """Fit a shared base weight plus an offset per entry. Unseen entries use the base weight."""
    finder = ClauseFinder(insults)

    def count_hits(text: str) -> list[tuple[str, float]]:
        totals = Counter()
        for clause in finder.clauses(text):
            for entry, count in clause.hits:
                totals[entry] += count
        return list(totals.items())

    hits = map_values(col("text"), count_hits, "map<string, double>")
    rows = examples.select(
        "toxic", length("text").alias("size"), hits.alias("hits")
    ).collect()
    entries = sorted({entry for row in rows for entry in row.hits})
    features = np.zeros((len(rows), 3 + len(entries)))
    for feature_row, row in zip(features, rows, strict=True):
        feature_row[:3] = 1.0, _length_term(row.size), sum(row.hits.values())
        feature_row[3:] = [row.hits.get(entry, 0.0) for entry in entries]

    untrained = ToxicityModel()
    prior_mean = [untrained.bias, untrained.length_weight, untrained.usual_weight] + [
        0.0
    ] * len(entries)
    prior_std = [2.0, 0.5, 1.0] + [1.0] * len(entries)
    labels = np.array([row.toxic for row in rows], float)
    coefficients = _fit_logistic_regression(
        features, labels, np.array(prior_mean), np.array(prior_std)
    )
    bias, length_weight, base_weight, *offsets = coefficients.tolist()
    weights = {
        e: max(base_weight + offset, 0.0)
        for e, offset in zip(entries, offsets, strict=True)
    }
    return ToxicityModel(
        tuple(insults), weights, bias, length_weight, max(base_weight, 0.0)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 200,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses at most ``max_examples`` documents and adds at most ``max_entries`` words and
    stems to the lexicon; these limits bound all broadcast and collected data. Null labels and null
    ids are ignored, an id with conflicting labels is treated as toxic, and duplicate texts count
    once. With no examples, the result is the untrained model.
    """
    with workspace(docs.sparkSession, "toxicity") as store:
        examples = store(
            _sample_examples(
                docs, labels.select("doc_id", "toxic"), store, max_examples
            )
        )
        return _fit_weights(examples, _learn_insults(examples, store, max_entries))
