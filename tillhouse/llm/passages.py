"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Seeds are short word n-grams, sampled by keeping the minimum hash in each window (minimizers).
Each is joined with its first occurrence in the corpus, so a passage with a million copies yields
a million matches. The matches between a document and each source are chained, and each chain is
aligned on excerpts of both texts (:mod:`tillhouse.llm.chaining`).

Earlier fragments can hide a passage if they contain the first occurrence of all its seeds. So each
n-gram of the minimum passage length that starts at a matched seed, but is not in that seed's
source, becomes a long seed for a second pass. This covers every exact duplicate of that length,
except in text that repeats with a short period: that is removed only as far as an earlier document
repeats it too.

An edited copy may have no such n-gram. So a third pass joins each seed that is still uncovered with
all its occurrences in earlier documents that also share a second seed nearby. Each seed carries the
list of its partner seeds, so two positions match once however many partners they share. The match
count is still quadratic in the number of documents that share two phrases, so matches are processed
in batches and only the resulting passages are retained. Few of these chains yield a passage, so
they are pruned before alignment with a bound that has no false negatives.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.batches import map_masked_values, map_slices, map_values
from tillhouse.llm.expressions import document_key, text_or_empty, sanitise_utf8
from tillhouse.llm.seeds import CODE_DTYPE, PassageRules, word_codes
from tillhouse.llm.words import WORD
from tillhouse.plans.joins import Measured, lookup_join, salted_join, tiled_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

_SEEDS_SCHEMA = "array<struct<seed: bigint, at: int>>"
_CHAINS_SCHEMA = "array<struct<source_id: bigint, matches: array<array<int>>>>"
_ALIGNMENT_SCHEMA = (
    "struct<passages: array<struct<start: int, end: int, source_start: int, source_end: int,"
    f" identity: double>>, long_seeds: {_SEEDS_SCHEMA}>"
)
_SOURCE_COLUMNS = ["source_id", "source_start", "source_end", "identity"]
_ALIGNMENT_SIDES = [("doc_id", "text"), ("source_id", "source")]
_DEFAULT_RULES = PassageRules()
_SEED_PAIR_KEY = ["seed", "second"]
# Target rows per batch in the third pass; raised to twice the repeated seed count if that is larger.
_BATCH_ROWS = 4_000_000
_SEEDS_PER_TILE = 512


def _unzip_structs(array_column: str, *names: str) -> list[Column]:
    """Split an array of structs into one array per field, which Python reads much faster."""
    return [col(array_column)[name].alias(name) for name in names]


def _remove_passages(marked: dict) -> tuple[str | None, int]:
    """Remove passages and their trailing whitespace; return the text and the removed word count."""
    if marked["text"] is None:
        return None, 0
    word_starts = [word.start() for word in WORD.finditer(marked["text"])] + [
        len(marked["text"])
    ]
    parts, cursor, prev_end, n_removed = [], 0, 0, 0
    for start, end in sorted(zip(marked["start"], marked["end"], strict=True)):
        if end > prev_end:
            parts.append(marked["text"][cursor : word_starts[start]])
            n_removed += end - max(start, prev_end)
            cursor, prev_end = word_starts[end], end
    return "".join([*parts, marked["text"][cursor:]]), n_removed


def _find_repeated_seeds(seeds: DataFrame, store: Store) -> DataFrame:
    """Return the seeds that occur more than once, each joined with its first occurrence."""
    first = F.min(
        struct(col("doc_id").alias("source_id"), col("at").alias("source_at"))
    )
    sources = seeds.groupBy("seed").agg(first.alias("first"), count("*").alias("uses"))
    repeated = store(sources.filter("uses > 1").select("seed", "first.*"))
    return salted_join(seeds, repeated, ["seed"], "inner")


def _build_chains(
    hits: DataFrame, length: int, rules: PassageRules, store: Store
) -> DataFrame:
    """Chain seeds of ``length`` words into rows of ``doc_id``, ``source_id`` and ``matches``."""
    hits_by_doc = (
        hits.filter("doc_id != source_id OR at != source_at")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("at", "source_id", "source_at"))).alias(
                "hits"
            )
        )
    )
    hit_arrays = struct(*_unzip_structs("hits", "at", "source_id", "source_at"))
    chains = map_values(
        hit_arrays, lambda doc_hits: rules.chain(doc_hits, length), _CHAINS_SCHEMA
    )
    return store(hits_by_doc.select("doc_id", inline(chains)))


def _align_chains(
    chains: DataFrame,
    codes: DataFrame,
    rules: PassageRules,
    waiting: Measured | None = None,
) -> DataFrame:
    """Return each chain's ``passages`` and ``long_seeds``, sending only its excerpts to Python.

    When a few documents have many chains, pass their codes as ``waiting``. Chains that cannot
    yield a passage then get nulls, and no excerpt is shuffled if those codes fit in a broadcast.
    """
    first_match = col("matches")[0]
    last_match = element_at("matches", -1)

    def with_excerpt(
        rows: DataFrame, axis: int, small_codes: DataFrame | None = None
    ) -> DataFrame:
        key, side = _ALIGNMENT_SIDES[axis]
        table = codes if small_codes is None else small_codes
        doc_codes = table.select("doc.doc_id", "doc", "codes").toDF(
            key, f"{side}_doc", side
        )
        offset = greatest(first_match[axis] - rules.min_words, lit(0))
        n_words = last_match[axis] + last_match[2] + rules.min_words - offset
        excerpt = substring(
            side, offset * CODE_DTYPE.itemsize + 1, n_words * CODE_DTYPE.itemsize
        )
        if small_codes is None:
            rows = salted_join(rows, doc_codes, [key], "inner", keys_from=chains)
        else:
            rows = rows.join(broadcast(doc_codes), key)
        return rows.withColumns({side: excerpt, f"{side}_skipped": offset})

    if waiting and waiting.fits_broadcast:
        rows = with_excerpt(with_excerpt(chains, 1), 0, waiting.table)
    else:
        rows = with_excerpt(with_excerpt(chains, 0), 1)
    is_same_doc = (col("doc_id") == col("source_id")).alias("own")
    inputs = struct(
        "text", "source", "text_skipped", "source_skipped", "matches", is_same_doc
    )
    if waiting:
        aligned = map_masked_values(
            inputs, rules.may_hold_passages, rules.align, _ALIGNMENT_SCHEMA
        )
    else:
        aligned = map_values(inputs, rules.align, _ALIGNMENT_SCHEMA)
    alignments = rows.select(
        col("text_doc").alias("doc"), "source_id", aligned.alias("aligned")
    )
    return alignments.select("doc", "source_id", "aligned.*")


def _extract_short_seeds(
    texts: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Extract seeds from the documents whose id is non-null and maps to exactly one text."""
    seed_array = map_slices(col("text"), rules.seeds, _SEEDS_SCHEMA).alias("seeds")
    doc_seeds = store(
        texts.filter(col("doc_id").isNotNull()).select("doc.*", seed_array)
    )
    ids = doc_seeds.groupBy("doc_id").agg(
        (F.min("version") < F.max("version")).alias("unclear")
    )
    unambiguous = lookup_join(doc_seeds, store(ids.filter("unclear")), "doc_id", "anti")
    return unambiguous.select("doc_id", inline("seeds"))


def _encode_documents(texts: DataFrame, chains: DataFrame, store: Store) -> DataFrame:
    doc_ids = chains.select(explode(array("doc_id", "source_id")).alias("doc_id"))
    matched_texts = lookup_join(texts, store(doc_ids.distinct()), "doc_id")
    codes = map_slices(col("text"), word_codes, "binary").alias("codes")
    return store(matched_texts.select("doc", codes).dropDuplicates(["doc"]))


def _batch_filters(key: str, rows: float | None, batch_size: int) -> list[Column]:
    """Build filters that hash-partition ``rows`` rows by ``key``, about ``batch_size`` each."""
    n_batches = math.ceil((rows or 1) / batch_size)
    return [
        pmod(xxhash64(key), lit(n_batches)) == batch_id for batch_id in range(n_batches)
    ]


def _build_seed_neighbourhoods(
    repeated: DataFrame, found: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Join each word block's ``own`` seeds with the ``seconds`` of the same and adjacent blocks.

    An ``own`` seed either lies outside the passages in ``found`` (``waits`` is true), or has
    such an uncovered occurrence in a later document.
    """
    pos = col("at")
    copies = repeated.filter("doc_id != source_id").select("seed", "doc_id", "at")
    marked = lookup_join(
        copies, found.select("doc.doc_id", "passages"), "doc_id", "left"
    )
    uncovered = store(
        marked.filter(_outside_passages(pos, pos + rules.seed_words)).drop("passages")
    )
    last_doc_ids = store(uncovered.groupBy("seed").agg(F.max("doc_id").alias("last")))
    earlier_copies = (
        lookup_join(copies, last_doc_ids, "seed").filter("doc_id < last").drop("last")
    )
    seeds = uncovered.withColumn("waits", lit(True))
    seeds = seeds.unionByName(earlier_copies.withColumn("waits", lit(False)))

    def group_by_block(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        block = floor(pos / (2 * rules.min_words)).alias("block")
        return rows.groupBy("doc_id", block).agg(
            collect_list(struct(*fields)).alias(name)
        )

    nearby_block = explode(sequence(col("block") - 1, col("block") + 1))
    exploded = group_by_block(seeds, "own", "seed", "at", "waits").withColumn(
        "block", nearby_block
    )
    return exploded.join(
        group_by_block(repeated, "seconds", "seed", "at").hint("merge"),
        ["doc_id", "block"],
    )


def _find_shared_seed_pairs(
    blocks: DataFrame, batch_size: int, rules: PassageRules, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the uncovered seed pairs also found in earlier documents, and those occurrences."""
    distance = F.abs(col("at") - col("second_at"))

    def build_pairs(condition: Column) -> DataFrame:
        seeds = blocks.select("doc_id", "seconds", inline("own")).filter(condition)
        second = inline("seconds").alias("second", "second_at")
        return seeds.select("doc_id", "seed", "at", second).filter(
            distance <= 2 * rules.min_words
        )

    query_batches, source_batches = [], []
    n_rows = blocks.agg(F.sum(size("own") * size("seconds"))).first()[0]
    for in_batch in _batch_filters("seed", n_rows, batch_size):
        query_pairs = build_pairs(in_batch & col("waits"))
        query_pairs = query_pairs.filter(
            2 * distance >= rules.min_span - rules.seed_words
        )
        with workspace(blocks.sparkSession, "couples") as temp_store:
            aggregates = F.max("doc_id").alias("last"), count("*").alias("meetings")
            keys = temp_store(query_pairs.groupBy(*_SEED_PAIR_KEY).agg(*aggregates))
            source_pairs = (
                build_pairs(in_batch & ~col("waits"))
                .join(keys, _SEED_PAIR_KEY)
                .filter("doc_id < last")
            )
            source_batches.append(
                store(
                    source_pairs.select(
                        *_SEED_PAIR_KEY, "doc_id", "at", "second_at", "meetings"
                    )
                )
            )
            shared_keys = temp_store(
                source_batches[-1].select(*_SEED_PAIR_KEY).distinct()
            )
            query_batches.append(store(query_pairs.join(shared_keys, _SEED_PAIR_KEY)))
    return reduce(DataFrame.union, query_batches), reduce(
        DataFrame.union, source_batches
    )


def _collect_seed_partners(pairs: DataFrame) -> DataFrame:
    """Collect each seed's ``partners``, bitwise-inverting those that come first in their pair."""
    reversed_pair = "second", "second_at", bitwise_not("seed")
    stacked = stack(lit(2), "seed", "at", "second", *reversed_pair).alias(
        "seed", "at", "partner"
    )
    by_occurrence = pairs.select("doc_id", stacked).groupBy("seed", "doc_id", "at")
    return by_occurrence.agg(collect_set("partner").alias("partners"))


def _filter_chainable_documents(seeds: DataFrame, rules: PassageRules) -> DataFrame:
    """Keep the seeds of documents that have a run of seeds long enough to be chained."""
    doc_window = Window.partitionBy("doc_id")
    pos = col("at")
    ordered_window = doc_window.orderBy("at")
    continues_run = (
        pos - lag(pos).over(ordered_window) - rules.seed_words <= rules.min_words
    )
    with_start = seeds.withColumn("opening", when(continues_run, None).otherwise(pos))
    with_span = with_start.withColumn(
        "span", pos + rules.seed_words - F.max("opening").over(ordered_window)
    )
    with_max_span = with_span.withColumn("span", F.max("span").over(doc_window))
    return with_max_span.filter(col("span") >= rules.min_span).select(*seeds.columns)


def _hidden_hits(
    waiting: DataFrame, holders: DataFrame, rules: PassageRules
) -> DataFrame:
    """Match the seeds in ``waiting`` to earlier ones in ``holders`` that share a partner seed."""
    sources = holders.toDF("seed", "source_id", "source_at", "source_partners")
    n_partitions = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_window = Window.partitionBy("doc_id", "source_id")
    return (
        tiled_join(waiting, sources, ["seed"], _SEEDS_PER_TILE)
        .filter("source_id < doc_id AND arrays_overlap(partners, source_partners)")
        .select("doc_id", "source_id", "at", "source_at")
        .repartition(n_partitions, "doc_id")
        .withColumn(
            "span",
            F.max("at").over(pair_window)
            + rules.seed_words
            - F.min("at").over(pair_window),
        )
        .filter(col("span") >= rules.min_span)
        .drop("span")
    )


def _outside_passages(start: Column, end: Column) -> Column:
    is_covered = exists(
        "passages", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    return ~coalesce(is_covered, lit(False))


def _explode_passages(aligned: DataFrame) -> DataFrame:
    return aligned.select("doc", "source_id", inline("passages"))


def _group_by_document(passages: DataFrame) -> DataFrame:
    sorted_passages = sort_array(collect_set(struct("start", "end", *_SOURCE_COLUMNS)))
    return passages.groupBy("doc").agg(sorted_passages.alias("passages"))


def _hidden_passages(
    texts: DataFrame,
    repeated: DataFrame,
    found: DataFrame,
    rules: PassageRules,
    store: Store,
) -> DataFrame:
    """Find passages around seeds not covered by ``found``, each with its ``earliest`` source."""
    spark = texts.sparkSession
    batch_size = max(_BATCH_ROWS, 2 * repeated.count())
    with workspace(spark, "blocks") as temp_store:
        blocks = temp_store(
            _build_seed_neighbourhoods(repeated, found, rules, temp_store)
        )
        query_pairs, source_pairs = _find_shared_seed_pairs(
            blocks, batch_size, rules, temp_store
        )
        # The source is the earlier document in about half of the candidate matches.
        estimated_hits = source_pairs.agg(F.sum("meetings") / 2).first()[0]
        query_seeds = store(
            _filter_chainable_documents(_collect_seed_partners(query_pairs), rules)
        )
        source_seeds = store(_collect_seed_partners(source_pairs))
    source_ids = source_seeds.select(col("doc_id").alias("source_id"))
    codes = _encode_documents(
        texts, query_seeds.unionByName(source_ids, allowMissingColumns=True), store
    )
    query_ids = Measured.stored(query_seeds.select("doc_id").distinct(), store)
    results = []
    for in_batch in _batch_filters("doc_id", estimated_hits, batch_size):
        with workspace(spark, "hidden") as temp_store:
            hits = _hidden_hits(query_seeds.filter(in_batch), source_seeds, rules)
            chains = _build_chains(hits, rules.seed_words, rules, temp_store)
            query_codes = lookup_join(
                codes.select("doc.doc_id", "*").filter(in_batch), query_ids, "doc_id"
            )
            aligned = _align_chains(
                chains, codes, rules, Measured.stored(query_codes, temp_store)
            )
            by_span = _explode_passages(aligned).groupBy("doc", "start", "end")
            results.append(
                store(by_span.agg(F.min(struct(*_SOURCE_COLUMNS)).alias("earliest")))
            )
    return reduce(DataFrame.union, results)


def _passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the repeated ``passages`` of each ``doc`` that has any."""
    spark = docs.sparkSession
    texts = docs.select(
        document_key().alias("doc"), "doc_id", text_or_empty().alias("text")
    )
    with workspace(spark, "passages") as store:
        with workspace(spark, "seeds") as temp_store:
            repeated = store(
                _find_repeated_seeds(
                    _extract_short_seeds(texts, rules, temp_store), temp_store
                ).distinct()
            )
        with workspace(spark, "chains") as temp_store:
            chains = _build_chains(repeated, rules.seed_words, rules, temp_store)
            codes = _encode_documents(texts, chains, temp_store)
            aligned = temp_store(_align_chains(chains, codes, rules))

            long_seeds = aligned.select("doc.doc_id", inline("long_seeds"))
            long_chains = _build_chains(
                _find_repeated_seeds(long_seeds, temp_store),
                rules.min_words,
                rules,
                temp_store,
            )
            aligned = aligned.unionByName(_align_chains(long_chains, codes, rules))
            found = store(_group_by_document(_explode_passages(aligned)))

        hidden_passages = _hidden_passages(texts, repeated, found, rules, store)
        new_passages = (
            lookup_join(hidden_passages, found, "doc", "left")
            .filter(_outside_passages(col("start"), col("end")))
            .select("doc", "start", "end", "earliest.*")
        )
        return checkpoint(
            _group_by_document(
                found.select("doc", inline("passages")).unionByName(new_passages)
            )
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = _DEFAULT_RULES
) -> DataFrame:
    """Remove passages that duplicate text in an earlier document.

    Returns ``doc_id``, the remaining ``text``, ``n_removed_words`` and ``passages`` for each row.
    Each passage has zero-based ``start`` and ``end`` word offsets, the corresponding offsets in
    its source, the ``source_id`` and the alignment ``identity``; passages may overlap. The source
    always has a smaller id, so the first document to contain a passage keeps it, as does a
    document that only repeats itself.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate
    rows get the same result. Rows whose id is null, or is shared by different texts, cannot be
    ordered, so they are neither deduplicated nor used as sources.
    """
    rows = docs.select(
        "doc_id", document_key().alias("doc"), sanitise_utf8().alias("text")
    )
    affected_text = when(col("passages").isNotNull(), col("text")).alias("text")
    marked = struct(affected_text, *_unzip_structs("passages", "start", "end"))
    cleaned = map_values(marked, _remove_passages, "struct<text: string, removed: int>")
    result = lookup_join(rows, _passages(docs, rules), "doc", "left").withColumn(
        "cut", cleaned
    )
    return result.select(
        "doc_id",
        coalesce("cut.text", "text").alias("text"),
        col("cut.removed").alias("n_removed_words"),
        coalesce("passages", array()).alias("passages"),
    )
