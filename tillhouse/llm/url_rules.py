"""Allow or block URLs using a curated list and association rules mined from labelled URLs.

Each URL is represented by the set of tokens in its host, path and query. FP-growth finds frequent
itemsets among the labelled URLs; those that predict a verdict with enough confidence become rules.
Each rule is indexed by its rarest token, so a URL is only joined to rules it could match.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tillhouse.llm.expressions import url_host, url_path, url_query
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

ALLOW, BLOCK = "allow", "block"


class ListedRule(NamedTuple):
    """A curated rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def match_listed_rule(url: Column, rules: Sequence[ListedRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    host, path = url_host(url), url_path(url)
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict)
    ):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path).alias("rule")
        best_match = when(
            is_match, struct(name, lit(rule.verdict).alias("verdict"))
        ).otherwise(best_match)
    return best_match


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted distinct tokens, e.g. ``host:shop``. Numbers are normalised to 0."""

    def tokenise(part: str, text: Column) -> Column:
        normalised = regexp_replace(lower(text), "[0-9]+", "0")
        tokens = regexp_extract_all(normalised, lit(r"\p{L}+|0"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return sort_array(
        array_distinct(concat(*(tokenise(*part) for part in parts.items())))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose words are a subset of the row's ``tokens``."""
    index = rules.select(col("rarest").alias("token"), struct("*").alias("rule"))
    candidates = lookup_join(df.withColumn("token", explode("tokens")), index, "token")
    return candidates.filter(size(array_except("rule.words", "tokens")) == 0)


def _totals() -> list[Column]:
    return [F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")]


def _rank_frequent_words(groups: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each URL group's frequent tokens into ``items``, most discriminative first."""
    tokens = lookup_join(
        groups.withColumn("token", explode("tokens")), frequent_tokens, "token"
    )
    ranked = sort_array(collect_list(struct("telling", "token")), asc=False)
    baskets = tokens.groupBy("tokens", "salt", "urls").agg(
        ranked["token"].alias("items")
    )
    return baskets.select("items", "urls")


def _build_baskets(ranked: DataFrame, width: int) -> DataFrame:
    """Build one basket per labelled URL from its ``width`` most discriminative frequent tokens."""
    per_url = ranked.select("items", explode(sequence(lit(1), "urls")))
    return per_url.select(F.slice("items", 1, width).alias("items"))


def _mine_truncated_itemsets(
    ranked: DataFrame, min_count: int, width: int, max_words: int, store: Store
) -> DataFrame:
    """Mine the frequent itemsets whose least discriminative token was truncated from a basket.

    Only these itemsets can be undercounted in the baskets. They are counted over all URLs and
    extended by one higher-ranked token at a time while they remain frequent.
    """
    positions = ranked.select(posexplode("items").alias("at", "token"))
    level = (
        positions.filter(col("at") >= width)
        .select(array("token").alias("words"))
        .distinct()
    )
    itemsets = level = store(level)

    def extend_itemsets(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode("items").alias("at", "token")).select(
            array_append("words", col("token")).alias("words"),
            F.slice("items", 1, col("at")).alias("items"),
            "urls",
        )

    candidates = extend_itemsets(
        ranked.withColumn("words", array().cast("array<string>"))
    )
    for _ in range(max_words - 1):
        if level.isEmpty():
            break
        candidates = extend_itemsets(lookup_join(candidates, level, "words", "semi"))
        counts = candidates.groupBy("words").agg(F.sum("urls").alias("urls"))
        level = store(counts.filter(col("urls") >= min_count).select("words"))
        itemsets = itemsets.union(level)
    return itemsets.toDF("items")


def _mine_frequent_itemsets(
    groups: DataFrame,
    store: Store,
    min_support: float,
    min_urls: int,
    width: int,
    max_words: int,
) -> DataFrame:
    """Return the frequent itemsets as ``words``, each with its ``rarest`` token."""
    num_urls, num_blocked = (total or 0 for total in groups.agg(*_totals()).first())
    min_count = max(min_urls, math.ceil(min_support * num_urls))
    residual = col("blocked") - col("urls") * (num_blocked / max(num_urls, 1))
    frequent_tokens = store(
        groups.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*_totals())
        .filter(col("urls") >= min_count)
        .select(
            "token",
            col("urls").alias("uses"),
            (residual**2 / col("urls")).alias("telling"),
        )
    )
    ranked = store(_rank_frequent_words(groups, frequent_tokens))
    baskets = store(_build_baskets(ranked, width))
    support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    candidates = itemsets.filter(size("items") <= max_words).select("items")
    candidates = candidates.union(
        _mine_truncated_itemsets(ranked, min_count, width, max_words, store)
    )
    tokens = candidates.select(
        sort_array("items").alias("words"), explode("items").alias("token")
    )
    rarest = F.min(struct("uses", "token"))["token"]
    return (
        lookup_join(tokens, frequent_tokens, "token")
        .groupBy("words")
        .agg(rarest.alias("rarest"))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.8,
    min_urls: int = 5,
    max_words: int = 3,
    basket_width: int = 10,
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict``, ignoring rows without a verdict.

    A rule has up to ``max_words`` ``words``, a ``verdict``, a ``support`` (the number of examples
    containing the words: at least ``min_urls`` and a ``min_support`` fraction of all examples) and
    a ``confidence`` (the fraction of those with the verdict). A rule is pruned if a proper subset
    of its words predicts the same verdict with at least the same confidence.

    FP-growth enumerates every subset of a frequent itemset, so its input is limited to the
    ``basket_width`` most discriminative tokens of each URL. This bounds its output at
    2 ** ``basket_width`` / ``min_support`` itemsets. Itemsets with truncated tokens are counted
    separately, so the width does not affect the rules. Support and confidence are then computed
    over all tokens of all examples.
    """
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        url_tokens(col("url")).alias("tokens"),
        spark_partition_id().alias("salt"),
        lit(1).alias("urls"),
        (col("verdict") == BLOCK).cast("int").alias("blocked"),
    )
    with workspace(labelled.sparkSession, "url-rules") as store:
        groups = store(examples.groupBy("tokens", "salt").agg(*_totals()))
        itemsets = store(
            _mine_frequent_itemsets(
                groups, store, min_support, min_urls, basket_width, max_words
            )
        )
        counts = (
            _join_matching_rules(groups, itemsets)
            .groupBy("rule.words", "rule.rarest")
            .agg(*_totals())
        )
        urls, blocked = col("urls"), col("blocked")
        rules = store(
            counts.select(
                "words",
                "rarest",
                when(2 * blocked > urls, BLOCK).otherwise(ALLOW).alias("verdict"),
                urls.alias("support"),
                (greatest(blocked, urls - blocked) / urls).alias("confidence"),
            ).filter(col("confidence") >= min_confidence)
        )
        redundant = _join_matching_rules(
            rules.withColumn("tokens", col("words")), rules
        ).filter(
            (size("rule.words") < size("words"))
            & (col("rule.verdict") == col("verdict"))
            & (col("rule.confidence") >= col("confidence"))
        )
        return checkpoint(rules.join(redundant.select("words"), "words", "anti"))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify the ``url`` of every row, including duplicate rows and rows with null ids.

    Returns ``page_id``, ``host``, ``path``, the matching listed ``rule``, the ``verdict``, and the
    best ``mined_rule`` with its ``confidence``. Listed rules take precedence. Otherwise the most
    confident mined rule applies, with ties broken by support and then in favour of blocking.
    Unmatched URLs are allowed, as are URLs that are null or lack ``://``, whose host and path are
    empty.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        match_listed_rule(url, listed_rules).alias("listed"),
        url_tokens(url).alias("tokens"),
    )
    best_rule = F.max(
        struct("rule.confidence", "rule.support", "rule.verdict", "rule.words")
    )
    matches = _join_matching_rules(parsed.select("tokens").distinct(), mined_rules)
    best_matches = checkpoint(matches.groupBy("tokens").agg(best_rule.alias("mined")))
    return lookup_join(parsed, best_matches, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.words", " ").alias("mined_rule"),
        "mined.confidence",
    )
