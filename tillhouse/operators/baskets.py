"""Market basket analysis. A basket is the set of products sold under one ticket id."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_union,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.numbers import ratio, row_count
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

# Maximum basket size for which product pairs are generated from a single row.
DEFAULT_BASKET_WIDTH = 32


@dataclass(frozen=True)
class _Baskets:
    """Basket membership as distinct (``id``, ``producto``) rows, materialised once."""

    members: DataFrame
    count: int
    widest: int

    @classmethod
    def of(cls, lines: DataFrame, store: Store) -> "_Baskets":
        distinct_items = (
            lines.filter(col("id").isNotNull()).select("id", "producto").distinct()
        )
        items = store(distinct_items)
        count, max_size = (
            items.groupBy("id").count().agg(row_count(), F.max("count")).first()
        )
        return cls(items, count, max_size or 0)

    def frequent(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Return the frequent products, indexed by ``code``, and their (``id``, ``code``) rows.

        No itemset containing an infrequent product can reach ``min_baskets``.
        """
        counts = self.members.groupBy("producto").agg(row_count().alias("baskets"))
        frequent_df = counts.filter(col("baskets") >= min_baskets).sortWithinPartitions(
            "producto"
        )
        products = checkpoint(
            frequent_df.withColumn("code", monotonically_increasing_id())
        )
        return products, lookup_join(self.members, products, "producto").select(
            "id", "code"
        )


def _codes_by_basket(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("id").agg(sort_array(collect_list("code")).alias("codes"))
    return baskets.filter(size("codes") > 1)


def _explode_codes(df: DataFrame) -> DataFrame:
    """Emit a row per ``code`` except the last, replacing the sorted ``codes`` with those after it."""
    exploded = df.select("*", posexplode("codes").alias("place", "code"))
    suffix = F.slice("codes", col("place") + 2, size("codes"))
    return exploded.filter(col("place") + 1 < size("codes")).withColumn("codes", suffix)


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("id").agg(row_count().alias("size"))


def _narrow_cooccurrences(items: DataFrame) -> DataFrame:
    """Generate product pairs for baskets of bounded width, ready for map-side aggregation."""
    return _explode_codes(_codes_by_basket(items)).select(
        col("code").alias("code_a"), explode("codes").alias("code_b")
    )


def _tiled_cooccurrences(items: DataFrame, width: int) -> DataFrame:
    """Generate product pairs for baskets of any size, split into blocks with a tile per block pair."""
    num_blocks = col("blocks")
    block = col("block")
    blocks_df = checkpoint(
        lookup_join(items, checkpoint(_basket_sizes(items)), "id")
        .withColumn("blocks", ceil(col("size") / width))
        .groupBy("id", num_blocks, pmod(xxhash64("code"), num_blocks).alias("block"))
        .agg(collect_list("code").alias("codes"))
    )
    row_blocks = blocks_df.select(
        "id", block, explode(sequence(block, num_blocks - 1)), "codes"
    )
    column_blocks = blocks_df.select(
        "id", explode(sequence(block * 0, block)), block, "codes"
    )
    tiles = row_blocks.toDF("id", "row", "column", "ones").join(
        column_blocks.toDF("id", "row", "column", "others").hint("merge"),
        ["id", "row", "column"],
    )
    return (
        tiles.withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter((col("row") < col("column")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("code_a"),
            greatest("one", "other").alias("code_b"),
        )
    )


def _count_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("code_a", "code_b").agg(row_count().alias("baskets"))


def _count_with_wide_baskets(
    items: DataFrame, min_baskets: int, width: int
) -> DataFrame:
    """Return exact counts for pairs that can reach ``min_baskets``, without exploding huge baskets.

    Uses prefix filtering, as in set-similarity joins. Each product's ``min_baskets - 1`` widest
    baskets are deferred. A frequent pair still co-occurs in its narrowest shared basket, so it is
    generated as a candidate, and the deferred baskets only need to be looked up.
    """
    wide_ids = checkpoint(_basket_sizes(items).filter(col("size") > width))
    wide_items = checkpoint(lookup_join(items, wide_ids, "id"))
    widest_first = Window.partitionBy("code").orderBy(desc("size"), "id")
    ranked = wide_items.withColumn("rank", row_number().over(widest_first))
    deferred = checkpoint(ranked.filter(col("rank") < min_baskets).select("id", "code"))

    narrow_pairs = _narrow_cooccurrences(lookup_join(items, wide_ids, "id", "anti"))
    remaining = lookup_join(
        wide_items.select("id", "code"), deferred, ["id", "code"], "anti"
    )
    partial_counts = checkpoint(
        _count_pairs(narrow_pairs.unionByName(_tiled_cooccurrences(remaining, width)))
    )

    deferred_ids = checkpoint(deferred.groupBy("code").agg(collect_list("id")))
    pairs_to_verify = partial_counts
    for side in "ab":
        code_col = f"code_{side}"
        ids = deferred_ids.toDF(code_col, f"ids_{side}")
        pairs_to_verify = lookup_join(
            pairs_to_verify, ids, code_col, keys_from=partial_counts
        )
    deferred_id = explode(array_union("ids_a", "ids_b")).alias("id")
    matches = candidates = checkpoint(
        pairs_to_verify.select("code_a", "code_b", deferred_id)
    )
    for code_col in ("code_a", "code_b"):
        membership = wide_items.select("id", col("code").alias(code_col))
        matches = lookup_join(
            matches, membership, ["id", code_col], keys_from=candidates
        )
    all_counts = partial_counts.unionByName(_count_pairs(matches))
    return all_counts.groupBy("code_a", "code_b").agg(F.sum("baskets").alias("baskets"))


def _frequent_pairs(
    items: DataFrame, max_size: int, min_baskets: int, width: int
) -> DataFrame:
    if max_size <= width:
        counts = _count_pairs(_narrow_cooccurrences(items))
    else:
        counts = _count_with_wide_baskets(items, min_baskets, width)
    return counts.filter(col("baskets") >= min_baskets)


def basket_pairs(
    lines: DataFrame, min_baskets: int = 5, width: int = DEFAULT_BASKET_WIDTH
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift.

    Baskets of up to ``width`` products are counted within a single task, at a bounded cost per
    line. Wider baskets are also counted, with the work distributed across tasks.
    """
    with workspace(lines.sparkSession, "baskets") as store:
        baskets = _Baskets.of(lines, store)
        products, items = baskets.frequent(min_baskets)
        pairs = pair_counts = checkpoint(
            _frequent_pairs(items, baskets.widest, min_baskets, width)
        )
    product_lookup = products.select("code", struct("producto", "baskets"))
    for side in "ab":
        code_col = f"code_{side}"
        pairs = lookup_join(
            pairs, product_lookup.toDF(code_col, side), code_col, keys_from=pair_counts
        )
    product_a = least("a", "b")
    product_b = greatest("a", "b")
    confidence = ratio("baskets", product_a.baskets)
    return pairs.select(
        product_a.producto.alias("producto_a"),
        product_b.producto.alias("producto_b"),
        "baskets",
        confidence.alias("confidence_a"),
        ratio("baskets", product_b.baskets).alias("confidence_b"),
        (confidence * baskets.count / product_b.baskets).alias("lift"),
    )


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group frequent itemsets of one size by prefix, collecting each one's last ``code`` and count."""
    suffixes = collect_list(struct("code", "baskets")).alias("endings")
    return checkpoint(itemsets.groupBy("stem").agg(suffixes))


def _prune_extensions(df: DataFrame, level: DataFrame, prefix: Column) -> DataFrame:
    """Keep only the ``codes`` that extend ``prefix`` to a frequent itemset in ``level``."""
    allowed = level.select(
        col("stem").alias("key"), col("endings.code").alias("allowed")
    )
    pruned = sort_array(array_intersect("allowed", "codes")).alias("codes")
    return lookup_join(df.withColumn("key", prefix), allowed, "key").select(
        "stem", pruned, "weight"
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    return _explode_codes(df).withColumn("stem", array_append("stem", col("code")))


def _frequent_itemsets_by_size(
    items: DataFrame, pairs: DataFrame, min_support: int
) -> list[DataFrame]:
    """Return frequent itemsets of each size from ``pairs`` up, grouped by :func:`_group_by_prefix`."""
    levels = [
        _group_by_prefix(
            pairs.withColumns({"stem": array("code_a"), "code": col("code_b")})
        )
    ]

    initial_cols = {"stem": array().cast("array<bigint>"), "weight": lit(1)}
    candidates = _extend_prefixes(_codes_by_basket(items).withColumns(initial_cols))
    can_extend = size("codes") > 1
    # A larger itemset requires two frequent itemsets that differ only in their last product.
    while not levels[-1].filter(size("endings") > 1).isEmpty():
        pruned = _prune_extensions(
            candidates.filter(can_extend), levels[-1], col("stem")
        ).filter(can_extend)
        merged = checkpoint(
            pruned.groupBy("stem", "codes").agg(F.sum("weight").alias("weight"))
        )
        candidates = _prune_extensions(
            _extend_prefixes(merged), levels[0], array("code")
        )
        counts = (
            candidates.withColumn("code", explode("codes"))
            .groupBy("stem", "code")
            .agg(F.sum("weight").alias("baskets"))
        )
        levels.append(_group_by_prefix(counts.filter(col("baskets") >= min_support)))
    return levels


def frequent_baskets(
    lines: DataFrame,
    min_baskets: int = 5,
    support_divisor: int = 2000,
    width: int = DEFAULT_BASKET_WIDTH,
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and ``1 / support_divisor`` of all
    baskets. Pairs are found as in :func:`basket_pairs`, then each pass adds one product: a frequent
    prefix (``stem``) is stored with its candidate extensions (``codes``) in each basket, and
    duplicate rows are merged into a ``weight``. An itemset is counted only if all its pairs are
    frequent. Only frequent products are collected into a row, which bounds the array at
    ``support_divisor`` times the mean basket size, however large a single basket is.
    """
    with workspace(lines.sparkSession, "baskets") as store:
        baskets = _Baskets.of(lines, store)
        min_support = max(min_baskets, math.ceil(baskets.count / support_divisor))
        products, items = baskets.frequent(min_support)
        levels = _frequent_itemsets_by_size(
            items,
            _frequent_pairs(items, baskets.widest, min_support, width),
            min_support,
        )

    flattened = reduce(DataFrame.unionByName, levels).select("stem", inline("endings"))
    itemsets = flattened.select(
        array_append("stem", col("code")).alias("set"), "baskets"
    )
    return (
        lookup_join(
            itemsets.withColumn("code", explode("set")),
            products.drop("baskets"),
            "code",
        )
        .groupBy("set", "baskets")
        .agg(array_join(sort_array(collect_list("producto")), " | ").alias("productos"))
        .select("productos", size("set").alias("set_size"), "baskets")
    )
