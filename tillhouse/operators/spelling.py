"""Fuzzy-match strings within an edit distance of one, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    flatten,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    reverse,
    right,
    sequence,
    size,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from tillhouse.functions.numbers import row_count
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

_BLOCK_SIZE = 256


def _prefix_hashes(text: Column) -> Column:
    """Hash every prefix of ``text``, from the empty string to the full string.

    The text preceding each block of characters is hashed once and reused for the whole block.
    """

    def build_block(start: Column) -> Column:
        block_text = substr(text, start + 1, lit(_BLOCK_SIZE - 1))
        return struct(
            xxhash64(left(text, start)).alias("before"), block_text.alias("piece")
        )

    def hash_block_prefixes(block: Column) -> Column:
        lengths = sequence(lit(0), F.length(block["piece"]))
        return transform(
            lengths, lambda n: xxhash64(block["before"], left(block["piece"], n))
        )

    blocks = transform(sequence(lit(0), F.length(text), lit(_BLOCK_SIZE)), build_block)
    return flatten(transform(blocks, hash_block_prefixes))


def near_matches(df: DataFrame, text_column: str) -> DataFrame:
    """Self-join checkpointed ``df`` where ``text_column`` is equal or differs by one code point.

    The result has each column twice, suffixed ``_a`` and ``_b``, plus the edit ``distance``. It
    includes both directions of a match, and every row matches itself.

    Each string gets a blocking key for every prefix/suffix split, with and without deleting the
    character at the split. Two strings share a key if and only if they are within one edit, so the
    join produces only pairs that belong in the result. Keys and strings are shuffled as hashes.
    """
    value = col(text_column)
    prefixes = col("heads")
    suffixes = col("tails")
    length = size(prefixes) - 1
    splits = [
        (prefixes, suffixes),
        (F.slice(prefixes, 1, length), F.slice(suffixes, 2, length)),
    ]
    keys = concat(
        *(
            zip_with(*split, lambda prefix, suffix: xxhash64(prefix, suffix))
            for split in splits
        )
    )
    blocking_index = (
        df.select(text_column)
        .distinct()
        .select(
            xxhash64(value).alias("form"),
            _prefix_hashes(value).alias("heads"),
            reverse(_prefix_hashes(reverse(value))).alias("tails"),
        )
        .select(
            "form", size(prefixes).alias("cuts"), posexplode(keys).alias("place", "key")
        )
        .select("key", "form", col("place") % col("cuts"))
    )
    left_keys, right_keys = (
        blocking_index.toDF("key", f"form_{side}", "cut") for side in "ab"
    )
    candidates = left_keys.join(right_keys.hint("merge"), ["key", "cut"])
    matches = checkpoint(
        candidates.groupBy("form_a", "form_b").agg(F.min("cut").alias("cut"))
    )
    hashed = df.withColumn("form", xxhash64(value))
    pairs = matches
    for side in "ab":
        renamed = hashed.toDF(*(f"{name}_{side}" for name in hashed.columns))
        pairs = lookup_join(pairs, renamed, f"form_{side}", keys_from=matches).drop(
            f"form_{side}"
        )
    text_a = col(f"{text_column}_a")
    text_b = col(f"{text_column}_b")
    pos = col("cut")
    suffix_len = greatest(F.length(text_a), F.length(text_b)) - pos - 1
    is_match = (left(text_a, pos) == left(text_b, pos)) & (
        right(text_a, suffix_len) == right(text_b, suffix_len)
    )
    return (
        pairs.filter(is_match)
        .withColumn("distance", (text_a != text_b).cast("int"))
        .drop("cut")
    )


def product_name_variants(lines: DataFrame) -> DataFrame:
    """Find pairs of product names that differ only by case or one character, with line counts.

    Such variants split one product across several rows of the product summary.
    """
    name_counts = lines.groupBy("producto").agg(row_count().alias("lines"))
    lowercased = name_counts.filter(col("producto") != "").withColumn(
        "folded", lower("producto")
    )
    return (
        near_matches(checkpoint(lowercased), "folded")
        .filter(col("producto_a") < col("producto_b"))
        .select("producto_a", "producto_b", "distance", "lines_a", "lines_b")
    )
