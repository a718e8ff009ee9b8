"""Skew mitigation and sampling helpers that bound the group size any one process receives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import Store


def tiles(df: DataFrame, member_col: str, weight: Column, store: Store) -> DataFrame:
    """Split each ``group`` into tiles that cover the cross join of its ``left`` and right rows.

    Each side is hashed on ``member_col`` into buckets whose ``weight`` sums to about 1. Each row is
    replicated once per bucket on the other side, with a ``tile`` key identifying the bucket pair.
    Groups with only one side are dropped. ``df`` is scanned more than once.
    """
    is_left = col("left")
    grid_sizes = df.groupBy("group").agg(
        ceil(F.sum(when(is_left, weight))).alias("_rows"),
        ceil(F.sum(when(~is_left, weight))).alias("_columns"),
    )
    with_grid = lookup_join(
        df, store(grid_sizes.dropna(subset=["_rows", "_columns"])), "group"
    )
    num_rows = col("_rows")
    num_cols = col("_columns")
    other_bucket = col("_other")
    bucket = pmod(xxhash64(member_col), when(is_left, num_rows).otherwise(num_cols))
    other_buckets = sequence(
        lit(0).cast("bigint"), when(is_left, num_cols).otherwise(num_rows) - 1
    )
    tile = when(is_left, xxhash64("group", bucket, other_bucket)).otherwise(
        xxhash64("group", other_bucket, bucket)
    )
    replicated = with_grid.withColumn("_other", explode(other_buckets))
    return replicated.select(*df.columns, tile.alias("tile"))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``key``, independent of row order and partitioning."""
    bucket = pmod(xxhash64(key), lit(max(df.count(), 1)))
    return df.filter(bucket < 2 * limit).orderBy(bucket, key).limit(limit)
