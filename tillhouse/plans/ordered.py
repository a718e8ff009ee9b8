"""Running sums, lag and lead over groups that may be too large for one task.

A standard window sorts each group in a single task, and an unpartitioned window does so for the
whole table. :func:`ordered_scan` instead range-partitions the rows and scans each partition
independently; only groups that span a boundary need carry values from other partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

# Maximum rows per group to process with a standard window.
WINDOW_ROWS = 100_000

Values = Mapping[str, Column | str]
_NO_VALUES: Values = MappingProxyType({})


def window_scan(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str],
    *,
    running: Values = _NO_VALUES,
    previous: Values = _NO_VALUES,
    following: Values = _NO_VALUES,
) -> DataFrame:
    """Add window columns to groups of bounded size. Each mapping is output name to expression.

    ``running`` computes the cumulative sum of a non-null value through the current row,
    ``previous`` computes the lag and ``following`` the lead. ``order_by`` is ascending with nulls
    first, and should be unique within each group.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
        | {name: lag(value).over(window) for name, value in previous.items()}
        | {name: lead(value).over(window) for name, value in following.items()}
    )


def ordered_scan(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    *,
    running: Values = _NO_VALUES,
    previous: Values = _NO_VALUES,
    following: Values = _NO_VALUES,
) -> DataFrame:
    """Compute the same result as :func:`window_scan` for groups of any size or the whole table."""
    sort_keys = [f"_order{index}" for index in range(len(order_by))]
    segment_keys = [*partition_by, "_range"]
    # Range boundaries are sampled, so the checkpoint also keeps them the same for both reads below.
    partitioned = checkpoint(
        rows.select("*", *order_by)
        .toDF(*rows.columns, *sort_keys)
        .repartitionByRange(*partition_by, *sort_keys)
        .withColumn("_range", spark_partition_id())
    )
    is_first = col("_before").isNull()
    is_last = col("_after").isNull()

    # A group has one segment per partition it spans, and at most two segments in a partition
    # belong to groups that cross a boundary. This window and the broadcast below are therefore
    # bounded by the number of shuffle partitions.
    position = struct(*sort_keys)
    segments = window_scan(
        partitioned.groupBy(*segment_keys).agg(
            struct(
                *(F.sum(value).alias(name) for name, value in running.items()),
                *(
                    max_by(value, position).alias(name)
                    for name, value in previous.items()
                ),
                *(
                    min_by(value, position).alias(name)
                    for name, value in following.items()
                ),
            ).alias("_own")
        ),
        ["_range"],
        partition_by,
        running={name: f"_own.{name}" for name in running},
        previous={"_before": "_range", **{name: f"_own.{name}" for name in previous}},
        following={"_after": "_range", **{name: f"_own.{name}" for name in following}},
    )
    offsets = ((col(name) - col(f"_own.{name}")).alias(name) for name in running)
    carries = segments.filter(~(is_first & is_last)).select(
        struct(*segment_keys).alias("_piece"),
        struct(*offsets, *previous, *following).alias("_carry"),
    )

    scanned = window_scan(
        partitioned,
        sort_keys,
        segment_keys,
        running=running,
        previous={"_before": "_range", **previous},
        following={"_after": "_range", **following},
    )
    same_segment = reduce(
        and_, (col(key).eqNullSafe(col("_piece")[key]) for key in segment_keys)
    )
    carry = col("_carry")
    return scanned.join(broadcast(carries), same_segment, "left").select(
        *rows.columns,
        *((col(name) + coalesce(carry[name], lit(0))).alias(name) for name in running),
        *(
            when(is_first, carry[name]).otherwise(col(name)).alias(name)
            for name in previous
        ),
        *(
            when(is_last, carry[name]).otherwise(col(name)).alias(name)
            for name in following
        ),
    )


def apply_by_group_size(
    rows: DataFrame,
    key: str,
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
    max_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Apply ``small_fn`` to groups of at most ``max_rows`` rows and ``large_fn`` to the rest.

    When most groups are small, only the oversized ones incur the cost of being split across tasks.
    ``rows`` is read more than once, so pass a scan or a checkpoint.
    """
    oversized = checkpoint(rows.groupBy(key).count().filter(col("count") > max_rows))
    if oversized.isEmpty():
        return small_fn(rows)
    small_result = small_fn(lookup_join(rows, oversized, key, "anti"))
    return small_result.unionByName(large_fn(lookup_join(rows, oversized, key, "semi")))
