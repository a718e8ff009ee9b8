"""Increase parallelism when a single job or scan would underutilize the cluster."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or propagating a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items, such as a zone's tables, using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def target_partition_count(scan: DataFrame, waves: int = 1) -> int:
    """Return the target partition count for a small file scan, or 0 to skip repartitioning.

    Scans with at least ``waves`` partitions per core are skipped, so large inputs are never
    shuffled for this. Skewed workloads need several task waves to balance the load.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    splits = scan.rdd.getNumPartitions()
    return cores * math.ceil(splits / cores) if splits < cores * waves else 0


def repartition_small_scan(scan: DataFrame, waves: int = 1) -> DataFrame:
    """Repartition a small scan to :func:`target_partition_count` before expensive per-row work."""
    num_partitions = target_partition_count(scan, waves)
    return scan.repartition(num_partitions) if num_partitions else scan
