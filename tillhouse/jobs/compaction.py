"""Compact the small files left by repeated appends to a table partitioned by month."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from tillhouse.functions.numbers import row_count
from tillhouse.schemas import Table
from tillhouse.sources.catalog import register
from tillhouse.sources.zone import MONTH_COLUMNS, TableChange, Zone

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_MONTH_PARTITION_PATTERN = r"/year=(\d+)/month=(\d+)/[^/]+\z"


def get_partition_file_stats(zone: Zone, table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, using only metadata."""
    reader = zone.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    partition_columns = (
        regexp_extract("path", _MONTH_PARTITION_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(MONTH_COLUMNS, 1)
    )
    files_by_partition = reader.load(zone.path(table)).groupBy(*partition_columns)
    return files_by_partition.agg(
        row_count().alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    zone: Zone,
    table: Table,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
    database: str | None = None,
) -> int:
    """Rewrite partitions with more files than their size requires and return the number rewritten.

    Row data and other partitions are unchanged. An interrupted run is safe to retry. If
    ``database`` is given, the table is re-registered in it.
    """
    zone.recover()
    target_file_counts = {
        (year, month): math.ceil(total_bytes / target_file_bytes)
        for year, month, file_count, total_bytes in get_partition_file_stats(
            zone, table
        ).collect()
        if file_count > math.ceil(total_bytes / target_file_bytes)
    }
    if target_file_counts:
        # Merge schemas to preserve the column that corrections add to the partitions they rewrite.
        stored_df = zone.spark.read.option("mergeSchema", True).parquet(
            zone.path(table)
        )
        merged_table = table.with_columns(**dict(stored_df.drop(*table.columns).dtypes))
        zone.replace(
            TableChange(
                merged_table,
                zone.read(merged_table),
                list(target_file_counts),
                list(target_file_counts.values()),
            )
        )
    if database:
        register(zone, database, [table])
    return len(target_file_counts)
