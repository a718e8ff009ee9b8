"""Streaming sinks that append to tables with exactly-once semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, floor, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import Table, to_ddl
from tillhouse.sources.zone import BY_BATCH_MARKER, MONTH_COLUMNS, Zone


def require_no_batch_output(zone: Zone, table: Table) -> None:
    """Raise if a batch job wrote the table, since a stream must be its table's only writer."""
    if zone.exists(table) and not zone.is_streamed(table):
        raise ValueError(f"{zone.path(table)} was published by a batch job")


def append_to(stream: DataFrame, zone: Zone, table: Table) -> DataStreamWriter:
    """Build an append writer using Spark's file sink, whose commit log hides failed batches."""
    require_no_batch_output(zone, table)
    writer = zone.shaped(table, stream).writeStream.format("parquet")
    writer = writer.option("path", zone.path(table))
    return writer.partitionBy(*MONTH_COLUMNS) if table.by_month else writer


def write_batch(rows: DataFrame, zone: Zone, table: Table, batch: int) -> DataFrame:
    """Write a ``foreachBatch`` micro-batch to a table and return the rows read back from storage.

    The write is idempotent: each batch has its own partition, which a retry overwrites.
    """
    path = f"{zone.path(table)}/batch={batch}"
    zone.shaped(table, rows).write.parquet(path, mode="overwrite")
    return zone.spark.read.schema(to_ddl(zone.columns(table))).parquet(path)


def read_batches(zone: Zone, table: Table, before: int) -> DataFrame:
    """Read the rows written by :func:`write_batch` for batch ids less than ``before``."""
    if not zone.exists(table):
        return zone.nothing(table)
    return (
        zone.read(table.with_columns(batch="bigint"))
        .filter(f"batch < {before}")
        .drop("batch")
    )


def write_split_batch(
    rows: DataFrame,
    zone: Zone,
    table: Table,
    batch: int,
    by: Sequence[str] = MONTH_COLUMNS,
) -> None:
    """Write a micro-batch like :func:`write_batch`, partitioned on ``by`` and then on batch id."""
    zone.folder.write_note(f"{table.name}/{BY_BATCH_MARKER}", list(by))
    batch_df = (
        zone.shaped(table, rows).hint("rebalance", *by).withColumn("batch", lit(batch))
    )
    writer = batch_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(zone.path(table), mode="overwrite", partitionBy=[*by, "batch"])


def week_partition(date: Column) -> Column:
    """Return a date's :class:`BatchHistory` partition: weeks since the Unix epoch, or 0 if null."""
    return coalesce(floor(unix_date(date) / 7), lit(0))


@dataclass(frozen=True)
class BatchHistory:
    """State kept across micro-batches, in a ``table`` partitioned by the integer column ``part``.

    Each batch lists and reads only the partitions it needs, however long the stream has run.
    """

    zone: Zone
    table: Table

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` to the history, overwriting any earlier attempt at this batch."""
        write_split_batch(rows, self.zone, self.table, batch, ["part"])

    def before(self, batch: int, batch_df: DataFrame) -> DataFrame:
        """Read earlier batches' rows for the partitions in the materialized ``batch_df``."""
        zone, root = self.zone, self.zone.path(self.table)
        existing_dirs = set(zone.folder.names(self.table.name))
        partitions = [
            n
            for n in batch_df.agg(collect_set("part")).first()[0]
            if f"part={n}" in existing_dirs
        ]
        if not partitions:
            return zone.nothing(self.table)
        reader = zone.spark.read.schema(
            to_ddl(zone.columns(self.table) | {"batch": "bigint"})
        )
        history_df = reader.option("basePath", root).parquet(
            *(f"{root}/part={n}" for n in partitions)
        )
        previous_df = history_df.filter(
            col("part").isin(partitions) & (col("batch") < batch)
        )
        return previous_df.select(*self.table.columns)
