"""A folder of Parquet tables that are overwritten in full or by month partition."""

import threading
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillhouse.filesystem import Folder
from tillhouse.functions.dates import month_index
from tillhouse.plans.parallel import map_concurrently, run_concurrently
from tillhouse.schemas import Table, to_ddl
from tillhouse.sources.csv_tables import write_csv

# A (year, month) partition key. Rows without a date are stored under (None, None).
Month = tuple[int | None, int | None]

MONTH_COLUMNS = ("year", "month")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_DIR = "_pending"
# Marker file that a stream writes to a table it also partitions by batch.
BY_BATCH_MARKER = "_by_batch"


def collect_months(rows: DataFrame) -> set[Month]:
    """Collect the distinct months in ``rows``. Their low cardinality keeps the result small."""
    return {tuple(month) for month in rows.select(*MONTH_COLUMNS).distinct().collect()}


def month_partition_filter(months: Collection[Month]) -> Column:
    """Build a filter for ``months`` that Spark resolves by partition pruning alone."""
    index = month_index(col("year"), col("month"))
    in_months = index.isin(
        [month_index(*month) for month in months if None not in month]
    )
    return in_months | col("year").isNull() if (None, None) in months else in_months


@dataclass(frozen=True)
class TableChange:
    """Replacement rows for a whole table, or for ``months`` if it is partitioned by month.

    ``files`` optionally sets the output file count for each of ``months``, in the same order.
    """

    table: Table
    rows: DataFrame
    months: Collection[Month] = ()
    files: Sequence[int] = ()


class Zone:
    """The tables under ``root``. Supports only one writer at a time.

    ``id_type`` is the data type of ticket ids: ``string``, as read from workbooks, or ``bigint``.
    """

    def __init__(self, spark: SparkSession, root: str, id_type: str = "string") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_type = id_type
        self._recovering = threading.Lock()

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def columns(self, table: Table) -> dict[str, str]:
        """Return the table's column types, using this zone's id type."""
        return {
            name: self.id_type if name == "id" else dtype
            for name, dtype in table.columns.items()
        }

    def typed_ids(self, rows: DataFrame) -> DataFrame:
        """Cast the ``id`` column, if present, to this zone's id type."""
        if dict(rows.dtypes).get("id", self.id_type) == self.id_type:
            return rows
        return rows.withColumn("id", col("id").cast(self.id_type))

    def shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        """Select only the table's columns from ``rows``, casting ``id`` to this zone's id type."""
        return self.typed_ids(rows.select(*table.columns))

    def exists(self, table: Table) -> bool:
        """Return whether anything has been written for the table."""
        return bool(self.folder.names(table.name))

    def is_streamed(self, table: Table) -> bool:
        """Return whether a stream manages the table's files, via commit log or batch partitions."""
        return not {"_spark_metadata", BY_BATCH_MARKER}.isdisjoint(
            self.folder.names(table.name)
        )

    def split_columns(self, table: Table) -> dict[str, str]:
        """Return the table's partition columns and their types."""
        batch_column = (
            {"batch": "bigint"}
            if BY_BATCH_MARKER in self.folder.names(table.name)
            else {}
        )
        return (
            dict.fromkeys(MONTH_COLUMNS if table.by_month else (), "int") | batch_column
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents in its declared column order."""
        df = self.spark.read.schema(to_ddl(self.columns(table))).parquet(
            self.path(table)
        )
        return df.select(*table.columns)

    def publish(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must not be derived from it."""
        self.recover()
        _write(self.shaped(table, rows), self.path(table), table.by_month)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table as new files."""
        self._require_own(table)
        self.recover()
        _write(self.shaped(table, rows), self.path(table), table.by_month, "append")

    def nothing(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], to_ddl(self.columns(table))).filter(
            lit(False)
        )

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        self.recover()
        if self.exists(table):
            self.publish(table, self.nothing(table))

    def _require_own(self, table: Table) -> None:
        if self.is_streamed(table):
            raise ValueError(f"{self.path(table)} belongs to a stream")

    def replace(self, *changes: TableChange) -> None:
        """Apply changes, which may be derived from the tables they overwrite.

        Overwriting in place would lose rows if the job failed midway. Instead, the new rows are
        written to a pending directory, committed with a manifest, and then copied into the tables.
        A failure before the commit changes nothing, and one after it is rolled forward by
        :meth:`recover`. Other month partitions are left untouched.
        """
        for change in changes:
            self._require_own(change.table)
        pending_dir = f"{_PENDING_DIR}/{uuid.uuid4().hex}"
        self.folder.make(pending_dir)
        writes, manifest = [], {}
        for change in changes:
            table = change.table
            rows = self.shaped(change.table, change.rows)
            if table.by_month:
                rows = rows.filter(month_partition_filter(change.months))
            path = f"{self.root}/{pending_dir}/{table.name}"
            writes.append(partial(_write, rows, path, table.by_month))
            manifest[table.name] = {
                "schema": to_ddl(self.columns(table)),
                "months": list(change.months) if table.by_month else None,
                "files": list(change.files),
            }
        run_concurrently(self.spark, *writes)
        self.folder.write_note(f"{pending_dir}/todo.json", manifest)
        self._copy_in(pending_dir)
        self.folder.discard(pending_dir)

    def recover(self) -> None:
        """Complete an interrupted :meth:`replace`. Call this before computing the next change."""
        with self._recovering:
            for name in self.folder.names(_PENDING_DIR):
                self._copy_in(f"{_PENDING_DIR}/{name}")

    def _copy_in(self, pending_dir: str) -> None:
        manifest = self.folder.read_note(f"{pending_dir}/todo.json")
        if manifest:
            map_concurrently(
                self.spark,
                lambda name: self._copy_table(pending_dir, name, **manifest[name]),
                manifest,
            )
            self.folder.write_note(f"{pending_dir}/todo.json", {})

    def _overwrite_whole(self, rows: DataFrame, target_path: str) -> None:
        rows.write.parquet(target_path, mode="overwrite")

    def _copy_table(
        self,
        pending_dir: str,
        name: str,
        schema: str,
        months: list | None,
        files: Sequence[int] = (),
    ) -> None:
        rows = self.spark.read.schema(schema).parquet(
            f"{self.root}/{pending_dir}/{name}"
        )
        target_path = f"{self.root}/{name}"
        if months is None:
            self._overwrite_whole(rows, target_path)
            return
        writer = (
            _repartition_by_month(rows, months, files) if files else rows
        ).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(target_path, partitionBy=MONTH_COLUMNS)
        # Dynamic partition overwrite skips months that are now empty, so clear those explicitly.
        for year, month in months:
            year_dir = f"year={year or _NULL_PARTITION}"
            month_dir = f"month={month or _NULL_PARTITION}"
            if month_dir not in self.folder.names(f"{pending_dir}/{name}/{year_dir}"):
                empty_df = rows.drop(*MONTH_COLUMNS).filter(lit(False))
                empty_df.write.parquet(
                    f"{target_path}/{year_dir}/{month_dir}", mode="overwrite"
                )


class CsvZone(Zone):
    """A folder of CSV tables, such as staging, with the same crash-safe :meth:`replace`."""

    def _overwrite_whole(self, rows: DataFrame, target_path: str) -> None:
        write_csv(rows, target_path, gzip=True)


def _repartition_by_month(
    rows: DataFrame, months: Sequence[Month], files: Sequence[int]
) -> DataFrame:
    """Repartition materialized ``rows`` evenly into one partition per output file of each month."""
    salt = xxhash64(monotonically_increasing_id())
    partition_ids = (
        when(
            month_partition_filter([tuple(month)]),
            offset + pmod("_place", lit(num_files)),
        )
        for month, num_files, offset in zip(
            months, files, accumulate(files, initial=0), strict=False
        )
    )
    salted_df = rows.withColumn("_place", salt)
    return salted_df.repartitionById(
        sum(files), coalesce(*partition_ids).cast("int")
    ).drop("_place")


def _write(rows: DataFrame, path: str, by_month: bool, mode: str = "overwrite") -> None:
    if not by_month:
        rows.write.parquet(path, mode=mode)
        return
    # Rebalancing coalesces small months into one file each and splits large ones across tasks.
    writer = rows.hint("rebalance", *MONTH_COLUMNS).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode=mode, partitionBy=MONTH_COLUMNS)
