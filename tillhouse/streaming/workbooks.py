"""Stage incoming sales workbooks, deduplicating files by content hash."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.validation import filter_valid_lines, filter_valid_tickets
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.parallel import run_concurrently
from tillhouse.plans.scratch import checkpoint, temporary_folder
from tillhouse.schemas import (
    CASH_KIND,
    LINE_SHEET,
    MONEY,
    TICKET_SHEET,
    Table,
    string_schema,
    to_ddl,
)
from tillhouse.sources.uploads import (
    UPLOADS_WITH_FORMAT,
    XLSX,
    KindRules,
    as_uploads,
    repartition_for_decoding,
    read_skipped_files,
)
from tillhouse.sources.workbooks import open_workbooks
from tillhouse.sources.xlsx import STATUS_OK
from tillhouse.sources.zone import Zone
from tillhouse.streaming.feeds import read_parquet_stream, start, read_upload_stream
from tillhouse.streaming.sinks import read_batches, write_batch

# Archive of the raw content of every upload.
RECEIVED_UPLOADS = Table("received", {"sha256": "string", **UPLOADS_WITH_FORMAT})
SHEET_STATUSES = Table("verdicts", string_schema(["sha256", "sheet", "status"]))
STAGED_TICKETS = Table(
    TICKET_SHEET.table, string_schema(["sha256", *TICKET_SHEET.columns], total=MONEY)
)
STAGED_LINES = Table(
    LINE_SHEET.table, string_schema(["sha256", *LINE_SHEET.columns], precio=MONEY)
)
# Files skipped by Spark's file listing, stored as Parquet so the stream can still read them.
_SKIPPED_UPLOADS = Table("overlooked", UPLOADS_WITH_FORMAT)


def _is_sales_candidate() -> Column:
    return (col("format") == XLSX) & ~col("kind").eqNullSafe(CASH_KIND)


def stage_arrivals(
    uploads: DataFrame,
    zone: Zone,
    every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Append the valid tickets and lines of each new sales workbook, with the file's SHA-256 hash.

    Files are deduplicated by content. Every upload is archived, but duplicates are never decoded,
    regardless of file name or arrival time. If the ``format`` column is missing, XLSX is assumed.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = write_batch(batch_df, zone, RECEIVED_UPLOADS, batch_id).filter(
            _is_sales_candidate()
        )
        new_file_keys = (
            files.groupBy("sha256")
            .agg(F.min("file_id").alias("file_id"))
            .join(read_batches(zone, SHEET_STATUSES, before=batch_id), "sha256", "anti")
        )
        new_files = lookup_join(
            repartition_for_decoding(files),
            checkpoint(new_file_keys),
            ["sha256", "file_id"],
            "semi",
        )
        write = partial(write_batch, zone=zone, batch=batch_id)
        with temporary_folder(zone.spark, "arrivals") as folder:
            workbooks = open_workbooks(
                new_files.select("sha256", "kind", "content"),
                [TICKET_SHEET, LINE_SHEET],
                folder,
            )
            run_concurrently(
                zone.spark,
                partial(
                    write,
                    filter_valid_tickets(workbooks.rows(TICKET_SHEET)),
                    table=STAGED_TICKETS,
                ),
                partial(
                    write,
                    filter_valid_lines(workbooks.rows(LINE_SHEET)),
                    table=STAGED_LINES,
                ),
                partial(write, workbooks.layout(), table=SHEET_STATUSES),
            )
        after_batch()

    if "format" not in uploads.columns:
        uploads = uploads.withColumn("format", lit(XLSX))
    writer = uploads.withColumn(
        "sha256", sha2("content", 256)
    ).writeStream.foreachBatch(stage_batch)
    return start(writer, zone, "stage_arrivals", every)


def stage_folder(
    source_dir: str, zone: Zone, every: str | None = None, kind_rules: KindRules = ()
) -> StreamingQuery:
    """Run :func:`stage_arrivals` on every file that arrives under ``source_dir``.

    Spark skips empty and hidden files, so a separate scan picks them up at startup and after
    each batch.
    """
    spark = zone.spark

    def ingest_skipped_files() -> None:
        known_names = {
            row.file_name
            for row in zone.read(_SKIPPED_UPLOADS).select("file_name").collect()
        }
        with temporary_folder(spark, "overlooked") as folder:
            if (
                files := read_skipped_files(spark, source_dir, folder, known_names)
            ) is not None:
                zone.append(_SKIPPED_UPLOADS, as_uploads(files, kind_rules))

    if not zone.exists(_SKIPPED_UPLOADS):
        zone.publish(_SKIPPED_UPLOADS, zone.nothing(_SKIPPED_UPLOADS))
    ingest_skipped_files()
    skipped_uploads = read_parquet_stream(
        spark, zone.path(_SKIPPED_UPLOADS), to_ddl(UPLOADS_WITH_FORMAT)
    )
    return stage_arrivals(
        read_upload_stream(spark, source_dir, kind_rules).unionByName(skipped_uploads),
        zone,
        every,
        ingest_skipped_files,
    )


def unsound_uploads(zone: Zone) -> DataFrame:
    """Return the file, sheet and failure reason for every upload that could not be staged."""
    failed_sheets = zone.read(SHEET_STATUSES).filter(col("status") != STATUS_OK)
    return lookup_join(zone.read(RECEIVED_UPLOADS), failed_sheets, "sha256").select(
        "file_id", "file_name", "sheet", col("status").alias("reason")
    )


def other_uploads(zone: Zone) -> DataFrame:
    """Return archived files with no sales sheets, such as expense workbooks and CSV files."""
    ticket_statuses = zone.read(SHEET_STATUSES).filter(
        col("sheet") == TICKET_SHEET.name
    )
    files = lookup_join(
        zone.read(RECEIVED_UPLOADS).drop("content"), ticket_statuses, "sha256", "left"
    )
    non_sales_files = files.filter(~_is_sales_candidate() | col("status").isNull())
    return non_sales_files.select("file_id", "file_name", "format", "kind")


def summarize_staged_files(zone: Zone) -> DataFrame:
    """Return revenue and the upload, ticket and line counts for each staged content hash."""
    input_dfs = (
        zone.read(RECEIVED_UPLOADS)
        .filter(_is_sales_candidate())
        .select("sha256", "file_id"),
        zone.read(SHEET_STATUSES).select("sha256", "sheet", "status"),
        zone.read(STAGED_TICKETS).select("sha256", "total"),
        zone.read(STAGED_LINES).select("sha256", "precio"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs)
        .groupBy("sha256")
        .agg(
            count("file_id").alias("uploads"),
            count("total").alias("tickets"),
            money_sum("total").alias("ingresos"),
            count("precio").alias("valid_items"),
            bool_and(col("status") == STATUS_OK).alias("sound"),
            bool_or(col("sheet") == TICKET_SHEET.name).alias("of_sales"),
        )
        .filter("sound AND of_sales")
        .drop("sound", "of_sales")
    )
