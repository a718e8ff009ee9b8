"""Ingestion queries that read uploaded files and load exports into the raw and staging zones."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import stage
from tillhouse.jobs.quarantine import quarantine_malformed
from tillhouse.operators import finance
from tillhouse.operators.enrichment import enrich_tickets
from tillhouse.operators.profiling import infer_types
from tillhouse.operators.validation import filter_valid_tickets
from tillhouse.plans.parallel import repartition_small_scan
from tillhouse.plans.scratch import checkpoint, write_scratch_table, temporary_folder
from tillhouse.queries.inputs import (
    amount_sql,
    create_scratch_lake,
    create_scratch_zone,
)
from tillhouse.schemas import (
    EXPENSE_SHEET,
    ITEM_COUNT_SHEET,
    MONEY,
    TICKET_COLUMNS,
    TICKET_SHEET,
    Sheet,
)
from tillhouse.sources import csv_uploads, uploads, workbooks
from tillhouse.sources.exports import export_path, read_export


def _read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.repartition_for_decoding(
        read_export(spark, data_dir, "pos_workbooks")
    )


def _open_workbooks(
    spark: SparkSession, data_dir: str, temp_dir: str, *sheets: Sheet
) -> workbooks.Workbooks:
    parsed = workbooks.open_workbooks(
        _read_workbook_uploads(spark, data_dir), sheets, temp_dir
    )
    stage.report_unsound(parsed, create_scratch_lake(spark).quarantine)
    return parsed


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every uploaded file byte for byte and return the archive listing."""
    raw_zone = create_scratch_lake(spark).raw
    source_paths = [
        export_path(data_dir, table) for table in ("pos_workbooks", "pos_csv_files")
    ]
    with temporary_folder(spark, "archive") as temp_dir:
        uploads.archive(uploads.read_uploads(spark, source_paths, temp_dir), raw_zone)
    return uploads.archive_listing(spark, raw_zone)


ARCHIVE_LISTING_SQL = """
SELECT format, file_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM (SELECT 'xlsx' AS format, * FROM pos_workbooks
    UNION ALL BY NAME SELECT 'csv' AS format, * FROM pos_csv_files)"""


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet: Sheet = TICKET_SHEET
) -> DataFrame:
    """Read ``sheet`` from all valid workbooks as strings and report invalid workbooks."""
    with temporary_folder(spark, "workbooks") as temp_dir:
        parsed = _open_workbooks(spark, data_dir, temp_dir, sheet)
        return write_scratch_table(parsed.rows(sheet).drop("file_name"), sheet.table)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and expenses from valid workbooks and report invalid ones."""
    with temporary_folder(spark, "workbooks") as temp_dir:
        parsed = _open_workbooks(spark, data_dir, temp_dir, TICKET_SHEET, EXPENSE_SHEET)
        tickets_df = enrich_tickets(filter_valid_tickets(parsed.rows(TICKET_SHEET)))
        return checkpoint(
            finance.monthly_cash_flow(tickets_df, parsed.rows(EXPENSE_SHEET))
        )


def workbook_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook opens and has every sheet with the expected column count."""
    return workbooks.check_layout(
        _read_workbook_uploads(spark, data_dir).drop("file_name")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tickets from all uploaded CSV files and quarantine malformed records."""
    files_df = read_export(spark, data_dir, "pos_csv_files")
    quarantine_malformed(
        csv_uploads.find_malformed_records(files_df),
        TICKET_SHEET,
        create_scratch_zone(spark),
    )
    return csv_uploads.parse_ticket_records(files_df)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the uploaded CSV files from all of its values."""
    records_df = csv_uploads.parse_text_records(
        read_export(spark, data_dir, "pos_csv_files")
    )
    return infer_types(records_df, TICKET_COLUMNS)


def _round_trip_staging(df: DataFrame, sheet: Sheet) -> DataFrame:
    staging = create_scratch_lake(df.sparkSession).staging
    stage.stage_tables({sheet: df}, staging)
    column_types = dict(df.dtypes, total=MONEY)
    return stage.read_staged(df.sparkSession, staging, sheet, **column_types)


def stage_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the POS item counts with their original headers and read them back."""
    return _round_trip_staging(
        read_export(spark, data_dir, "pos_item_counts"), ITEM_COUNT_SHEET
    )


STAGED_ITEM_COUNTS_SQL = """
SELECT * REPLACE (nullif(seccion, '') AS seccion, nullif(item, '') AS item) FROM pos_item_counts"""


def stage_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the expenses with their original headers and read them back."""
    return _round_trip_staging(
        read_export(spark, data_dir, "pos_expenses"), EXPENSE_SHEET
    )


STAGED_EXPENSES_SQL = "SELECT nullif(item, '') AS item, total FROM pos_expenses"


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the tickets that have a valid total and read them back."""
    return _round_trip_staging(
        repartition_small_scan(read_export(spark, data_dir, "pos_tickets")),
        TICKET_SHEET,
    )


_TYPED_CELLS_SQL = {"id": "id", "total": amount_sql("total")}
_STAGED_CELLS_SQL = ", ".join(
    _TYPED_CELLS_SQL.get(name, f"nullif({name}, '')") + f" AS {name}"
    for name in TICKET_COLUMNS
)
STAGED_TICKETS_SQL = (
    f"SELECT {_STAGED_CELLS_SQL} FROM pos_tickets WHERE {amount_sql('total')} >= 0"
)
