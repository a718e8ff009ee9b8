"""Export published tables and reports as CSV. Read files in name order to preserve sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, monotonically_increasing_id

from tillhouse.jobs.report import for_each_report, sort_report
from tillhouse.operators.menu import PRODUCT_KEY
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.parallel import map_concurrently, run_concurrently
from tillhouse.schemas import DAILY, PROCESSED_TABLES, PRODUCTS, Table
from tillhouse.sources.csv_tables import read_csv, write_csv
from tillhouse.sources.zone import Zone


def _read_sorted(zone: Zone, table: Table) -> DataFrame:
    df = zone.read(table)
    if table is PRODUCTS:
        return df.orderBy(desc("ingresos_totales"), *PRODUCT_KEY)
    return df.orderBy("fecha") if table is DAILY else df


def export_tables(
    zone: Zone, folder: str, tables: Sequence[Table] = PROCESSED_TABLES
) -> dict[str, int]:
    """Overwrite each table's CSV under ``folder`` and return the row counts.

    Products are sorted by descending revenue and days by date. Tickets and lines are unsorted.
    """

    def write_table(table: Table) -> tuple[str, int]:
        return table.name, write_csv(
            _read_sorted(zone, table), f"{folder}/{table.name}"
        )

    return dict(map_concurrently(zone.spark, write_table, tables))


def export_reports(zone: Zone, folder: str) -> dict[str, int]:
    """Overwrite each report's CSV under ``folder``/reports and return the row counts."""

    def write_report(name: str, df: DataFrame) -> int:
        return write_csv(sort_report(name, df), f"{folder}/reports/{name}")

    return for_each_report(zone.spark, zone.read, write_report)


def export_summaries(zone: Zone, folder: str) -> dict[str, dict[str, int]]:
    """Export the product and daily summaries and the eight reports for use in spreadsheets."""
    table_counts, report_counts = run_concurrently(
        zone.spark,
        lambda: export_tables(zone, folder, (PRODUCTS, DAILY)),
        lambda: export_reports(zone, folder),
    )
    return {"tables": table_counts, "reports": report_counts}


def read_numbered_records(zone: Zone, folder: str, table: Table) -> DataFrame:
    """Read a table's export and add a 1-based ``position``, ordered by file name and then row."""
    records = read_csv(zone.spark, f"{folder}/{table.name}", zone.columns(table))
    with_sort_keys = records.select(
        "*", "_metadata.file_name", monotonically_increasing_id().alias("at")
    )
    numbered = ordered_scan(
        with_sort_keys, ["file_name", "at"], running={"position": lit(1)}
    )
    return numbered.drop("file_name", "at")
