"""Transform staging CSV into the four processed tables and their CSV exports.

The summaries and exports read the Parquet that was just written, so staging is parsed only once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.export import export_tables
from tillhouse.jobs.stage import read_staged
from tillhouse.operators.daily import daily_summary
from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.menu import product_totals, summarise_totals
from tillhouse.operators.validation import (
    require_valid_dates,
    filter_valid_lines,
    filter_valid_tickets,
)
from tillhouse.plans.parallel import run_concurrently
from tillhouse.schemas import (
    DAILY,
    ITEMS,
    LINE_SHEET,
    PRODUCT_TOTALS,
    PRODUCTS,
    TICKET_SHEET,
    TRANSACTIONS,
    Sheet,
    versions_table,
)
from tillhouse.sources.csv_tables import nullify_markers
from tillhouse.sources.lake import Lake
from tillhouse.sources.zone import CsvZone, Zone


def publish_tickets(zone: Zone, tickets: DataFrame) -> None:
    """Overwrite ``transactions`` with enriched tickets, and ``daily`` with their summary."""
    zone.clear(versions_table(TRANSACTIONS))
    zone.publish(TRANSACTIONS, tickets)
    zone.publish(DAILY, daily_summary(zone.read(TRANSACTIONS)))


def publish_lines(zone: Zone, lines: DataFrame) -> None:
    """Overwrite ``items`` with sold line items, and ``products`` with their summary."""
    zone.clear(versions_table(ITEMS))
    zone.publish(ITEMS, lines)
    publish_products(zone, product_totals(zone.read(ITEMS)))


def publish_products(zone: Zone, totals: DataFrame) -> None:
    """Overwrite ``products`` and the additive totals used to classify them."""
    zone.publish(PRODUCT_TOTALS, totals)
    zone.publish(PRODUCTS, summarise_totals(zone.read(PRODUCT_TOTALS)))


def publish(zone: Zone, tickets: DataFrame, lines: DataFrame) -> None:
    """Overwrite all four processed tables."""
    run_concurrently(
        zone.spark,
        partial(publish_tickets, zone, tickets),
        partial(publish_lines, zone, lines),
    )


def curate(
    spark: SparkSession,
    staging_path: str,
    target: str,
    strict: bool = False,
    id_type: str = "string",
    null_markers: Sequence[str] = (),
) -> dict[str, int]:
    """Publish and export the processed tables of the lake ``target``; return their row counts.

    Invalid dates and times become null, or fail the job before any write if ``strict`` is set.
    Values that are empty or listed in ``null_markers`` are treated as null. Staged rows are
    revalidated because staging files are plain text and may have been edited by hand.
    """

    def read_sheet(sheet: Sheet) -> DataFrame:
        return nullify_markers(
            read_staged(spark, staging_path, sheet, id=id_type), null_markers
        )

    CsvZone(spark, staging_path).recover()
    tickets = filter_valid_tickets(read_sheet(TICKET_SHEET))
    lines = filter_valid_lines(read_sheet(LINE_SHEET))
    if strict:
        require_valid_dates(tickets, lines)
    lake = Lake(target)
    zone = Zone(spark, lake.processed, id_type)
    publish(zone, enrich_tickets(tickets), enrich_lines(lines))
    return export_tables(zone, lake.exports)
