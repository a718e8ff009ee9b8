"""Apply resent tickets to the published tables, rewriting only the affected month partitions.

The current version of each resent ticket is stored, so a late-arriving older resend neither
overwrites a newer one nor undoes a void. Every job here is idempotent and safe to rerun after a
partial failure. Existing summary tables and the stored versions are updated in the same commit
as their fact table.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.filesystem import Folder
from tillhouse.jobs.export import export_reports, export_tables
from tillhouse.jobs.report import run_reports
from tillhouse.operators import resends as versions
from tillhouse.operators.daily import day_totals
from tillhouse.operators.enrichment import enrich_tickets
from tillhouse.operators.menu import (
    PRODUCT_KEY,
    merge_partial_totals,
    product_totals,
    summarise_totals,
)
from tillhouse.operators.validation import validate_tickets
from tillhouse.plans.parallel import run_concurrently
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import (
    DAILY,
    ITEMS,
    MONEY,
    PERSONAL_COLUMNS,
    PRODUCT_TOTALS,
    PRODUCTS,
    TRANSACTIONS,
    Table,
    versions_table,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.zone import (
    TableChange,
    Zone,
    month_partition_filter,
    collect_months,
)

# Fact tables plus each row's source resend_id, which is null for rows from the original load.
TRANSACTIONS_WITH_LINEAGE = TRANSACTIONS.with_columns(resend_id="bigint")
ITEMS_WITH_LINEAGE = ITEMS.with_columns(resend_id="bigint")

TICKET_HISTORY = Table(
    "ticket_history",
    {
        "id": "string",
        "version": "int",
        "resend_id": "bigint",
        "total": MONEY,
        "propina": MONEY,
        "metodo_pago_clean": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


@dataclass(frozen=True)
class _Delivery:
    """A batch of resends reconciled with the stored versions.

    ``newest`` holds the resends to apply, and ``standing`` the stored versions that remain current.
    """

    newest: DataFrame
    standing: DataFrame
    versions: TableChange

    @classmethod
    def to(cls, zone: Zone, fact_table: Table, resends: DataFrame) -> "_Delivery":
        table = versions_table(fact_table)
        stored = zone.read(table) if zone.exists(table) else zone.nothing(table)
        incoming = zone.typed_ids(resends.drop(*PERSONAL_COLUMNS)).withColumn(
            "given", lit(True)
        )
        combined = incoming.unionByName(stored, allowMissingColumns=True)
        latest = checkpoint(versions.get_latest_resends(combined, "given"))
        updates = latest.filter("given")
        unchanged = latest.filter("given IS NULL")
        return cls(updates.drop("given"), unchanged, TableChange(table, latest))

    def id_range(self) -> Column:
        """Return a min/max predicate on the ids in ``newest`` so scans can skip row groups."""
        return col("id").between(*self.newest.agg(F.min("id"), F.max("id")).first())


def _build_ticket_changes(zone: Zone, resends: DataFrame) -> list[TableChange]:
    stored = zone.read(TRANSACTIONS_WITH_LINEAGE)
    batch = _Delivery.to(zone, TRANSACTIONS, resends)
    incoming = versions.resent_tickets(batch.newest)
    superseded = versions.filter_superseded(
        stored.filter(batch.id_range()), batch.newest
    )
    days = checkpoint(
        superseded.unionByName(incoming).select("year", "month", "fecha").distinct()
    )
    months = collect_months(days)
    merged = versions.corrected(
        stored.filter(month_partition_filter(months)), batch.newest, incoming
    )
    changes = [TableChange(TRANSACTIONS_WITH_LINEAGE, merged, months), batch.versions]

    if zone.exists(DAILY):
        affected_dates = broadcast(days.select("fecha"))  # small: one row per date
        recomputed = day_totals(merged.join(affected_dates, "fecha", "semi"))
        unchanged = zone.read(DAILY).join(affected_dates, "fecha", "anti")
        changes.append(
            TableChange(DAILY, unchanged.unionByName(recomputed).orderBy("fecha"))
        )
    return changes


def merge_tickets(zone: Zone, resends: DataFrame) -> None:
    """Upsert or delete resent tickets and recompute daily totals for their old and new dates."""
    zone.recover()
    zone.replace(*_build_ticket_changes(zone, resends))


def _apply_deltas_to_totals(
    stored: DataFrame, superseded: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Subtract superseded lines from the product totals and add incoming lines.

    Baskets are replaced whole, so even distinct ticket counts can be updated incrementally.
    """
    measures = (name for name in stored.columns if name not in PRODUCT_KEY)
    negated = product_totals(superseded).withColumns(
        {name: -col(name) for name in measures}
    )
    adjusted = merge_partial_totals(
        stored.unionByName(negated).unionByName(product_totals(incoming))
    )
    return adjusted.filter(col("cantidad") > 0)


def _build_basket_changes(
    zone: Zone, ticket_resends: DataFrame, line_resends: DataFrame
) -> list[TableChange]:
    stored = zone.read(ITEMS_WITH_LINEAGE)
    batch = _Delivery.to(
        zone, ITEMS, ticket_resends.select("id", "resend_id", "exported_at")
    )
    incoming = checkpoint(versions.resent_lines(batch.newest, line_resends))
    superseded = checkpoint(
        versions.filter_superseded(stored.filter(batch.id_range()), batch.newest)
    )
    months = collect_months(superseded.unionByName(incoming))
    merged = versions.corrected(
        stored.filter(month_partition_filter(months)), batch.newest, incoming
    )
    changes = [TableChange(ITEMS_WITH_LINEAGE, merged, months), batch.versions]

    if zone.exists(PRODUCT_TOTALS):
        totals = checkpoint(
            _apply_deltas_to_totals(zone.read(PRODUCT_TOTALS), superseded, incoming)
        )
        changes += [
            TableChange(PRODUCT_TOTALS, totals),
            TableChange(PRODUCTS, summarise_totals(totals)),
        ]
    return changes


def merge_baskets(
    zone: Zone, ticket_resends: DataFrame, line_resends: DataFrame
) -> None:
    """Replace all lines of each resent ticket, update product totals and reclassify products."""
    zone.recover()
    zone.replace(*_build_basket_changes(zone, ticket_resends, line_resends))


def refresh_downstream_outputs(zone: Zone, lake: Lake, database: str) -> None:
    """Refresh the catalog tables, reports and CSV exports from the tables in ``zone``."""
    tasks = [
        partial(
            run_reports, zone.spark, zone.root, database, lake.reports, zone.id_type
        ),
        partial(export_tables, zone, lake.exports),
    ]
    if "reports" in Folder(zone.spark, lake.exports).names():
        tasks.append(partial(export_reports, zone, lake.exports))
    run_concurrently(zone.spark, *tasks)


def apply_corrections(
    zone: Zone,
    ticket_resends: DataFrame,
    line_resends: DataFrame,
    lake: Lake,
    database: str,
) -> None:
    """Apply a batch to all four tables in one commit, then :func:`refresh_downstream_outputs`."""
    zone.recover()
    changes = run_concurrently(
        zone.spark,
        partial(_build_ticket_changes, zone, ticket_resends),
        partial(_build_basket_changes, zone, ticket_resends, line_resends),
    )
    zone.replace(*chain(*changes))
    refresh_downstream_outputs(zone, lake, database)


def refresh_products(
    zone: Zone, ticket_resends: DataFrame, line_resends: DataFrame
) -> DataFrame:
    """Run :func:`merge_baskets` and return the stored products with their ``previous_class``."""
    zone.recover()
    previous_class = col("clasificacion_menu").alias("previous_class")
    snapshot = checkpoint(zone.read(PRODUCTS).select(*PRODUCT_KEY, previous_class))
    merge_baskets(zone, ticket_resends, line_resends)
    return zone.read(PRODUCTS).join(snapshot, list(PRODUCT_KEY), "left")


def backfill_month(
    zone: Zone, raw_tickets: DataFrame, resends: DataFrame, year: int, month: int
) -> None:
    """Rebuild one month partition of tickets from the raw exports and their resends.

    Other months are unchanged, as are tickets whose stored version is newer than any in
    ``resends``.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    zone.recover()
    batch = _Delivery.to(zone, TRANSACTIONS, resends)
    updates, unchanged = batch.newest, batch.standing
    # Every raw date in the month contains this substring, and the filter is pushed down to the scan.
    candidates = raw_tickets.filter(
        col("fecha_ingreso").contains(f"/{month:02}/{year:04}")
    )
    enriched = enrich_tickets(zone.typed_ids(validate_tickets(candidates)))
    retained = versions.filter_superseded(
        zone.read(TRANSACTIONS_WITH_LINEAGE), unchanged
    )
    replacements = versions.resent_tickets(updates).unionByName(retained)
    tickets = versions.corrected(enriched, batch.versions.rows, replacements)
    changes = [
        TableChange(TRANSACTIONS_WITH_LINEAGE, tickets, [(year, month)]),
        batch.versions,
    ]

    if zone.exists(DAILY):
        in_month = month_partition_filter([(year, month)])
        days = (
            zone.read(DAILY)
            .filter(~in_month)
            .unionByName(day_totals(tickets.filter(in_month)))
        )
        changes.append(TableChange(DAILY, days.orderBy("fecha")))
    zone.replace(*changes)


def publish_history(zone: Zone, resends: DataFrame) -> None:
    """Overwrite ``ticket_history``, the audit trail of what each resend changed."""
    zone.publish(TICKET_HISTORY, versions.version_history(resends))
