"""Quarantine invalid rows in full, with the rejection reason, for correction at the till."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.validation import rejected_lines, rejected_tickets
from tillhouse.plans.parallel import map_concurrently
from tillhouse.schemas import LINE_SHEET, TICKET_SHEET, Sheet, Table, string_schema
from tillhouse.sources.zone import Zone

REJECTED_TICKETS = Table(
    TICKET_SHEET.table, string_schema([*TICKET_SHEET.columns, "reason"])
)
REJECTED_LINES = Table(LINE_SHEET.table, string_schema([*LINE_SHEET.columns, "reason"]))

_REJECT_HANDLERS = {
    TICKET_SHEET: (REJECTED_TICKETS, rejected_tickets),
    LINE_SHEET: (REJECTED_LINES, rejected_lines),
}


def malformed_table(sheet: Sheet) -> Table:
    """Return the quarantine table for this sheet's CSV records with the wrong field count."""
    columns = ("file_id", "file_name", "record_number", "record")
    schema = string_schema(columns, file_id="bigint", record_number="int")
    return Table(f"malformed_{sheet.table}", schema)


def quarantine_rejects(sheets: Mapping[Sheet, DataFrame], quarantine: Zone) -> None:
    """Overwrite the quarantine table for each raw sheet that has validation rules."""

    def publish_rejects(sheet: Sheet) -> None:
        table, get_rejects = _REJECT_HANDLERS[sheet]
        quarantine.publish(table, get_rejects(sheets[sheet]))

    map_concurrently(
        quarantine.spark, publish_rejects, sheets.keys() & _REJECT_HANDLERS.keys()
    )


def quarantine_malformed(
    records: DataFrame | None, sheet: Sheet, quarantine: Zone
) -> None:
    """Overwrite the sheet's :func:`malformed_table`; ``None`` (no CSV files loaded) clears it."""
    if records is None:
        quarantine.clear(malformed_table(sheet))
    else:
        quarantine.publish(malformed_table(sheet), records)


def list_rejects(quarantine: Zone) -> DataFrame:
    """Return the union of quarantined tickets and lines, with the columns used in validation."""

    def select_rejects(table: Table, product: Column, amount_col: str) -> DataFrame:
        return quarantine.read(table).select(
            lit(table.name).alias("source"),
            "id",
            "fecha_ingreso",
            product.cast("string").alias("producto"),
            col(amount_col).alias("raw_amount"),
            "reason",
        )

    tickets = select_rejects(REJECTED_TICKETS, lit(None), "total")
    return tickets.unionByName(
        select_rejects(REJECTED_LINES, col("producto"), "precio")
    )
