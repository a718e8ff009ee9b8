"""Schemas for the POS exports and the tables derived from them.

Column names and labels are in Spanish, as used by the POS system and report users.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Columns of the ticket and line item sheets, in POS export order.
TICKET_COLUMNS = tuple("""
    id fecha_ingreso fecha_completado duracion dia_semana semana operador cliente correo telefono
    tipo_venta mesa total subtotal metodo_pago repartidor direccion costo_reparto descuento propina
    metodo_propina comentario boleta total_boleta iva medio_venta
    """.split())
LINE_COLUMNS = tuple("""
    id fecha_ingreso fecha_completado duracion dia_semana semana operador cliente correo telefono
    tipo_venta producto seccion comentario_item precio descuento comentario_pedido
    """.split())
# Columns in either sheet that may contain customer PII.
PERSONAL_COLUMNS = tuple(
    "cliente correo telefono direccion comentario comentario_item comentario_pedido".split()
)


def string_schema(names: Iterable[str], **type_overrides: str) -> dict[str, str]:
    """Map column names to types, defaulting to string unless set in ``type_overrides``."""
    return {name: type_overrides.get(name, "string") for name in names}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


RAW_TICKETS = string_schema(TICKET_COLUMNS, id="bigint")
RAW_LINES = string_schema(LINE_COLUMNS, id="bigint")
TICKET_RESENDS = {"resend_id": "bigint", "exported_at": "timestamp_ntz", **RAW_TICKETS}
LINE_RESENDS = {"resend_id": "bigint", **RAW_LINES}
ITEM_COUNTS = {
    "seccion": "string",
    "item": "string",
    "cantidad": "double",
    "n_transacciones": "bigint",
    "total": MONEY,
}
EXPENSES = {"item": "string", "total": MONEY}
UPLOADS = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "content": "binary",
}
WORKBOOK_UPLOADS = {**UPLOADS, "kind": "string"}


@dataclass(frozen=True)
class Sheet:
    """A POS export worksheet and its target staging table.

    ``headings`` holds the staging CSV headers. They differ from ``columns`` for pass-through
    sheets.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    headings: tuple[str, ...]


TICKET_SHEET = Sheet("Transacciones", "transactions", TICKET_COLUMNS, TICKET_COLUMNS)
LINE_SHEET = Sheet("Items", "items", LINE_COLUMNS, LINE_COLUMNS)
ITEM_COUNT_SHEET = Sheet(
    "Items conteo",
    "items_count",
    tuple(ITEM_COUNTS),
    ("Sección", "Ítem", "Cantidad", "N° de transacciones", "Total"),
)
EXPENSE_SHEET = Sheet("Item egresos", "cashflow", tuple(EXPENSES), ("Ítem", "Total"))

# Cash workbooks contain the expense sheet; all other kinds contain the three sales sheets.
CASH_KIND = "caja"
SALES_KIND = "ventas"
SALES_SHEETS = (TICKET_SHEET, LINE_SHEET, ITEM_COUNT_SHEET)
CASH_SHEETS = (EXPENSE_SHEET,)
SHEETS = SALES_SHEETS + CASH_SHEETS


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: name, schema and whether it is partitioned by month."""

    name: str
    columns: Mapping[str, str]
    by_month: bool = False

    def with_columns(self, **column_types: str) -> "Table":
        """Return a copy with the given columns added or their types overridden."""
        return replace(self, columns={**self.columns, **column_types})


TRANSACTIONS = Table(
    "transactions",
    {
        "id": "string",
        "fecha": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "week": "int",
        "hora": "int",
        "franja_horaria": "string",
        "tipo_venta": "string",
        "metodo_pago_clean": "string",
        "total": MONEY,
        "descuento": MONEY,
        "iva": MONEY,
        "propina": MONEY,
    },
    by_month=True,
)
ITEMS = Table(
    "items",
    {
        "id": "string",
        "fecha": "date",
        "year": "int",
        "month": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "hora": "int",
        "tipo_venta": "string",
        "producto": "string",
        "seccion": "string",
        "precio": MONEY,
        "descuento": MONEY,
        "revenue": "decimal(19,2)",
    },
    by_month=True,
)
PRODUCTS = Table(
    "products",
    {
        "producto": "string",
        "seccion": "string",
        "cantidad": "bigint",
        "ingresos_totales": MONEY_SUM,
        "precio_promedio": "double",
        "n_transacciones": "bigint",
        "menu_mix_pct": "double",
        "clasificacion_menu": "string",
    },
)
DAILY = Table(
    "daily",
    {
        "fecha": "date",
        "year": "int",
        "month": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "ingresos": MONEY_SUM,
        "transacciones": "bigint",
        "ticket_promedio": "double",
        "descuentos": MONEY_SUM,
        "propinas": MONEY_SUM,
    },
)
PROCESSED_TABLES = (TRANSACTIONS, ITEMS, PRODUCTS, DAILY)

# Additive measures for the products table, stored so corrections can be applied as deltas.
PRODUCT_TOTALS = Table(
    "product_totals",
    {
        "producto": "string",
        "seccion": "string",
        "cantidad": "bigint",
        "ingresos_totales": MONEY_SUM,
        "gross": MONEY_SUM,
        "n_transacciones": "bigint",
    },
)


def versions_table(fact_table: Table) -> Table:
    """Define the table that tracks the current resend of each corrected id, including voids."""
    columns = {"id": "string", "resend_id": "bigint", "exported_at": "timestamp_ntz"}
    return Table(f"{fact_table.name}_versions", columns)
