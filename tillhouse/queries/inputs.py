"""Shared query inputs, defined both as DataFrames and as SQL."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.validation import validate_lines, validate_tickets
from tillhouse.plans.scratch import scratch_path
from tillhouse.schemas import LINE_SHEET, TICKET_SHEET, Sheet
from tillhouse.sources.exports import read_export
from tillhouse.sources.lake import Lake
from tillhouse.sources.zone import Zone

# Ticket IDs are numeric in the export tables.
ID_TYPE = "bigint"


def raw_sales(spark: SparkSession, data_dir: str) -> dict[Sheet, DataFrame]:
    """Return the exported tickets and line items, keyed by source sheet."""
    return {
        TICKET_SHEET: read_export(spark, data_dir, "pos_tickets"),
        LINE_SHEET: read_export(spark, data_dir, "pos_lines"),
    }


def valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported tickets that pass validation, with all source columns."""
    return validate_tickets(read_export(spark, data_dir, "pos_tickets"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported line items that pass validation, with all source columns."""
    return validate_lines(read_export(spark, data_dir, "pos_lines"))


def tickets(
    spark: SparkSession, data_dir: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the validated, enriched tickets that make up the ``transactions`` table."""
    return enrich_tickets(valid_tickets(spark, data_dir), extra)


def lines(
    spark: SparkSession, data_dir: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the validated, enriched line items that make up the ``items`` table."""
    return enrich_lines(valid_lines(spark, data_dir), extra)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(scratch_path(spark, "lake"))


def create_scratch_zone(spark: SparkSession, id_type: str = ID_TYPE) -> Zone:
    """Create an empty zone in the shared scratch directory."""
    return Zone(spark, scratch_path(spark, "zone"), id_type)


def unique_database_name() -> str:
    """Generate a unique database name to avoid repointing existing catalog tables."""
    return f"tillhouse_{uuid.uuid4().hex}"


def amount_sql(column: str) -> str:
    """Build SQL that parses ``column`` as a decimal amount, or null if invalid."""
    regex = r"[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*"
    return f"if(regexp_full_match({column}, '{regex}'), TRY_CAST({column} AS DECIMAL(18,2)), NULL)"


def date_sql(column: str) -> str:
    """Build SQL that parses the first date in ``column``, or null if missing or invalid."""
    date_text = rf"regexp_extract({column}, '\d\d/\d\d/\d\d\d\d')"
    return f"if({date_text} LIKE '%/0000', NULL, try_strptime({date_text}, '%d/%m/%Y')::DATE)"


def time_sql(column: str) -> str:
    """Build SQL that parses the first time of day in ``column``, or null if missing or invalid."""
    time_text = rf"regexp_extract({column}, '\d\d:\d\d')"
    is_valid = rf"regexp_full_match({time_text}, '([01]\d|2[0-3]):[0-5]\d')"
    return f"if({is_valid}, TRY_CAST({time_text} AS TIME), NULL)"


def trimmed_sql(column: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``column``."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def daypart_sql(hour: str) -> str:
    """Build SQL that maps ``hour`` to its daypart."""
    return f"""CASE WHEN {hour} < 10 THEN 'apertura' WHEN {hour} < 13 THEN 'manana'
        WHEN {hour} < 16 THEN 'almuerzo' WHEN {hour} < 19 THEN 'tarde' ELSE 'cierre' END"""


PAYMENT_SQL = """CASE WHEN metodo_pago LIKE '%Débito%' THEN 'Debito'
    WHEN metodo_pago LIKE '%Efectivo%' THEN 'Efectivo'
    WHEN metodo_pago LIKE '%Crédito%' THEN 'Credito'
    WHEN metodo_pago LIKE '%Transferencia%' THEN 'Transferencia'
    WHEN metodo_pago LIKE '%Edenred%' THEN 'Edenred'
    WHEN metodo_pago LIKE '%Sodexo%' THEN 'Sodexo' ELSE 'Otro' END"""

CUSTOMER_SQL = f"if(correo LIKE '%@%', lower({trimmed_sql('correo')}), NULL)"

_COMMON_COLUMNS_SQL = f"""
    {date_sql("fecha_ingreso")} AS fecha, hour({time_sql("fecha_ingreso")})::INT AS hora,
    year(fecha)::INT AS year, month(fecha)::INT AS month, dayname(fecha) AS day_of_week,
    coalesce(isodow(fecha) > 5, false) AS is_weekend, {daypart_sql("hora")} AS franja_horaria,
    fecha + {time_sql("fecha_ingreso")} AS opened_at, {CUSTOMER_SQL} AS buyer"""


def tickets_sql(source: str) -> str:
    """Build SQL that selects valid tickets from ``source`` with source and derived columns."""
    return f"""
    SELECT * REPLACE ({amount_sql("total")} AS total,
            coalesce({amount_sql("descuento")}, 0) AS descuento,
            coalesce({amount_sql("iva")}, 0) AS iva,
            coalesce({amount_sql("propina")}, 0) AS propina),
        {_COMMON_COLUMNS_SQL}, monthname(fecha) AS month_name, week(fecha)::INT AS week,
        {date_sql("fecha_completado")} + {time_sql("fecha_completado")} AS closed_at,
        {PAYMENT_SQL} AS metodo_pago_clean
    FROM {source} WHERE {amount_sql("total")} >= 0"""


def lines_sql(source: str) -> str:
    """Build SQL that selects sold line items from ``source`` with source and derived columns."""
    price = amount_sql("precio")
    discount = f"coalesce({amount_sql('descuento')}, 0)"
    return f"""
    SELECT * REPLACE ({trimmed_sql("producto")} AS producto, {trimmed_sql("seccion")} AS seccion,
            {price} AS precio, {discount} AS descuento),
        ({price}::DECIMAL(19,2) - {discount})::DECIMAL(19,2) AS revenue, {_COMMON_COLUMNS_SQL}
    FROM {source} WHERE {price} IS NOT NULL AND {trimmed_sql("producto")} <> 'Ley Redondeo'"""


def products_sql(source: str, partition_expr: str = "'all'") -> str:
    """Build SQL that summarizes the line items in ``source`` by ``partition_expr`` and product."""
    return f"""
    SELECT *,
        round_even(cantidad::DOUBLE / sum(cantidad) OVER peers * 100 * 1000, 0) / 1000
            AS menu_mix_pct,
        ['Perro', 'Interrogante', 'Caballo de Trabajo', 'Estrella'][1
            + 2 * (menu_mix_pct >= 70 / count(*) OVER peers)::INT
            + (precio_promedio + 1e-10 >= avg(precio_promedio) OVER peers)::INT
        ] AS clasificacion_menu
    FROM (
        SELECT {partition_expr} AS menu, producto, seccion, count(*) AS cantidad,
            sum(revenue) AS ingresos_totales, avg(precio) AS precio_promedio,
            count(DISTINCT id) AS n_transacciones
        FROM {source} WHERE seccion IS NOT NULL GROUP BY 1, 2, 3)
    WINDOW peers AS (PARTITION BY menu)"""


INPUT_CTES_SQL = f"""
WITH transactions AS ({tickets_sql("pos_tickets")}),
valid_items AS (
    SELECT * REPLACE ({amount_sql("precio")} AS precio) FROM pos_lines
    WHERE {amount_sql("precio")} IS NOT NULL AND producto <> 'Ley Redondeo'),
items AS ({lines_sql("pos_lines")}),
products AS (SELECT * EXCLUDE (menu) FROM ({products_sql("items")})),
days AS (SELECT fecha, sum(total) AS ingresos FROM transactions WHERE fecha IS NOT NULL GROUP BY 1)
"""
