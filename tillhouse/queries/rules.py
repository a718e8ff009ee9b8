"""Queries that each apply one cleaning rule to every row, showing raw and derived values.

Use them to debug why a ticket was dropped or assigned to a given date, daypart or class.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, weekofyear, year

from tillhouse.functions import cells, dates, labels
from tillhouse.operators import validation
from tillhouse.queries.inputs import (
    PAYMENT_SQL,
    INPUT_CTES_SQL,
    amount_sql,
    date_sql,
    daypart_sql,
    lines,
    time_sql,
    trimmed_sql,
    valid_tickets,
)
from tillhouse.schemas import ITEM_COUNT_SHEET, TICKET_COLUMNS, TRANSACTIONS
from tillhouse.sources.exports import read_export

_DATE_SQL = date_sql("fecha_ingreso")
_HOUR_SQL = f"hour({time_sql('fecha_ingreso')})::INT"


def _derive_from_ticket_column(
    spark: SparkSession, data_dir: str, source_column: str, **derived: Column
) -> DataFrame:
    return (
        read_export(spark, data_dir, "pos_tickets")
        .select("id", source_column)
        .withColumns(derived)
    )


def _derive_from_opened_at(
    spark: SparkSession, data_dir: str, **derived: Column
) -> DataFrame:
    return _derive_from_ticket_column(spark, data_dir, "fecha_ingreso", **derived)


def _derive_from_opened_at_sql(select_expr: str) -> str:
    return f"SELECT id, fecha_ingreso, {select_expr} FROM pos_tickets"


def _ticket_date() -> Column:
    return cells.first_date(col("fecha_ingreso"))


def _ticket_hour() -> Column:
    return cells.parse_hour(col("fecha_ingreso"))


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the item count columns by position to match the worksheet headers."""
    item_counts = read_export(spark, data_dir, "pos_item_counts")
    return validation.rename_by_position(item_counts, ITEM_COUNT_SHEET.headings)


RENAMED_ITEM_COUNTS_SQL = """
SELECT *
FROM pos_item_counts AS sheet("Sección", "Ítem", "Cantidad", "N° de transacciones", "Total")
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop line items with a missing product or price."""
    complete_lines = validation.filter_complete_lines(
        read_export(spark, data_dir, "pos_lines")
    )
    return complete_lines.select("id", "producto", "precio")


COMPLETE_LINES_SQL = f"""
SELECT id, producto, {amount_sql("precio")} AS precio FROM pos_lines
WHERE producto IS NOT NULL AND {amount_sql("precio")} IS NOT NULL"""


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a non-negative total."""
    return valid_tickets(spark, data_dir).select("id", "total")


NON_NEGATIVE_TOTALS_SQL = f"{INPUT_CTES_SQL} SELECT id, total FROM transactions"


def exclude_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter POS cash-rounding entries out of the line items."""
    filtered_lines = validation.without_rounding_lines(
        read_export(spark, data_dir, "pos_lines")
    )
    return filtered_lines.select("id", "producto", "precio")


WITHOUT_ROUNDING_LINES_SQL = """
SELECT id, producto, precio FROM pos_lines WHERE producto IS DISTINCT FROM 'Ley Redondeo'"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw ticket columns that are published under the same name. None contains PII."""
    published_columns = [
        name for name in TRANSACTIONS.columns if name in TICKET_COLUMNS
    ]
    return read_export(spark, data_dir, "pos_tickets").select(published_columns)


PUBLISHED_COLUMNS_SQL = (
    "SELECT id, tipo_venta, total, descuento, iva, propina FROM pos_tickets"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket's total as a decimal amount, using null for invalid values."""
    return _derive_from_ticket_column(
        spark, data_dir, "total", amount=cells.amount(col("total"))
    )


TOTAL_AMOUNTS_SQL = (
    f"SELECT id, total, {amount_sql('total')} AS amount FROM pos_tickets"
)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket's tip as a decimal amount, using 0 for missing or invalid values."""
    tip = cells.amount_or_zero(col("propina"))
    return _derive_from_ticket_column(spark, data_dir, "propina", amount=tip)


TIP_AMOUNTS_SQL = f"""
SELECT id, propina, coalesce({amount_sql("propina")}, 0) AS amount FROM pos_tickets"""


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's date."""
    return _derive_from_opened_at(spark, data_dir, fecha=_ticket_date())


TICKET_DATES_SQL = _derive_from_opened_at_sql(f"{_DATE_SQL} AS fecha")


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's hour."""
    return _derive_from_opened_at(spark, data_dir, hora=_ticket_hour())


TICKET_HOURS_SQL = _derive_from_opened_at_sql(f"{_HOUR_SQL} AS hora")


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's year and month partition values."""
    return _derive_from_opened_at(
        spark, data_dir, year=year(_ticket_date()), month=month(_ticket_date())
    )


YEAR_MONTH_SQL = _derive_from_opened_at_sql(
    f"year({_DATE_SQL})::INT AS year, month({_DATE_SQL})::INT AS month"
)


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's month name."""
    return _derive_from_opened_at(
        spark, data_dir, month_name=dates.month_name(_ticket_date())
    )


MONTH_NAME_SQL = _derive_from_opened_at_sql(f"monthname({_DATE_SQL}) AS month_name")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's weekday name."""
    return _derive_from_opened_at(
        spark, data_dir, day_of_week=dates.weekday_name(_ticket_date())
    )


WEEKDAY_NAME_SQL = _derive_from_opened_at_sql(f"dayname({_DATE_SQL}) AS day_of_week")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tickets that fall on a weekend."""
    return _derive_from_opened_at(
        spark, data_dir, is_weekend=dates.is_weekend(_ticket_date())
    )


WEEKEND_FLAG_SQL = _derive_from_opened_at_sql(
    f"coalesce(isodow({_DATE_SQL}) > 5, false) AS is_weekend"
)


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's ISO week number."""
    return _derive_from_opened_at(spark, data_dir, week=weekofyear(_ticket_date()))


ISO_WEEK_SQL = _derive_from_opened_at_sql(f"week({_DATE_SQL})::INT AS week")


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticket as weekend or weekday for reporting."""
    return _derive_from_opened_at(
        spark, data_dir, periodo=labels.period_label(dates.is_weekend(_ticket_date()))
    )


PERIOD_LABEL_SQL = _derive_from_opened_at_sql(
    f"if(isodow({_DATE_SQL}) > 5, 'Fin de semana', 'Semana') AS periodo"
)


def daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's daypart."""
    return _derive_from_opened_at(
        spark, data_dir, franja_horaria=labels.daypart(_ticket_hour())
    )


TICKET_DAYPARTS_SQL = _derive_from_opened_at_sql(
    f"{daypart_sql(_HOUR_SQL)} AS franja_horaria"
)


def payment_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket's payment method to a payment class."""
    payment = labels.payment_class(col("metodo_pago"))
    return _derive_from_ticket_column(
        spark, data_dir, "metodo_pago", metodo_pago_clean=payment
    )


PAYMENT_CLASSES_SQL = (
    f"SELECT id, metodo_pago, {PAYMENT_SQL} AS metodo_pago_clean FROM pos_tickets"
)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed product and section names for each line item."""
    raw_names = read_export(spark, data_dir, "pos_lines").select(
        "id", "producto", "seccion"
    )
    return raw_names.withColumns(
        {
            f"{name}_trimmed": cells.trimmed(col(name))
            for name in ("producto", "seccion")
        }
    )


TRIMMED_NAMES_SQL = f"""
SELECT id, producto, seccion, {trimmed_sql("producto")} AS producto_trimmed,
    {trimmed_sql("seccion")} AS seccion_trimmed
FROM pos_lines"""


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's price, discount and net revenue."""
    return lines(spark, data_dir).select(
        "id", "producto", "precio", "descuento", "revenue"
    )


NET_REVENUE_SQL = (
    f"{INPUT_CTES_SQL} SELECT id, producto, precio, descuento, revenue FROM items"
)
