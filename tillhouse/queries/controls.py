"""Point-of-sale audit queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import controls
from tillhouse.queries.inputs import (
    INPUT_CTES_SQL,
    amount_sql,
    date_sql,
    tickets,
    trimmed_sql,
)
from tillhouse.sources.exports import read_export


def vat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's recorded VAT with the VAT implied by its ticket totals."""
    return controls.vat_check(tickets(spark, data_dir))


VAT_CHECK_SQL = f"""{INPUT_CTES_SQL}
SELECT year, month, count(*) AS tickets, count(*) FILTER (iva = 0 AND due > 0) AS unrecorded,
    count(*) FILTER (iva <> 0 AND abs(iva - due) > 1) AS misstated,
    sum(iva) AS iva_recorded, sum(due) AS iva_due
FROM (
    SELECT *, (((total::DECIMAL(28,2) * 1900)::HUGEINT + 5950) // 11900)::DECIMAL(28,2) AS due
    FROM transactions)
GROUP BY 1, 2"""


def cash_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gains and losses from cash rounding."""
    return controls.cash_rounding(read_export(spark, data_dir, "pos_lines"))


CASH_ROUNDING_SQL = f"""
SELECT year(fecha)::INT AS year, month(fecha)::INT AS month, count(*) AS entries,
    sum(greatest(price, 0)) AS rounded_up, sum(least(price, 0)) AS rounded_down,
    count(*) FILTER (abs(price) > 5) AS too_large
FROM (
    SELECT {date_sql("fecha_ingreso")} AS fecha, {amount_sql("precio")} AS price
    FROM pos_lines WHERE {trimmed_sql("producto")} = 'Ley Redondeo')
WHERE price IS NOT NULL GROUP BY 1, 2"""


def operator_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voids and discounts per cashier and flag outliers."""
    return controls.operator_exceptions(read_export(spark, data_dir, "pos_tickets"))


def _z_score_sql(event: str) -> str:
    rate = f"(sum({event}) OVER () / sum(tickets) OVER ())"
    return f"({event} - tickets * {rate}) / nullif(sqrt(tickets * {rate} * (1 - {rate})), 0)"


OPERATOR_EXCEPTIONS_SQL = f"""
SELECT *, {_z_score_sql("voided")} AS voided_score, {_z_score_sql("discounted")} AS discounted_score,
    coalesce(voided_score >= 3 OR discounted_score >= 3, false) AS flagged
FROM (
    SELECT {trimmed_sql("operador")} AS operador, count(*) AS tickets,
        count(*) FILTER (total = 'anulado') AS voided,
        count(*) FILTER ({amount_sql("descuento")} > 0) AS discounted
    FROM pos_tickets WHERE operador IS NOT NULL GROUP BY 1)"""
