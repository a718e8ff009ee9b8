"""Queries for business reports, headline KPIs and product rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mix_percent, money_sum, row_count
from tillhouse.operators import daily, menu, reports
from tillhouse.plans.joins import with_global_aggregates
from tillhouse.plans.scratch import checkpoint
from tillhouse.queries.inputs import INPUT_CTES_SQL, lines, tickets


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month across all years to show seasonality."""
    return reports.revenue_by_month(tickets(spark, data_dir))


REVENUE_BY_MONTH_SQL = f"""{INPUT_CTES_SQL}
SELECT month_name, month, sum(total) AS ingresos_totales, count(*) AS transacciones,
    avg(total) AS ticket_promedio
FROM transactions GROUP BY ALL ORDER BY month"""


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and share of tickets by payment class."""
    return reports.revenue_by_payment(tickets(spark, data_dir))


REVENUE_BY_PAYMENT_SQL = f"""{INPUT_CTES_SQL}
SELECT metodo_pago_clean, sum(total) AS ingresos, count(*) AS transacciones,
    (count(*) * 20000 // (SELECT count(*) FROM transactions) + 1) // 2 / 100 AS pct_transacciones
FROM transactions GROUP BY 1 ORDER BY 2 DESC, 1"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return reports.top_products(lines(spark, data_dir))


TOP_PRODUCTS_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, seccion, sum(revenue) AS ingresos_totales, count(*) AS unidades_vendidas,
    avg(precio) AS precio_promedio
FROM items GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""


def revenue_by_menu_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, revenue and revenue share by menu class."""
    return reports.revenue_by_menu_class(
        menu.classify_products(menu.product_sales(lines(spark, data_dir)))
    )


REVENUE_BY_MENU_CLASS_SQL = f"""{INPUT_CTES_SQL}
SELECT clasificacion_menu, count(*) AS productos, sum(ingresos_totales) AS ingresos,
    round(ingresos * 10000 / (SELECT nullif(sum(ingresos_totales), 0) FROM products)) / 100
        AS pct_ingresos
FROM products GROUP BY 1 ORDER BY 3 DESC, 1"""


def _ticket_metrics_sql(group_key: str, revenue_alias: str = "ingresos") -> str:
    return f"""{INPUT_CTES_SQL}
    SELECT {group_key}, sum(total) AS {revenue_alias}, count(*) AS transacciones, avg(total) AS ticket_promedio
    FROM transactions GROUP BY ALL ORDER BY 2 DESC, 1"""


def revenue_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by daypart for staffing and production planning."""
    return reports.revenue_by_daypart(tickets(spark, data_dir))


REVENUE_BY_DAYPART_SQL = _ticket_metrics_sql("franja_horaria")


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of the week for weekly planning."""
    return reports.revenue_by_weekday(tickets(spark, data_dir))


REVENUE_BY_WEEKDAY_SQL = _ticket_metrics_sql("day_of_week")


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday revenue."""
    return reports.weekend_vs_weekday(tickets(spark, data_dir))


WEEKEND_VS_WEEKDAY_SQL = _ticket_metrics_sql(
    "if(is_weekend, 'Fin de semana', 'Semana') AS periodo", "ingresos_totales"
)


def top_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five menu sections by net revenue."""
    return reports.top_sections(lines(spark, data_dir))


TOP_SECTIONS_SQL = f"""{INPUT_CTES_SQL}
SELECT seccion, sum(revenue) AS ingresos_totales, count(*) AS unidades_vendidas,
    count(DISTINCT producto) AS productos_unicos
FROM items GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average ticket value, and the top payment class, daypart and product."""
    return reports.headline_kpis(tickets(spark, data_dir), lines(spark, data_dir))


HEADLINE_KPIS_SQL = f"""{INPUT_CTES_SQL}
SELECT takings.*, payment.metodo_pago_clean AS metodo_pago_lider, payment.pct_transacciones,
    daypart.franja_horaria AS franja_top, best.producto AS producto_top, best.seccion AS seccion_top
FROM (
    SELECT sum(total) AS ingresos_totales, avg(total) AS ticket_promedio FROM transactions) takings
LEFT JOIN ({REVENUE_BY_PAYMENT_SQL} LIMIT 1) payment ON true
LEFT JOIN ({REVENUE_BY_DAYPART_SQL} LIMIT 1) daypart ON true
LEFT JOIN (SELECT * FROM ({TOP_PRODUCTS_SQL}) ORDER BY 3 DESC, 1, 2 LIMIT 1) best ON true"""


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of total tickets and revenue for each day of the week."""
    return reports.aggregate_tickets(tickets(spark, data_dir), "day_of_week").select(
        "day_of_week",
        reports.percent_of_total("transacciones").alias("pct_transacciones"),
        reports.percent_of_total("ingresos").alias("pct_ingresos"),
    )


WEEKDAY_SHARES_SQL = f"""
SELECT day_of_week,
    round(transacciones * 10000 / sum(transacciones) OVER ()) / 100 AS pct_transacciones,
    round(ingresos * 10000 / nullif(sum(ingresos) OVER (), 0)) / 100 AS pct_ingresos
FROM ({REVENUE_BY_WEEKDAY_SQL})"""


def section_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's percentage of all line items, rounded like the menu mix."""
    section_counts = checkpoint(
        lines(spark, data_dir).groupBy("seccion").agg(row_count().alias("lines"))
    )
    return with_global_aggregates(section_counts, all_lines=F.sum("lines")).select(
        "seccion", "lines", mix_percent("lines", "all_lines").alias("mix_pct")
    )


SECTION_MIX_SQL = f"""{INPUT_CTES_SQL}
SELECT seccion, count(*) AS lines,
    round_even(count(*)::DOUBLE / sum(count(*)) OVER () * 100 * 1000, 0) / 1000 AS mix_pct
FROM items GROUP BY 1"""


def products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue by product name across sections, sorted by revenue descending."""
    totals = (
        lines(spark, data_dir)
        .groupBy("producto")
        .agg(money_sum("revenue").alias("ingresos"))
    )
    return reports.sort_by_measure(totals, "ingresos", "producto")


PRODUCTS_BY_REVENUE_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, sum(revenue) AS ingresos FROM items GROUP BY 1 ORDER BY 2 DESC, 1"""


def best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trading days by revenue."""
    daily_revenue = daily.day_totals(tickets(spark, data_dir)).select(
        "fecha", "ingresos"
    )
    return reports.top_n(daily_revenue, 10, "ingresos", "fecha")


BEST_DAYS_SQL = (
    f"{INPUT_CTES_SQL} SELECT * FROM days ORDER BY ingresos DESC, fecha LIMIT 10"
)
