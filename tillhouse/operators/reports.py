"""The eight business reports and the headline KPIs, built from the processed tables.

Reports include every row; rows with a null date or section form their own group. Ties are broken
by group name for deterministic output. Reports also accept the pre-aggregated :func:`ticket_grid`
and :func:`line_grid` in place of tickets and lines, so they can all share a single scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    struct,
)

from tillhouse.functions.labels import period_label
from tillhouse.functions.numbers import money_sum, percent, ratio, row_count
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY_SUM

# Number of tickets or lines represented by a pre-aggregated row.
_WEIGHT_COLUMN = "rows_in_cell"


def sort_by_measure(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tie_breakers`` ascending, with nulls last."""
    return df.orderBy(desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers))


def top_n(df: DataFrame, count: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the first ``count`` rows in :func:`sort_by_measure` order.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    return sort_by_measure(df, measure, *tie_breakers).limit(count)


def percent_of_total(measure: str) -> Column:
    """Return each group's ``measure`` as a percentage of the total.

    The window moves all groups to one partition, so use it only for a fixed set, such as the seven
    payment classes. For unbounded groups, use :func:`tillhouse.plans.joins.with_global_aggregates`.
    """
    return percent(measure, F.sum(measure).over(Window.partitionBy()))


def ticket_grid(tickets: DataFrame) -> DataFrame:
    """Pre-aggregate tickets by all report dimensions, producing at most a few thousand rows."""
    dimensions = (
        "month_name",
        "month",
        "metodo_pago_clean",
        "franja_horaria",
        "day_of_week",
    )
    aggregates = F.sum("total").alias("total"), row_count().alias(_WEIGHT_COLUMN)
    return tickets.groupBy(*dimensions, "is_weekend").agg(*aggregates)


def line_grid(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines by product and section."""
    sums = (F.sum(name).alias(name) for name in ("revenue", "precio"))
    return lines.groupBy("producto", "seccion").agg(
        *sums, row_count().alias(_WEIGHT_COLUMN)
    )


def _weighted_row_count(df: DataFrame) -> Column:
    return F.sum(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in df.columns else row_count()


def aggregate_tickets(
    tickets: DataFrame, *keys: Column | str, revenue: str = "ingresos"
) -> DataFrame:
    """Aggregate revenue, ticket count and mean ticket value by ``keys``."""
    return tickets.groupBy(*keys).agg(
        money_sum("total").alias(revenue),
        _weighted_row_count(tickets).alias("transacciones"),
        ratio(F.sum("total"), _weighted_row_count(tickets)).alias("ticket_promedio"),
    )


def aggregate_lines(lines: DataFrame, *keys: str, also: Column) -> DataFrame:
    """Aggregate net revenue, line count and the additional measure ``also`` by ``keys``."""
    units = _weighted_row_count(lines).alias("unidades_vendidas")
    return lines.groupBy(*keys).agg(
        money_sum("revenue").alias("ingresos_totales"), units, also
    )


def revenue_by_month(tickets: DataFrame) -> DataFrame:
    """Return revenue by month across all years, in calendar order, to show seasonality."""
    monthly_totals = aggregate_tickets(
        tickets, "month_name", "month", revenue="ingresos_totales"
    )
    return monthly_totals.orderBy(asc_nulls_last("month"))


def revenue_by_payment(tickets: DataFrame) -> DataFrame:
    """Return the revenue and share of tickets for each payment class."""
    totals = aggregate_tickets(tickets, "metodo_pago_clean").drop("ticket_promedio")
    shares = totals.withColumn("pct_transacciones", percent_of_total("transacciones"))
    return sort_by_measure(shares, "ingresos", "metodo_pago_clean")


def top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by net revenue, with their mean gross price."""
    mean_price = ratio(F.sum("precio"), _weighted_row_count(lines)).alias(
        "precio_promedio"
    )
    products = aggregate_lines(lines, "producto", "seccion", also=mean_price)
    return top_n(products, count, "ingresos_totales", "producto", "seccion")


def revenue_by_menu_class(products: DataFrame) -> DataFrame:
    """Return the product count, revenue and revenue share for each menu class."""
    totals = products.groupBy("clasificacion_menu").agg(
        row_count().alias("productos"), money_sum("ingresos_totales").alias("ingresos")
    )
    shares = totals.withColumn("pct_ingresos", percent_of_total("ingresos"))
    return sort_by_measure(shares, "ingresos", "clasificacion_menu")


def revenue_by_daypart(tickets: DataFrame) -> DataFrame:
    """Return revenue by daypart, highest first."""
    return sort_by_measure(
        aggregate_tickets(tickets, "franja_horaria"), "ingresos", "franja_horaria"
    )


def revenue_by_weekday(tickets: DataFrame) -> DataFrame:
    """Return revenue by day of the week, highest first."""
    return sort_by_measure(
        aggregate_tickets(tickets, "day_of_week"), "ingresos", "day_of_week"
    )


def weekend_vs_weekday(tickets: DataFrame) -> DataFrame:
    """Compare weekend revenue with weekday revenue."""
    period = period_label(col("is_weekend")).alias("periodo")
    return aggregate_tickets(tickets, period, revenue="ingresos_totales")


def top_sections(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the top menu sections by net revenue, with their distinct product count."""
    products = count_distinct("producto").alias("productos_unicos")
    return top_n(
        aggregate_lines(lines, "seccion", also=products),
        count,
        "ingresos_totales",
        "seccion",
    )


def headline_kpis(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row: revenue, mean ticket value, and the top payment class, daypart and product.

    Each table is scanned once; all ticket metrics come from one aggregate of at most 35 rows.
    """
    totals = checkpoint(
        aggregate_tickets(tickets, "metodo_pago_clean", "franja_horaria")
    )
    sums = [
        F.sum("ingresos").cast(MONEY_SUM).alias("ingresos"),
        F.sum("transacciones").alias("transacciones"),
    ]

    def get_top_group(key: str) -> Column:
        return (
            top_n(totals.groupBy(key).agg(*sums), 1, "ingresos", key)
            .select(struct("*"))
            .scalar()
        )

    top_groups = {
        "payment": get_top_group("metodo_pago_clean"),
        "daypart": get_top_group("franja_horaria"),
        "product": top_products(lines, 1)
        .select(struct("producto", "seccion"))
        .scalar(),
    }
    return (
        totals.agg(*sums)
        .withColumns(top_groups)
        .select(
            col("ingresos").alias("ingresos_totales"),
            ratio("ingresos", "transacciones").alias("ticket_promedio"),
            col("payment.metodo_pago_clean").alias("metodo_pago_lider"),
            percent("payment.transacciones", "transacciones").alias(
                "pct_transacciones"
            ),
            col("daypart.franja_horaria").alias("franja_top"),
            col("product.producto").alias("producto_top"),
            col("product.seccion").alias("seccion_top"),
        )
    )
