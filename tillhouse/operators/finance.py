"""Financial reports: monthly close, settlements, the sales cube and expenses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    first,
    grouping_id,
    lit,
    month,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.cells import amount, parse_filename_date, trimmed
from tillhouse.functions.dates import month_index, week_start
from tillhouse.functions.labels import PAYMENT_CLASSES
from tillhouse.functions.numbers import money_sum, zero_if_null, ratio, row_count
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.operators.reports import aggregate_tickets
from tillhouse.plans.joins import lookup_join, with_global_aggregates
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY_SUM

CUBE_DIMENSIONS = ("year", "month", "franja_horaria", "metodo_pago_clean", "tipo_venta")


def monthly_ledger(tickets: DataFrame) -> DataFrame:
    """Return monthly revenue, VAT, discounts and tips, with MoM and YoY revenue ratios."""
    monthly_totals = aggregate_by_period(
        tickets,
        "year",
        ["month"],
        row_count().alias("transacciones"),
        money_sum("total").alias("ingresos"),
        money_sum("iva").alias("iva"),
        money_sum("descuento").alias("descuentos"),
        money_sum("propina").alias("propinas"),
    )
    # An unpartitioned window is safe here: there are at most twelve rows per year.
    month_window = Window.orderBy(month_index(col("year"), col("month")))

    def growth(lag_months: int) -> Column:
        prior_revenue = first("ingresos").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio("ingresos", prior_revenue)

    return monthly_totals.withColumns(
        {"vs_previous_month": growth(1), "vs_previous_year": growth(12)}
    )


def monthly_cash_flow(tickets: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return monthly revenue net of expenses, with a running balance over the dated months.

    Expense rows have no date column, so the date is parsed from ``file_name``.
    """
    file_date = parse_filename_date(col("file_name"))
    costs = expenses.select(
        year(file_date), month(file_date), amount(col("total")), lit(True)
    )
    monthly_totals = (
        tickets.select("year", "month", "total")
        .unionByName(
            costs.toDF("year", "month", "cost", "is_expense"), allowMissingColumns=True
        )
        .groupBy("year", "month")
        .agg(
            count("total").alias("transacciones"),
            money_sum("total").alias("ingresos"),
            count("is_expense").alias("expense_rows"),
            money_sum("cost").alias("egresos"),
        )
        .withColumn("net", (col("ingresos") - col("egresos")).cast(MONEY_SUM))
    )
    # The window partition stays small: there are at most twelve rows per year.
    is_dated = col("year").isNotNull()
    balance = F.sum("net").over(Window.partitionBy(is_dated).orderBy("year", "month"))
    return monthly_totals.withColumn("balance", when(is_dated, balance).cast(MONEY_SUM))


def weekly_payment_mix(tickets: DataFrame) -> DataFrame:
    """Return revenue per ISO week, pivoted by payment class."""
    with_week = tickets.withColumn("week_start", week_start(col("fecha")))
    weekly_totals = (
        aggregate_by_period(
            with_week,
            "week_start",
            ["metodo_pago_clean"],
            F.sum("total").alias("total"),
        )
        .groupBy("week_start")
        .pivot("metodo_pago_clean", list(PAYMENT_CLASSES))
        .max("total")
    )
    revenue_by_class = {name.lower(): zero_if_null(name) for name in PAYMENT_CLASSES}
    thursday = date_add("week_start", 3)
    return weekly_totals.select(
        year(thursday).alias("iso_year"),
        weekofyear(thursday).alias("week"),
        "week_start",
        *(value.alias(name) for name, value in revenue_by_class.items()),
        sum(revenue_by_class.values()).cast(MONEY_SUM).alias("ingresos"),
    )


def sales_cube(tickets: DataFrame) -> DataFrame:
    """Return ticket count, revenue and mean ticket for all 32 subsets of :data:`CUBE_DIMENSIONS`.

    ``level`` is the grouping id: one bit per omitted dimension, the first being most significant.
    Subtotals are rolled up from pre-aggregated rows to avoid expanding every ticket 32 times.
    """
    cube = (
        aggregate_tickets(tickets, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("transacciones").alias("transacciones"),
            money_sum("ingresos").alias("ingresos"),
        )
    )
    mean_ticket = ratio("ingresos", "transacciones").alias("ticket_promedio")
    return cube.select(
        "level", *CUBE_DIMENSIONS, "transacciones", "ingresos", mean_ticket
    )


def expense_totals(expenses: DataFrame) -> DataFrame:
    """Return the entry count and total per trimmed expense item, including credits."""
    return expenses.groupBy(trimmed(col("item")).alias("item")).agg(
        row_count().alias("entries"), money_sum("total").alias("total")
    )


def expense_ranking(expenses: DataFrame) -> DataFrame:
    """Return :func:`expense_totals` with each item's rank and share. Ties get the same rank."""
    items = checkpoint(expense_totals(expenses))
    tie_counts = items.groupBy("total").agg(row_count().alias("tied"))
    ranks = ordered_scan(
        tie_counts, [-col("total")], running={"through": "tied"}
    ).select("total", (col("through") - col("tied") + 1).alias("position"))
    ranked = lookup_join(
        with_global_aggregates(items, spent=F.sum("total")), checkpoint(ranks), "total"
    )
    return ranked.select(
        *items.columns, "position", ratio("total", "spent").alias("share")
    )
