"""The daily summary and time series analyses of daily revenue.

Aggregating by day leaves at most one row per date regardless of ticket volume, so the windows
here stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    unix_date,
    var_samp,
    weekday,
    when,
    year,
)

from tillhouse.functions.dates import calendar_columns, is_weekend
from tillhouse.functions.numbers import mean, money_sum, zero_if_null, ratio
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import DAILY, MONEY_SUM


def day_totals(tickets: DataFrame) -> DataFrame:
    """Aggregate batch or streaming tickets into unordered rows of the ``daily`` table.

    ``transacciones`` counts only tickets with a non-null id, while the mean covers all tickets.
    """
    totals = aggregate_by_period(
        tickets,
        "fecha",
        [],
        money_sum("total").alias("ingresos"),
        F.count("id").alias("transacciones"),
        mean("total").alias("ticket_promedio"),
        money_sum("descuento").alias("descuentos"),
        money_sum("propina").alias("propinas"),
    )
    return totals.withColumns(calendar_columns(col("fecha"))).select(*DAILY.columns)


def daily_summary(tickets: DataFrame) -> DataFrame:
    """Return revenue, ticket count, discounts and tips per trading day, ordered by date."""
    return day_totals(tickets).orderBy("fecha")


def _day_revenue(tickets: DataFrame) -> DataFrame:
    return day_totals(tickets).select("fecha", "ingresos")


def rolling_revenue(tickets: DataFrame) -> DataFrame:
    """Return 7-day, 28-day and year-to-date revenue for every date from first to last sale."""
    daily_revenue = checkpoint(_day_revenue(tickets))
    date_range = daily_revenue.agg(
        F.min("fecha").alias("first"), F.max("fecha").alias("last")
    )
    date_spine = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    ).select(date_add("first", "offset").alias("fecha"))

    # Explode each day's revenue to the 28 dates whose rolling totals include it.
    lag_days = col("age")
    revenue = col("ingresos")
    rolling_totals = (
        daily_revenue.withColumn("age", explode(sequence(lit(0), lit(27))))
        .groupBy(date_add("fecha", lag_days).alias("fecha"))
        .agg(
            F.sum(when(lag_days == 0, revenue)).alias("ingresos"),
            F.sum(when(lag_days < 7, revenue)).alias("ingresos_7d"),
            F.sum(revenue).alias("ingresos_28d"),
        )
    )
    year_to_date = F.sum(revenue).over(
        Window.partitionBy(year("fecha")).orderBy("fecha")
    )
    series = date_spine.join(rolling_totals, "fecha", "left").withColumn(
        "ingresos_ytd", year_to_date
    )
    revenue_cols = ("ingresos", "ingresos_7d", "ingresos_28d", "ingresos_ytd")
    return series.select(
        "fecha",
        revenue.isNotNull().alias("is_open"),
        *(zero_if_null(name).cast(MONEY_SUM).alias(name) for name in revenue_cols),
    )


def revenue_anomalies(
    tickets: DataFrame, lookback_weeks: int = 8, min_history: int = 4
) -> DataFrame:
    """Flag days whose revenue is at least twice or at most half the baseline.

    The baseline is the same weekday's median over the previous ``lookback_weeks``, so later days
    never change a flag. Fewer than ``min_history`` such days, or a median of 0, gives ``unknown``.
    """
    weekday_window = (
        Window.partitionBy(weekday("fecha"))
        .orderBy(unix_date("fecha"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    history = array_sort(collect_list("ingresos").over(weekday_window))
    count = size("history")
    middle_values = (get("history", shiftright(n, 1)) for n in (count - 1, count))
    median = col("median")
    revenue = col("ingresos")
    flag = (
        when(zero_if_null(median) == 0, "unknown")
        .when(revenue >= median * 2, "high")
        .when(revenue * 2 <= median, "low")
        .otherwise("normal")
    )
    return (
        _day_revenue(tickets)
        .withColumn("history", history)
        .withColumn("median", when(count >= min_history, sum(middle_values) / 2))
        .select(
            "fecha",
            "ingresos",
            count.alias("history_days"),
            median.cast("double").alias("baseline"),
            flag.alias("flag"),
        )
    )


def weekend_effect(tickets: DataFrame) -> DataFrame:
    """Run Welch's t-test of whether mean daily revenue is higher on weekends than on weekdays."""
    weekend = is_weekend(col("fecha"))

    def summarise(name: str, condition: Column) -> list[Column]:
        revenue = when(condition, col("ingresos"))
        return [
            F.count(revenue).alias(f"{name}_days"),
            mean(revenue).alias(f"{name}_mean"),
            ratio(var_samp(revenue), F.count(revenue)).alias(f"{name}_error"),
        ]

    stats = _day_revenue(tickets).agg(
        *summarise("weekend", weekend), *summarise("weekday", ~weekend)
    )
    variance = col("weekend_error") + col("weekday_error")
    dof_denominator = sum(
        ratio(col(f"{name}_error") ** 2, col(f"{name}_days") - 1)
        for name in ("weekend", "weekday")
    )
    return stats.select(
        "weekend_days",
        "weekday_days",
        "weekend_mean",
        "weekday_mean",
        ratio(col("weekend_mean") - col("weekday_mean"), sqrt(variance)).alias(
            "t_statistic"
        ),
        ratio(variance**2, dof_denominator).alias("degrees_of_freedom"),
    )
