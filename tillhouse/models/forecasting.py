"""Seasonal effects and forecasts of daily sales.

Spark aggregates sales to one row per series and day. The series are then fitted independently in
parallel. Each one's size is bounded by the number of days, regardless of sales volume.
"""

import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.labels import DAYPARTS
from tillhouse.functions.numbers import money_sum, zero_if_null, ratio, row_count
from tillhouse.models import numerics
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.operators.menu import filter_menu_lines
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

cloudpickle.register_pickle_by_value(numerics)


def recency_weight(today: datetime.date, half_life_days: int) -> Column:
    """Return an exponential decay weight for ``fecha``, as a positive integer so sums are exact."""
    age_days = greatest(datediff(lit(today), "fecha"), lit(0))
    return floor(10_000 * F.pow(0.5, age_days / half_life_days)) + 1


def seasonal_factors(lines: DataFrame) -> DataFrame:
    """Compare each section's daily line count with a fit of weekday, month and year effects."""

    def fit_section(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = pdf["fecha"].to_numpy("datetime64[D]")
        months = dates.astype("datetime64[M]").astype(int)
        factors = (dates.astype(int) % 7, months % 12, months // 12)
        expected = numerics.multiplicative_fit(pdf["unidades"].to_numpy(float), factors)
        return pdf.assign(expected=expected, ratio=pdf["unidades"] / expected)

    sales = aggregate_by_period(
        filter_menu_lines(lines), "fecha", ["seccion"], row_count().alias("unidades")
    )
    return sales.groupBy("seccion").applyInPandas(
        fit_section,
        "seccion string, fecha date, unidades bigint, expected double, ratio double",
    )


def forecast_series(
    daily: DataFrame, series_col: str, start: datetime.date, days: int
) -> DataFrame:
    """Forecast each series identified by ``series_col`` for ``days`` days from ``start``.

    ``daily`` must be checkpointed or derived from a checkpoint, with one ``value`` per series and
    ``fecha``. The fit uses all days before ``start`` and gives older days less weight.
    """
    history = daily.where(col("fecha") < start)
    # Safe to collect: at most one value per calendar day. The business was closed on missing dates.
    trading_days = numerics.to_date_index(
        sorted(history.agg(collect_set("fecha")).first()[0])
    )
    horizon = pd.date_range(start, periods=days, unit="s")

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pd.Series(
            pdf["value"].to_numpy(float), numerics.to_date_index(pdf["fecha"])
        )
        forecast = numerics.forecast_from_history(
            values.reindex(trading_days, fill_value=0.0), horizon
        )
        return pd.DataFrame(
            {
                series_col: pdf[series_col].iloc[0],
                "fecha": horizon.date,
                "forecast": forecast,
            }
        )

    return history.groupBy(series_col).applyInPandas(
        forecast_group, f"{series_col} string, fecha date, forecast double"
    )


def forecast_daypart_revenue(
    tickets: DataFrame, start: datetime.date, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual revenue by date and daypart for ``weeks`` weeks from ``start``."""
    days = 7 * weeks
    revenue = checkpoint(
        tickets.groupBy("fecha", "franja_horaria").agg(F.sum("total").alias("value"))
    )
    date_spine = tickets.sparkSession.range(0, days, 1, 1).select(
        date_add(lit(start), col("id").cast("int")).alias("fecha"),
        explode(lit(list(DAYPARTS))).alias("franja_horaria"),
    )
    actual = revenue.where(datediff("fecha", lit(start)).between(0, days - 1))
    forecast = forecast_series(revenue, "franja_horaria", start, days)
    return (
        date_spine.unionByName(actual, allowMissingColumns=True)
        .unionByName(forecast, allowMissingColumns=True)
        .groupBy("fecha", "franja_horaria")
        .agg(
            money_sum("value").alias("actual"),
            zero_if_null(F.sum("forecast")).alias("forecast"),
        )
    )


def forecast_product_demand(
    lines: DataFrame, start: datetime.date, weeks: int = 4, half_life_days: int = 120
) -> DataFrame:
    """Return weekly forecast and actual line counts from ``start`` for products sold before then.

    Most products sell too little to estimate their own seasonality, so the forecast is top-down:
    each section is forecast and the result is allocated to its products by recent sales share.
    """
    section = coalesce("seccion", lit("")).alias("seccion")
    sales = checkpoint(lines.groupBy("producto", section, "fecha").count())
    week = floor(datediff("fecha", lit(start)) / 7)

    def sum_by_week(column: str) -> Column:
        return array(
            *(zero_if_null(F.sum(when(week == n, col(column)))) for n in range(weeks))
        )

    weight = F.sum(when(week < 0, col("count") * recency_weight(start, half_life_days)))
    daily = sales.groupBy("seccion", "fecha").agg(F.sum("count").alias("value"))
    sections = checkpoint(
        sales.unionByName(
            forecast_series(daily, "seccion", start, 7 * weeks),
            allowMissingColumns=True,
        )
        .groupBy("seccion")
        .agg(
            weight.alias("section_weight"),
            sum_by_week("forecast").alias("section_forecast"),
        )
    )
    products = sales.groupBy("producto", "seccion").agg(
        weight.alias("weight"), sum_by_week("count").alias("actuals")
    )
    share = ratio("weight", "section_weight")
    return (
        lookup_join(products, sections, "seccion")
        .select("*", posexplode("actuals").alias("week", "actual"))
        .groupBy("producto", date_add(lit(start), col("week") * 7).alias("week_start"))
        .agg(
            F.sum("actual").alias("actual"),
            F.sum(share * get("section_forecast", "week")).alias("forecast"),
        )
        .where(col("forecast").isNotNull())
    )
