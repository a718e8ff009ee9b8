"""Product rankings and price analysis based on sold lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    ln,
    min_by,
    regr_intercept,
    regr_slope,
    rint,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from tillhouse.functions.labels import daypart
from tillhouse.functions.numbers import money_sum, ratio, row_count
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.plans.joins import lookup_join, with_global_aggregates
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY_SUM


def product_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by net revenue and assign ABC (Pareto) classes.

    A product is ``A`` or ``B`` if higher-ranked products account for less than the corresponding
    percentage of all positive revenue. The rest, and any without positive revenue, are ``C``.
    """
    positive_revenue = greatest("ingresos", lit(0))
    products = lines.groupBy("producto", "seccion").agg(
        money_sum("revenue").alias("ingresos")
    )
    ranked = ordered_scan(
        with_global_aggregates(
            checkpoint(products), all_earned=F.sum(positive_revenue)
        ),
        [-col("ingresos"), "producto", col("seccion").isNull(), "seccion"],
        running={"position": lit(1), "through": positive_revenue},
    )
    scaled_preceding_revenue = (col("through") - positive_revenue) * 100
    abc_class = (
        when(positive_revenue == 0, "C")
        .when(scaled_preceding_revenue < col("all_earned") * a_percent, "A")
        .when(scaled_preceding_revenue < col("all_earned") * b_percent, "B")
        .otherwise("C")
    )
    share = ratio("through", "all_earned").alias("cumulative_share")
    return ranked.select(*products.columns, "position", share, abc_class.alias("abc"))


def top_products_by_daypart(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the best sellers per weekday and daypart, with their share of that slot's lines."""
    slot_keys = ("day_of_week", "franja_horaria")
    sales = checkpoint(
        lines.withColumn("franja_horaria", daypart(col("hora")))
        .groupBy(*slot_keys, "producto")
        .agg(row_count().alias("unidades"), money_sum("revenue").alias("ingresos"))
    ).filter(col("day_of_week").isNotNull())
    # Spark pushes the rank limit down to each task before shuffling by slot.
    rank_window = Window.partitionBy(*slot_keys).orderBy(desc("unidades"), "producto")
    best_sellers = sales.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= count
    )
    # Safe to broadcast: at most 35 rows (7 weekdays x 5 dayparts).
    slot_totals = broadcast(
        sales.groupBy(*slot_keys).agg(F.sum("unidades").alias("slot_lines"))
    )
    share = ratio("unidades", "slot_lines").alias("slot_share")
    return best_sellers.join(slot_totals, list(slot_keys)).select(
        *slot_keys, "position", "producto", "unidades", "ingresos", share
    )


def _modal_prices(lines: DataFrame, period: Column) -> DataFrame:
    """Return the line count and modal price (lowest on a tie) per product and ``period``."""
    paid_lines = lines.filter(col("precio") > 0).withColumn("period", period)
    prices = aggregate_by_period(
        paid_lines, "period", ["producto", "precio"], row_count().alias("count")
    )
    return prices.groupBy("producto", "period").agg(
        min_by("precio", struct(-col("count"), "precio")).alias("precio"),
        F.sum("count").alias("lines"),
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days into runs with the same modal price."""
    # There is one row per product and day, so sales volume cannot skew this window.
    daily_window = Window.partitionBy("producto").orderBy("period")
    price_changed = ~col("precio").eqNullSafe(lag("precio").over(daily_window))
    runs = (
        _modal_prices(lines, col("fecha"))
        .withColumn("changed", price_changed)
        .withColumn("run", count_if("changed").over(daily_window))
        .groupBy("producto", "run")
        .agg(
            F.min("period").alias("first_date"),
            F.max("period").alias("last_date"),
            F.max("precio").alias("precio"),
            row_count().alias("selling_days"),
        )
    )
    previous_price = lag("precio").over(Window.partitionBy("producto").orderBy("run"))
    return runs.withColumn("previous_precio", previous_price).drop("run")


def price_elasticity(
    lines: DataFrame, min_months: int = 6, min_range_percent: int = 5
) -> DataFrame:
    """Estimate the price elasticity of each product's monthly share of lines.

    The elasticity is the regression slope of ln(share) on ln(price). Using shares controls for
    growth and seasonality. Products with too few months or too little price variation are excluded.
    """
    monthly_prices = checkpoint(_modal_prices(lines, trunc("fecha", "month")))
    totals = checkpoint(
        monthly_prices.groupBy("period").agg(F.sum("lines").alias("month_lines"))
    )
    log_share = ln(ratio("lines", "month_lines"))
    log_price = ln("precio")
    fitted = (
        lookup_join(monthly_prices, totals, "period")
        .groupBy("producto")
        .agg(
            row_count().cast("int").alias("months"),
            size(collect_set("precio")).alias("prices"),
            regr_slope(log_share, log_price).alias("elasticity"),
            regr_intercept(log_share, log_price).alias("intercept"),
            (
                F.max("precio") * 100 >= F.min("precio") * (100 + min_range_percent)
            ).alias("varied"),
        )
    )
    return fitted.filter(col("varied") & (col("months") >= min_months)).drop("varied")


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each section's year-over-year change in gross sales.

    For products sold in both years, ``volume`` is the change in units at the prior year's mean
    price, in whole pesos, and ``price`` is the remainder. Together with ``launched`` and
    ``dropped``, they sum exactly to ``gross`` minus ``gross_before``. New and discontinued sections
    are included. A year is reported only if both it and the prior year had sales.
    """
    aggregates = row_count().alias("units"), F.sum("precio").alias("gross")
    sales = aggregate_by_period(lines, "year", ["seccion", "producto"], *aggregates)

    def get_lagged(year_offset: int, measure: str) -> Column:
        return F.max(when(col("age") == year_offset, col(measure)))

    year_over_year = (
        sales.withColumn("age", explode(lit([0, 1])))
        .groupBy((col("year") + col("age")).alias("year"), "seccion", "producto")
        .agg(
            get_lagged(1, "gross").alias("before"),
            get_lagged(0, "gross").alias("now"),
            (ratio(get_lagged(0, "units"), get_lagged(1, "units")) - 1).alias("growth"),
        )
    )
    previous_gross = col("before")
    current_gross = col("now")
    volume_effect = rint(previous_gross * col("growth")).cast(MONEY_SUM)
    sections = checkpoint(
        year_over_year.groupBy("year", "seccion").agg(
            money_sum(previous_gross).alias("gross_before"),
            money_sum(volume_effect).alias("volume"),
            money_sum(current_gross - previous_gross - volume_effect).alias("price"),
            money_sum(when(previous_gross.isNull(), current_gross)).alias("launched"),
            money_sum(when(current_gross.isNull(), -previous_gross)).alias("dropped"),
            money_sum(current_gross).alias("gross"),
            F.count(previous_gross).alias("sold_before"),
            F.count(current_gross).alias("sold"),
        )
    )
    years = sections.groupBy("year").agg(
        least(F.max("sold_before"), F.max("sold")).alias("n")
    )
    return lookup_join(sections, years.filter("n > 0"), "year", "semi").drop(
        "sold_before", "sold"
    )
