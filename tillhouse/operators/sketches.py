"""Approximate aggregates using mergeable sketches: one scan and a fixed shuffle size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from tillhouse.functions.numbers import row_count
from tillhouse.operators.customers import known
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.operators.menu import PRODUCT_KEY, filter_menu_lines
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY, Table

CUSTOMER_SKETCHES = Table(
    "customer_sketches", {"fecha": "date", "tickets": "bigint", "customers": "binary"}
)
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# At or above this value, a double no longer reliably preserves cent precision.
_DOUBLE_LIMIT = 1e13


def approx_product_tickets(lines: DataFrame) -> DataFrame:
    """Return each product's exact line count and approximate distinct ticket count."""
    estimate = hll_sketch_estimate(hll_sketch_agg("id", _HLL_BITS)).alias(
        "tickets_estimate"
    )
    return (
        filter_menu_lines(lines)
        .groupBy(*PRODUCT_KEY)
        .agg(row_count().alias("cantidad"), estimate)
    )


def approx_ticket_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 ticket totals by month and daypart. Each is an observed total."""
    keys = ["year", "month", "franja_horaria"]
    tickets = tickets.withColumn("value", col("total").cast("double"))
    estimates = percentile_approx(
        "value", list(TICKET_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregates = row_count().alias("transacciones"), estimates.alias("estimates")
    groups = checkpoint(aggregate_by_period(tickets, keys[0], keys[1:], *aggregates))
    needs_exact_totals = not groups.filter(
        array_max("estimates") >= _DOUBLE_LIMIT
    ).isEmpty()
    for index, name in enumerate(TICKET_QUANTILES):
        value = col("value")
        groups = groups.withColumn("value", col("estimates")[index])
        total = value.try_cast(MONEY)
        if needs_exact_totals:
            exact = tickets.filter(value >= _DOUBLE_LIMIT).groupBy(*keys, value)
            groups = groups.join(
                exact.agg(F.min("total").alias(name)), [*keys, "value"], "left"
            )
            total = coalesce(name, total)
        groups = groups.withColumn(name, total)
    return groups.select(*keys, "transacciones", *TICKET_QUANTILES)


def approx_best_sellers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all products with at least ``min_share`` of a month's lines, and none below half that.

    The sketch has a fixed number of counters, sized to keep the estimation error below a tenth of
    ``min_share``. A threshold of ``0.75 * min_share`` therefore satisfies both guarantees.
    """
    sketch = call_function(
        "approx_top_k",
        col("producto"),
        lit(int(2 / min_share)),
        lit(int(40 / min_share)),
    )
    monthly_top_k = aggregate_by_period(
        lines,
        "year",
        ["month"],
        row_count().alias("month_lines"),
        sketch.alias("leaders"),
    )
    candidates = monthly_top_k.select(
        "*", inline("leaders").alias("producto", "unidades_estimate")
    )
    is_heavy_hitter = col("unidades_estimate") >= col("month_lines") * (
        0.75 * min_share
    )
    return candidates.filter(is_heavy_hitter).select(
        "year", "month", "producto", "month_lines", "unidades_estimate"
    )


def daily_customer_sketches(tickets: DataFrame) -> DataFrame:
    """Return the daily count of tickets with a ``customer`` and an HLL sketch of those customers.

    The sketch stores no customer addresses.
    """
    sketch = hll_sketch_agg("customer", _HLL_BITS).alias("customers")
    return aggregate_by_period(
        known(tickets), "fecha", [], row_count().alias("tickets"), sketch
    )


def customer_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to tickets and estimated customers by day, month, year and overall."""
    period_starts = {
        "day": col("fecha"),
        "month": trunc("fecha", "month"),
        "year": trunc("fecha", "year"),
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["tickets", "customers"], list(period_starts), "level", "period_start"
    )
    return periods.groupBy("level", "period_start").agg(
        F.sum("tickets").alias("tickets"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    )
