"""Staffing and capacity metrics: demand, service times, concurrent orders and shifts.

Each analysis first aggregates tickets by hour or minute, so window partition sizes are bounded
by the number of time buckets, and a busy day or cashier does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    dense_rank,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.cells import trimmed, wall_clock
from tillhouse.functions.dates import weekday_name
from tillhouse.functions.numbers import money_sum, zero_if_null, ratio, row_count
from tillhouse.operators.enrichment import aggregate_by_period, enrich_tickets

DAY_MINUTES = 24 * 60
SERVICE_PERCENTILES = (50, 90, 99)

_EPOCH_DATE = "0001-01-01"


def timed_tickets(valid_tickets: DataFrame) -> DataFrame:
    """Enrich tickets and add ``opened_at``, ``closed_at`` and the trimmed ``operador``."""
    return enrich_tickets(
        valid_tickets,
        extra=[
            wall_clock(col("fecha_ingreso")).alias("opened_at"),
            wall_clock(col("fecha_completado")).alias("closed_at"),
            trimmed(col("operador")).alias("operador"),
        ],
    )


def _epoch_minutes(timestamp_column: str) -> Column:
    """Return wall-clock minutes since ``_EPOCH_DATE``. ``timestamp_diff`` would apply a time zone."""
    elapsed = col(timestamp_column) - lit(_EPOCH_DATE).cast("timestamp_ntz")
    return elapsed.cast("interval minute").cast("bigint")


def staffing_heatmap(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets and revenue by weekday and hour, with average and peak ticket counts."""
    hourly = aggregate_by_period(
        tickets,
        "fecha",
        ["hora"],
        row_count().alias("tickets"),
        F.sum("total").alias("ingresos"),
    )
    # Count trading days before filtering out null hours: a day with only null hours still counts.
    weekday_window = Window.partitionBy("day_of_week")
    with_trading_days = (
        hourly.withColumn("day_of_week", weekday_name(col("fecha")))
        .withColumn("day_number", dense_rank().over(weekday_window.orderBy("fecha")))
        .withColumn(
            "trading_days", F.max("day_number").over(weekday_window).cast("bigint")
        )
    )
    return (
        with_trading_days.filter(col("hora").isNotNull())
        .groupBy("day_of_week", "hora")
        .agg(
            F.sum("tickets").alias("transacciones"),
            money_sum("ingresos").alias("ingresos"),
            F.max("trading_days").alias("trading_days"),
            ratio(F.sum("tickets"), F.max("trading_days")).alias("tickets_per_day"),
            F.max("tickets").alias("peak_tickets"),
            min_by("fecha", struct(-col("tickets"), "fecha")).alias("peak_date"),
        )
    )


def service_time_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute service time percentiles of :func:`timed_tickets` by sale type and daypart.

    Percentiles are exact, using the nearest-rank method on a histogram of whole minutes. Orders
    that close before they open are excluded from the duration statistics.
    """
    keys = ("tipo_venta", "franja_horaria")
    elapsed = col("elapsed")
    minutes = col("minutes")
    histogram = (
        tickets.withColumn(
            "elapsed", _epoch_minutes("closed_at") - _epoch_minutes("opened_at")
        )
        .groupBy(*keys, when(elapsed >= 0, elapsed).alias("minutes"))
        .agg(row_count().alias("orders"))
    )
    timed_orders = when(minutes.isNotNull(), col("orders"))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "within": F.sum(timed_orders).over(window.orderBy(minutes)),
            "all": F.sum(timed_orders).over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("orders").alias("tickets"),
        zero_if_null(F.sum(timed_orders)).alias("timed"),
        ratio(
            F.sum(minutes.cast("decimal(12,0)") * timed_orders), F.sum(timed_orders)
        ).alias("mean_minutes"),
        *(
            F.min(when(col("within") * 100 >= col("all") * pct, minutes)).alias(
                f"p{pct}"
            )
            for pct in SERVICE_PERCENTILES
        ),
    )


def open_orders_peak(tickets: DataFrame) -> DataFrame:
    """Compute daily peak concurrency, peak minute and busy minutes from :func:`timed_tickets`.

    An order is open from its opening minute until its closing minute (exclusive). Orders open for
    more than a day are treated as abandoned and ignored. Intervals are split at midnight so that
    the sweep line can run independently for each date.
    """
    opened, closed = col("opened"), col("closed")
    duration = closed - opened
    day_start = opened - opened % DAY_MINUTES
    day_end = day_start + DAY_MINUTES

    def make_event(midnight: Column, event_time: Column, delta: int) -> Column:
        minute = (event_time - midnight).alias("minute")
        return struct(midnight.alias("midnight"), minute, lit(delta).alias("change"))

    same_day = [
        make_event(day_start, opened, 1),
        make_event(day_start, least(closed, day_end), -1),
    ]
    next_day = [make_event(day_end, day_end, 1), make_event(day_end, closed, -1)]
    events = when(closed > day_end, array(*same_day, *next_day)).otherwise(
        array(*same_day)
    )
    changes = (
        tickets.select(
            _epoch_minutes("opened_at").alias("opened"),
            _epoch_minutes("closed_at").alias("closed"),
        )
        .select(inline(when(duration.between(1, DAY_MINUTES), events)))
        .groupBy("midnight", "minute")
        .agg(F.sum("change").alias("change"))
    )
    days_elapsed = (col("midnight") / DAY_MINUTES).cast("int")
    day_window = Window.partitionBy("fecha").orderBy("minute")
    concurrency = changes.withColumn(
        "fecha", date_add(lit(_EPOCH_DATE).cast("date"), days_elapsed)
    ).withColumns(
        {
            "orders": F.sum("change").over(day_window),
            "length": lead("minute").over(day_window) - col("minute"),
        }
    )
    return concurrency.groupBy("fecha").agg(
        F.max("orders").alias("peak_orders"),
        min_by("minute", struct(-col("orders"), "minute"))
        .cast("int")
        .alias("peak_minute"),
        F.sum(when(col("orders") > 0, col("length"))).cast("int").alias("busy_minutes"),
    )


def operator_shifts(tickets: DataFrame, max_gap_minutes: int = 240) -> DataFrame:
    """Sessionize each cashier's :func:`timed_tickets` into shifts and compute shift totals.

    A gap longer than ``max_gap_minutes`` starts a new shift. Tickets in a time bucket of that
    length always share a shift, so they are pre-aggregated and only the buckets are sorted.
    """
    money_columns = {
        "ingresos": "total",
        "descuentos": "descuento",
        "propinas": "propina",
    }
    time_bucket = floor(_epoch_minutes("opened_at") / max_gap_minutes).alias("block")
    bucket_totals = (
        tickets.filter(col("operador").isNotNull())
        .groupBy("operador", time_bucket)
        .agg(
            F.min("opened_at").alias("shift_start"),
            F.max("opened_at").alias("shift_end"),
            row_count().alias("transacciones"),
            *(money_sum(column).alias(name) for name, column in money_columns.items()),
        )
        .filter(col("shift_start").isNotNull())
    )
    cashier_window = Window.partitionBy("operador").orderBy("block")
    gap = _epoch_minutes("shift_start") - lag(_epoch_minutes("shift_end")).over(
        cashier_window
    )
    return (
        bucket_totals.withColumn("begins", gap > max_gap_minutes)
        .withColumn("shift", count_if("begins").over(cashier_window))
        .groupBy("operador", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("transacciones").alias("transacciones"),
            *(money_sum(name).alias(name) for name in money_columns),
        )
        .drop("shift")
    )
