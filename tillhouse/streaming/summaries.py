"""Incrementally update summary tables, assigning late-arriving rows to the correct group.

Daily and windowed totals use Spark's checkpointed state, whose size is bounded by the date range.
Product cardinality is unbounded, so each batch merges its totals into the stored ones. In both
cases a table is staged before it replaces the old version, and batch replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.cells import wall_clock
from tillhouse.functions.numbers import (
    bitmap_agg,
    bitmap_block_start,
    money_sum,
    zero_if_null,
    row_count,
)
from tillhouse.operators.daily import day_totals
from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.menu import (
    PRODUCT_KEY,
    merge_partial_totals,
    filter_menu_lines,
    sales_measures,
    summarise_totals,
)
from tillhouse.operators.validation import validate_lines, validate_tickets
from tillhouse.plans.scratch import workspace
from tillhouse.schemas import DAILY, MONEY_SUM, PRODUCT_TOTALS, PRODUCTS, Table
from tillhouse.sources.zone import TableChange, Zone
from tillhouse.streaming.feeds import start
from tillhouse.streaming.sinks import BatchHistory

REVENUE_WINDOWS = Table(
    "revenue_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "transacciones": "bigint",
        "ingresos": MONEY_SUM,
    },
)
# Tickets containing each product: one bitmap per block of numeric ids, or one row per string id.
PRODUCT_TICKETS = Table(
    "product_tickets",
    {
        "producto": "string",
        "seccion": "string",
        "id": "string",
        "mask": "bigint",
        "part": "bigint",
    },
)

_RUNNING_TOTALS = PRODUCT_TOTALS.with_columns(last_batch="bigint")
# Ticket ids are sequential, so a batch spans only a few ranges of 2 ** 16 ids.
_RUN_BITS = 16
_ID_PARTS = 256


def _commit_changes(zone: Zone, *changes: TableChange) -> None:
    zone.recover()
    zone.replace(*changes)


def summarise_days(
    raw_tickets: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``daily``, keeping one state row per trading day."""
    daily_totals = day_totals(enrich_tickets(validate_tickets(raw_tickets)))
    writer = daily_totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda totals, _: _commit_changes(zone, TableChange(DAILY, totals))
    )
    return start(writer, zone, "summarise_days", every)


def _sales_by_id_block(lines: DataFrame) -> DataFrame:
    """Aggregate sales by product and id block, with a bitmap of ticket ids in ``mask``."""
    ticket_id = col("id")
    if dict(lines.dtypes)["id"] == "bigint":
        block = bitmap_block_start(ticket_id)
        mask = bitmap_agg(ticket_id)
    else:
        block = ticket_id
        mask = F.max(when(ticket_id.isNotNull(), 1)).cast("bigint")
    id_range = shiftright(
        coalesce(ticket_id.try_cast("bigint"), xxhash64(ticket_id)), _RUN_BITS
    )
    blocks = lines.groupBy(*PRODUCT_KEY, block.alias("id"))
    totals = blocks.agg(*sales_measures(), mask.alias("mask"))
    return totals.withColumn("part", pmod(id_range, lit(_ID_PARTS)))


def summarise_products(
    raw_lines: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``products``, reclassifying all products after each batch.

    Each (product, ticket) pair is counted only in the first batch in which it appears.
    """
    history = BatchHistory(zone, PRODUCT_TICKETS)
    join_keys = [*PRODUCT_KEY, "id"]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        zone.recover()
        stored_totals = (zone.read if zone.exists(_RUNNING_TOTALS) else zone.nothing)(
            _RUNNING_TOTALS
        )
        if not stored_totals.filter(col("last_batch") == batch_id).isEmpty():
            return
        with workspace(zone.spark, "products") as materialize:
            sales = materialize(_sales_by_id_block(batch_df))
            seen_masks = (
                history.before(batch_id, sales)
                .groupBy(*join_keys)
                .agg(bit_or("mask").alias("seen"))
            )
            new_ticket_count = bit_count(
                col("mask").bitwiseAND(bitwise_not(zero_if_null("seen")))
            )
            batch_totals = sales.join(seen_masks, join_keys, "left").withColumn(
                "n_transacciones", new_ticket_count
            )
            previous_totals = stored_totals.filter(col("last_batch") < batch_id)
            totals = materialize(
                merge_partial_totals(
                    previous_totals.unionByName(batch_totals, allowMissingColumns=True)
                )
            )
            history.add(sales, batch_id)
            running_totals = totals.withColumn(
                "last_batch", lit(batch_id).cast("bigint")
            )
            zone.replace(
                TableChange(_RUNNING_TOTALS, running_totals),
                TableChange(PRODUCTS, summarise_totals(totals)),
            )

    lines = zone.typed_ids(filter_menu_lines(enrich_lines(validate_lines(raw_lines))))
    return start(
        lines.writeStream.foreachBatch(merge_batch), zone, "summarise_products", every
    )


def slide_revenue(
    raw_tickets: DataFrame,
    zone: Zone,
    every: str | None = None,
    step_minutes: int = 15,
    steps: int = 4,
) -> StreamingQuery:
    """Maintain ticket counts and revenue per sliding wall-clock window in ``revenue_windows``.

    Windows slide by ``step_minutes`` and span ``steps`` intervals. State holds one row per interval,
    and windows are rolled up from those rows to avoid duplicating tickets across overlapping windows.
    """
    slide_duration = f"{step_minutes} minutes"
    window_duration = f"{step_minutes * steps} minutes"

    def publish_windows(slices: DataFrame, _: int) -> None:
        windows = slices.groupBy(
            window("slice.start", window_duration, slide_duration)
        ).agg(
            F.sum("transacciones").alias("transacciones"),
            money_sum("ingresos").alias("ingresos"),
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        _commit_changes(zone, TableChange(REVENUE_WINDOWS, windows.withColumns(bounds)))

    slices = (
        validate_tickets(raw_tickets)
        .withColumn("opened_at", wall_clock(col("fecha_ingreso")))
        .groupBy(window("opened_at", slide_duration).alias("slice"))
        .agg(row_count().alias("transacciones"), F.sum("total").alias("ingresos"))
    )
    writer = slices.writeStream.outputMode("complete").foreachBatch(publish_windows)
    return start(writer, zone, "slide_revenue", every)
