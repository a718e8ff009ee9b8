"""Attribute ticket-level discounts and payment classes to line items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    row_number,
    when,
)

from tillhouse.functions.labels import PAYMENT_CLASSES
from tillhouse.functions.numbers import money_sum, row_count
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.ordered import WINDOW_ROWS, apply_by_group_size, ordered_scan
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY, MONEY_SUM

# Payment classes for lines that match conflicting tickets and for lines that match no ticket.
AMBIGUOUS = "Ambiguo"
NO_TICKET = "Sin ticket"


def section_revenue_by_payment(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and ticket count by section and ticket payment class.

    Both sides are pre-aggregated by id, so duplicate tickets cause no join fan-out and a very
    large ticket contributes only one row per section.
    """
    classes = lit(list(PAYMENT_CLASSES))
    code = array_position(classes, col("metodo_pago_clean")).cast("int")
    unique_class = when(F.min(code) == F.max(code), get(classes, F.min(code) - 1))
    payments = tickets.groupBy("id").agg(
        unique_class.otherwise(AMBIGUOUS).alias("payment")
    )
    section_totals = lines.groupBy("id", "seccion").agg(
        row_count().alias("unidades"), F.sum("revenue").alias("ingresos")
    )
    return (
        section_totals.join(payments.hint("merge"), "id", "left")
        .groupBy(
            "seccion", coalesce("payment", lit(NO_TICKET)).alias("metodo_pago_clean")
        )
        .agg(
            F.sum("unidades").alias("unidades"),
            money_sum("ingresos").alias("ingresos"),
            count("id").alias("tickets"),
        )
    )


def _with_whole_cents(rows: DataFrame) -> DataFrame:
    """Split each product's exact share of the discount into whole ``cents`` and a ``remainder``."""
    weighted = col("discount_cents") * (col("gross") * 100).cast("decimal(28,0)")
    total_cents = (col("ticket_gross") * 100).cast("decimal(38,0)")
    return rows.withColumns(
        {
            "cents": call_function("div", weighted, total_cents),
            "remainder": weighted % total_cents,
        }
    )


def _allocate_by_window(rows: DataFrame) -> DataFrame:
    ticket_window = Window.partitionBy("id")
    shares = _with_whole_cents(
        rows.withColumn("ticket_gross", F.sum("gross").over(ticket_window))
    )
    rank = row_number().over(ticket_window.orderBy(desc("remainder"), "producto"))
    return shares.withColumns(
        {"given": F.sum("cents").over(ticket_window), "place": rank}
    )


def _allocate_by_ordered_scan(rows: DataFrame) -> DataFrame:
    def with_ticket_sum(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        sums = df.groupBy("id").agg(F.sum(input_col).alias(output_col))
        return lookup_join(df, checkpoint(sums), "id")

    shares = _with_whole_cents(with_ticket_sum(rows, "gross", "ticket_gross"))
    return ordered_scan(
        with_ticket_sum(shares, "cents", "given"),
        [-col("remainder"), "producto"],
        ["id"],
        running={"place": lit(1)},
    )


def allocate_discounts(
    tickets: DataFrame, lines: DataFrame, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Allocate each ticket's discount to its products in proportion to their gross price.

    The export repeats the full discount on every line; this counts it once. Shares are rounded
    down and leftover cents are assigned by the largest remainder method, so they sum exactly.
    Tickets with more than ``window_rows`` products are split across tasks, with the same result.
    """
    discounts = (
        tickets.filter(col("id").isNotNull() & (col("descuento") > 0))
        .groupBy("id")
        .agg((F.max("descuento") * 100).cast("bigint").alias("discount_cents"))
    )
    products = checkpoint(
        lookup_join(
            lines.select("id", "producto", "precio"), checkpoint(discounts), "id"
        )
        .groupBy("id", "producto", "discount_cents")
        .agg(money_sum("precio").alias("gross"))
        .filter(col("gross") > 0)
    )
    shares = apply_by_group_size(
        products, "id", _allocate_by_window, _allocate_by_ordered_scan, window_rows
    )
    gets_extra_cent = col("place") <= col("discount_cents") - col("given")
    cents = (col("cents") + gets_extra_cent.cast("int")).cast("decimal(20,0)")
    allocated = (cents / 100).cast(MONEY)
    net = (col("gross") - allocated).cast(MONEY_SUM)
    return shares.select(
        "id", "producto", "gross", allocated.alias("allocated"), net.alias("net")
    )
