"""Point-of-sale audit checks: VAT, cash rounding, and unusual cashier void or discount rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    month,
    sqrt,
    when,
    year,
)

from tillhouse.functions.cells import amount, first_date, trimmed
from tillhouse.functions.numbers import money_sum, ratio, row_count
from tillhouse.operators.validation import filter_complete_lines, is_rounding_line
from tillhouse.plans.joins import with_global_aggregates
from tillhouse.plans.scratch import checkpoint

# Sentinel value that a till writes as the total of a voided ticket.
VOID_MARK = "anulado"


def vat_check(tickets: DataFrame, vat_percent: int = 19) -> DataFrame:
    """Reconcile each month's recorded VAT with the VAT included in the ticket totals.

    ``unrecorded`` tickets owe VAT but show none. ``misstated`` ones differ by more than one peso.
    """
    expected_vat = F.round(col("total") * vat_percent / (100 + vat_percent))
    recorded = col("iva")
    return (
        tickets.withColumn("due", expected_vat)
        .groupBy("year", "month")
        .agg(
            row_count().alias("tickets"),
            count_if((recorded == 0) & (col("due") > 0)).alias("unrecorded"),
            count_if((recorded != 0) & (F.abs(recorded - col("due")) > 1)).alias(
                "misstated"
            ),
            money_sum(recorded).alias("iva_recorded"),
            money_sum("due").alias("iva_due"),
        )
    )


def cash_rounding(raw_lines: DataFrame, max_adjustment: int = 5) -> DataFrame:
    """Sum cash rounding gains and losses by month. The reports exclude these lines.

    Rounding to ten pesos changes a total by at most five, so larger entries count as ``too_large``.
    """
    price = col("precio")
    date = first_date(col("fecha_ingreso"))
    return (
        filter_complete_lines(raw_lines.filter(is_rounding_line()))
        .groupBy(year(date).alias("year"), month(date).alias("month"))
        .agg(
            row_count().alias("entries"),
            money_sum(when(price > 0, price)).alias("rounded_up"),
            money_sum(when(price < 0, price)).alias("rounded_down"),
            count_if(F.abs(price) > max_adjustment).alias("too_large"),
        )
    )


def operator_exceptions(raw_tickets: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Count voids and discounts per cashier, and flag cashiers well above the overall rate.

    Each score is a binomial z-score of the observed count against the expected count.
    """
    cashiers = checkpoint(
        raw_tickets.filter(col("operador").isNotNull())
        .groupBy(trimmed(col("operador")).alias("operador"))
        .agg(
            row_count().alias("tickets"),
            count_if(col("total") == VOID_MARK).alias("voided"),
            count_if(amount(col("descuento")) > 0).alias("discounted"),
        )
    )
    events = ("voided", "discounted")
    rates = {f"{event}_rate": ratio(F.sum(event), F.sum("tickets")) for event in events}

    def z_score(event: str) -> Column:
        rate = col(f"{event}_rate")
        expected = col("tickets") * rate
        return ratio(col(event) - expected, sqrt(expected * (1 - rate)))

    scores = {f"{event}_score": z_score(event) for event in events}
    return (
        with_global_aggregates(cashiers, **rates)
        .withColumns(scores)
        .withColumn("flagged", coalesce(greatest(*scores) >= z_threshold, lit(False)))
        .drop(*rates)
    )
