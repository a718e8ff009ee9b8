"""Consistency checks within and across exports.

Tables are compared with a union followed by an aggregation. Unlike a join, this uses map-side
partial aggregation, so skewed keys add no extra cost and duplicate keys never fan out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_get,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    sequence,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from tillhouse.functions.cells import amount, trimmed
from tillhouse.functions.numbers import (
    BITMAP_BLOCK_SIZE,
    bitmap_agg,
    bitmap_block_start,
    money_sum,
    zero_if_null,
    row_count,
)
from tillhouse.operators.validation import ROUNDING_LINE, filter_valid_tickets
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import MONEY_SUM, TICKET_COLUMNS

_RECEIPT = r"\A[A-Za-z0-9]+-\d{1,18}\z"


def ticket_digest() -> Column:
    """Hash all raw ticket columns with SHA-256, to compare tickets without shuffling full rows."""
    return unhex(sha2(to_json(struct(*TICKET_COLUMNS)), 256))


def repeated_ticket_ids(raw_tickets: DataFrame) -> DataFrame:
    """Report copies, distinct versions and overcounted revenue for ids with multiple valid tickets.

    Duplicates are rare, so they are first detected from the id column alone. Only the matching rows
    are then parsed, hashed and shuffled.
    """
    tickets_with_id = raw_tickets.filter(col("id").isNotNull())
    duplicate_ids = (
        tickets_with_id.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    candidates = lookup_join(tickets_with_id, checkpoint(duplicate_ids), "id", "semi")
    stats_by_id = (
        filter_valid_tickets(candidates.withColumn("digest", ticket_digest()))
        .groupBy("id")
        .agg(
            row_count().alias("copies"),
            count_distinct("digest").alias("versions"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            (F.sum("total") - F.max("total")).cast(MONEY_SUM).alias("overcounted"),
        )
    )
    return stats_by_id.filter(col("copies") > 1)


def reconcile_tickets_lines(valid_tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ids whose sold lines are missing, orphaned or don't sum to the ticket subtotal."""
    combined = valid_tickets.select(
        "id", amount(col("subtotal")).alias("subtotal")
    ).unionByName(lines.select("id", "precio"), allowMissingColumns=True)
    totals_by_id = (
        combined.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count_if(col("precio").isNull()).alias("ticket_rows"),
            count("precio").alias("line_rows"),
            F.max("subtotal").alias("subtotal"),
            F.sum("precio").alias("lines_gross"),
            (F.sum("precio") - F.max("subtotal")).cast(MONEY_SUM).alias("difference"),
        )
    )
    status = (
        when(col("ticket_rows") == 0, "no_ticket")
        .when(col("line_rows") == 0, "no_lines")
        .when(col("subtotal").isNull(), "no_subtotal")
        .when(col("difference") != 0, "differs")
    )
    results = totals_by_id.select(
        "id", status.alias("status"), *totals_by_id.columns[1:]
    )
    return results.filter(col("status").isNotNull())


def reconcile_item_counts(item_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the tills' item counts with the sold lines for each product and section."""
    till_counts = item_counts.select(
        trimmed(col("item")).alias("producto"),
        trimmed(col("seccion")).alias("seccion"),
        "cantidad",
        "total",
    ).filter(col("producto") != ROUNDING_LINE)
    combined = till_counts.unionByName(
        lines.select("producto", "seccion", "precio"), allowMissingColumns=True
    )
    difference = (money_sum("precio") - money_sum("total")).cast(MONEY_SUM)
    status = (
        when(count("precio") == 0, "only_till")
        .when(count("precio") == row_count(), "only_lines")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return combined.groupBy("producto", "seccion").agg(
        zero_if_null(F.sum("cantidad")).alias("till_quantity"),
        money_sum("total").alias("till_total"),
        count("precio").alias("line_count"),
        money_sum("precio").alias("lines_gross"),
        difference.alias("difference"),
        status.alias("status"),
    )


def receipt_number_gaps(raw_tickets: DataFrame) -> DataFrame:
    """Find the ranges of missing numbers between consecutive receipts in each series.

    Receipt numbers are packed into one 64-bit bitmap per block of 64 before the shuffle. Only the
    blocks are sorted, and the sort is distributed across tasks even for a single series.
    """
    receipt = col("receipt")
    receipt_numbers = (
        raw_tickets.select(trimmed(col("boleta")).alias("receipt"))
        .filter(receipt.rlike(_RECEIPT))
        .select(
            substring_index(receipt, "-", 1).alias("series"),
            substring_index(receipt, "-", -1).try_cast("bigint").alias("number"),
        )
    )
    number, base = col("number"), col("base")
    blocks = receipt_numbers.groupBy(
        "series", bitmap_block_start(number).alias("base")
    ).agg(bitmap_agg(number).alias("mask"))
    block_max = base + length(F.bin("mask")) - 1
    with_previous_max = ordered_scan(
        blocks, ["base"], ["series"], previous={"before": block_max}
    )

    observed_numbers = F.filter(
        sequence(base, base + BITMAP_BLOCK_SIZE - 1),
        lambda _, index: bit_get("mask", index) == 1,
    )
    adjacent_pairs = arrays_zip(
        array_prepend("present", col("before")).alias("low"),
        col("present").alias("high"),
    )
    low, high = col("low"), col("high")
    return (
        with_previous_max.withColumn("present", observed_numbers)
        .select("series", inline(adjacent_pairs))
        .filter(high - low > 1)
        .select(
            "series",
            (low + 1).alias("first_missing"),
            (high - 1).alias("last_missing"),
            (high - low - 1).alias("missing"),
        )
    )
