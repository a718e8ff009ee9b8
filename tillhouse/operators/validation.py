"""Validate exported tickets and lines, and report rejection reasons.

This module does not deduplicate: identical lines are real sales, and duplicate tickets are
handled by reconciliation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from tillhouse.errors import DataQualityError, LayoutError
from tillhouse.functions.cells import (
    DATE_PATTERN,
    TIME_PATTERN,
    amount,
    first_date,
    parse_hour,
    trimmed,
)
from tillhouse.functions.numbers import ratio, row_count
from tillhouse.schemas import (
    LINE_COLUMNS,
    LINE_SHEET,
    MONEY,
    TICKET_COLUMNS,
    TICKET_SHEET,
)

# The product name that the POS uses for cash-rounding adjustments.
ROUNDING_LINE = "Ley Redondeo"

# Matches the standard format with days 1-28, valid in every month, so most rows skip parsing.
_VALID_DATETIME_FAST_PATH = (
    r"\A(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])/2\d{3} (?:[01]\d|2[0-3]):[0-5]\d"
)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns to ``names`` by position, since export headers vary and contain duplicates."""
    if len(df.columns) != len(names):
        raise LayoutError(f"Expected {len(names)} columns but found {len(df.columns)}")
    return df.toDF(*names)


def parse_money(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` as ``MONEY``, with null for invalid amounts. No-op if already that type."""
    if dict(df.dtypes)[column] == MONEY:
        return df
    # The generator blocks predicate pushdown, which would parse every value a second time.
    return df.withColumn(column, explode(array(amount(col(column).cast("string")))))


def is_rounding_line() -> Column:
    """Check whether a line's product is the cash-rounding entry, ignoring padding."""
    product = col("producto")
    # The substring check short-circuits the trim for nearly every line.
    return product.contains(ROUNDING_LINE) & (trimmed(product) == ROUNDING_LINE)


def without_rounding_lines(lines: DataFrame) -> DataFrame:
    """Drop the lines whose product is exactly the cash-rounding entry."""
    return lines.filter(~col("producto").eqNullSafe(ROUNDING_LINE))


def is_valid_ticket() -> Column:
    """Return the :func:`filter_valid_tickets` predicate. ``total`` must already be ``MONEY``."""
    return col("total") >= 0


def is_valid_line() -> Column:
    """Return the :func:`filter_valid_lines` predicate. ``precio`` must already be ``MONEY``."""
    return col("precio").isNotNull() & (col("producto") != ROUNDING_LINE)


def filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Parse ``total`` as ``MONEY`` and keep tickets with a non-negative total."""
    return parse_money(tickets, "total").filter(is_valid_ticket())


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Parse ``precio`` as ``MONEY`` and keep lines with a product and price, including refunds."""
    parsed = parse_money(lines, "precio")
    return parsed.filter(col("producto").isNotNull() & col("precio").isNotNull())


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter as in :func:`filter_complete_lines`, also dropping cash-rounding lines."""
    return parse_money(lines, "precio").filter(is_valid_line())


def validate_tickets(sheet: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_tickets` to a ticket sheet, which must have exactly 26 columns."""
    return filter_valid_tickets(rename_by_position(sheet, TICKET_COLUMNS))


def validate_lines(sheet: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_lines` to a line item sheet, which must have exactly 17 columns."""
    return filter_valid_lines(rename_by_position(sheet, LINE_COLUMNS))


def require_tickets(valid_tickets: DataFrame) -> None:
    """Fail a load that would overwrite the ticket table with no rows. Stops at the first row."""
    if valid_tickets.isEmpty():
        raise DataQualityError("No valid ticket remains after validation")


def quality_gate(raw_tickets: DataFrame) -> DataFrame:
    """Return one row with ticket validation counts and whether the load may proceed."""
    total = col("total")
    counts = parse_money(raw_tickets, "total").agg(
        row_count().alias("rows_read"),
        count_if(total.isNull()).alias("no_total"),
        count_if(total < 0).alias("negative_total"),
        count_if(total >= 0).alias("rows_valid"),
    )
    return counts.withColumns(
        {
            "valid_share": ratio("rows_valid", "rows_read"),
            "passed": col("rows_valid") > 0,
        }
    )


def rejected_tickets(raw: DataFrame) -> DataFrame:
    """Return the raw tickets that fail validation, with a ``reason`` column."""
    total = amount(col("total"))
    reason = (
        when(col("total").isNull(), "missing_total")
        .when(total.isNull(), "bad_total")
        .otherwise("negative_total")
    )
    return raw.filter(coalesce(total < 0, lit(True))).withColumn("reason", reason)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines excluded from the processed table, with a ``reason`` column."""
    reason = (
        when(col("producto").isNull(), "missing_product")
        .when(col("precio").isNull(), "missing_price")
        .when(amount(col("precio")).isNull(), "bad_price")
        .when(is_rounding_line(), "rounding_line")
    )
    return raw.withColumn("reason", reason).filter(col("reason").isNotNull())


def find_date_errors(valid_tickets: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Return staged rows that fail strict date validation, with their ``source`` and ``problem``.

    An invalid date or time is an error in either table. A missing date is an error only for
    tickets, because it excludes their revenue from the daily summary.
    """
    opened = col("fecha_ingreso")
    has_date = coalesce(opened.rlike(DATE_PATTERN), lit(False))
    parse_error = when(first_date(opened).isNull() & has_date, "impossible_date").when(
        parse_hour(opened).isNull() & opened.rlike(TIME_PATTERN), "impossible_time"
    )

    def select_errors(df: DataFrame, source: str, error: Column) -> DataFrame:
        return (
            df.filter(opened.isNull() | ~opened.rlike(_VALID_DATETIME_FAST_PATH))
            .select(lit(source).alias("source"), "id", opened, error.alias("problem"))
            .filter(col("problem").isNotNull())
        )

    ticket_errors = select_errors(
        valid_tickets, TICKET_SHEET.table, parse_error.when(~has_date, "no_date")
    )
    return ticket_errors.unionByName(
        select_errors(valid_lines, LINE_SHEET.table, parse_error)
    )


def require_valid_dates(valid_tickets: DataFrame, valid_lines: DataFrame) -> None:
    """Raise ``DataQualityError`` for the first error from :func:`find_date_errors`, if any."""
    row = find_date_errors(valid_tickets, valid_lines).first()
    if row is not None:
        raise DataQualityError(
            f"{row.problem} in {row.source}: id {row.id}, fecha_ingreso {row.fecha_ingreso!r}"
        )
