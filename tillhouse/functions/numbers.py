"""Monetary sums, means and percentages, and bitmaps of serial numbers.

Amounts are summed as decimals, so results are independent of partitioning. Ratios are doubles,
and division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

from tillhouse.schemas import MONEY_SUM

BITMAP_BLOCK_SIZE = 64


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(value, lit(0))


def money_sum(value: Column | str) -> Column:
    """Aggregate: return the exact sum (0 if empty), typed ``MONEY_SUM`` at every rollup level."""
    return zero_if_null(F.sum(value)).cast(MONEY_SUM)


def row_count() -> Column:
    """Aggregate: return the number of rows."""
    return count(lit(1))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` without rounding."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean(value: Column | str) -> Column:
    """Aggregate: return the unrounded mean. Spark's ``avg`` of a decimal keeps only six places."""
    return ratio(F.sum(value), count(value))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return the percentage, rounded half away from zero to two decimal places.

    Spark rounds every decimal quotient, so the remainder is subtracted to make the division exact.
    """
    part = _to_column(part).cast(MONEY_SUM)
    total = _to_column(total).cast(MONEY_SUM)
    dividend = F.abs(part) * 20_000 + F.abs(total)
    divisor = F.abs(total) * 2
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (
        when((part < 0) == (total < 0), basis_points)
        .otherwise(-basis_points)
        .cast("double")
        / 100
    )


def mix_percent(part: Column | str, total: Column | str) -> Column:
    """Return the percentage, rounded half to even to three decimal places: 1 in 1,600 is 0.062."""
    return rint(ratio(part, total) * 100 * 1000) / 1000


def bitmap_block_start(number: Column) -> Column:
    """Return the start of the block of 64 consecutive integers containing ``number``."""
    return number.bitwiseAND(-BITMAP_BLOCK_SIZE)


def bitmap_agg(number: Column) -> Column:
    """Aggregate: return a ``bigint`` bitmap of the integers present in a single block."""
    bit_position = number.bitwiseAND(BITMAP_BLOCK_SIZE - 1).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_position))
