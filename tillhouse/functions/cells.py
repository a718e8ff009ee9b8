"""Parse amounts, dates, times, names and contact details from free-text export cells.

These expressions never raise on malformed input, regardless of ANSI mode, and are independent of
the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    hour,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from tillhouse.schemas import MONEY

DATE_PATTERN = r"\d{2}/\d{2}/\d{4}"
TIME_PATTERN = r"\d{2}:\d{2}"

# Unicode whitespace and the separators U+001C to U+001F; the highest such code point is U+3000.
WHITE_SPACE = "".join(re.findall(r"\s", "".join(map(chr, range(0x3001)))))

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_INTEGER_PATTERN = r"\A\d{1,16}\z"
# Limit exponents to nine digits: longer ones are far out of range and would overflow the cast.
_NUMBER_PATTERN = rf"\A\s*+[+-]?+{_MANTISSA}(?:[eE][+-]?+(?=\d)0*+\d{{0,9}}+)?+\s*+\z"
_ZERO = r"(?:0++\.?+0*+|\.0++)"
# Zero with any exponent, or a huge negative exponent. Casting would overflow or effectively hang.
_UNDERFLOW_PATTERN = (
    rf"\A\s*+[+-]?+(?:{_ZERO}[eE][+-]?+\d++|{_MANTISSA}[eE]-0*+\d{{6,}})\s*+\z"
)
_FIRST_DATE_PATTERN = r"(?s)\A(?:.*?(\d\d)/(\d\d)/(?:0000|(\d{4})))?.*"
_FILENAME_DATE_PATTERN = r"(?s)\A(?:.*(\d\d)-(\d\d)-(?:0000|(\d{4})))?.*"


def amount(text: Column) -> Column:
    """Parse ``text`` as a monetary amount, rounded half away from zero to two decimal places.

    Accepts only ASCII digits with an optional sign, decimal point and exponent: ``4.500`` is 4.50.
    Returns null for ``$4.500``, ``4500,00``, ``NaN`` and values of 1e16 or more.
    """
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint").try_cast(MONEY))
        .when(text.rlike(_UNDERFLOW_PATTERN), lit(0).cast(MONEY))
        .when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY))
    )


def amount_or_zero(text: Column) -> Column:
    """Parse an optional charge with :func:`amount`, defaulting to 0 if missing or invalid."""
    return coalesce(amount(text), lit(0).cast(MONEY))


def _extract_iso_date(text: Column) -> Column:
    return regexp_replace(text, _FIRST_DATE_PATTERN, "$3-$2-$1")


def _combine_date_and_time(iso_date: Column, text: Column) -> Column:
    time_text = regexp_extract(text, TIME_PATTERN, 0)
    return concat(iso_date, lit(" "), time_text, lit(":00")).try_cast("timestamp_ntz")


def first_date(text: Column) -> Column:
    """Return the first ``dd/mm/yyyy`` date in ``text``, or null if missing or invalid."""
    return _extract_iso_date(text).try_cast("date")


def parse_filename_date(file_name: Column) -> Column:
    """Return the last ``dd-mm-yyyy`` date in a file name, or null if missing or invalid."""
    return regexp_replace(file_name, _FILENAME_DATE_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )


def parse_hour(text: Column) -> Column:
    """Return the hour of the first ``HH:MM`` in ``text``, or null if missing or invalid."""
    return hour(_combine_date_and_time(lit("1970-01-01"), text))


def wall_clock(text: Column) -> Column:
    """Parse the first date and time in ``text`` as ``timestamp_ntz``; null unless both are valid."""
    return _combine_date_and_time(_extract_iso_date(text), text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    # Fast path: most names start and end in visible ASCII, which is much cheaper to check than trim.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def customer(email: Column) -> Column:
    """Return the trimmed, lowercase email as the customer key, or null if it has no ``@``."""
    return when(email.contains("@"), lower(trimmed(email)))


def phone_number(text: Column, min_digits: int = 7) -> Column:
    """Return only the digits of a phone number, or null if there are fewer than ``min_digits``."""
    digits = regexp_replace(text, r"\D+", "")
    return when(length(digits) >= min_digits, digits)
