"""Calendar attributes of a date, in English and independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, get, lit, split, weekday

MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
WEEKDAY_NAMES = tuple(
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
)


def _lookup_name(names: tuple[str, ...], index: Column) -> Column:
    return get(split(lit(" ".join(names)), " "), index)


def month_name(date: Column) -> Column:
    """Return the full month name."""
    return _lookup_name(MONTH_NAMES, F.month(date) - 1)


def weekday_name(date: Column) -> Column:
    """Return the full weekday name."""
    return _lookup_name(WEEKDAY_NAMES, weekday(date))


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday, or false if it is null."""
    return coalesce(weekday(date) >= 5, lit(False))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year * 12 + month - 1


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the calendar columns shared by all dated tables, for use with ``withColumns``."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": weekday_name(date),
        "is_weekend": is_weekend(date),
    }
