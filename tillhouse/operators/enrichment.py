"""Transform validated tickets and lines into the two processed fact tables.

Both are shuffle-free projections that work on batches and streams. Only the listed columns are
selected, which is what removes operators, contacts, addresses and comments.

Nearly every query starts here, and building these expressions takes longer than running a small
query, so they are cached per session.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekofyear

from tillhouse.functions.cells import amount_or_zero, first_date, parse_hour, trimmed
from tillhouse.functions.dates import calendar_columns, month_name
from tillhouse.functions.labels import daypart, payment_class
from tillhouse.operators.validation import is_rounding_line
from tillhouse.schemas import ITEMS, TRANSACTIONS


@lru_cache(maxsize=1)
def _date_and_hour(_: SparkSession) -> dict[str, Column]:
    opened_at = col("fecha_ingreso")
    return {"fecha": first_date(opened_at), "hora": parse_hour(opened_at)}


@lru_cache(maxsize=1)
def _ticket_attributes(_: SparkSession) -> dict[str, Column]:
    date = col("fecha")
    return {
        **calendar_columns(date),
        "month_name": month_name(date),
        "week": weekofyear(date),
        "franja_horaria": daypart(col("hora")),
        "metodo_pago_clean": payment_class(col("metodo_pago")),
        **{name: amount_or_zero(col(name)) for name in ("descuento", "iva", "propina")},
    }


@lru_cache(maxsize=1)
def _line_attributes(_: SparkSession) -> dict[str, Column]:
    return {
        **calendar_columns(col("fecha")),
        **{name: trimmed(col(name)) for name in ("producto", "seccion")},
        "descuento": amount_or_zero(col("descuento")),
    }


def enrich_tickets(
    valid_tickets: DataFrame, extra: Sequence[Column | str] = ()
) -> DataFrame:
    """Build ``transactions`` with calendar columns, daypart, payment class and parsed amounts.

    A missing or invalid date or time becomes null and the ticket is kept. ``extra`` adds input
    columns, or expressions over them, for analyses that need more than the published schema.
    """
    spark = valid_tickets.sparkSession
    return (
        valid_tickets.withColumns(_date_and_hour(spark))
        .withColumns(_ticket_attributes(spark))
        .select(*TRANSACTIONS.columns, *extra)
    )


def enrich_lines(
    valid_lines: DataFrame, extra: Sequence[Column | str] = ()
) -> DataFrame:
    """Build ``items`` with calendar columns, trimmed names and revenue net of discount.

    Rounding lines that passed validation because of whitespace padding are dropped here. See
    :func:`enrich_tickets` for ``extra``.
    """
    spark = valid_lines.sparkSession
    return (
        valid_lines.filter(~is_rounding_line())
        .withColumns(_date_and_hour(spark))
        .withColumns(_line_attributes(spark))
        .withColumn("revenue", col("precio") - col("descuento"))
        .select(*ITEMS.columns, *extra)
    )


def filter_dated(df: DataFrame) -> DataFrame:
    """Return the fact table rows with a non-null date."""
    return df.filter(col("fecha").isNotNull())


def aggregate_by_period(
    df: DataFrame, period_col: str, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate dated rows (see :func:`filter_dated`) by ``keys`` and a date-derived ``period_col``.

    The null-date group is dropped after aggregation. Spark would push a filter on the grouping
    key down below the enrichment, which would parse every date twice.
    """
    grouped = df.groupBy(col(period_col).alias("_period"), *keys)
    totals = grouped.agg(F.max(period_col).alias(period_col), *aggregates).drop(
        "_period"
    )
    other_cols = (name for name in totals.columns if name != period_col)
    return totals.filter(col(period_col).isNotNull()).select(period_col, *other_cols)
