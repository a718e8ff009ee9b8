"""Ticket corrections: a till may re-export a ticket as a complete new version with all its lines.

The current version is the one with the latest ``exported_at``, with ties broken by the highest
``resend_id``, even if it voids the ticket. Resends with a null id are ignored.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct

from tillhouse.functions.cells import amount, amount_or_zero, first_date
from tillhouse.functions.labels import payment_class
from tillhouse.functions.numbers import row_count
from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.validation import filter_valid_lines, filter_valid_tickets
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.ordered import (
    WINDOW_ROWS,
    apply_by_group_size,
    ordered_scan,
    window_scan,
)

_VERSION_ORDER = ("exported_at", "resend_id")


def _drop_null_ids(resends: DataFrame) -> DataFrame:
    return resends.filter(col("id").isNotNull())


def get_latest_resends(resends: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each resent ticket's latest version, breaking ties by the highest ``tie_breakers``.

    Spark keeps only the latest row per id in each task before the shuffle, so an id with many
    versions does not cause skew.
    """
    latest_first = Window.partitionBy("id").orderBy(
        *map(desc, _VERSION_ORDER + tie_breakers)
    )
    ranked = _drop_null_ids(resends).withColumn("age", row_number().over(latest_first))
    return ranked.filter(col("age") == 1).drop("age")


def resent_tickets(latest_resends: DataFrame) -> DataFrame:
    """Enrich the valid tickets from :func:`get_latest_resends`, keeping their ``resend_id``."""
    return enrich_tickets(filter_valid_tickets(latest_resends), extra=["resend_id"])


def resent_lines(latest_resends: DataFrame, line_resends: DataFrame) -> DataFrame:
    """Return the sold lines of the latest resends, each with its parent ticket's id.

    ``latest_resends`` must be the checkpointed output of :func:`get_latest_resends`.
    """
    lines = lookup_join(
        line_resends.drop("id"), latest_resends.select("resend_id", "id"), "resend_id"
    )
    return enrich_lines(filter_valid_lines(lines), extra=["resend_id"])


def filter_superseded(df: DataFrame, latest_resends: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id is in the checkpointed ``latest_resends``."""
    return lookup_join(df, latest_resends.select("id"), "id", "semi")


def corrected(
    df: DataFrame, latest_resends: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop superseded rows (see :func:`filter_superseded`) and append ``replacements``."""
    unchanged = lookup_join(df, latest_resends.select("id"), "id", "anti")
    return unchanged.unionByName(replacements, allowMissingColumns=True)


def _payment_class_column() -> Column:
    return payment_class(col("metodo_pago")).alias("metodo_pago_clean")


def latest_states(resends: DataFrame) -> DataFrame:
    """Return the current version and resend count per id, for batch or streaming input."""
    state = struct(
        *_VERSION_ORDER,
        amount(col("total")).alias("total"),
        first_date(col("fecha_ingreso")).alias("fecha"),
        _payment_class_column(),
    )
    latest = (
        _drop_null_ids(resends)
        .groupBy("id")
        .agg(F.max(state).alias("state"), row_count().alias("resends"))
    )
    return latest.select(
        "id",
        "state.resend_id",
        "state.exported_at",
        coalesce(col("state.total") >= 0, lit(False)).alias("is_valid"),
        "state.total",
        "state.fecha",
        "state.metodo_pago_clean",
        "resends",
    )


def _versions(scan: Callable[..., DataFrame], states: DataFrame) -> DataFrame:
    with_previous_state = scan(
        states, _VERSION_ORDER, ["id"], previous={"before": "state"}
    )
    changes = with_previous_state.filter(~col("state").eqNullSafe(col("before"))).drop(
        "before"
    )
    return scan(
        changes,
        _VERSION_ORDER,
        ["id"],
        running={"version": lit(1)},
        following={"valid_to": "exported_at"},
    )


def version_history(resends: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of changes to each resent ticket's total, tip or payment class.

    An id with more than ``window_rows`` resends is split across tasks, with the same result.
    """
    state = struct(
        amount(col("total")).alias("total"),
        amount_or_zero(col("propina")).alias("propina"),
        _payment_class_column(),
    )
    states = _drop_null_ids(resends).select("id", *_VERSION_ORDER, state.alias("state"))
    versions = apply_by_group_size(
        states,
        "id",
        partial(_versions, window_scan),
        partial(_versions, ordered_scan),
        window_rows,
    )
    return versions.select(
        "id",
        col("version").cast("int"),
        "resend_id",
        "state.*",
        col("exported_at").alias("valid_from"),
        "valid_to",
    )
