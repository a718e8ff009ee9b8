"""Incrementally join the ticket and line streams.

Either side can arrive arbitrarily late, so Spark's stream-stream join would have to keep both
streams in its state store indefinitely. Instead, history is stored in Parquet, partitioned by
week, and each micro-batch reads only the weeks it needs. Keys duplicated on both sides use a tiled
join, which spreads their output across many tasks.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.cells import wall_clock
from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.validation import validate_lines, validate_tickets
from tillhouse.plans.joins import tiled_join
from tillhouse.plans.parallel import run_concurrently
from tillhouse.plans.scratch import workspace
from tillhouse.schemas import MONEY, Table
from tillhouse.sources.zone import Zone
from tillhouse.streaming.feeds import start
from tillhouse.streaming.sinks import BatchHistory, week_partition, write_batch

_JOIN_KEY = {"id": "string", "opened_at": "timestamp_ntz"}
_LINE_FIELDS = {"producto": "string", "seccion": "string", "revenue": "decimal(19,2)"}
_TICKET_FIELDS = {"metodo_pago_clean": "string", "ticket_total": MONEY}

PAID_LINES = Table("paid_lines", {**_JOIN_KEY, **_LINE_FIELDS, **_TICKET_FIELDS})
ARRIVALS = Table("paid_lines_arrivals", {**PAID_LINES.columns, "part": "bigint"})


def _join_lines_to_tickets(lines_from: DataFrame, tickets_from: DataFrame) -> DataFrame:
    lines = lines_from.filter(col("producto").isNotNull()).select(
        *_JOIN_KEY, *_LINE_FIELDS
    )
    tickets = tickets_from.filter(col("ticket_total").isNotNull()).select(
        *_JOIN_KEY, *_TICKET_FIELDS
    )
    return tiled_join(lines, tickets, list(_JOIN_KEY))


def match_lines(
    raw_tickets: DataFrame, raw_lines: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Join valid tickets to sold lines on id and opening time, and append to ``paid_lines``.

    Each match is written by the micro-batch in which its later side arrives.
    """
    spark = zone.spark
    history = BatchHistory(zone, ARRIVALS)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark, "arrivals") as materialize:
            new_df = materialize(zone.shaped(ARRIVALS, batch_df))
            history_df = history.before(batch_id, new_df)
            new_line_matches, old_line_matches, _ = run_concurrently(
                spark,
                partial(_join_lines_to_tickets, new_df, new_df.unionByName(history_df)),
                partial(_join_lines_to_tickets, history_df, new_df),
                partial(history.add, new_df, batch_id),
            )
            write_batch(
                new_line_matches.unionByName(old_line_matches),
                zone,
                PAID_LINES,
                batch_id,
            )

    extra_cols = [wall_clock(col("fecha_ingreso")).alias("opened_at")]
    tickets = enrich_tickets(validate_tickets(raw_tickets), extra_cols)
    lines = enrich_lines(validate_lines(raw_lines), extra_cols)
    arrivals = (
        tickets.withColumnRenamed("total", "ticket_total")
        .select(*_JOIN_KEY, *_TICKET_FIELDS)
        .unionByName(lines.select(*_JOIN_KEY, *_LINE_FIELDS), allowMissingColumns=True)
        .dropna(subset=list(_JOIN_KEY))
        .withColumn("part", week_partition(to_date("opened_at")))
    )
    return start(
        arrivals.writeStream.foreachBatch(join_batch), zone, "match_lines", every
    )
