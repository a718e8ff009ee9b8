"""Streaming jobs that update the ticket and line tables.

Exports can arrive arbitrarily late, so these jobs set no watermark: late rows are never dropped
and state is retained indefinitely.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.quarantine import REJECTED_LINES
from tillhouse.operators import resends as versions
from tillhouse.operators.enrichment import enrich_lines, enrich_tickets
from tillhouse.operators.reconciliation import ticket_digest
from tillhouse.operators.validation import (
    rejected_lines,
    filter_valid_tickets,
    validate_lines,
)
from tillhouse.plans.parallel import run_concurrently
from tillhouse.plans.scratch import workspace
from tillhouse.schemas import ITEMS, MONEY, TRANSACTIONS, Table
from tillhouse.sources.zone import (
    TableChange,
    Zone,
    month_partition_filter,
    collect_months,
)
from tillhouse.streaming.feeds import start
from tillhouse.streaming.sinks import (
    BatchHistory,
    append_to,
    require_no_batch_output,
    week_partition,
    write_split_batch,
)

TICKET_HASHES = Table("ticket_digests", {"digest": "binary", "part": "bigint"})
LATEST_RESENDS = Table(
    "latest_resends",
    {
        "id": "string",
        "resend_id": "bigint",
        "exported_at": "timestamp_ntz",
        "is_valid": "boolean",
        "total": MONEY,
        "fecha": "date",
        "metodo_pago_clean": "string",
        "resends": "bigint",
        "year": "int",
        "month": "int",
    },
    by_month=True,
)


def curate_lines(
    raw_lines: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Validate and enrich lines as they arrive, and append them to ``items``."""
    lines = enrich_lines(validate_lines(raw_lines))
    return start(append_to(lines, zone, ITEMS), zone, "curate_lines", every)


def quarantine_lines(
    raw_lines: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Append lines rejected by :func:`curate_lines` to a quarantine table, with the reason."""
    writer = append_to(rejected_lines(raw_lines), zone, REJECTED_LINES)
    return start(writer, zone, "quarantine_lines", every)


def dedupe_tickets(
    raw_tickets: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Append valid tickets to ``transactions``, dropping exact duplicates.

    A duplicate has a non-null id and matches an earlier ticket in every raw column. Only each
    ticket's hash is kept as state, partitioned by week, since duplicates always share a date.
    """
    require_no_batch_output(zone, TRANSACTIONS)
    history = BatchHistory(zone, TICKET_HASHES)
    has_id = col("id").isNotNull()

    def dedupe_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(zone.spark, "tickets") as materialize:
            incoming_df = materialize(batch_df)
            seen_hashes = history.before(batch_id, incoming_df)
            new_df = (
                incoming_df.filter(has_id)
                .distinct()
                .join(seen_hashes, ["part", "digest"], "anti")
            )
            deduped_df = new_df.unionByName(incoming_df.filter(~has_id))
            run_concurrently(
                zone.spark,
                partial(write_split_batch, deduped_df, zone, TRANSACTIONS, batch_id),
                partial(history.add, new_df, batch_id),
            )

    hashed_df = raw_tickets.withColumn("digest", ticket_digest())
    tickets = enrich_tickets(filter_valid_tickets(hashed_df), extra=["digest"])
    writer = tickets.withColumn(
        "part", week_partition(col("fecha"))
    ).writeStream.foreachBatch(dedupe_batch)
    return start(writer, zone, "dedupe_tickets", every)


def _upsert_resends(zone: Zone, updates: DataFrame) -> None:
    zone.recover()
    if zone.exists(LATEST_RESENDS):
        existing_df = zone.read(LATEST_RESENDS)
        months = collect_months(
            versions.filter_superseded(existing_df, updates).unionByName(updates)
        )
        merged_df = versions.corrected(
            existing_df.filter(month_partition_filter(months)), updates, updates
        )
    else:
        months = collect_months(updates)
        merged_df = updates
    zone.replace(TableChange(LATEST_RESENDS, merged_df, months))


def upsert_resends(
    resends: DataFrame, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Upsert each resent ticket's latest version into ``latest_resends``, in any arrival order.

    Spark's state store holds the latest version per id. Each micro-batch emits only the ids it
    updated, and only their old and new month partitions are rewritten.
    """

    def upsert_batch(updates: DataFrame, _: int) -> None:
        with workspace(zone.spark, "upsert") as materialize:
            _upsert_resends(zone, materialize(zone.typed_ids(updates)))

    partition_cols = {"year": year("exported_at"), "month": month("exported_at")}
    latest_df = versions.latest_states(resends).withColumns(partition_cols)
    writer = latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, zone, "upsert_resends", every, large_state=True)
