"""Queries that replay the exports through a streaming job and read its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.queries import processed
from tillhouse.queries.inputs import (
    ID_TYPE,
    PAYMENT_SQL,
    INPUT_CTES_SQL,
    amount_sql,
    date_sql,
    create_scratch_zone,
    tickets_sql,
)
from tillhouse.schemas import DAILY, ITEMS, PRODUCTS, TRANSACTIONS
from tillhouse.sources.exports import read_export
from tillhouse.sources.zone import MONTH_COLUMNS, Zone
from tillhouse.streaming import facts, matching, summaries, workbooks
from tillhouse.streaming.replay import replay


def _replay_to_zone(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *tables: str,
    id_type: str = ID_TYPE,
) -> Zone:
    zone = create_scratch_zone(spark, id_type)
    replay(
        [read_export(spark, data_dir, table) for table in tables],
        partial(job, zone=zone),
    )
    return zone


def stream_stage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming workbooks, skipping duplicate files, and return a per-file summary."""
    zone = _replay_to_zone(
        spark, data_dir, workbooks.stage_arrivals, "pos_workbooks", id_type="string"
    )
    return workbooks.summarize_staged_files(zone)


def stream_curate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming line items to the processed table and quarantine rejected rows."""
    zone = create_scratch_zone(spark)
    replay(
        [read_export(spark, data_dir, "pos_lines")],
        partial(facts.curate_lines, zone=zone),
        partial(facts.quarantine_lines, zone=create_scratch_zone(spark)),
    )
    return zone.read(ITEMS)


STREAMED_ITEMS_SQL = processed.ENRICHED_ITEMS_SQL


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary incrementally from the ticket stream."""
    return _replay_to_zone(
        spark, data_dir, summaries.summarise_days, "pos_tickets"
    ).read(DAILY)


STREAMED_DAILY_SQL = processed.DAILY_SUMMARY_SQL


def stream_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product summary incrementally from the line item stream."""
    return _replay_to_zone(
        spark, data_dir, summaries.summarise_products, "pos_lines"
    ).read(PRODUCTS)


STREAMED_PRODUCTS_SQL = processed.PRODUCT_SUMMARY_SQL


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket count and revenue over one-hour windows that slide every 15 minutes."""
    zone = _replay_to_zone(spark, data_dir, summaries.slide_revenue, "pos_tickets")
    return zone.read(summaries.REVENUE_WINDOWS)


SLIDING_REVENUE_SQL = f"""{INPUT_CTES_SQL}
SELECT time_bucket(INTERVAL 15 MINUTE, opened_at) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transacciones, sum(total) AS ingresos
FROM (SELECT opened_at, total, unnest([0, 15, 30, 45]) AS back FROM transactions)
WHERE opened_at IS NOT NULL GROUP BY 1"""


def stream_dedupe_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the ticket stream and return the remaining tickets."""
    deduped_tickets = _replay_to_zone(
        spark, data_dir, facts.dedupe_tickets, "pos_tickets"
    ).read(TRANSACTIONS)
    return deduped_tickets.select("id", "fecha", "hora", "metodo_pago_clean", "total")


DEDUPED_TICKETS_SQL = f"""
WITH passed AS (
    SELECT DISTINCT * FROM pos_tickets WHERE id IS NOT NULL
    UNION ALL SELECT * FROM pos_tickets WHERE id IS NULL)
SELECT id, fecha, hora, metodo_pago_clean, total FROM ({tickets_sql("passed")})"""


def stream_upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order resends and return the latest version of each resent ticket."""
    zone = _replay_to_zone(spark, data_dir, facts.upsert_resends, "pos_ticket_resends")
    return zone.read(facts.LATEST_RESENDS).drop(*MONTH_COLUMNS)


LATEST_RESENDS_SQL = f"""
SELECT id, resend_id, exported_at, coalesce({amount_sql("total")} >= 0, false) AS is_valid,
    {amount_sql("total")} AS total, {date_sql("fecha_ingreso")} AS fecha,
    {PAYMENT_SQL} AS metodo_pago_clean, count(*) OVER (PARTITION BY id) AS resends
FROM pos_ticket_resends WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, resend_id DESC) = 1"""


def stream_ticket_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the line item and ticket streams to add each ticket's payment class and total."""
    zone = _replay_to_zone(
        spark, data_dir, matching.match_lines, "pos_tickets", "pos_lines"
    )
    return zone.read(matching.PAID_LINES)


PAID_LINES_SQL = f"""{INPUT_CTES_SQL}
SELECT id, opened_at, producto, seccion, revenue, metodo_pago_clean, total AS ticket_total
FROM items JOIN transactions USING (id, opened_at)"""
