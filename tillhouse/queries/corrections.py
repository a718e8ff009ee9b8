"""Correction queries: each publishes the initial export, applies resends and reads the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.functions.numbers import money_sum, zero_if_null
from tillhouse.jobs import audit, corrections, curate
from tillhouse.operators.reports import aggregate_tickets
from tillhouse.plans.scratch import checkpoint
from tillhouse.queries.inputs import (
    ID_TYPE,
    PAYMENT_SQL,
    INPUT_CTES_SQL,
    amount_sql,
    unique_database_name,
    create_scratch_lake,
    create_scratch_zone,
    lines,
    lines_sql,
    products_sql,
    tickets,
    tickets_sql,
)
from tillhouse.queries.processed import daily_sql
from tillhouse.schemas import DAILY, ITEMS, TRANSACTIONS
from tillhouse.sources.catalog import register
from tillhouse.sources.exports import read_export
from tillhouse.sources.zone import Zone

_WITH_CORRECTIONS_SQL = f"""{INPUT_CTES_SQL},
newest AS (
    SELECT DISTINCT ON (id) * FROM pos_ticket_resends WHERE id IS NOT NULL
    ORDER BY id, exported_at DESC, resend_id DESC),
merged_tickets AS (
    SELECT * FROM pos_tickets ANTI JOIN newest USING (id) UNION ALL BY NAME SELECT * FROM newest),
merged_lines AS (
    SELECT * FROM pos_lines ANTI JOIN newest USING (id)
    UNION ALL BY NAME
    SELECT resent.* REPLACE (newest.id AS id)
    FROM pos_line_resends resent JOIN newest USING (resend_id)),
corrected_tickets AS ({tickets_sql("merged_tickets")}),
corrected_items AS ({lines_sql("merged_lines")})
"""


def _read_resent_baskets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = ("pos_ticket_resends", "pos_line_resends")
    return [read_export(spark, data_dir, table) for table in tables]


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected, voided and late-arriving tickets and return the updated ticket table."""
    zone = create_scratch_zone(spark)
    zone.publish(TRANSACTIONS, tickets(spark, data_dir))
    corrections.merge_tickets(zone, read_export(spark, data_dir, "pos_ticket_resends"))
    return zone.read(corrections.TRANSACTIONS_WITH_LINEAGE).select(
        "id",
        "resend_id",
        "fecha",
        "hora",
        "metodo_pago_clean",
        "total",
        "descuento",
        "propina",
    )


MERGED_TICKETS_SQL = f"""{_WITH_CORRECTIONS_SQL}
SELECT id, resend_id, fecha, hora, metodo_pago_clean, total, descuento, propina
FROM corrected_tickets"""


def replace_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the lines of each resent ticket and return the updated line table."""
    zone = create_scratch_zone(spark)
    zone.publish(ITEMS, lines(spark, data_dir))
    corrections.merge_baskets(zone, *_read_resent_baskets(spark, data_dir))
    return zone.read(corrections.ITEMS_WITH_LINEAGE).select(
        "id", "resend_id", "fecha", "producto", "seccion", "precio", "revenue"
    )


MERGED_LINES_SQL = f"""{_WITH_CORRECTIONS_SQL}
SELECT id, resend_id, fecha, producto, seccion, precio, revenue FROM corrected_items"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the days affected by resends and return the stored daily summary."""
    zone = create_scratch_zone(spark)
    curate.publish_tickets(zone, tickets(spark, data_dir))
    corrections.merge_tickets(zone, read_export(spark, data_dir, "pos_ticket_resends"))
    return zone.read(DAILY)


REFRESHED_DAILY_SQL = _WITH_CORRECTIONS_SQL + daily_sql("corrected_tickets")


def refresh_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resent baskets and return the product summary with each product's previous class."""
    zone = create_scratch_zone(spark)
    curate.publish_lines(zone, lines(spark, data_dir))
    return corrections.refresh_products(zone, *_read_resent_baskets(spark, data_dir))


REFRESHED_PRODUCTS_SQL = f"""{_WITH_CORRECTIONS_SQL}
SELECT refreshed.* EXCLUDE (menu), products.clasificacion_menu AS previous_class
FROM ({products_sql("corrected_items")}) refreshed LEFT JOIN products USING (producto, seccion)"""


def job_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resends in two out-of-order batches; return catalog table totals and export counts."""
    lake = create_scratch_lake(spark)
    database = unique_database_name()
    zone = Zone(spark, lake.processed, ID_TYPE)
    curate.publish(zone, tickets(spark, data_dir), lines(spark, data_dir))
    register(zone, database)
    for batch_id in range(2):
        in_batch = pmod("resend_id", lit(2)) == batch_id
        batch = (
            resends.filter(in_batch)
            for resends in _read_resent_baskets(spark, data_dir)
        )
        corrections.apply_corrections(zone, *batch, lake, database)
    return audit.delivery_totals(zone, database, lake.exports)


CORRECTED_TOTALS_SQL = f"""{_WITH_CORRECTIONS_SQL}
SELECT table_name, label, count(*) AS row_count, sum(money) AS amount, count(*) AS csv_rows
FROM (
    SELECT 'transactions' AS table_name, strftime(fecha, '%Y-%m') AS label, total AS money
    FROM corrected_tickets
    UNION ALL SELECT 'items', strftime(fecha, '%Y-%m'), revenue FROM corrected_items
    UNION ALL SELECT 'products', clasificacion_menu, ingresos_totales
    FROM ({products_sql("corrected_items")})
    UNION ALL SELECT 'daily', strftime(fecha, '%Y-%m'), sum(total)
    FROM corrected_tickets WHERE fecha IS NOT NULL GROUP BY fecha)
GROUP BY 1, 2"""


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Return monthly ticket counts and revenue before and after backfilling one month."""
    zone = create_scratch_zone(spark)

    def get_monthly_totals() -> DataFrame:
        return aggregate_tickets(zone.read(TRANSACTIONS), "year", "month").drop(
            "ticket_promedio"
        )

    zone.publish(TRANSACTIONS, tickets(spark, data_dir))
    before = checkpoint(get_monthly_totals()).withColumnsRenamed(
        {"transacciones": "transacciones_before", "ingresos": "ingresos_before"}
    )
    exports = (
        read_export(spark, data_dir, name)
        for name in ("pos_tickets", "pos_ticket_resends")
    )
    corrections.backfill_month(zone, *exports, year, month)
    return (
        before.unionByName(get_monthly_totals(), allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            zero_if_null(F.sum("transacciones_before")).alias("transacciones_before"),
            money_sum("ingresos_before").alias("ingresos_before"),
            zero_if_null(F.sum("transacciones")).alias("transacciones"),
            money_sum("ingresos").alias("ingresos"),
        )
    )


BACKFILLED_MONTHS_SQL = f"""{_WITH_CORRECTIONS_SQL}
SELECT year, month, count(first_total) AS transacciones_before,
    coalesce(sum(first_total), 0) AS ingresos_before,
    count(final_total) AS transacciones, coalesce(sum(final_total), 0) AS ingresos
FROM (
    SELECT year, month, total AS first_total,
        if(year = 2024 AND month = 3, NULL, total) AS final_total
    FROM transactions
    UNION ALL
    SELECT year, month, NULL, total FROM corrected_tickets WHERE year = 2024 AND month = 3)
GROUP BY 1, 2"""


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each resent ticket's total, tip and payment method."""
    zone = create_scratch_zone(spark)
    corrections.publish_history(
        zone, read_export(spark, data_dir, "pos_ticket_resends")
    )
    return zone.read(corrections.TICKET_HISTORY)


TICKET_VERSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT id, resend_id, exported_at, {amount_sql("total")} AS total,
        coalesce({amount_sql("propina")}, 0) AS propina, {PAYMENT_SQL} AS metodo_pago_clean
    FROM pos_ticket_resends WHERE id IS NOT NULL),
changes AS (
    SELECT * FROM states
    QUALIFY (total, propina, metodo_pago_clean) IS DISTINCT FROM
        lag((total, propina, metodo_pago_clean))
        OVER (PARTITION BY id ORDER BY exported_at, resend_id))
SELECT id, (row_number() OVER life)::INT AS version, resend_id, total, propina, metodo_pago_clean,
    exported_at AS valid_from, lead(exported_at) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY id ORDER BY exported_at, resend_id)"""
