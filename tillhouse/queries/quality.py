"""Data quality checks on the exports: rejected rows, duplicates and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.jobs import quarantine
from tillhouse.operators import profiling, reconciliation, spelling, validation
from tillhouse.queries.inputs import (
    INPUT_CTES_SQL,
    amount_sql,
    date_sql,
    create_scratch_zone,
    lines,
    raw_sales,
    time_sql,
    trimmed_sql,
    valid_lines,
    valid_tickets,
)
from tillhouse.schemas import LINE_COLUMNS, TICKET_COLUMNS
from tillhouse.sources.exports import read_export


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket validation counts and whether the load passes the quality gate."""
    return validation.quality_gate(read_export(spark, data_dir, "pos_tickets"))


QUALITY_GATE_SQL = f"""
SELECT count(*) AS rows_read, count(*) - count(amount) AS no_total,
    count(*) FILTER (amount < 0) AS negative_total, count(*) FILTER (amount >= 0) AS rows_valid,
    rows_valid / nullif(rows_read, 0) AS valid_share, rows_valid > 0 AS passed
FROM (SELECT {amount_sql("total")} AS amount FROM pos_tickets)"""


def validation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tickets read and the number that pass validation."""
    return quality_gate(spark, data_dir).select("rows_read", "rows_valid")


VALIDATION_YIELD_SQL = f"SELECT rows_read, rows_valid FROM ({QUALITY_GATE_SQL})"


def item_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products and sections in valid line items, before and after trimming."""
    return profiling.item_cardinality(read_export(spark, data_dir, "pos_lines"))


ITEM_CARDINALITY_SQL = f"""{INPUT_CTES_SQL}
SELECT (SELECT count(*) FROM pos_lines) AS rows_read,
    (SELECT count(*) FROM valid_items) AS valid_items,
    (SELECT count(DISTINCT producto) FROM valid_items) AS productos,
    (SELECT count(DISTINCT seccion) FROM valid_items) AS secciones,
    count(*) AS sold_lines, count(DISTINCT producto) AS productos_trimmed,
    count(DISTINCT seccion) AS secciones_trimmed
FROM items"""


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid tickets and line items and return them with their rejection reasons."""
    zone = create_scratch_zone(spark)
    quarantine.quarantine_rejects(raw_sales(spark, data_dir), zone)
    return quarantine.list_rejects(zone)


REJECTS_SQL = f"""
SELECT * FROM (
    SELECT 'transactions' AS source, id, fecha_ingreso, NULL::VARCHAR AS producto,
        total AS raw_amount,
        CASE WHEN total IS NULL THEN 'missing_total'
            WHEN {amount_sql("total")} IS NULL THEN 'bad_total'
            WHEN {amount_sql("total")} < 0 THEN 'negative_total' END AS reason
    FROM pos_tickets
    UNION ALL
    SELECT 'items', id, fecha_ingreso, producto, precio,
        CASE WHEN producto IS NULL THEN 'missing_product' WHEN precio IS NULL THEN 'missing_price'
            WHEN {amount_sql("precio")} IS NULL THEN 'bad_price'
            WHEN {trimmed_sql("producto")} = 'Ley Redondeo' THEN 'rounding_line' END
    FROM pos_lines)
WHERE reason IS NOT NULL"""


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid rows whose date or time would fail a strict transform."""
    return validation.find_date_errors(
        valid_tickets(spark, data_dir), valid_lines(spark, data_dir)
    )


DATE_PROBLEMS_SQL = rf"""{INPUT_CTES_SQL}
SELECT source, id, fecha_ingreso,
    CASE WHEN has_date AND {date_sql("fecha_ingreso")} IS NULL THEN 'impossible_date'
        WHEN regexp_matches(fecha_ingreso, '\d\d:\d\d') AND {time_sql("fecha_ingreso")} IS NULL
            THEN 'impossible_time'
        WHEN source = 'transactions' AND has_date IS NOT TRUE THEN 'no_date' END AS problem
FROM (
    SELECT *, regexp_matches(fecha_ingreso, '\d\d/\d\d/\d\d\d\d') AS has_date
    FROM (SELECT 'transactions' AS source, id, fecha_ingreso FROM transactions
        UNION ALL SELECT 'items', id, fecha_ingreso FROM valid_items))
WHERE problem IS NOT NULL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tickets and line items."""
    ticket_profile_df, line_profile_df = (
        profiling.column_profile(read_export(spark, data_dir, table)).select(
            lit(source).alias("source"), "*"
        )
        for source, table in (("transactions", "pos_tickets"), ("items", "pos_lines"))
    )
    return ticket_profile_df.unionByName(line_profile_df)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count,
        count(*) FILTER (cell <> {trimmed_sql("cell")}) AS padded,
        count(DISTINCT cell) AS distinct_values, count({amount_sql("cell")}) AS amounts,
        max(length(cell))::INT AS max_length
    FROM (SELECT {name}::VARCHAR AS cell FROM {table})"""
    for source, table, column_names in (
        ("transactions", "pos_tickets", TICKET_COLUMNS),
        ("items", "pos_lines", LINE_COLUMNS),
    )
    for name in column_names
)


def repeated_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ticket IDs and the revenue overcounted for each."""
    return reconciliation.repeated_ticket_ids(
        read_export(spark, data_dir, "pos_tickets")
    )


DUPLICATE_TICKET_IDS_SQL = f"""
SELECT id, sum(copies)::BIGINT AS copies, count(*) AS versions, min(amount) AS min_total,
    max(amount) AS max_total, sum(amount::DECIMAL(28,2) * copies::INT) - max(amount) AS overcounted
FROM (SELECT *, {amount_sql("total")} AS amount, count(*) AS copies FROM pos_tickets GROUP BY ALL)
WHERE id IS NOT NULL AND amount >= 0 GROUP BY id HAVING sum(copies) > 1"""


def reconcile_tickets_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned line items and tickets whose lines are missing or don't match the subtotal."""
    return reconciliation.reconcile_tickets_lines(
        valid_tickets(spark, data_dir), lines(spark, data_dir)
    )


TICKET_LINE_MISMATCHES_SQL = f"""{INPUT_CTES_SQL}
SELECT id,
    CASE WHEN t.n IS NULL THEN 'no_ticket' WHEN l.n IS NULL THEN 'no_lines'
        WHEN subtotal IS NULL THEN 'no_subtotal' WHEN subtotal <> lines_gross THEN 'differs'
    END AS status,
    coalesce(t.n, 0) AS ticket_rows, coalesce(l.n, 0) AS line_rows, subtotal, lines_gross,
    lines_gross - subtotal AS difference
FROM (
    SELECT id, count(*) AS n, max({amount_sql("subtotal")}) AS subtotal FROM transactions GROUP BY 1
) t FULL JOIN (
    SELECT id, count(*) AS n, sum(precio) AS lines_gross FROM items GROUP BY 1
) l USING (id)
WHERE id IS NOT NULL AND status IS NOT NULL"""


def reconcile_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the POS item counts against the sold line items."""
    return reconciliation.reconcile_item_counts(
        read_export(spark, data_dir, "pos_item_counts"), lines(spark, data_dir)
    )


ITEM_COUNT_COMPARISON_SQL = f"""{INPUT_CTES_SQL},
till AS (
    SELECT {trimmed_sql("item")} AS producto, {trimmed_sql("seccion")} AS seccion,
        sum(cantidad) AS quantity, sum(total) AS total
    FROM pos_item_counts WHERE producto <> 'Ley Redondeo' GROUP BY 1, 2),
sold AS (SELECT producto, seccion, count(*) AS n, sum(precio) AS gross FROM items GROUP BY 1, 2)
SELECT coalesce(till.producto, sold.producto) AS producto,
    coalesce(till.seccion, sold.seccion) AS seccion,
    coalesce(quantity, 0) AS till_quantity, coalesce(total, 0) AS till_total,
    coalesce(n, 0) AS line_count, coalesce(gross, 0) AS lines_gross,
    lines_gross - till_total AS difference,
    CASE WHEN sold.producto IS NULL THEN 'only_till' WHEN till.producto IS NULL THEN 'only_lines'
        WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM till FULL JOIN sold
    ON till.producto = sold.producto AND till.seccion IS NOT DISTINCT FROM sold.seccion"""


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in receipt number sequences, which suggest sales missing from the exports."""
    return reconciliation.receipt_number_gaps(
        read_export(spark, data_dir, "pos_tickets")
    )


RECEIPT_NUMBER_GAPS_SQL = rf"""
SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS missing
FROM (
    SELECT split_part(receipt, '-', 1) AS series,
        TRY_CAST(split_part(receipt, '-', 2) AS BIGINT) AS number
    FROM (SELECT {trimmed_sql("boleta")} AS receipt FROM pos_tickets)
    WHERE regexp_full_match(receipt, '[A-Za-z0-9]+-\d{{1,18}}'))
QUALIFY missing > 0"""


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ only by case or by one character."""
    return spelling.product_name_variants(lines(spark, data_dir))
