"""Queries that run each batch job against a fresh lake and read back its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.jobs import audit, curate, end_to_end, export, report, stage
from tillhouse.jobs.intake import UPLOAD_LEDGER
from tillhouse.operators.reports import aggregate_tickets
from tillhouse.plans.parallel import run_concurrently, repartition_small_scan
from tillhouse.queries import reports
from tillhouse.queries.inputs import (
    ID_TYPE,
    INPUT_CTES_SQL,
    unique_database_name,
    create_scratch_lake,
    create_scratch_zone,
    lines,
    lines_sql,
    products_sql,
    raw_sales,
    tickets,
)
from tillhouse.queries.processed import ENRICHED_ITEMS_SQL, ENRICHED_TRANSACTIONS_SQL
from tillhouse.schemas import DAILY, ITEMS, MONEY, PRODUCTS, TICKET_SHEET, TRANSACTIONS
from tillhouse.sources import catalog
from tillhouse.sources.csv_tables import read_csv, write_csv
from tillhouse.sources.exports import export_path
from tillhouse.sources.zone import Zone


def _publish_processed_zone(spark: SparkSession, data_dir: str) -> Zone:
    zone = create_scratch_zone(spark)
    curate.publish(zone, tickets(spark, data_dir), lines(spark, data_dir))
    return zone


def job_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the uploaded workbooks; return the staging control totals."""
    lake = create_scratch_lake(spark)
    staged = stage.stage_uploads(
        spark, export_path(data_dir, "pos_workbooks"), lake.root
    )
    return audit.staging_totals(spark, lake.staging, staged)


def job_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the tickets uploaded as CSV; return the staged tickets."""
    lake = create_scratch_lake(spark)
    stage.stage_uploads(spark, export_path(data_dir, "pos_csv_files"), lake.root)
    return stage.read_staged(spark, lake.staging, TICKET_SHEET, total=MONEY)


def job_load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploaded workbooks and CSV files together; return each file's load status."""
    lake = create_scratch_lake(spark)
    source_paths = [
        export_path(data_dir, table) for table in ("pos_workbooks", "pos_csv_files")
    ]
    stage.stage_uploads(spark, source_paths, lake.root)
    return Zone(spark, lake.root).read(UPLOAD_LEDGER).drop("reason")


def job_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage tickets and line items, run the transform job and return its control totals."""
    lake = create_scratch_lake(spark)
    sheet_dfs = {
        sheet: repartition_small_scan(df)
        for sheet, df in raw_sales(spark, data_dir).items()
    }
    stage.stage_tables(sheet_dfs, lake.staging)
    exported = curate.curate(spark, lake.staging, lake.root, id_type=ID_TYPE)
    return audit.processed_totals(Zone(spark, lake.processed, ID_TYPE), exported)


def _table_totals_sql(items_table: str, products_table: str) -> str:
    return f"""
    SELECT 'transactions' AS table_name, count(*) AS row_count, 16 AS column_count,
        coalesce(sum(total), 0) AS amount FROM transactions
    UNION ALL SELECT 'items', count(*), 13, coalesce(sum(revenue), 0) FROM {items_table}
    UNION ALL SELECT 'products', count(*), 8, coalesce(sum(ingresos_totales), 0) FROM {products_table}
    UNION ALL SELECT 'daily', count(*), 10, coalesce(sum(ingresos), 0) FROM days"""


CURATED_TOTALS_SQL = f"""{INPUT_CTES_SQL},
staged AS (
    SELECT * REPLACE (nullif(producto, '') AS producto, nullif(seccion, '') AS seccion)
    FROM pos_lines),
staged_items AS ({lines_sql("staged")}),
staged_products AS ({products_sql("staged_items")})
SELECT *, row_count AS csv_rows FROM ({_table_totals_sql("staged_items", "staged_products")})"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed tables directly from the exports; return their control totals."""
    return audit.processed_totals(_publish_processed_zone(spark, data_dir))


PUBLISHED_TOTALS_SQL = INPUT_CTES_SQL + _table_totals_sql("items", "products")


def job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register the tables, write the eight reports and return them as one table."""
    zone = create_scratch_zone(spark)
    output_dir = create_scratch_lake(spark).reports
    run_concurrently(
        spark,
        partial(zone.publish, TRANSACTIONS, tickets(spark, data_dir)),
        partial(curate.publish_lines, zone, lines(spark, data_dir)),
    )
    return report.digest(
        report.run_reports(
            spark, zone.root, unique_database_name(), output_dir, ID_TYPE
        )
    )


def _report_summary_sql(
    name: str, report_sql: str, columns: str, order_by: str = "ingresos DESC"
) -> str:
    section_expr = "section" if name == "products" else "NULL::VARCHAR"
    return f"""
    SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by}, label, {section_expr})::INT
        AS position, label, {section_expr} AS seccion, ingresos, n
    FROM ({report_sql}) AS delivered({columns})"""


REPORT_SUMMARY_SQL = " UNION ALL ".join(
    [
        _report_summary_sql(
            "month", reports.REVENUE_BY_MONTH_SQL, "label, month, ingresos, n", "month"
        ),
        _report_summary_sql(
            "payment", reports.REVENUE_BY_PAYMENT_SQL, "label, ingresos, n"
        ),
        _report_summary_sql(
            "products", reports.TOP_PRODUCTS_SQL, "label, section, ingresos, n"
        ),
        _report_summary_sql(
            "menu_class", reports.REVENUE_BY_MENU_CLASS_SQL, "label, n, ingresos"
        ),
        _report_summary_sql(
            "daypart", reports.REVENUE_BY_DAYPART_SQL, "label, ingresos, n"
        ),
        _report_summary_sql(
            "weekday", reports.REVENUE_BY_WEEKDAY_SQL, "label, ingresos, n"
        ),
        _report_summary_sql(
            "weekend", reports.WEEKEND_VS_WEEKDAY_SQL, "label, ingresos, n"
        ),
        _report_summary_sql("sections", reports.TOP_SECTIONS_SQL, "label, ingresos, n"),
    ]
)


def job_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries and reports as CSV; return the summary rows with their positions."""
    zone = _publish_processed_zone(spark, data_dir)
    export_dir = create_scratch_lake(spark).exports
    export.export_summaries(zone, export_dir)
    products_df, daily_df = (
        export.read_numbered_records(zone, export_dir, table)
        .withColumn("table_name", lit(table.name))
        .withColumnRenamed("ingresos_totales", "ingresos")
        for table in (PRODUCTS, DAILY)
    )
    records_df = products_df.unionByName(daily_df, allowMissingColumns=True)
    return records_df.select(
        "table_name", "position", "producto", "seccion", "fecha", "ingresos"
    )


EXPORTED_SUMMARIES_SQL = f"""{INPUT_CTES_SQL}
SELECT 'products' AS table_name,
    row_number() OVER (ORDER BY ingresos_totales DESC, p.producto, p.seccion) AS position,
    nullif(producto, '') AS producto, nullif(seccion, '') AS seccion, NULL::DATE AS fecha,
    ingresos_totales AS ingresos
FROM products p
UNION ALL SELECT 'daily', row_number() OVER (ORDER BY fecha), NULL, NULL, fecha, ingresos FROM days
"""


def job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, stopping after staging and resuming; return the products table."""
    lake = create_scratch_lake(spark)
    source_path = export_path(data_dir, "pos_workbooks")
    run_job = partial(
        end_to_end.run_all, spark, source_path, lake.root, unique_database_name()
    )
    run_job(stop_after="stage")
    run_job()
    return Zone(spark, lake.processed).read(PRODUCTS)


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register both fact tables, partitioned by month; return their monthly totals."""
    zone = create_scratch_zone(spark)
    database = unique_database_name()
    run_concurrently(
        spark,
        partial(zone.publish, TRANSACTIONS, tickets(spark, data_dir)),
        partial(zone.publish, ITEMS, lines(spark, data_dir)),
    )
    catalog.register(zone, database, (TRANSACTIONS, ITEMS))
    return audit.month_totals(spark, database)


MONTH_TOTALS_SQL = f"""{INPUT_CTES_SQL}
SELECT table_name, year, month, count(*) AS row_count, sum(money) AS amount,
    min(fecha) AS first_date, max(fecha) AS last_date
FROM (SELECT 'transactions' AS table_name, year, month, fecha, total AS money FROM transactions
    UNION ALL SELECT 'items', year, month, fecha, revenue FROM items)
GROUP BY ALL"""


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register the tickets; query the catalog table for yearly revenue by sale type."""
    zone = create_scratch_zone(spark)
    database = unique_database_name()
    zone.publish(TRANSACTIONS, tickets(spark, data_dir))
    catalog.register(zone, database, [TRANSACTIONS])
    return aggregate_tickets(
        catalog.named_table(spark, database, TRANSACTIONS), "year", "tipo_venta"
    )


REVENUE_BY_SALE_TYPE_SQL = f"""{INPUT_CTES_SQL}
SELECT year, tipo_venta, sum(total) AS ingresos, count(*) AS transacciones,
    avg(total) AS ticket_promedio
FROM transactions GROUP BY ALL"""

# Example ad hoc query that uses all four tables: monthly revenue from star products.
STAR_SALES_STATEMENT = """
SELECT year, month, trading_days, tickets, takings, star_revenue
FROM (SELECT year, month, count(*) AS trading_days FROM daily GROUP BY year, month) AS opening
JOIN (
    SELECT year, month, count(*) AS tickets, sum(total) AS takings
    FROM transactions GROUP BY year, month
) AS trade USING (year, month)
LEFT JOIN (
    SELECT year, month, sum(revenue) AS star_revenue
    FROM (
        SELECT year, month, producto, seccion, sum(revenue) AS revenue
        FROM items GROUP BY year, month, producto, seccion
    ) AS sales
    JOIN products USING (producto, seccion)
    WHERE clasificacion_menu = 'Estrella' GROUP BY year, month
) AS stars USING (year, month)"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = STAR_SALES_STATEMENT
) -> DataFrame:
    """Publish and register the four processed tables, and run ``statement`` on them."""
    database = unique_database_name()
    catalog.register(_publish_processed_zone(spark, data_dir), database)
    return catalog.run_sql(spark, database, statement)


STAR_SALES_SQL = f"""{INPUT_CTES_SQL},
daily AS (SELECT year(fecha)::INT AS year, month(fecha)::INT AS month FROM days)
{STAR_SALES_STATEMENT}"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed tickets as CSV and read them back."""
    zone = create_scratch_zone(spark)
    write_csv(tickets(spark, data_dir), zone.path(TRANSACTIONS))
    return read_csv(spark, zone.path(TRANSACTIONS), zone.columns(TRANSACTIONS))


EXPORTED_TRANSACTIONS_SQL = f"""
SELECT * REPLACE (nullif(tipo_venta, '') AS tipo_venta) FROM ({ENRICHED_TRANSACTIONS_SQL})"""


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed line items as Parquet partitioned by month and read them back."""
    zone = create_scratch_zone(spark)
    zone.publish(ITEMS, lines(spark, data_dir))
    return zone.read(ITEMS)


PUBLISHED_ITEMS_SQL = ENRICHED_ITEMS_SQL
