"""Queries for the four processed tables and the menu engineering steps that build ``products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import daily, menu
from tillhouse.queries.inputs import INPUT_CTES_SQL, lines, tickets, valid_lines


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items that have a product and a price, excluding cash rounding adjustments."""
    return valid_lines(spark, data_dir)


VALID_ITEMS_SQL = f"{INPUT_CTES_SQL} SELECT * FROM valid_items"


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with calendar, daypart and payment method columns, excluding PII."""
    return tickets(spark, data_dir)


ENRICHED_TRANSACTIONS_SQL = f"""{INPUT_CTES_SQL}
SELECT id, fecha, year, month, month_name, day_of_week, is_weekend, week, hora, franja_horaria,
    tipo_venta, metodo_pago_clean, total, descuento, iva, propina
FROM transactions"""


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with calendar columns, trimmed names and net revenue, excluding PII."""
    return lines(spark, data_dir)


ENRICHED_ITEMS_SQL = f"""{INPUT_CTES_SQL}
SELECT id, fecha, year, month, day_of_week, is_weekend, hora, tipo_venta, producto, seccion,
    precio, descuento, revenue
FROM items"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, ticket count, discounts and tips by trading day."""
    return daily.daily_summary(tickets(spark, data_dir))


def daily_sql(source: str) -> str:
    """Build SQL that summarizes the enriched tickets in ``source`` by day."""
    return f"""
    SELECT fecha, year, month, day_of_week, is_weekend, sum(total) AS ingresos,
        count(id) AS transacciones, avg(total) AS ticket_promedio, sum(descuento) AS descuentos,
        sum(propina) AS propinas
    FROM {source} WHERE fecha IS NOT NULL GROUP BY ALL ORDER BY fecha"""


DAILY_SUMMARY_SQL = INPUT_CTES_SQL + daily_sql("transactions")


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's totals and menu class (star, plowhorse, puzzle or dog)."""
    return menu.product_summary(lines(spark, data_dir))


PRODUCT_SUMMARY_SQL = f"""{INPUT_CTES_SQL}
SELECT * FROM products ORDER BY ingresos_totales DESC, producto, seccion"""


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units, revenue, ticket count and mean price before classification."""
    return menu.with_mean_price(menu.product_totals(lines(spark, data_dir))).drop(
        "gross"
    )


PRODUCT_TOTALS_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, seccion, cantidad, ingresos_totales, n_transacciones, precio_promedio
FROM products"""


def menu_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's percentage of all line items sold."""
    classified_df = menu.classify_products(menu.product_sales(lines(spark, data_dir)))
    return classified_df.select(*menu.PRODUCT_KEY, "cantidad", "menu_mix_pct")


MENU_MIX_SQL = (
    f"{INPUT_CTES_SQL} SELECT producto, seccion, cantidad, menu_mix_pct FROM products"
)


def menu_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of line items sold and the popularity and price thresholds."""
    thresholds_df = menu.menu_thresholds(menu.product_sales(lines(spark, data_dir)))
    return thresholds_df.withColumn(
        "umbral_precio", col("umbral_precio").cast("double")
    )


MENU_THRESHOLDS_SQL = f"""{INPUT_CTES_SQL}
SELECT sum(cantidad)::BIGINT AS menu_lines, 70 / nullif(count(*), 0) AS umbral_popularidad,
    avg(precio_promedio) AS umbral_precio
FROM products"""


def menu_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's menu class with the menu mix and mean price that determine it."""
    classified_df = menu.classify_products(menu.product_sales(lines(spark, data_dir)))
    output_columns = ("menu_mix_pct", "precio_promedio", "clasificacion_menu")
    return classified_df.select(*menu.PRODUCT_KEY, *output_columns)


MENU_CLASS_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, seccion, menu_mix_pct, precio_promedio, clasificacion_menu FROM products"""


def menu_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity and price thresholds and the product count per menu class."""
    return menu.menu_class_counts(lines(spark, data_dir))


MENU_CLASS_COUNTS_SQL = f"""{INPUT_CTES_SQL}
SELECT count(*) AS productos, 70 / nullif(count(*), 0) AS umbral_popularidad,
    avg(precio_promedio) AS umbral_precio,
    count(*) FILTER (clasificacion_menu = 'Estrella') AS estrellas,
    count(*) FILTER (clasificacion_menu = 'Caballo de Trabajo') AS caballos,
    count(*) FILTER (clasificacion_menu = 'Interrogante') AS interrogantes,
    count(*) FILTER (clasificacion_menu = 'Perro') AS perros
FROM products"""
