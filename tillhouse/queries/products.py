"""Product queries: menu classes over time, rankings, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import attribution, baskets, menu, products
from tillhouse.queries.inputs import INPUT_CTES_SQL, lines, products_sql, tickets


def menu_class_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly menu class along with its class in the previous month."""
    return menu.menu_class_by_month(lines(spark, data_dir))


MENU_CLASS_BY_MONTH_SQL = f"""{INPUT_CTES_SQL},
monthly AS ({products_sql("items", "make_date(year, month, 1)")})
SELECT year(this.menu)::INT AS year, month(this.menu)::INT AS month,
    this.* EXCLUDE (menu, n_transacciones), earlier.clasificacion_menu AS previous_class
FROM monthly this LEFT JOIN monthly earlier
    ON this.producto = earlier.producto AND this.seccion = earlier.seccion
    AND this.menu = earlier.menu + INTERVAL 1 MONTH
WHERE this.menu IS NOT NULL"""


def menu_class_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's menu class within its section and across the whole menu."""
    return menu.menu_class_by_section(lines(spark, data_dir))


MENU_CLASS_BY_SECTION_SQL = f"""{INPUT_CTES_SQL}
SELECT seccion, producto, own.cantidad, own.precio_promedio, own.menu_mix_pct AS section_mix_pct,
    own.clasificacion_menu AS section_class, products.clasificacion_menu
FROM ({products_sql("items", "seccion")}) own JOIN products USING (producto, seccion)"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and assign each an ABC class."""
    return products.product_abc(lines(spark, data_dir))


PRODUCT_ABC_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, seccion, ingresos, position, through / nullif(earned, 0) AS cumulative_share,
    CASE WHEN ingresos <= 0 THEN 'C' WHEN (through - ingresos) * 100 < earned * 80 THEN 'A'
        WHEN (through - ingresos) * 100 < earned * 95 THEN 'B' ELSE 'C' END AS abc
FROM (
    SELECT *, row_number() OVER best_first AS position,
        sum(greatest(ingresos, 0)) OVER () AS earned,
        sum(greatest(ingresos, 0)) OVER best_first AS through
    FROM (SELECT producto, seccion, sum(revenue) AS ingresos FROM items GROUP BY 1, 2)
    WINDOW best_first AS (ORDER BY ingresos DESC, producto, seccion))"""


def top_products_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold for each weekday and daypart."""
    return products.top_products_by_daypart(lines(spark, data_dir))


TOP_PRODUCTS_BY_DAYPART_SQL = f"""{INPUT_CTES_SQL}
SELECT day_of_week, franja_horaria,
    (row_number() OVER (slot ORDER BY count(*) DESC, producto))::INT AS position, producto,
    count(*) AS unidades, sum(revenue) AS ingresos, count(*) / sum(count(*)) OVER slot AS slot_share
FROM items WHERE fecha IS NOT NULL GROUP BY day_of_week, franja_horaria, producto
WINDOW slot AS (PARTITION BY day_of_week, franja_horaria) QUALIFY position <= 5"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their effective date ranges."""
    return products.price_history(lines(spark, data_dir))


def _modal_prices_sql(period_expr: str) -> str:
    return f"""
    SELECT producto, period, first(precio ORDER BY n DESC, precio) AS precio, sum(n) AS n
    FROM (
        SELECT producto, {period_expr} AS period, precio, count(*) AS n
        FROM items WHERE fecha IS NOT NULL AND precio > 0 GROUP BY ALL)
    GROUP BY 1, 2"""


PRODUCT_PRICE_HISTORY_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, min(period) AS first_date, max(period) AS last_date, precio,
    count(*) AS selling_days,
    lag(precio) OVER (PARTITION BY producto ORDER BY min(period)) AS previous_precio
FROM (
    SELECT *, row_number() OVER (PARTITION BY producto ORDER BY period)
        - row_number() OVER (PARTITION BY producto, precio ORDER BY period) AS run
    FROM ({_modal_prices_sql("fecha")}))
GROUP BY producto, precio, run"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's sales share."""
    return products.price_elasticity(lines(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""{INPUT_CTES_SQL}
SELECT producto, count(*)::INT AS months, count(DISTINCT precio)::INT AS prices,
    regr_slope(ln(share), ln(precio)) AS elasticity,
    regr_intercept(ln(share), ln(precio)) AS intercept
FROM (
    SELECT *, n / sum(n) OVER (PARTITION BY period) AS share
    FROM ({_modal_prices_sql("last_day(fecha)")}))
GROUP BY 1
HAVING count(*) >= 6 AND max(precio)::DECIMAL(28,2) >= min(precio)::DECIMAL(28,2) * 1.05"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each section's year-over-year growth into volume, price and menu changes."""
    return products.revenue_bridge(lines(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""{INPUT_CTES_SQL},
sales AS (
    SELECT year, [seccion, producto] AS product, count(*) AS units, sum(precio) AS gross
    FROM items WHERE fecha IS NOT NULL GROUP BY 1, 2),
compared AS (
    SELECT year, product[1] AS seccion, earlier.gross AS before, this.gross AS now,
        round_even(before * (this.units / earlier.units - 1), 0)::DECIMAL(28,2) AS by_volume
    FROM sales this FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sales) earlier
        USING (year, product))
SELECT year, seccion, coalesce(sum(before), 0) AS gross_before,
    coalesce(sum(by_volume), 0) AS volume, coalesce(sum(now - before - by_volume), 0) AS price,
    sum(if(before IS NULL, now, 0)) AS launched,
    sum(if(now IS NULL, -before, 0)) AS dropped, coalesce(sum(now), 0) AS gross
FROM compared WHERE year IN (SELECT year FROM sales INTERSECT SELECT year + 1 FROM sales)
GROUP BY 1, 2"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets."""
    return baskets.basket_pairs(lines(spark, data_dir))


BASKET_PAIRS_SQL = f"""{INPUT_CTES_SQL},
members AS (
    SELECT *, count(*) OVER (PARTITION BY producto) AS n
    FROM (SELECT DISTINCT id, producto FROM items WHERE id IS NOT NULL))
SELECT a.producto AS producto_a, b.producto AS producto_b, count(*) AS baskets,
    count(*) / a.n AS confidence_a, count(*) / b.n AS confidence_b,
    count(*) * (SELECT count(DISTINCT id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.id = b.id AND a.producto < b.producto
GROUP BY a.producto, b.producto, a.n, b.n HAVING count(*) >= 5"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent product itemsets of any size."""
    return baskets.frequent_baskets(lines(spark, data_dir))


def allocate_ticket_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each ticket's discount across its products, counting the discount only once."""
    return attribution.allocate_discounts(
        tickets(spark, data_dir), lines(spark, data_dir)
    )


ALLOCATED_DISCOUNTS_SQL = f"""{INPUT_CTES_SQL},
shares AS (
    SELECT *, discount * (gross * 100)::HUGEINT AS weighted,
        (sum(gross) OVER (PARTITION BY id) * 100)::HUGEINT AS whole
    FROM (SELECT id, producto, sum(precio) AS gross FROM items GROUP BY 1, 2 HAVING gross > 0)
    JOIN (
        SELECT id, (max(descuento)::DECIMAL(28,2) * 100)::HUGEINT AS discount
        FROM transactions GROUP BY 1 HAVING discount > 0) USING (id))
SELECT id, producto, gross,
    (weighted // whole + (
        row_number() OVER (PARTITION BY id ORDER BY weighted % whole DESC, producto)
        <= discount - sum(weighted // whole) OVER (PARTITION BY id))::INT
    )::DECIMAL(28,0) * 0.01 AS allocated,
    gross - allocated AS net
FROM shares"""


def section_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by menu section and payment method."""
    return attribution.section_revenue_by_payment(
        tickets(spark, data_dir), lines(spark, data_dir)
    )


SECTION_REVENUE_BY_PAYMENT_SQL = f"""{INPUT_CTES_SQL}
SELECT seccion, coalesce(payment, 'Sin ticket') AS metodo_pago_clean, count(*) AS unidades,
    sum(revenue) AS ingresos, count(DISTINCT id) AS tickets
FROM items LEFT JOIN (
    SELECT id,
        if(count(DISTINCT metodo_pago_clean) = 1, min(metodo_pago_clean), 'Ambiguo') AS payment
    FROM transactions GROUP BY 1) USING (id)
GROUP BY 1, 2"""
