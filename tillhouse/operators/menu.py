"""Menu engineering: classify products by popularity and price.

The quadrants follow Kasavana and Smith (1982). Till exports have no cost data, so the mean price is
a proxy for the margin. A product is popular if it reaches 70% of an equal share of the lines sold,
and high-priced if its mean price reaches the unweighted mean over all products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, col, count, count_if, desc, first, lit

from tillhouse.functions import labels
from tillhouse.functions.dates import month_index
from tillhouse.functions.numbers import (
    bitmap_agg,
    bitmap_block_start,
    mix_percent,
    money_sum,
    zero_if_null,
    ratio,
    row_count,
)
from tillhouse.plans.joins import lookup_join, with_global_aggregates
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import PRODUCTS

PRODUCT_KEY = ("producto", "seccion")
POPULAR_SHARE_PCT = 70

# Average mean prices as decimals so that summation order cannot affect the classification. A
# tolerance of one unit in the last place offsets rounding when a price equals the threshold.
_PRICE_DECIMAL_TYPE = "decimal(27,10)"
_PRICE_UNIT = "1e-10"


def filter_menu_lines(lines: DataFrame) -> DataFrame:
    """Return the sold lines eligible for menu engineering: those with a non-null section."""
    return lines.filter(col("seccion").isNotNull())


def sales_measures() -> list[Column]:
    """Return aggregate expressions for line count, net revenue and gross sales."""
    return [
        count("precio").alias("cantidad"),
        money_sum("revenue").alias("ingresos_totales"),
        money_sum("precio").alias("gross"),
    ]


def merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial product totals. The inputs must not count a ticket twice for a product."""
    return partial_totals.groupBy(*PRODUCT_KEY).agg(
        F.sum("cantidad").alias("cantidad"),
        money_sum("ingresos_totales").alias("ingresos_totales"),
        money_sum("gross").alias("gross"),
        zero_if_null(F.sum("n_transacciones")).alias("n_transacciones"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, net revenue, gross sales and distinct tickets by product and section.

    All four measures are additive across sets of lines with disjoint tickets. The exact distinct
    count is the only large shuffle. Numeric ids are packed into bitmaps of 64 consecutive ids,
    which roughly halves the shuffle and still distributes a best seller across all tasks.
    """
    ticket_id = col("id")
    if dict(lines.dtypes)["id"] == "bigint":
        block_key = bitmap_block_start(ticket_id)
        ticket_count = bit_count(bitmap_agg(ticket_id))
    else:
        block_key = ticket_id
        ticket_count = F.max(ticket_id.isNotNull().cast("int"))
    blocks = filter_menu_lines(lines).groupBy(*PRODUCT_KEY, block_key)
    return merge_partial_totals(
        blocks.agg(*sales_measures(), ticket_count.alias("n_transacciones"))
    )


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Add ``precio_promedio``, the mean gross price, to product totals."""
    return totals.withColumn("precio_promedio", ratio("gross", "cantidad"))


def _menu_aggregates() -> dict[str, Column]:
    return {
        "menu_lines": F.sum("cantidad"),
        "umbral_popularidad": ratio(lit(POPULAR_SHARE_PCT), row_count()),
        "umbral_precio": avg(col("precio_promedio").cast(_PRICE_DECIMAL_TYPE)),
    }


def menu_thresholds(totals: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the line count and the popularity and price thresholds for each menu."""
    aggregates = (expr.alias(name) for name, expr in _menu_aggregates().items())
    return with_mean_price(totals).groupBy(*group_keys).agg(*aggregates)


def classify_products(totals: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add the mean price, thresholds, menu mix and menu class to stored or checkpointed totals.

    Each combination of ``group_keys`` is classified as a separate menu. Thresholds are joined onto
    the products, so a menu of any size stays distributed across the cluster.
    """
    priced = with_mean_price(totals)
    if group_keys:
        joined = lookup_join(
            priced, checkpoint(menu_thresholds(totals, group_keys)), group_keys
        )
    else:
        joined = with_global_aggregates(priced, **_menu_aggregates())
    mix = mix_percent("cantidad", "menu_lines")
    price = col("precio_promedio").cast(_PRICE_DECIMAL_TYPE) + lit(_PRICE_UNIT).cast(
        _PRICE_DECIMAL_TYPE
    )
    quadrant = labels.menu_class(
        popular=mix >= col("umbral_popularidad"), dear=price >= col("umbral_precio")
    )
    return joined.withColumns({"menu_mix_pct": mix, "clasificacion_menu": quadrant})


def summarise_totals(totals: DataFrame) -> DataFrame:
    """Build the ``products`` table from stored or checkpointed totals, highest revenue first."""
    products = classify_products(totals).select(*PRODUCTS.columns)
    return products.orderBy(desc("ingresos_totales"), *PRODUCT_KEY)


def product_summary(lines: DataFrame) -> DataFrame:
    """Build the ``products`` table from sold lines: totals, menu mix and menu class."""
    return summarise_totals(checkpoint(product_totals(lines)))


def product_sales(lines: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return checkpointed product totals, omitting distinct tickets to avoid a second shuffle."""
    return checkpoint(
        filter_menu_lines(lines)
        .groupBy(*group_keys, *PRODUCT_KEY)
        .agg(*sales_measures())
    )


def menu_class_counts(lines: DataFrame) -> DataFrame:
    """Return one row with both thresholds and the number of products in each class."""
    quadrant = col("clasificacion_menu")
    return classify_products(product_sales(lines)).agg(
        row_count().alias("productos"),
        F.max("umbral_popularidad").alias("umbral_popularidad"),
        F.max("umbral_precio").cast("double").alias("umbral_precio"),
        count_if(quadrant == labels.STAR).alias("estrellas"),
        count_if(quadrant == labels.PLOWHORSE).alias("caballos"),
        count_if(quadrant == labels.PUZZLE).alias("interrogantes"),
        count_if(quadrant == labels.DOG).alias("perros"),
    )


def menu_class_by_month(lines: DataFrame) -> DataFrame:
    """Classify products per month and include their class from the previous calendar month."""
    month_keys = ("year", "month")
    sales = product_sales(lines, month_keys).filter(col("year").isNotNull())
    previous_month_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(month_index(col("year"), col("month")))
        .rangeBetween(-1, -1)
    )
    return classify_products(sales, month_keys).select(
        *month_keys,
        *(name for name in PRODUCTS.columns if name != "n_transacciones"),
        first("clasificacion_menu").over(previous_month_window).alias("previous_class"),
    )


def menu_class_by_section(lines: DataFrame) -> DataFrame:
    """Classify each product both within its section and across the whole menu."""
    sales = product_sales(lines)
    overall = classify_products(sales).select(
        *sales.columns, col("clasificacion_menu").alias("overall")
    )
    return classify_products(overall, ["seccion"]).select(
        "seccion",
        "producto",
        "cantidad",
        "precio_promedio",
        col("menu_mix_pct").alias("section_mix_pct"),
        col("clasificacion_menu").alias("section_class"),
        col("overall").alias("clasificacion_menu"),
    )
