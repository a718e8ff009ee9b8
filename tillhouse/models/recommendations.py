"""Recommend products that a customer has not purchased yet.

The next purchase is modelled in two stages: a section, based on the customer's history smoothed
with a global prior, and then a product, based on recent popularity within that section.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.functions.numbers import ratio, row_count
from tillhouse.models.forecasting import recency_weight
from tillhouse.operators.customers import known
from tillhouse.plans.joins import lookup_join, with_global_aggregates
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.scratch import checkpoint, workspace

# Each product is ranked in two groups (the ``shelf`` column): its section and the whole menu.
_WHOLE_MENU = "menu"
_RANKS_PER_ROW = 1024


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Return each product's ``rank`` and ``shelf_share`` in both groups, and its ``menu_share``."""
    exploded = with_global_aggregates(products, menu_weight=F.sum("weight")).withColumn(
        "shelf", explode("shelves")
    )
    group_weights = checkpoint(
        exploded.groupBy("shelf").agg(F.sum("weight").alias("shelf_weight"))
    )
    shares = lookup_join(exploded, group_weights, "shelf").select(
        "shelf",
        "producto",
        ratio("weight", "shelf_weight").alias("shelf_share"),
        ratio("weight", "menu_weight").alias("menu_share"),
    )
    sort_keys = [-col("menu_share"), "producto"]
    return checkpoint(
        ordered_scan(shares, sort_keys, ["shelf"], running={"rank": lit(1)})
    )


def _top_unpurchased_products(
    purchases: DataFrame, weight: Column, top_k: int, prior: float
) -> DataFrame:
    section = concat_ws(
        ":", lit("section"), max_by("seccion", struct("weight", "seccion"))
    )
    products = checkpoint(
        purchases.groupBy("producto", "seccion")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("producto")
        .agg(
            F.sum("weight").alias("weight"),
            array(lit(_WHOLE_MENU), section).alias("shelves"),
        )
    )

    purchase_counts = purchases.groupBy("customer", "producto").agg(
        row_count().alias("times")
    )
    first_rank = col("first")
    max_rank = col("depth")
    last_rank = least(max_rank, first_rank + _RANKS_PER_ROW - 1)
    candidate_ranks = (
        lookup_join(purchase_counts, products, "producto")
        .withColumn("shelf", explode("shelves"))
        .groupBy("customer", "shelf")
        .agg(F.sum("times").alias("times"), (row_count() + top_k).alias("depth"))
        # Customers who buy many products need many ranks, so chunk and repartition to avoid skew.
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("customer", "first")
        .withColumn("rank", explode(sequence(first_rank, last_rank)))
    )
    affinity = when(col("shelf") == _WHOLE_MENU, 0).otherwise(col("times"))
    score = affinity * col("shelf_share") + prior * col("menu_share")
    candidates = lookup_join(
        candidate_ranks, _rank_by_popularity(products), ["shelf", "rank"]
    ).select("customer", "producto", score.alias("score"))
    rank_window = Window.partitionBy("customer").orderBy(desc("score"), "producto")
    return (
        candidates.unionByName(
            purchases.select("customer", "producto"), allowMissingColumns=True
        )
        .groupBy("customer", "producto")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "customer", row_number().over(rank_window).alias("position"), "producto"
        )
        .filter(col("position") <= top_k)
    )


def recommend_products(
    lines: DataFrame,
    today: datetime.date,
    top_k: int = 5,
    half_life_days: int = 60,
    prior_purchases: float = 10.0,
) -> DataFrame:
    """Return the ``top_k`` unpurchased products per ``customer``, using lines before ``today``.

    Customers are never scored against the whole menu. If a customer has bought n products in a
    ranking group, their best unpurchased products are within its first n + ``top_k`` ranks. The
    result is therefore exact, and the cost scales only with the number of purchases.
    """
    history = known(lines).filter(col("fecha") < today)
    with workspace(lines.sparkSession, "purchases") as store:
        purchases = store(
            history.select("customer", "producto", "seccion", "fecha").distinct()
        )
        weight = recency_weight(today, half_life_days)
        return checkpoint(
            _top_unpurchased_products(purchases, weight, top_k, prior_purchases)
        )
