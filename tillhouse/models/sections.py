"""Predict a product's menu section from its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.functions.text import words
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

_NGRAM_SIZE = 4
# The prior down-weights rare n-grams, and the exponent heavily penalises ambiguous ones.
_PRIOR_NAMES = 1
_VOTE_EXPONENT = 4


def _top_section(weight_col: str) -> Column:
    """Aggregate to the non-null ``seccion`` with the highest weight, taking the smallest on ties."""
    sort_key = when(col("seccion").isNotNull(), struct(-col(weight_col), "seccion"))
    return F.min(sort_key)["seccion"]


def _explode_ngrams(products: DataFrame) -> DataFrame:
    """Explode each name into distinct character 4-grams, which tolerate typos better than words."""
    padded_name = concat(lit("^ "), array_join(words(col("producto")), " "), lit(" $"))
    starts = sequence(lit(1), length("spaced") - _NGRAM_SIZE + 1)
    ngrams = transform(starts, lambda start: substring("spaced", start, _NGRAM_SIZE))
    return products.withColumn("spaced", padded_name).withColumn(
        "clue", explode(array_distinct(ngrams))
    )


def predict_sections(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_seccion`` to distinct ``products``, using the labelled names in ``train_df``.

    Each n-gram votes for its most frequent ``seccion``, weighted by its purity. A name with no
    known n-grams falls back to the largest section. The model is itself a DataFrame, so neither
    products nor sections have to fit in memory.
    """
    purity = F.max("count") / (F.sum("count") + _PRIOR_NAMES)
    votes = checkpoint(
        _explode_ngrams(train_df)
        .groupBy("clue", "seccion")
        .count()
        .groupBy("clue")
        .agg(
            _top_section("count").alias("seccion"),
            ceil(1e6 * purity**_VOTE_EXPONENT).alias("vote"),
        )
    )
    fallback_section = (
        train_df.groupBy("seccion").count().agg(_top_section("count")).scalar()
    )
    return (
        lookup_join(_explode_ngrams(products), votes, "clue", "left")
        .groupBy(*products.columns, "seccion")
        .agg(F.sum("vote").alias("vote"))
        .groupBy(*products.columns)
        .agg(_top_section("vote").alias("predicted_seccion"))
        .withColumn(
            "predicted_seccion", coalesce("predicted_seccion", fallback_section)
        )
    )


def predict_missing_section(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent section, if any, and the one predicted from its name.

    Names whose length is a multiple of 5 are held out as ``test``. Accuracy on that split
    estimates how reliable the predictions for the ``unlabelled`` products are.
    """
    split = (
        when(col("known_seccion").isNull(), "unlabelled")
        .when(length("producto") % 5 == 0, "test")
        .otherwise("train")
    )
    products = checkpoint(
        lines.groupBy("producto", "seccion")
        .count()
        .groupBy("producto")
        .agg(_top_section("count").alias("known_seccion"))
        .withColumn("split", split)
    )
    train_df = products.filter(col("split") == "train").withColumnRenamed(
        "known_seccion", "seccion"
    )
    return predict_sections(products, train_df)
