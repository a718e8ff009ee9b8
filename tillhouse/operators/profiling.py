"""Profile raw exports to detect drift before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.cells import amount, trimmed
from tillhouse.functions.numbers import zero_if_null, row_count
from tillhouse.operators.validation import ROUNDING_LINE

_INTEGER = r"\A[+-]?\d{1,16}\z"


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot cells into ``place`` (zero-based column index), ``value`` and a ``weight`` of 1.

    A zero-weight placeholder row per column keeps that column in the output for empty input.
    """

    def unpivot(source_df: DataFrame, values: Column, weight: int) -> DataFrame:
        cells = posexplode(values).alias("place", "value")
        return source_df.select(cells, lit(weight).alias("weight"))

    null_values = array_repeat(lit(None).cast("string"), len(columns))
    cells = unpivot(df, array(*(df[name].cast("string") for name in columns)), 1)
    return cells.unionByName(unpivot(df.sparkSession.range(0, 1, 1, 1), null_values, 0))


def _weighted_count_if(condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col("weight"))))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, padded, distinct and numeric value counts and maximum length.

    Rows are pre-aggregated by value, so each distinct value is evaluated only once.
    """
    value = col("value")
    counts = (
        _unpivot_cells(df, df.columns)
        .groupBy("place", value)
        .agg(F.sum("weight").alias("weight"))
    )
    profile = counts.groupBy("place").agg(
        F.sum("weight").alias("row_count"),
        _weighted_count_if(value.isNull()).alias("null_count"),
        _weighted_count_if(trimmed(value) != value).alias("padded"),
        count(value).alias("distinct_values"),
        _weighted_count_if(amount(value).isNotNull()).alias("amounts"),
        F.max(length(value)).alias("max_length"),
    )
    column_name = get(lit(df.columns), "place").alias("column_name")
    return profile.select(column_name, "*").drop("place")


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type fitting all values of each string column, with supporting counts."""
    value = col("value")
    non_null_count = col("present")
    counts = (
        _unpivot_cells(df, columns)
        .groupBy("place")
        .agg(
            count(value).alias("present"),
            count_if(value.rlike(_INTEGER)).alias("integers"),
            count(amount(value)).alias("amounts"),
        )
    )
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(col("integers") == non_null_count, "bigint")
        .when(col("amounts") == non_null_count, "decimal")
        .otherwise("string")
    )
    return counts.select(
        (col("place") + 1).alias("position"),
        get(lit(list(columns)), "place").alias("column_name"),
        "present",
        "integers",
        "amounts",
        inferred_type.alias("inferred_type"),
    )


def item_cardinality(raw_lines: DataFrame) -> DataFrame:
    """Return one row counting lines and distinct products and sections, before and after trimming.

    The difference shows how many duplicate names the tills' whitespace padding would create.
    """
    product = col("producto")
    section = col("seccion")
    name_counts = raw_lines.groupBy(product, section).agg(
        row_count().alias("read"), count(amount(col("precio"))).alias("weight")
    )
    is_valid = (col("weight") > 0) & (product != ROUNDING_LINE)
    is_sold = is_valid & (trimmed(product) != ROUNDING_LINE)
    return name_counts.agg(
        zero_if_null(F.sum("read")).alias("rows_read"),
        _weighted_count_if(is_valid).alias("valid_items"),
        count_distinct(when(is_valid, product)).alias("productos"),
        count_distinct(when(is_valid, section)).alias("secciones"),
        _weighted_count_if(is_sold).alias("sold_lines"),
        count_distinct(when(is_sold, trimmed(product))).alias("productos_trimmed"),
        count_distinct(when(is_sold, trimmed(section))).alias("secciones_trimmed"),
    )
