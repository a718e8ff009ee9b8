"""Register the processed tables in the catalog and publish the eight business reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from tillhouse.operators import reports
from tillhouse.plans.parallel import Result, map_concurrently
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import (
    DAILY,
    ITEMS,
    PROCESSED_TABLES,
    PRODUCTS,
    TRANSACTIONS,
    Table,
)
from tillhouse.sources.catalog import named_table, register
from tillhouse.sources.zone import Zone


@dataclass(frozen=True)
class ReportSpec:
    """A report's source table, build function, and label and count columns."""

    table: Table
    build: Callable[[DataFrame], DataFrame]
    label: str
    count: str = "transacciones"


REPORTS = {
    "month": ReportSpec(TRANSACTIONS, reports.revenue_by_month, "month_name"),
    "payment": ReportSpec(
        TRANSACTIONS, reports.revenue_by_payment, "metodo_pago_clean"
    ),
    "products": ReportSpec(
        ITEMS, reports.top_products, "producto", "unidades_vendidas"
    ),
    "menu_class": ReportSpec(
        PRODUCTS, reports.revenue_by_menu_class, "clasificacion_menu", "productos"
    ),
    "daypart": ReportSpec(TRANSACTIONS, reports.revenue_by_daypart, "franja_horaria"),
    "weekday": ReportSpec(TRANSACTIONS, reports.revenue_by_weekday, "day_of_week"),
    "weekend": ReportSpec(TRANSACTIONS, reports.weekend_vs_weekday, "periodo"),
    "sections": ReportSpec(ITEMS, reports.top_sections, "seccion", "unidades_vendidas"),
}
_BASE_AGGREGATES = {
    TRANSACTIONS.name: reports.ticket_grid,
    ITEMS.name: reports.line_grid,
}


def _revenue_column(df: DataFrame) -> Column:
    return col("ingresos" if "ingresos" in df.columns else "ingresos_totales")


def _order(name: str, df: DataFrame) -> list[Column]:
    """Return sort keys: month (monthly report) or descending revenue, then label and section."""
    return [
        col("month") if name == "month" else -_revenue_column(df),
        col(REPORTS[name].label),
        col("seccion") if name == "products" else lit(None),
    ]


def sort_report(name: str, df: DataFrame) -> DataFrame:
    """Sort ``df`` by the named report's sort keys, with nulls last."""
    return df.orderBy(*map(asc_nulls_last, _order(name, df)))


def for_each_report(
    spark: SparkSession,
    read: Callable[[Table], DataFrame],
    action: Callable[[str, DataFrame], Result],
) -> dict[str, Result]:
    """Call ``action`` with each report's name and DataFrame, reading each table only once."""

    def process_table(table: Table) -> list[tuple[str, Result]]:
        df = (
            checkpoint(_BASE_AGGREGATES[table.name](read(table)))
            if table.name in _BASE_AGGREGATES
            else read(table)
        )
        report_dfs = {
            name: spec.build(df)
            for name, spec in REPORTS.items()
            if spec.table is table
        }
        return map_concurrently(
            spark, lambda name: (name, action(name, report_dfs[name])), report_dfs
        )

    results = dict(
        chain(*map_concurrently(spark, process_table, (TRANSACTIONS, ITEMS, PRODUCTS)))
    )
    return {name: results[name] for name in REPORTS}


def publish_reports(
    spark: SparkSession, database: str, output: str
) -> dict[str, DataFrame]:
    """Build each report from the catalog tables, write it under ``output`` and return it sorted."""

    def write_report(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output}/{name}", mode="overwrite")
        return sort_report(
            name, spark.read.schema(df.schema).parquet(f"{output}/{name}")
        )

    return for_each_report(spark, partial(named_table, spark, database), write_report)


def run_reports(
    spark: SparkSession,
    processed: str,
    database: str,
    output: str,
    id_type: str = "string",
) -> dict[str, DataFrame]:
    """Register the tables at ``processed`` in ``database``, then run :func:`publish_reports`."""
    zone = Zone(spark, processed, id_type)
    # No report reads the daily table, so it may be absent.
    register(
        zone,
        database,
        [t for t in PROCESSED_TABLES if t is not DAILY or zone.exists(t)],
    )
    return publish_reports(spark, database, output)


def digest(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame with each group's position, label, revenue and count."""

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        projected = df.select(
            lit(name), *_order(name, df), _revenue_column(df), REPORTS[name].count
        )
        return projected.toDF("report", "position", "label", "seccion", "ingresos", "n")

    combined = reduce(
        DataFrame.unionByName,
        (to_common_schema(*entry) for entry in report_dfs.items()),
    )
    sort_keys = map(asc_nulls_last, ("position", "label", "seccion"))
    return combined.withColumn(
        "position", row_number().over(Window.partitionBy("report").orderBy(*sort_keys))
    )
