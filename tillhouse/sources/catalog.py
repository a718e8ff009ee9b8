"""Register stored tables in the Spark catalog and query them by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import PROCESSED_TABLES, Table, to_ddl
from tillhouse.sources.zone import Zone


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register(
    zone: Zone, database: str, tables: Sequence[Table] = PROCESSED_TABLES
) -> None:
    """Register each stored table as ``database.<table>`` and recover its monthly partitions.

    Rerun this after a table is overwritten or corrected. The tables are external, so
    re-registering them preserves their files. A managed table with the same name raises
    ``ValueError``, because dropping it would delete its data.
    """
    for table in tables:
        if not zone.exists(table):
            raise FileNotFoundError(f"Nothing has been published at {zone.path(table)}")
    spark, catalog = zone.spark, zone.spark.catalog
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
        {"location": zone.folder.uri("_database")},
    )
    for table in tables:
        qualified_name = _quote_identifier(database, table.name)
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
        partition_columns = zone.split_columns(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(zone.columns(table) | partition_columns)}) USING parquet {partition_clause}"
            " LOCATION :location",
            {"location": zone.folder.uri(table.name)},
        )
        if partition_columns:
            catalog.recoverPartitions(qualified_name)


def named_table(spark: SparkSession, database: str, table: Table) -> DataFrame:
    """Read a registered table with its columns in the declared order."""
    return spark.table(_quote_identifier(database, table.name)).select(*table.columns)


def run_sql(
    spark: SparkSession, database: str, statement: str, **parameters: object
) -> DataFrame:
    """Run a SQL statement, resolving unqualified table names against ``database``.

    ``parameters`` are bound to the statement's ``:name`` parameter markers.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_quote_identifier(database))
    try:
        return spark.sql(statement, parameters or None)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
