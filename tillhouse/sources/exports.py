"""Read POS exports stored as Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

EXPORT_TABLES = {
    "pos_tickets": schemas.RAW_TICKETS,
    "pos_lines": schemas.RAW_LINES,
    "pos_item_counts": schemas.ITEM_COUNTS,
    "pos_expenses": schemas.EXPENSES,
    "pos_ticket_resends": schemas.TICKET_RESENDS,
    "pos_line_resends": schemas.LINE_RESENDS,
    "pos_workbooks": schemas.WORKBOOK_UPLOADS,
    "pos_csv_files": schemas.UPLOADS,
}


def export_path(data_dir: str, table: str) -> str:
    """Return the path of an export table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an export table with its declared schema."""
    schema = schemas.to_ddl(EXPORT_TABLES[table])
    return spark.read.schema(schema).parquet(export_path(data_dir, table))
