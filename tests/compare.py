"""Compare Spark results with those of DuckDB or of plain Python."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.exports import EXPORT_TABLES, export_path


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the export tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in EXPORT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{export_path(data_dir, table)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [v for v in row if isinstance(v, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts, with a tolerance for doubles."""
    sides = [
        collect_rows(side) if isinstance(side, DataFrame) else list(map(tuple, side))
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sides if ordered else (sorted(side, key=_sort_key) for side in sides)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    columns, rows = run_duckdb(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows, ordered)
