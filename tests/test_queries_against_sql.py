"""Test each query against its reference SQL statement, if it has one.

Results are compared on the sample exports, on edge-case and skewed rows using the large-data code
paths, and on empty tables. Queries without reference SQL must also handle empty tables.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF
from tillhouse.cli import discover_queries
from tillhouse.errors import DataQualityError
from tillhouse.session import session_settings

QUERIES = discover_queries()
ORDERED_QUERIES = {
    *("daily_summary", "product_summary", "revenue_by_month", "revenue_by_payment"),
    *(
        "top_products",
        "revenue_by_menu_class",
        "revenue_by_daypart",
        "revenue_by_weekday",
    ),
    *("top_sections", "products_by_revenue", "best_days"),
}
QUERIES_REQUIRING_TICKETS = {
    "job_stage",
    "job_stage_csv",
    "job_load_uploads",
    "job_curate",
    "job_end_to_end",
    "validate_transactions",
}
EMPTY_INPUT_ROW_COUNTS = {"infer_csv_types": 26, "forecast_daypart_revenue": 140}


def _collect_sql_statements() -> dict[str, str]:
    """Return each public ``*_SQL`` constant, keyed by the name of the query defined before it."""
    statements = {}
    for module in dict.fromkeys(map(inspect.getmodule, QUERIES.values())):
        query_name = None
        for name, value in vars(module).items():
            if value is QUERIES.get(name, ...):
                query_name = name
            elif query_name and name.endswith("_SQL") and not name.startswith("_"):
                statements[query_name] = value
    return statements


SQL_STATEMENTS = _collect_sql_statements()
CASES = [
    *((name, exports) for name in SQL_STATEMENTS for exports in ("sample", "awkward")),
    *((name, "empty") for name in QUERIES),
]


def _check_query(spark, name, exports, data_dir):
    query = QUERIES[name]
    if exports == "empty" and name in QUERIES_REQUIRING_TICKETS:
        with pytest.raises(DataQualityError):
            query(spark, data_dir)
    elif name in SQL_STATEMENTS:
        with session_settings(spark, LARGE_DATA_CONF if exports == "awkward" else {}):
            assert_matches_sql(
                query(spark, data_dir),
                SQL_STATEMENTS[name],
                data_dir,
                name in ORDERED_QUERIES,
            )
    else:
        assert len(query(spark, data_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected cases concurrently in separate Spark sessions and yield their futures."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["exports"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case: pool.submit(
                _check_query, spark.newSession(), *case, data_dirs[case[1]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "exports"), sorted(CASES))
def test_query_returns_expected_rows(checks, name, exports):
    checks[name, exports].result()
