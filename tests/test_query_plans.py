"""Test the core queries' column pruning and shuffles, which determine their cost at scale."""

import re

import pytest
from tillhouse.cli import discover_queries

QUERIES = discover_queries()
PRICING_COLUMNS = {"producto", "seccion", "precio", "descuento"}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_by_month", {"fecha_ingreso", "total"}),
        ("revenue_by_payment", {"metodo_pago", "total"}),
        ("revenue_by_daypart", {"fecha_ingreso", "total"}),
        ("daily_revenue_anomalies", {"fecha_ingreso", "total"}),
        ("customer_cohorts", {"fecha_ingreso", "correo", "total"}),
        ("top_products", PRICING_COLUMNS),
        ("top_sections", PRICING_COLUMNS),
        ("product_totals", {"id", *PRICING_COLUMNS}),
    ],
)
def test_single_scan_reads_only_required_columns(
    spark, awkward_dir, plan, name, columns
):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(QUERIES[name](spark, awkward_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("validate_items", 0),
        ("enrich_transactions", 0),
        ("enrich_items", 0),
        ("strict_date_check", 0),
        ("top_products", 1),
        ("weekend_vs_weekday", 1),
        ("reconcile_tickets_lines", 1),
        ("reconcile_item_counts", 1),
        ("approx_product_tickets", 1),
        ("approx_best_sellers", 1),
        ("operator_shifts", 2),
        ("open_orders_peak", 2),
        ("sales_cube", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_joins(
    spark, awkward_dir, plan, name, shuffles
):
    operators = re.findall(
        r"(?m)^\(\d+\) (\w+)", plan(QUERIES[name](spark, awkward_dir))
    )
    assert operators.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|Join|Cartesian", " ".join(operators))


def test_top_products_by_daypart_applies_partial_limit_before_shuffle(
    spark, awkward_dir, plan
):
    assert ", 5, Partial" in plan(
        QUERIES["top_products_by_daypart"](spark, awkward_dir)
    )
