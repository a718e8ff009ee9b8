"""Test approximate aggregates against exact results, and models against held-out sales."""

import datetime
import math
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows_equal
from tests.samples import frame
from tillhouse.models import expenses, forecasting, numerics
from tillhouse.models.returns import predict_returns
from tillhouse.plans.scratch import get_checkpoint_dir
from tillhouse.queries import estimates, inputs

START = pd.Timestamp(estimates.FORECAST_START)


def table(df):
    return df.toArrow().to_pandas(date_as_object=False)


def assert_close_counts(estimated, exact):
    assert sorted(estimated.index) == sorted(exact.index)
    assert (
        (estimated.reindex(exact.index) - exact)
        .abs()
        .le(np.maximum(0.05 * exact, 2))
        .all()
    )


@pytest.mark.parametrize("days", [1, 2, 9, 25, 400])
def test_multiplicative_fit_converges_with_extreme_outlier(days):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        factors = [rng.integers(levels, size=days) for levels in (7, 12, 2)]
        counts = rng.integers(1, 9, size=days).astype(float)
        counts[0] = 1e7
        fit = numerics.multiplicative_fit(counts, factors)
        design = np.hstack([np.eye(12)[factor] for factor in factors])
        assert np.allclose(fit @ design, counts @ design, rtol=1e-7)
        assert np.allclose(
            design @ np.linalg.lstsq(design, np.log(fit))[0], np.log(fit)
        )


def test_forecasts_do_not_leak_future_data(spark, awkward_dir):
    start = datetime.date(2024, 3, 4)
    for df, forecast in (
        (inputs.tickets(spark, awkward_dir), forecasting.forecast_daypart_revenue),
        (inputs.lines(spark, awkward_dir), forecasting.forecast_product_demand),
    ):
        history_df = df.where(df.fecha < start)
        assert_rows_equal(
            forecast(df, start).drop("actual"),
            forecast(history_df, start).drop("actual"),
        )


def test_forecast_preserves_weekly_seasonality_and_holidays_and_ignores_outliers():
    days = pd.date_range("2023-01-02", "2024-12-01").drop(pd.Timestamp("2023-12-25"))
    history = pd.Series(np.where(days.weekday == 5, 200.0, 100.0), days)
    history["2024-11-05"] = 1e9
    horizon = pd.date_range(START, periods=28)
    expected = np.where(horizon.weekday == 5, 200, 100) * (horizon != "2024-12-25")
    assert np.allclose(
        numerics.forecast_from_history(history, horizon), expected, rtol=0.02
    )


@pytest.mark.parametrize(
    "query", [estimates.recommend_products, estimates.customer_segments]
)
def test_temporary_purchase_tables_are_cleaned_up(spark, awkward_dir, query):
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert not query(spark, awkward_dir).isEmpty()
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before


def test_categorises_expense_items(spark):
    # The brands are fictional and the typos are intentional.
    brands = ["ALBORA", '"BRISEL"', "CUMBRAL", "DUNARA", "ELVINO", "FAROLA"]
    pack_sizes = ["1 KG", "(CAJA 24 UN)", " GRANEL"]
    products = {
        "sal roca": "SAL DE ROCA",
        "caja plegable": "CAJA PLEGABLE",
        "azucar": "AZÚCAR",
    }
    expected = {
        f"{product} {brand} {pack_size}": category
        for category, product in products.items()
        for brand in brands
        for pack_size in pack_sizes
    }
    expected |= dict.fromkeys(
        ["Sal de roca", "ALBORA SAL DE ROCA", "SALDE ROCA"], "sal roca"
    )
    expected |= {"AZCAR ELVINO": "azucar", "CAJAPLEGABLE DUNARA": "caja plegable"}
    expected |= {"FAROLAAZÚCAR": "azucar"}
    expected |= {"GASOLINA": "gasolina"} | dict.fromkeys(
        ["123", None], expenses.UNCATEGORISED
    )
    rows = [{"item": item, "total": Decimal(10)} for item in [*expected, "GASOLINA"]]
    result = expenses.expense_categories(frame(spark, "pos_expenses", rows)).collect()
    assert {row.item: row.category for row in result} == expected
    totals = {row.category: row.category_total for row in result}
    assert totals["gasolina"] == 20 and sum(totals.values()) == 10 * len(rows)


def test_brand_prefixes_and_packaging_terms_do_not_determine_category(spark):
    # The brands are fictional.
    items_by_category = {
        "caja": ["CAJA TORTA GRANDE", "CAJA TORTA CHICA", "CAJA TORTA 30 CM"],
        "leche": ["LECHE ENTERA CAJA 12 UN", "LECHE DESCREMADA 1 L"],
        "harina": ["ALBORA HARINA SACO 25 KG"],
        "azucar": ["ALBORA AZÚCAR 1 KG", "AZUCAR FLOR"],
        "aceite": ["ALBORA ACEITE BIDÓN 5 L"],
        "canela": ["ALBORA CANELA", "CANELA MOLIDA"],
    }
    rows = [{"item": item} for items in items_by_category.values() for item in items]
    result = expenses.expense_categories(frame(spark, "pos_expenses", rows)).collect()
    assert all(row.item in items_by_category[row.category.split()[0]] for row in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_top_categories_cover_most_sample_expenses(spark, data_root, scale):
    result = table(estimates.expense_categories(spark, f"{data_root}/{scale}"))
    entries = result.groupby("category").entries.sum()
    assert entries.nlargest(21).sum() >= 0.99 * entries.sum()
    for phrase, category in (
        ("SÉMOLA GRUESA", "semola gruesa"),
        ("CARGA DE GAS", "carga gas"),
    ):
        assert set(result[result.item.str.contains(phrase, na=False)].category) == {
            category
        }
