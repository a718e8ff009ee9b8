"""Test baskets, name variants, discounts and version history against brute force or reference SQL."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tillhouse.operators import attribution, baskets, resends, spelling
from tillhouse.queries import corrections, inputs, products
from tillhouse.sources.exports import read_export


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("as_if_large")
    return awkward_dir


def index_baskets_by_product(lines_df):
    basket_index = defaultdict(set)
    for id, product in collect_rows(
        lines_df.select("id", "producto").filter("id IS NOT NULL")
    ):
        basket_index[product].add(id)
    return basket_index, len(set().union(*basket_index.values()))


def frequent_itemsets(basket_index, min_support, prefix=(), prefix_ids=None):
    for product in sorted(basket_index):
        ids = (
            basket_index[product]
            if prefix_ids is None
            else basket_index[product] & prefix_ids
        )
        if len(ids) >= min_support and (not prefix or product > prefix[-1]):
            if prefix:
                yield " | ".join((*prefix, product)), len(prefix) + 1, len(ids)
            yield from frequent_itemsets(
                basket_index, min_support, (*prefix, product), ids
            )


@pytest.mark.parametrize(
    ("min_baskets", "one_in", "width"), [(5, 2000, 32), (2, 25, 6)]
)
def test_frequent_baskets(spark, data_dir, min_baskets, one_in, width):
    lines_df = inputs.lines(spark, data_dir)
    basket_index, basket_count = index_baskets_by_product(lines_df)
    expected = frequent_itemsets(basket_index, max(min_baskets, basket_count / one_in))
    assert_rows_equal(
        baskets.frequent_baskets(lines_df, min_baskets, one_in, width), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_discount_allocation_matches_sql_for_large_tickets(spark, awkward_dir):
    tables = inputs.tickets(spark, awkward_dir), inputs.lines(spark, awkward_dir)
    allocated_df = attribution.allocate_discounts(*tables, window_rows=3)
    assert_matches_sql(allocated_df, products.ALLOCATED_DISCOUNTS_SQL, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
def test_version_history_matches_sql_for_tickets_with_many_resends(spark, awkward_dir):
    versions_df = read_export(spark, awkward_dir, "pos_ticket_resends")
    history_df = resends.version_history(versions_df, window_rows=1)
    assert_matches_sql(history_df, corrections.TICKET_VERSION_HISTORY_SQL, awkward_dir)


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_variants(lines_df):
    line_counts = Counter(
        name for (name,) in collect_rows(lines_df.select("producto")) if name
    )
    expected = [
        (a, b, int(a.lower() != b.lower()), line_counts[a], line_counts[b])
        for a, b in combinations(sorted(line_counts), 2)
        if within_one_edit(a.lower(), b.lower())
    ]
    assert expected
    assert_rows_equal(spelling.product_name_variants(lines_df), expected)


def test_name_variants(spark, data_dir):
    assert_variants(inputs.lines(spark, data_dir))
