"""Test the prefix-tree Jaccard join against brute force on synthetic texts."""

import random
import re
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import run_with_both_plans, documents, random_text, run_sql, words
from tillhouse.llm import jaccard, queries
from tillhouse.llm.balance import tiles
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.prefix_tree import find_similar_sets


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([30, 50, 80, 100]),
)
def test_prefix_tree_matches_brute_force(sets, threshold_percent):
    arrays = [np.array(sorted(s)) for s in sets]
    all_ids = np.arange(len(sets))
    matches = find_similar_sets(
        arrays, np.array([len(s) for s in sets]), all_ids, all_ids, threshold_percent
    )
    actual = [
        (a, b, n)
        for a, match_ids, overlaps in matches
        for b, n in zip(match_ids, overlaps, strict=True)
    ]
    assert sorted(actual) == [
        (a, b, len(left & right))
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a != b and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def edge_case_corpus():
    """Build borderline near-duplicates, a transitive chain, a shared passage and boundary cases."""
    rng = random.Random(2)
    base_words = words(110, 0)
    chain_words = words(160, 1)
    texts = []
    for n in range(150):
        variant = base_words[:]
        for pos in rng.sample(range(len(base_words)), rng.randint(1, 4)):
            variant[pos] = rng.choice([f"own{n}", "common"])
        texts.append(" ".join(variant))
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [f"{random_text(60, 3)} {random_text(n, 100 + n)}" for n in range(5, 25)]
    texts += [
        random_text(104, 4),
        random_text(84, 4),
        random_text(104, 5),
        random_text(83, 5),
        *[random_text(30, 6)] * 100,
    ]
    texts += [
        random_text(20_000, 7),
        random_text(19_000, 7),
        "a b",
        " A\x0bB\n",
        "É",
        "é",
        "a\xa0b",
        "a " * 9,
    ]
    texts += ["a a a a a", "a a a a", None, None, "", " \t"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_reference_sql_with_small_tiles(spark):
    rows = edge_case_corpus()
    expected = run_sql(
        queries.NEAR_DUPLICATE_GROUPS_SQL, documents=documents(spark, rows)
    )

    def collect_groups(session):
        return collect_rows(
            JaccardJoin(tile_sets=8).groups(documents(session, rows)).drop("equal_to")
        )

    for actual in run_with_both_plans(spark, collect_groups):
        assert_rows_equal(actual, expected)


def test_large_near_duplicate_cluster_is_connected_without_tile_comparisons(
    spark, monkeypatch
):
    def tiles_spy(*args):
        tiled_df = tiles(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    row_counts, text = [], random_text(60, 1)
    monkeypatch.setattr(jaccard, "tiles", tiles_spy)
    groups_df = JaccardJoin().groups(
        documents(spark, [(n, f"{text} own{n}") for n in range(3000)])
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert row_counts == [0]


def test_pairs_match_brute_force(spark):
    rows, first_ids = edge_case_corpus(), {}
    for id, text in rows:
        if tokens := re.findall(rb"\S+", (text or "").encode().lower()):
            shingles = (
                tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
            )
            first_ids.setdefault(frozenset(shingles), id)
    expected = [
        (first_ids[a], first_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_rows_equal(JaccardJoin(tile_sets=32).pairs(documents(spark, rows)), expected)


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    expected = [
        (1, text),
        (1, text),
        (2, other_text),
        (None, "alone"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, [*expected, (2, text + " more"), (None, other_text)])
    assert_rows_equal(
        JaccardJoin().keep_one_of_each(docs_df), documents(spark, expected)
    )
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()


def test_groups_match_reference_sql_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, documents=docs_df)
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir).drop("equal_to"), expected
    )
