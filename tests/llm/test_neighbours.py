"""Test the vector index against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow as pa

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import run_with_both_plans, sample_rows, table
from tillhouse.llm import centroids, queries
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.vector_scan import exact_neighbours


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_knn(rows, query_stride, k=20):
    ids = np.array([id for id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    expected = []
    for query_id, vector in zip(
        ids[ids % query_stride == 0], matrix[ids % query_stride == 0], strict=True
    ):
        scores = (matrix * vector).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return expected


def assert_recall(actual, rows, query_stride):
    expected = brute_force_knn(rows, query_stride)
    vectors = {id: np.float32(v).astype(float) for id, v in rows}
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [vectors[query_id] @ vectors[id] for query_id, _, id, _ in actual]
    assert np.allclose([row[3] for row in actual], exact_scores, rtol=1e-12, atol=1e-12)
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_centroids_are_balanced_and_graph_search_finds_nearest():
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(size=(2000, 8)), rng.normal(5, 0.01, size=(4000, 8))]
    )
    centres = centroids.fit_balanced_centroids(points, 150)
    nearest = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    assert np.bincount(nearest).max() <= 2.5 * len(points) / len(centres)
    ids, _ = centroids.find_nearest_centroids(
        centres, centroids.build_neighbour_graph(centres), points, 16
    )
    assert (ids[:, 0] == nearest).mean() >= 0.99


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(7500, 12)) * rng.lognormal(0, 0.4, size=(7500, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = make_embeddings_df(spark, rows)
    query_df = df.filter("vec_id % 50 = 0")
    index = VectorIndex(df, max_sample=2000)
    assert (
        index.postings.count()
        > index.postings.filter("choice = 0").count()
        == len(rows)
    )
    assert_recall(collect_rows(index.search(query_df, max_trials=100)), rows, 50)
    assert_rows_equal(exact_neighbours(df, query_df, 20), brute_force_knn(rows, 50))


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 2]),
        (3, [2, 0]),
        (2, [0, 1]),
        (2, [0, 1]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    rows += [(10 + n, vector) for n, vector in enumerate(invalid_vectors)]

    def search(session):
        df = make_embeddings_df(session, rows)
        return collect_rows(
            VectorIndex(df).search(df.filter("vec_id = 0 OR vec_id >= 10"))
        )

    for actual in run_with_both_plans(spark, search):
        assert_rows_equal(actual, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)])
    for small_df in (
        make_embeddings_df(spark, []),
        make_embeddings_df(spark, rows[:1]),
    ):
        assert VectorIndex(small_df).search(small_df).isEmpty()


def test_recall_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = sample_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert_recall(collect_rows(queries.nearest_neighbours(spark, data_dir)), rows, 20)
