"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The design follows Chen et al., "SPANN", 2021. Each vector is assigned to its nearest centroid and
replicated to others that are almost as close. Tasks find centroids through an in-memory graph. A
query probes the lists whose centroids are within a ratio of the distance to its nearest centroid.

An extra dimension reduces maximum inner product search to nearest neighbour search (Bachrach et
al., 2014). The ratio is calibrated against brute-force results to reach the target recall.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
)

from tillhouse.llm.balance import bounded_sample
from tillhouse.llm.batches import map_slices
from tillhouse.llm.centroids import (
    fit_balanced_centroids,
    find_nearest_centroids,
    build_neighbour_graph,
)
from tillhouse.llm.vector_scan import (
    as_matrix,
    exact_neighbours,
    nearest_in_groups,
    filter_valid_vectors,
)
from tillhouse.plans.scratch import checkpoint, write_scratch_table, workspace

_BEAM_WIDTH = 16
_SAMPLE_PER_LIST = 16


@dataclass(frozen=True)
class _CoarseQuantizer:
    """Maps vectors to their posting lists, and queries to the lists they should probe."""

    centres_and_graph: Broadcast
    width: int
    largest_norm: float
    # Floor for the distance the ratio scales, so a query on a centroid still probes nearby lists.
    usual_distance: float = 0.0

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        return find_nearest_centroids(*self.centres_and_graph.value, points, count)

    def homes(
        self, vectors: pa.Array, replicas: int, replica_ratio: float
    ) -> list[np.ndarray]:
        points = _augment_vectors(as_matrix(vectors, self.width), self.largest_norm)
        ids, distances = self.nearest(points, max(_BEAM_WIDTH, replicas))
        counts = (distances[:, :replicas] <= replica_ratio * distances[:, :1]).sum(
            axis=1
        )
        return [row[:count] for row, count in zip(ids, counts, strict=True)]

    def reads(
        self, queries: pa.Array, ratio: float, sizes: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the lists within ``ratio``, and enough for ``k``, widening the beam as needed."""
        points = _augment_queries(as_matrix(queries, self.width))
        probes = [None] * len(points)
        pending = np.arange(len(points))
        beam = 2 * _BEAM_WIDTH
        while len(pending):
            ids, distances = self.nearest(points[pending], beam)
            selected = distances <= ratio * np.maximum(
                distances[:, :1], self.usual_distance
            )
            selected |= sizes[ids].cumsum(axis=1) - sizes[ids] <= k
            for query, row, mask in zip(pending, ids, selected, strict=True):
                probes[query] = row[mask]
            pending = pending[selected[:, -1] & (beam < len(sizes))]
            beam = 2 * beam
        return probes


def _augment_vectors(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(matrix: np.ndarray) -> np.ndarray:
    norms = np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.column_stack([matrix / norms, np.zeros(len(matrix))])


def _assign_to_lists(
    df: DataFrame, route: Callable[[pa.Array], list[np.ndarray]]
) -> DataFrame:
    """Emit one row per posting list (``group``) from ``route``; ``choice`` 0 is the nearest."""
    dtype = pa.list_(pa.int64())
    list_ids = map_slices(
        col("embedding"), lambda v: pa.array(route(v), dtype), "array<bigint>"
    )
    return df.select("*", posexplode(list_ids).alias("choice", "group"))


def _fit_quantizer(
    vectors: DataFrame, list_size: int, max_sample: int
) -> _CoarseQuantizer:
    sq_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    stats = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(sq_norm))
    count, dim, max_sq_norm = stats.first()
    dim = dim or 0
    max_norm = math.sqrt(max_sq_norm or 1.0)
    sample = bounded_sample(vectors, "vec_id", max_sample).toArrow()["embedding"]
    points = _augment_vectors(as_matrix(sample, dim), max_norm)
    num_lists = max(min(count // list_size, len(points) // _SAMPLE_PER_LIST), 1)
    centroids = (
        fit_balanced_centroids(points, num_lists)
        if len(points)
        else np.zeros((1, dim + 1))
    )
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (centroids, build_neighbour_graph(centroids))
    )
    return _CoarseQuantizer(broadcast, dim, max_norm)


class VectorIndex:
    """Posting-list index over rows of ``vec_id`` and ``embedding``, in shared scratch storage.

    Centroids are fitted on at most ``max_sample`` vectors, which bounds the data collected and
    broadcast. There is one centroid per ``list_size`` rows, as far as the sample allows. Oversized
    lists, such as those with many identical vectors, are scanned in chunks. A vector is assigned to
    up to ``replicas`` centroids within ``replica_ratio`` times the distance to its nearest.

    Rows with a null id are excluded, as are vectors that are null, empty, all zero or contain
    non-finite values. Shorter vectors are zero-padded.
    """

    def __init__(
        self,
        vectors: DataFrame,
        list_size: int = 128,
        replicas: int = 4,
        replica_ratio: float = 1.15,
        max_sample: int = 50_000,
    ) -> None:
        vectors = filter_valid_vectors(vectors)
        self._router = quantizer = _fit_quantizer(vectors, list_size, max_sample)
        postings = _assign_to_lists(
            vectors, lambda batch: quantizer.homes(batch, replicas, replica_ratio)
        )
        self.postings = write_scratch_table(postings, "postings")
        self._vectors = self.postings.filter("choice = 0")
        self._sizes = np.zeros(len(quantizer.centres_and_graph.value[0]), np.int64)
        for group, size in (
            self._vectors.groupBy("group").agg(count_distinct("vec_id")).collect()
        ):
            self._sizes[group] = size

    def _calibrate(
        self, trials: DataFrame, k: int, recall: float
    ) -> tuple[_CoarseQuantizer, float]:
        """Return a calibrated quantizer and the smallest ratio reaching ``recall`` on the trials."""
        ground_truth = exact_neighbours(self._vectors, trials, k)
        true_lists = (
            self.postings.join(F.broadcast(ground_truth), "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(collect_set("group"))
            .collect()
        )
        if not true_lists:
            return self._router, 1.0
        queries = trials.toArrow()
        centroids = self._router.centres_and_graph.value[0]
        points = _augment_queries(as_matrix(queries["embedding"], self._router.width))
        dists = {
            query_id: np.linalg.norm(centroids - point, axis=1)
            for query_id, point in zip(
                queries["vec_id"].to_pylist(), points, strict=True
            )
        }
        floor = max(
            float(np.mean([query_dists.min() for query_dists in dists.values()])), 1e-9
        )
        ratios = [
            dists[qid][ids].min() / max(dists[qid].min(), floor)
            for qid, _, ids in true_lists
        ]
        ratio = float(np.quantile(ratios, recall, method="higher"))
        return replace(self._router, usual_distance=floor), max(ratio, 1.0) * (1 + 1e-9)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        max_trials: int = 256,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` found.

        ``queries`` has ``vec_id`` and ``embedding``, and a query never matches its own id. Ties go
        to the smaller id, and with fewer than ``k`` candidates all are returned. Rows are
        deduplicated by id, keeping the best score. Up to ``max_trials`` queries are first run by
        brute force to calibrate the distance ratio for ``recall``.
        """
        queries = filter_valid_vectors(queries)
        sizes = self._sizes
        with workspace(queries.sparkSession, "search") as store:
            trials = store(bounded_sample(queries, "vec_id", max_trials))
            quantizer, ratio = self._calibrate(trials, k, recall)
            probes = store(
                _assign_to_lists(
                    queries, lambda batch: quantizer.reads(batch, ratio, sizes, k)
                )
            )
            sides = (side.drop("choice") for side in (probes, self.postings))
            return checkpoint(nearest_in_groups(*sides, k, store))
