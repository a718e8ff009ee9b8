"""Exact inner-product search between each group's queries and vectors, in tiles of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, when

from tillhouse.llm.balance import tiles
from tillhouse.llm.batches import lengths_to_offsets, make_list_array
from tillhouse.plans.scratch import Store, checkpoint, workspace

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_VECTORS_PER_TILE = 2048
_QUERIES_PER_TILE = 512
# Upper bound on the relative rounding difference between a matrix product and a sequential sum.
_ROUNDING_TOLERANCE = 1e-10


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.select(col("vec_id").cast("bigint"), "embedding")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _scan_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors per query in a tile, with scores summed in component order."""
    is_query = tile["left"].to_numpy()
    matrix = as_matrix(tile["embedding"])
    query_ids = tile["vec_id"].to_numpy()[is_query]
    vec_ids = tile["vec_id"].to_numpy()[~is_query]
    queries = matrix[is_query]
    vectors = matrix[~is_query]
    is_candidate = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
    # Keep extra results so that duplicate ids cannot displace other ids from the top k.
    limit = k + len(vec_ids) - len(np.unique(vec_ids))
    if len(vec_ids) > limit:
        margin = (
            _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        )
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -limit, axis=1)[:, -limit] - margin)[
                :, None
            ]
        )

    rows, columns = np.nonzero(is_candidate)
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        scores += query_component[rows] * vector_component[columns]
    counts = np.bincount(rows, minlength=len(query_ids))
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - lengths_to_offsets(counts)[rows] < limit]
    offsets = lengths_to_offsets(np.minimum(counts, limit))
    arrays = (
        query_ids,
        make_list_array(offsets, vec_ids[columns[top_k]]),
        make_list_array(offsets, scores[top_k]),
    )
    return pa.table(list(arrays), ["query_id", "vec_ids", "scores"])


def nearest_in_groups(
    queries: DataFrame, vectors: DataFrame, k: int, store: Store
) -> DataFrame:
    """Return the top ``k`` ``vectors`` in each query's ``group``, excluding the query itself."""

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            query_id = batch["query_id"][0].as_py()
            ids = np.append(ids, batch["vec_ids"].flatten())
            scores = np.append(scores, batch["scores"].flatten())
            order = np.lexsort((ids, -scores))
            top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            ids, scores = ids[top_k], scores[top_k]
        key_arrays = [
            np.full(len(ids), query_id),
            np.arange(1, len(ids) + 1, dtype=np.int32),
        ]
        yield pa.record_batch(
            [*key_arrays, ids, scores], ["query_id", "rank", "vec_id", "score"]
        )

    combined = queries.withColumn("left", lit(True)).unionByName(
        vectors.withColumn("left", lit(False))
    )
    load = 1 / when(col("left"), _QUERIES_PER_TILE).otherwise(_VECTORS_PER_TILE)
    tile_results = (
        tiles(combined, "vec_id", load, store)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _scan_tile(tile, k),
            "query_id bigint, vec_ids array<bigint>, scores array<double>",
        )
    )
    return tile_results.groupBy("query_id").applyInArrow(merge_top_k, NEIGHBOURS_SCHEMA)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a tiled brute-force search, the exact counterpart of :meth:`VectorIndex.search`."""
    with workspace(vectors.sparkSession, "neighbours") as store:
        inputs = (
            filter_valid_vectors(df).withColumn("group", lit(0))
            for df in (queries, vectors)
        )
        return checkpoint(nearest_in_groups(*inputs, k, store))
