"""The small, in-memory part of the vector index: balanced centroids and their neighbour graph."""

import numpy as np

_NEAR_NEIGHBOUR_COUNT = 20
# Each centroid also links to those at these fractional ring offsets, keeping the graph connected.
_RING_FRACTIONS = (0.0, 1 / 16, 1 / 4, 1 / 2)
_BISECT_ITERATIONS = 6
_REFINE_ITERATIONS = 4
# Refinement skips centroids whose cluster exceeds this multiple of the mean cluster size.
_MAX_CLUSTER_SIZE_RATIO = 1.5
_BLOCK_SIZE = 1024
# Memory budget for one search step, in array elements.
_SEARCH_CELLS = 4_000_000


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _bisect(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the means of ``k`` equal-sized clusters using size-constrained bisecting k-means."""
    if k == 1:
        return [points.mean(axis=0)]
    split = len(points) * (k // 2) // k
    direction = points[0] - points.mean(axis=0)
    for _ in range(_BISECT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, k // 2) + _bisect(right, k - k // 2)


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids for ``k`` clusters of similar size, or fewer if points coincide.

    Centroids are initialised by balanced bisection and refined with k-means iterations, which
    leave the centroids of oversized clusters unchanged.
    """
    centroids = np.unique(_bisect(points, k), axis=0)
    for _ in range(_REFINE_ITERATIONS):
        blocks = np.array_split(points, len(points) // _BLOCK_SIZE + 1)
        labels = np.concatenate(
            [_squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        update_mask = (sizes > 0) & (
            sizes <= _MAX_CLUSTER_SIZE_RATIO * len(points) / len(centroids)
        )
        centroids[update_mask] = sums[update_mask] / sizes[update_mask, None]
    return centroids


def build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Build an adjacency list with one row of neighbour indices per centroid."""
    count = len(centroids)
    blocks = np.array_split(centroids, count // _BLOCK_SIZE + 1)
    nearest = [
        _squared_distances(b, centroids)
        .argsort()[:, 1 : _NEAR_NEIGHBOUR_COUNT + 1]
        .copy()
        for b in blocks
    ]
    ring = np.arange(count)[:, None] + [
        int(fraction * count) + 1 for fraction in _RING_FRACTIONS
    ]
    return np.hstack([np.vstack(nearest), ring % count])


def _beam_search(
    centroids: np.ndarray,
    graph: np.ndarray,
    points: np.ndarray,
    beam_width: int,
    fanout: int,
) -> tuple[np.ndarray, np.ndarray]:
    def compute_distances(ids: np.ndarray) -> np.ndarray:
        diffs = centroids[ids] - points[:, None]
        return np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs))

    def reorder(order: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
        return [np.take_along_axis(array, order, axis=1) for array in arrays]

    ids = np.tile(
        np.arange(beam_width) * len(centroids) // beam_width, (len(points), 1)
    )
    distances = compute_distances(ids)
    visited = np.zeros(ids.shape, bool)
    while not visited.all():
        frontier = np.where(visited, np.inf, distances).argsort()[:, :fanout]
        np.put_along_axis(visited, frontier, True, axis=1)
        neighbours = graph[np.take_along_axis(ids, frontier, axis=1)].reshape(
            len(points), -1
        )
        ids, distances = np.hstack([ids, neighbours]), np.hstack(
            [distances, compute_distances(neighbours)]
        )
        visited = np.hstack([visited, np.zeros(neighbours.shape, bool)])
        ids, distances, visited = reorder(
            ids.argsort(kind="stable"), ids, distances, visited
        )
        distances[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        ids, distances, visited = reorder(
            distances.argsort(kind="stable")[:, :beam_width], ids, distances, visited
        )
    return ids, distances


def find_nearest_centroids(
    centroids: np.ndarray, graph: np.ndarray, points: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and distances of each point's ``beam_width`` nearest centroids by beam search."""
    beam_width = min(beam_width, len(centroids))
    fanout = beam_width // 8 + 1
    num_elements = len(points) * fanout * graph.shape[1] * centroids.shape[1]
    blocks = np.array_split(points, min(num_elements // _SEARCH_CELLS + 1, len(points)))
    ids, distances = zip(
        *(
            _beam_search(centroids, graph, block, beam_width, fanout)
            for block in blocks
        ),
        strict=True,
    )
    return np.vstack(ids), np.vstack(distances)
