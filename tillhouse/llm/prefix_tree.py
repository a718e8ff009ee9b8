"""Jaccard similarity join over one tile of sets, using a prefix tree.

Sets are sorted token arrays. They may omit tokens that occur in no other set, so their true
sizes are passed separately.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A prefix tree node: a token run shared by all sets in its subtree, plus pruning bounds."""

    edge: np.ndarray
    ending: list[int]
    children: list
    longest_rest: int
    smallest_size: int


def _build_subtree(
    paths: Sequence[np.ndarray], sizes: np.ndarray, set_ids: list[int], depth: int
) -> Node:
    """Build the subtree for ``set_ids``, which are sorted by path and share ``depth`` leading tokens."""
    first = paths[set_ids[0]][depth:]
    last = paths[set_ids[-1]][depth:]
    length = min(len(first), len(last))
    mismatches = np.flatnonzero(first[:length] != last[:length])
    split_depth = depth + int(mismatches[0] if len(mismatches) else length)
    longer_ids = [set_id for set_id in set_ids if len(paths[set_id]) > split_depth]
    branches = groupby(longer_ids, lambda set_id: paths[set_id][split_depth])
    return Node(
        first[: split_depth - depth],
        set_ids[: len(set_ids) - len(longer_ids)],
        [
            _build_subtree(paths, sizes, list(branch), split_depth)
            for _, branch in branches
        ],
        max(len(paths[set_id]) for set_id in set_ids) - split_depth,
        int(sizes[set_ids].min()),
    )


def find_similar_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``indexed`` sets with the ``probes`` at least ``min_percent`` similar, and their overlaps.

    All probes traverse the tree together, and each edge's overlap is counted once for the whole
    subtree. A probe is pruned when it or the subtree has too few tokens left to reach the threshold.
    """
    if not len(indexed) or not len(probes):
        return
    tokens, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    paths = np.split(
        ranks, np.cumsum([len(token_set) for token_set in sets[:-1]], dtype=int)
    )
    sorted_ids = sorted(
        indexed.tolist(), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )

    membership = np.zeros((len(tokens), len(probes)), np.uint8)
    for column, probe in enumerate(probes):
        membership[paths[probe], column] = 1
    flat_paths = np.concatenate(
        [i * len(tokens) + paths[probe] for i, probe in enumerate(probes)]
    )
    path_ends = np.cumsum([len(paths[probe]) for probe in probes])

    def meets_threshold(
        overlap: np.ndarray, columns: np.ndarray, size: int
    ) -> np.ndarray:
        return overlap * (100 + min_percent) >= min_percent * (
            sizes[probes[columns]] + size
        )

    root = _build_subtree(paths, sizes, sorted_ids, 0)
    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), int))]
    while stack:
        node, columns, overlap = stack.pop()
        if len(node.edge):
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[columns]
            )
            cursors = np.searchsorted(
                flat_paths, columns * len(tokens) + node.edge[-1], "right"
            )
            max_remaining = np.minimum(path_ends[columns] - cursors, node.longest_rest)
            is_candidate = meets_threshold(
                overlap + max_remaining, columns, node.smallest_size
            )
            columns, overlap = columns[is_candidate], overlap[is_candidate]
        if len(columns):
            for set_id in node.ending:
                is_match = meets_threshold(overlap, columns, sizes[set_id]) & (
                    probes[columns] != set_id
                )
                yield set_id, probes[columns[is_match]], overlap[is_match]
            stack += [(child, columns, overlap) for child in node.children]
