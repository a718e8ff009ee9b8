"""Chain exact matches between two texts and align the chains. Positions are word offsets."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.subsequence import lcs_length

# Penalty per word skipped in either text; each matched word scores 1.
_GAP_COST = 0.05
# X-drop threshold: stop extending once the score falls this many edits below the best score.
_X_DROP_EDITS = 4
_NO_CHAIN = (float("-inf"), -1)


class Match(NamedTuple):
    """A run of words that matches exactly between a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """A pair of aligned spans; ``identity`` is the fraction of the longer span that matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries. Updates can only increase a value."""

    def __init__(self, size: int) -> None:
        self._tree = [_NO_CHAIN] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int]:
        best = _NO_CHAIN
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], length: int) -> list[Match]:
    """Merge (text offset, source offset) seeds that overlap or are adjacent on a diagonal."""
    matches = []
    for diagonal, start in sorted(
        (source_start - start, start) for start, source_start in seeds
    ):
        last = matches[-1] if matches else None
        if last and last.source_start - last.start == diagonal and start <= last.end:
            matches[-1] = Match(
                last.start, last.source_start, start + length - last.start
            )
        else:
            matches.append(Match(start, start + diagonal, length))
    return sorted(matches)


def compute_chain_scores(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    The gap cost separates into one term per endpoint, so a single sweep over the text suffices. It
    queries a Fenwick tree, keyed by source position, for the best match preceding in both texts.
    """
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree, scores = MaxFenwickTree(len(matches)), []
    for match in matches:
        while (candidate := matches[pending[-1]]).end <= match.start:
            index = pending.pop()
            value = scores[index][0] + _GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(bisect_right(source_ends, candidate.source_end), (value, index))
        value, predecessor = tree.up_to(bisect_right(source_ends, match.source_start))
        gain = value - _GAP_COST * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def _gap(left: Match, right: Match) -> int:
    return max(right.start - left.end, right.source_start - left.source_end)


def find_collinear_chains(
    matches: Sequence[Match], max_gap: int
) -> Iterator[list[Match]]:
    """Partition sorted matches into chains, best first, splitting at gaps above ``max_gap``."""
    if all(match.source_start == matches[0].source_start for match in matches):
        yield from (
            [match] for match in sorted(matches, key=lambda match: -match.length)
        )
        return
    scores = compute_chain_scores(matches)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index][0]):
        chain = []
        while index in unused and not (
            chain and _gap(matches[index], chain[-1]) > max_gap
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def compute_edit_cost(min_identity: float) -> float:
    """Return the number of matched words needed to offset one edit."""
    return min_identity / max(1 - min_identity, 1e-9)


def _extend_alignment(
    text: Sequence, source: Sequence, edit_cost: float
) -> tuple[int, int, int]:
    """Return the text length, source length and matched word count of the best prefix alignment.

    Each iteration allows one more edit and advances the furthest point on each diagonal past any
    matching words.
    """
    best = (0, 0, 0)
    best_score = 0.0
    frontier = {0: (0, 0)}
    edits = 0
    while frontier:
        next_frontier = {}
        for diagonal, (matched, pos) in frontier.items():
            end = min(len(text), len(source) - diagonal)
            while pos < end and text[pos] == source[pos + diagonal]:
                matched, pos = matched + 1, pos + 1
            score = matched - edit_cost * edits
            if score > best_score:
                best = (pos, pos + diagonal, matched)
                best_score = score
            if pos < end and score > best_score - _X_DROP_EDITS * edit_cost:
                for shift, step in ((0, 1), (-1, 1), (1, 0)):
                    existing = next_frontier.get(diagonal + shift, (0, 0))
                    next_frontier[diagonal + shift] = max(
                        existing, (matched, pos + step)
                    )
        frontier, edits = next_frontier, edits + 1
    return best


def align(
    text: memoryview, source: memoryview, chain: list[Match], min_identity: float
) -> Iterator[Passage]:
    """Align a chain's gaps and extend its ends, splitting at the worst gap if identity is too low.

    Words are passed as memoryviews so that repeatedly slicing a long text is zero-copy.
    """
    edit_cost = compute_edit_cost(min_identity)
    gap_lcs = [
        lcs_length(
            text[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(chain)
    ]
    gap_mismatches = np.array([_gap(*pair) for pair in pairwise(chain)]) - gap_lcs
    lcs_cumsum = list(accumulate(gap_lcs, initial=0))
    match_cumsum = list(accumulate((match.length for match in chain), initial=0))
    stack = [(0, len(chain) - 1)]
    while stack:
        low, high = stack.pop()
        first, last = chain[low], chain[high]
        backward = _extend_alignment(
            text[: first.start][::-1], source[: first.source_start][::-1], edit_cost
        )
        forward = _extend_alignment(
            text[last.end :], source[last.source_end :], edit_cost
        )
        start = first.start - backward[0]
        source_start = first.source_start - backward[1]
        end = last.end + forward[0]
        source_end = last.source_end + forward[1]
        matched = (
            match_cumsum[high + 1]
            - match_cumsum[low]
            + lcs_cumsum[high]
            - lcs_cumsum[low]
        )
        identity = (matched + backward[2] + forward[2]) / max(
            end - start, source_end - source_start
        )
        if identity >= min_identity:
            yield Passage(start, end, source_start, source_end, identity)
        elif low < high:
            split = low + int(gap_mismatches[low:high].argmax())
            stack += (low, split), (split + 1, high)
