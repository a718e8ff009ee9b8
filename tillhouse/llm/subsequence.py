"""Longest common subsequence (LCS) algorithms that use linear memory."""

from collections.abc import Hashable, Sequence
from itertools import accumulate

# Number of items of the second sequence per bit vector.
_STRIP = 4096


def _lcs_prefix_lengths(
    one: Sequence[Hashable], other: Sequence[Hashable]
) -> list[int]:
    """Return the LCS length of ``one`` and each prefix of ``other``.

    Each row of the dynamic programming table is a bit vector (Crochemore et al., 2001), computed
    one strip at a time.
    """
    increments, carries = [], [0] * len(one)
    for start in range(0, len(other), _STRIP):
        strip, match_masks = other[start : start + _STRIP], {}
        for index, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << index
        row = full_mask = (1 << len(strip)) - 1
        for index, item in enumerate(one):
            matched = row & match_masks.get(item, 0)
            total = row + matched + carries[index]
            carries[index], row = (
                total >> len(strip),
                (total | (row - matched)) & full_mask,
            )
        increments += (bit == "0" for bit in reversed(f"{row:0{len(strip)}b}"))
    return list(accumulate(increments, initial=0))


def lcs_length(one: Sequence[Hashable], other: Sequence[Hashable]) -> int:
    """Return the length of a longest common subsequence."""
    return len(one) if one == other else _lcs_prefix_lengths(one, other)[-1]


def lcs_positions(one: Sequence[Hashable], other: Sequence[Hashable]) -> list[int]:
    """Return the positions in ``one`` of an LCS, using Hirschberg's algorithm."""
    if set(one).isdisjoint(other):
        return []
    if len(one) == 1 or one == other:
        return list(range(len(one)))
    middle = len(one) // 2
    prefix_lengths = _lcs_prefix_lengths(one[:middle], other)
    suffix_lengths = _lcs_prefix_lengths(one[middle:][::-1], other[::-1])[::-1]
    split = max(
        range(len(other) + 1), key=lambda pos: prefix_lengths[pos] + suffix_lengths[pos]
    )
    right_positions = lcs_positions(one[middle:], other[split:])
    return lcs_positions(one[:middle], other[:split]) + [
        middle + pos for pos in right_positions
    ]
