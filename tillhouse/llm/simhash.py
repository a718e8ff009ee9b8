"""SimHash fingerprints of word windows, and an exact Hamming distance index over them.

Uses only built-in expressions that stay inside whole-stage code generation.
"""

from collections import defaultdict
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

# One less than a power of two, so the most significant bit of a vote count gives the majority.
MAX_WINDOW_SIZE = 63

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


def _full_adder(a: Column, b: Column, carry_in: Column) -> tuple[Column, Column]:
    """Return the sum and carry of three bits, for all 64 bit positions in parallel."""
    half_sum = a.bitwiseXOR(b)
    return half_sum.bitwiseXOR(carry_in), a.bitwiseAND(b).bitwiseOR(
        half_sum.bitwiseAND(carry_in)
    )


def fingerprints(windows: DataFrame) -> DataFrame:
    """Replace ``words`` with the ``fingerprint`` of the ``size`` word hashes from index ``start``.

    Each bit is the majority vote of that bit across the hashes. ``size`` must be odd and at most
    :data:`MAX_WINDOW_SIZE`. The 64 counts are bit-sliced and summed by a tree of full adders,
    which takes five operations per word instead of 64; unused inputs cancel in pairs.
    """
    other_columns = [name for name in windows.columns if name != "words"]
    votes = [
        coalesce(when(col("size") > i, get("words", col("start") + i)), lit(-(i % 2)))
        for i in range(MAX_WINDOW_SIZE)
    ]
    wires_by_power = {0: votes}
    while any(len(wires) > 1 for wires in wires_by_power.values()):
        next_level = defaultdict(list)
        for power, wires in wires_by_power.items():
            while len(wires) >= 3:
                total, carry = _full_adder(wires.pop(), wires.pop(), wires.pop())
                next_level[power].append(total)
                next_level[power + 1].append(carry)
            next_level[power] += wires
        named_wires = {
            (p, f"wire_{p}_{i}"): w
            for p, wires in next_level.items()
            for i, w in enumerate(wires)
        }
        windows = windows.select(
            *other_columns,
            *(wire.alias(name) for (_, name), wire in named_wires.items()),
        )
        wires_by_power = {
            power: [col(name) for p, name in named_wires if p == power]
            for power in next_level
        }
    return windows.select(
        *other_columns, wires_by_power[max(wires_by_power)][0].alias("fingerprint")
    )


def _block_key(block: int) -> Column:
    bits = shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
        2**_BLOCK_BITS - 1
    )
    return shiftleft(col("size") * _NUM_BLOCKS + block, _BLOCK_BITS).bitwiseOR(bits)


def probe_keys() -> Column:
    """Return the four lookup keys of a ``fingerprint``, scoped to its window ``size``."""
    return array(*map(_block_key, range(_NUM_BLOCKS)))


def index_keys(radius: int) -> Column:
    """Return index keys for a ``fingerprint``; any other within ``radius`` bits probes at least one.

    The radius is split across the blocks so that at least one block must be within its own radius,
    and each block is indexed under every variant within that radius (Norouzi, Punjani and Fleet,
    "Fast search in Hamming space with multi-index hashing", 2012).
    """

    def enumerate_variants(block: int) -> Column:
        block_radius = (radius - block) // _NUM_BLOCKS
        flips = (
            bits
            for n in range(block_radius + 1)
            for bits in combinations(range(_BLOCK_BITS), n)
        )
        masks = lit([sum(1 << bit for bit in bits) for bits in flips])
        return transform(masks, lambda mask: _block_key(block).bitwiseXOR(mask))

    return concat(*map(enumerate_variants, range(min(_NUM_BLOCKS, radius + 1))))
