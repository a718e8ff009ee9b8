"""Bounded edit distance and blocking keys for similarity joins, as built-in Spark expressions."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_get,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    is_valid_utf8,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import let

# Chunk size and maximum lookahead per chunk, in characters, for greedy alignment.
_PIECE, _DRIFT = 24, 48
# Abort the chunk search after this many consecutive unmatched characters.
_MAX_UNMATCHED_CHARS = 240


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""

    def search(max_length: Column) -> Column:
        def try_step(length: Column, step: Column) -> Column:
            is_equal = left.substr(length + 1, step) == right.substr(length + 1, step)
            return when(
                (step <= max_length - length) & is_equal, length + step
            ).otherwise(length)

        return aggregate(
            lit([1 << power for power in range(30, -1, -1)]), lit(0), try_step
        )

    return let(least(F.length(left), F.length(right)), search)


def _trim_and_reverse(pair: Column) -> Column:
    prefix_length = common_prefix_length(pair[0], pair[1])
    return let(
        prefix_length, lambda n: transform(pair, lambda t: reverse(substr(t, n + 1)))
    )


def _bit_parallel_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute edit distance with the Wu-Manber bit-parallel automaton, banded to ``limit``.

    There is one bit vector per edit count. After ``j`` characters of ``right``, bit ``d`` is set
    if that many edits can turn them into the first ``j + d - limit`` characters of ``left``.
    """

    def advance(vectors: Column, match_mask: Column) -> Column:
        updated = [vectors[0].bitwiseAND(match_mask)]
        for edits in range(1, limit + 1):
            previous = vectors[edits - 1]
            terms = (
                vectors[edits].bitwiseAND(match_mask),
                previous,
                shiftright(previous, 1),
            )
            updated.append(
                reduce(lambda a, b: a.bitwiseOR(b), terms, shiftleft(updated[-1], 1))
            )
        return array(*updated)

    def consume_char(vectors: Column, pos: Column) -> Column:
        match_mask = sum(
            when(get(left, pos + (bit - limit)) == get(right, pos), 1 << bit).otherwise(
                0
            )
            for bit in range(2 * limit + 1)
        )
        next_vectors = let(match_mask, lambda bits: advance(vectors, bits))
        return when(vectors[limit] == 0, vectors).otherwise(next_vectors)

    def extract_distance(vectors: Column) -> Column:
        gap = size(left) - size(right)
        distances = (
            when(bit_get(vectors[n], gap + limit) == 1, n) for n in range(limit + 1)
        )
        return when(F.abs(gap) <= limit, coalesce(*distances))

    initial = lit([((2 << edits) - 1) << limit for edits in range(limit + 1)]).cast(
        "array<bigint>"
    )
    return aggregate(
        transform(right, lambda _, i: i), initial, consume_char, extract_distance
    )


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the character-level Levenshtein distance, or null above ``limit`` (at most 30)."""
    trimmed = let(let(array(left, right), _trim_and_reverse), _trim_and_reverse)
    characters = transform(trimmed, lambda text: array_remove(split(text, ""), ""))
    return let(characters, lambda pair: _bit_parallel_distance(pair[0], pair[1], limit))


def _levenshtein(left: Column, right: Column, limit: Column) -> Column:
    """Return Spark's banded distance, or null above ``limit``. Runtime is quadratic in length."""
    distance = call_function("levenshtein", left, right, limit)
    return let(distance, lambda edits: when(edits >= 0, edits))


def edit_distance_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    """Return an upper bound on the Levenshtein distance, or null if none is found within ``limit``.

    Each chunk of ``left`` is searched for in ``right`` with a bounded lookahead, and only the gaps
    between matched chunks are compared.
    """

    def make_state(edits: Column, unmatched: Column, remaining: Column) -> Column:
        return struct(
            edits.alias("edits"), unmatched.alias("missed"), remaining.alias("rest")
        )

    def consume_chunk(acc: Column, chunk: Column) -> Column:
        edits = acc["edits"]
        unmatched = acc["missed"]
        remaining = acc["rest"]

        def advance(pos: Column) -> Column:
            gap_edits = _levenshtein(unmatched, F.left(remaining, pos - 1), limit)
            total = when((pos == 1) & (unmatched == ""), edits).otherwise(
                edits + gap_edits
            )
            matched = make_state(total, lit(""), substr(remaining, pos + _PIECE))
            return when(pos > 0, matched).otherwise(
                make_state(edits, concat(unmatched, chunk), remaining)
            )

        pos = instr(F.left(remaining, F.length(unmatched) + (_PIECE + _DRIFT)), chunk)
        return when(
            (edits <= limit) & (F.length(unmatched) < _MAX_UNMATCHED_CHARS),
            let(pos, advance),
        )

    def finish(acc: Column) -> Column:
        unmatched = concat(acc["missed"], F.right(left, F.length(left) % _PIECE))
        total = acc["edits"] + _levenshtein(unmatched, acc["rest"], limit)
        return when(
            acc.isNotNull(), let(total, lambda edits: when(edits <= limit, edits))
        )

    chunks = regexp_extract_all(left, lit(f"(?s).{{{_PIECE}}}"), 0)
    bound = aggregate(chunks, make_state(lit(0), lit(""), right), consume_chunk, finish)
    # The regex engine and levenshtein decode invalid UTF-8 differently.
    return when(is_valid_utf8(left), bound)


def trimmed_distance(left: Column, right: Column, limit: Column) -> Column:
    """Return the Levenshtein distance, or null above ``limit``, skipping common affixes."""
    trimmed = let(let(array(left, right), _trim_and_reverse), _trim_and_reverse)
    return let(trimmed, lambda pair: _levenshtein(pair[0], pair[1], limit))


def is_within(left: Column, right: Column, limit: Column) -> Column:
    """Check if the Levenshtein distance is within ``limit``, which may be large and vary by row."""
    exact_distance = trimmed_distance(left, right, limit)
    return coalesce(
        edit_distance_upper_bound(left, right, limit), exact_distance
    ).isNotNull()


def segment_keys(text: Column, length: Column, limit: int) -> Column:
    """Return keys for the ``limit`` + 1 segments of a string, followed by its other probe keys.

    Any ``limit`` edits leave at least one segment intact, so a string's keys include a segment of
    every string of equal or shorter length within ``limit``. Only positions that leave enough edits
    for the segments on both sides are probed (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        indexed_len = length.cast("bigint") - length_diff
        start, end = (
            (indexed_len * i / (limit + 1)).cast("int") for i in (segment, segment + 1)
        )
        return xxhash64(
            indexed_len, lit(segment), text.substr(start + (shift + 1), end - start)
        )

    probes = [
        (length_diff, segment, shift)
        for length_diff in range(limit + 1)
        for segment in range(limit + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= limit - segment
    ]
    probes.sort(key=lambda probe: (probe[0], abs(probe[2])))
    return array(*(build_key(*probe) for probe in probes))


def alphabet_keys(text: Column, limit: int) -> Column:
    """Return blocking keys; strings within ``limit`` share one regardless of edit positions.

    The keys partition the alphabet instead of the string. There are two more character classes than
    the edits can affect, and each key hashes the characters of only two classes. This separates
    strings that fill the same template with different words and therefore share most segments.
    """
    classes = range(2 * limit + 2)

    def hash_class(codes: Column, class_id: Column) -> Column:
        return xxhash64(
            class_id, F.filter(codes, lambda code: code % len(classes) == class_id)
        )

    class_hashes = let(
        transform(split(text, ""), lambda character: F.ascii(character)),
        lambda codes: transform(lit(list(classes)), lambda i: hash_class(codes, i)),
    )
    class_pairs = list(combinations(classes, 2))
    return let(
        class_hashes, lambda h: array(*(xxhash64(h[a], h[b]) for a, b in class_pairs))
    )


def edit_patterns(text: Column, limit: int) -> Column:
    """Return variants of a short string with up to ``limit`` wildcards substituted or inserted.

    Two strings share a pattern if and only if they are within ``limit`` edits. The wildcard is a
    newline, so the input must not contain one.
    """

    def add_wildcard(pattern: Column) -> Column:
        def edit_at(pos: Column) -> Column:
            tails = (substr(pattern, pos + offset) for offset in (1, 2))
            return array(
                *(concat(F.left(pattern, pos), lit("\n"), tail) for tail in tails)
            )

        return flatten(transform(sequence(lit(0), F.length(pattern)), edit_at))

    patterns = array(text)
    for _ in range(limit):
        patterns = array_distinct(flatten(transform(patterns, add_wildcard)))
    return patterns
