"""Find near-duplicate lines: edit distance to an earlier line within a percentage of the longer.

Candidates come from prefix filtering on segments (q-grams). Segments are ranked by content alone:
first those starting with a space and a long word, then a shorter word, then all others by hash.
Each line selects its segments up to the rank at which the non-overlapping ones outnumber its
allowed edits by two. An edit breaks at most one of those, so in a near-duplicate pair the line with
the lower cutoff has two segments that the other also selected. Moreover, where the running count of
segments minus edits last crosses zero, and again one, a segment is intact and the equally long
suffix after it has at most one edit (Qin and Xiao, "Pigeonring", 2018). Pairs that share two such
segments are verified with a banded edit distance.

Selected segments are shuffled without their text, and a large corpus is processed in several passes
by line length. The join condition rejects pairs whose suffix signatures (``sequel``) or packed
character counts (``tally``) differ too much, so chance matches are not materialised.

Each line is first joined to the earliest postings of its segments and verified against its best
candidate. The remaining postings are grouped into clusters (``family``) of similar lines. A line
that is still unmatched joins a cluster once per segment, regardless of cluster size, and a segment
common in its own cluster (``kin``) is looked up once for all members. The line is then compared
with earlier members in tiles until one matches. These comparisons can be quadratic in cluster size,
but the pairs are never materialised. No match is lost, however the lines are clustered.
"""

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    encode,
    explode,
    expr,
    greatest,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.balance import tiles
from tillhouse.llm.edit_distance import is_within, trimmed_distance
from tillhouse.plans.joins import Measured, lookup_join, tiled_join
from tillhouse.plans.scratch import Store, workspace
from tillhouse.session import session_settings

_FIRST_HOLDERS = 8
# Nearly all pairs in a tile fail the join condition early, so tiles can be large.
_SEGMENTS_PER_TILE = 1024
# To join a cluster, a line needs this many segments whose first posting is the cluster head.
_FAMILY_SEGMENTS = 3
# A segment is looked up once per cluster if at least 1 in N of its unmatched lines contain it.
_JOINT_SHARE = 16
# Maximum lines and characters on each side of a text comparison tile.
_TILE_LINES, _TILE_CHARS = 256, 100_000
# Up to this length, unlikely matches are rejected fastest by comparing the lines in one piece.
_WHOLE_CHARS = 10_000
# Longer lines overflow packed counts: count this many characters in full and trim common affixes.
_LONG_CHARS, _COUNTED = 1000, 64
# A suffix signature packs this many hash bits for each of four substrings after the segment.
_SUFFIX_BITS = 10
# This many of those bits, the lowest or the highest, index a Bloom filter that fits one bigint.
_BLOOM_BITS = 6
# Packed counts hold the low bits of a line's count of each of the most frequent characters.
_TALLIED, _TALLY_BITS = 10, 6
_SAMPLE_LINES, _SAMPLE_CHARS = 1000, 200
# Near-duplicates share at least this many segments, plus one per _CHARS_PER_EXTRA_SEGMENT.
_EXTRA_SEGMENTS = 2
_CHARS_PER_EXTRA_SEGMENT = 500
# Possible cutoff ranks: a negated word length, or the eighths of all other segments to select.
_WORD_RANKS = (-6, -4, 0)
_HASH_RANKS = (2, 4)
_MAX_RANK = 8
# Target segments per index partition. The index is partitioned by key to fit in task memory.
_PART_SEGMENTS = 400_000
_CHARS_PER_SEGMENT = 6
# Above this many partitions, run in several passes, each freeing its shuffle data for the next.
_MOST_PARTS = 64
_NUM_PASSES = 5
_COPARTITIONED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Most cells have one posting, so a group limit before the window costs more than it saves.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}
_LEFT_COLUMNS = ["line", "length", "tally", "at", "sequel"]
_RIGHT_COLUMNS = ["other", "other_length", "other_tally", "other_at", "other_sequel"]
_MATCH_COLUMNS = ["line", "length", "at", "last_at", "times", "family"]
_BYTES_PER_CHAR = 4
_SPACE = " ".encode("utf-32-be")


class _LengthBand(NamedTuple):
    """Pairs whose longer line has ``low`` to ``high`` characters and shorter at least ``least``.

    ``size`` is the band's segment length and ``width`` its grid cell width, in characters.
    """

    least: int
    low: int
    high: int
    size: int
    width: int


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor).cast("int")


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that Spark does not recompute it for each segment."""
    return rows.withColumn(name, explode(array(value)))


def _iter_length_bands(
    min_length: int, max_length: int, percent: int
) -> Iterator[_LengthBand]:
    low = min_length
    while low <= max_length:
        high = 2 * low
        shortest = max(low - low * percent // 100, min_length)
        extra_rate = Fraction(_EXTRA_SEGMENTS, shortest) + Fraction(
            1, _CHARS_PER_EXTRA_SEGMENT
        )
        max_size = 1 // (Fraction(percent, 100 - percent) + extra_rate)
        # Staying below the maximum size leaves a line room to skip ahead to low-rank segments.
        size = min(max_size, (max_size + 14) // 3 + 2)
        yield _LengthBand(
            shortest, low, high, size, 2 * (high * percent // (100 - percent)) + 1
        )
        low = high + 1


def _plan_passes(
    texts: DataFrame, percent: int
) -> Iterator[tuple[list[_LengthBand], int]]:
    """Yield the non-empty bands in batches of similar volume, each with its partition count."""
    min_length, max_length = texts.agg(F.min("length"), F.max("length")).first()
    if min_length is None:
        return
    bands = list(_iter_length_bands(min_length, max_length, percent))
    length = col("length")
    chars = texts.agg(
        *(F.sum(when(length.between(b.least, b.high), length)) for b in bands)
    )
    chars_per_part = _PART_SEGMENTS * _CHARS_PER_SEGMENT
    parts = {
        band: n / chars_per_part
        for band, n in zip(bands, chars.first(), strict=True)
        if n
    }
    max_parts = max(_MOST_PARTS, sum(parts.values()) / _NUM_PASSES)
    batch = []
    batch_parts = 0.0
    for band, band_parts in parts.items():
        if batch and batch_parts + band_parts > max_parts:
            yield batch, math.ceil(batch_parts)
            batch, batch_parts = [], 0.0
        batch = [*batch, band]
        batch_parts = batch_parts + band_parts
    yield batch, math.ceil(batch_parts)


def _slice_chars(start: Column, count: Column) -> Column:
    """Slice characters from ``codes``, whose fixed-width encoding avoids a scan."""
    return col("codes").substr(start * _BYTES_PER_CHAR + 1, count * _BYTES_PER_CHAR)


def _key(start: Column) -> Column:
    """Hash a segment to its join key. Key and cell are 32-bit, so Spark joins them as one long."""
    return F.hash("low", _slice_chars(start, col("size")))


def _suffix_signature(start: Column) -> Column:
    """Pack hashes of the suffix's first half and of its second half at offsets -1, 0 and +1."""
    end = start + col("size")
    half = shiftright(col("size") - 1, 1)
    offsets = end, end + half - 1, end + half, end + half + 1
    hashes = (xxhash64(_slice_chars(offset, half)) for offset in offsets)
    fields = (hashed.bitwiseAND((1 << _SUFFIX_BITS) - 1) for hashed in hashes)
    return sum(shiftleft(field, n * _SUFFIX_BITS) for n, field in enumerate(fields))


def _is_segment_selected(start: Column, rank: Column) -> Column:
    def is_space(offset: int) -> Column:
        return _slice_chars(start + offset, lit(1)) == lit(_SPACE)

    word_checks = ((rank > -n) | ~is_space(n) for n in range(1, 1 - _WORD_RANKS[0]))
    by_hash = (rank > 0) & (pmod(_key(start), lit(_MAX_RANK)) < rank)
    return (is_space(0) & reduce(and_, word_checks)) | by_hash


def _segment_starts() -> Column:
    return sequence(lit(0), col("length") - col("size"))


def _count_non_overlapping(rank: int) -> tuple[Column, Column]:
    """Return the rank clamped to the segment size, and its count of non-overlapping segments."""
    size = col("size")
    if rank <= 0:
        chars = F.least(lit(-rank), size - 1)
        pattern = concat(
            lit("(?s) [^ ]{"), chars, lit("}.{"), size - 1 - chars, lit("}")
        )
        remainder = regexp_replace("text", pattern, lit(""))
        return -chars, _int_div(col("length") - F.length(remainder), size)

    def state(count: Column, next_start: Column) -> Column:
        return struct(count.alias("count"), next_start.alias("free"))

    def step(acc: Column, start: Column) -> Column:
        is_eligible = (start >= acc["free"]) & _is_segment_selected(start, lit(rank))
        return when(is_eligible, state(acc["count"] + 1, start + size)).otherwise(acc)

    return lit(rank), aggregate(_segment_starts(), state(lit(0), lit(0)), step)["count"]


def _max_edit_distance(percent: int) -> Column:
    """Return the largest possible edit distance between a line and any near-duplicate of it."""
    return _int_div(col("length").cast("bigint") * percent, lit(100 - percent))


def _spare(length: Column) -> Column:
    return _int_div(length, lit(_CHARS_PER_EXTRA_SEGMENT)) + _EXTRA_SEGMENTS


def _most_frequent_chars(texts: DataFrame) -> list[str]:
    """Return the characters to count, most frequent first. Any work; frequent ones prune best."""
    sample = (
        texts.select(substring("text", 1, _SAMPLE_CHARS)).limit(_SAMPLE_LINES).collect()
    )
    return [
        char
        for char, _ in Counter("".join(row[0] for row in sample)).most_common(_COUNTED)
    ]


def _count_char(sign: Column) -> Column:
    removed_bytes = octet_length("text") - octet_length(replace("text", sign))
    return _int_div(removed_bytes, octet_length(sign)).cast("bigint")


def _packed_char_counts(chars: list[str]) -> Column:
    """Pack the low bits of the character counts of ``text`` into one bigint."""
    fields = (_count_char(lit(char)) % (1 << _TALLY_BITS) for char in chars[:_TALLIED])
    return sum(shiftleft(field, n * _TALLY_BITS) for n, field in enumerate(fields))


def _full_char_counts(chars: list[str]) -> Column:
    """Count characters in a long ``text``. Skip invalid UTF-8, where an edit can alter 3+ counts."""
    is_countable = (col("length") > _LONG_CHARS) & is_valid_utf8("text")
    return when(is_countable, transform(lit(chars), _count_char))


def _build_segments(
    texts: DataFrame, bands: list[_LengthBand], percent: int
) -> DataFrame:
    """Return the ``key`` and offset ``at`` of the segments each line selects in each band."""
    structs = (
        struct(*(lit(n).alias(name) for name, n in b._asdict().items())) for b in bands
    )
    banded = texts.select("*", inline(array(*structs))).filter(
        "length BETWEEN least AND high"
    )
    needed = _max_edit_distance(percent) + _spare(col("length"))
    counts = map(_count_non_overlapping, _WORD_RANKS + _HASH_RANKS)
    rank = coalesce(
        *(when(count >= needed, rank) for rank, count in counts), lit(_MAX_RANK)
    )
    encoded = _with_column_evaluated_once(banded, "codes", encode("text", "UTF-32"))
    return (
        _with_column_evaluated_once(encoded, "rank", rank)
        .withColumn("at", explode(_segment_starts()))
        .filter(_is_segment_selected(col("at"), col("rank")))
        .withColumn("sequel", _suffix_signature(col("at")))
        .select(_key(col("at")).alias("key"), *_LEFT_COLUMNS, "width")
    )


def _limit(percent: int) -> Column:
    return _int_div(
        greatest("length", "other_length").cast("bigint") * percent, lit(100)
    )


def _packed_counts_within_limit(percent: int) -> Column:
    """Filter on packed counts: an edit changes two counts by one, or one count and the length."""
    half = 1 << (_TALLY_BITS - 1)

    def count_diff(field: int) -> Column:
        left, right = (
            shiftright(side, field * _TALLY_BITS) for side in ("tally", "other_tally")
        )
        return F.abs((left - right + half).bitwiseAND(2 * half - 1) - half)

    length_diff = F.abs(col("length") - col("other_length"))
    return sum(map(count_diff, range(_TALLIED)), length_diff) <= 2 * _limit(percent)


def _full_counts_exceed_limit(percent: int) -> Column:
    """Check if full counts exceed the bound used for packed counts; null if a line has none."""
    diffs = zip_with("counts", "other_counts", lambda left, right: F.abs(left - right))
    length_diff = F.abs(col("length") - col("other_length")).cast("bigint")
    return aggregate(diffs, length_diff, lambda acc, diff: acc + diff) > 2 * _limit(
        percent
    )


def _suffixes_match() -> Column:
    """Compare signatures: one edit preserves the first half, or the second shifted by up to one."""

    def fields_equal(field: int, other_field: int) -> Column:
        left = shiftright("sequel", field * _SUFFIX_BITS)
        right = shiftright("other_sequel", other_field * _SUFFIX_BITS)
        return left.bitwiseXOR(right).bitwiseAND((1 << _SUFFIX_BITS) - 1) == 0

    return reduce(
        or_, (fields_equal(2, shifted) for shifted in (1, 2, 3)), fields_equal(0, 0)
    )


def _bloom_may_contain_suffix() -> Column:
    """Check with Bloom filters whether an earlier posting in the ``cell`` may match the suffix."""
    earlier = (
        Window.partitionBy("cell")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def mask(field: int, offset: int) -> Column:
        position = shiftright("sequel", field * _SUFFIX_BITS + offset) % (
            1 << _BLOOM_BITS
        )
        return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))

    def may_contain(field: int, other_fields: list[int], offset: int) -> Column:
        bits = reduce(
            lambda a, b: a.bitwiseOR(b), (mask(other, offset) for other in other_fields)
        )
        bloom_filter = bit_or(when(col("own"), bits)).over(earlier)
        return bloom_filter.bitwiseAND(mask(field, offset)) != 0

    halves = [(0, [0]), (2, [1, 2, 3])]
    high_offset = _SUFFIX_BITS - _BLOOM_BITS
    return reduce(
        or_,
        (may_contain(*half, 0) & may_contain(*half, high_offset) for half in halves),
    )


def _is_candidate_pair(percent: int, slack: Column | int = 0) -> Column:
    """Check that ``other`` is earlier and passes the suffix, position and count filters."""
    shift = col("at") - col("other_at")
    length_diff = col("length") - col("other_length")
    return (
        (col("other") < col("line"))
        & _suffixes_match()
        & (F.abs(shift) + F.abs(length_diff - shift) <= _limit(percent) + slack)
        & _packed_counts_within_limit(percent)
    )


def _cell_coordinates(shift: Column) -> list[Column]:
    """Return a segment's grid cell from the sum and difference of the lengths on either side."""
    axes = col("length"), 2 * col("at") - col("length")
    return [_int_div(axis + shift, col("width")) for axis in axes]


def _build_postings(segments: DataFrame) -> DataFrame:
    cell = F.hash("key", *_cell_coordinates(lit(0)))
    return segments.select("key", cell, *_LEFT_COLUMNS).toDF(
        "key", "cell", *_RIGHT_COLUMNS
    )


def _build_probes(segments: DataFrame, percent: int) -> DataFrame:
    """Replicate each segment to every ``cell`` where a near-duplicate could have it (up to 2x2)."""
    lower = _cell_coordinates(-_max_edit_distance(percent))
    upper = _cell_coordinates(_max_edit_distance(percent))
    steps = [bit_get("corner", lit(axis)) for axis in (0, 1)]
    row, column = (low + step for low, step in zip(lower, steps, strict=True))
    return (
        segments.withColumn("corner", explode(lit([0, 1, 2, 3])))
        .filter((row <= upper[0]) & (column <= upper[1]))
        .select(*segments.columns, F.hash("key", row, column).alias("cell"))
    )


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _first_hits(
    segments: DataFrame, parts: int, percent: int, store: Store
) -> DataFrame:
    """Join each line to the earliest postings of its segments.

    If a cell has more postings, an overflow row pairs the line with the first one. It records the
    ``cell`` and, in ``own``, whether the line's segment is itself posted there.
    """
    partitioned = segments.repartition(
        max(parts, _num_shuffle_partitions(segments)), "key"
    )
    window = Window.partitionBy("cell", "key").orderBy("other", "other_at")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank_cols = {
        "turn": row_number().over(running),
        "head": F.min("other").over(running),
    }
    index = (
        _build_postings(partitioned)
        .withColumns(rank_cols)
        .filter(col("turn") <= _FIRST_HOLDERS + 1)
    )
    joined = _build_probes(partitioned, percent).join(
        index.hint("shuffle_hash"), ["key", "cell"]
    )
    overflow = col("turn") > _FIRST_HOLDERS
    hits = joined.filter(
        when(overflow, expr("other <= line")).otherwise(_is_candidate_pair(percent))
    )
    is_own_cell = col("cell") == F.hash("key", *_cell_coordinates(lit(0)))
    hits = hits.select(
        "line",
        "length",
        "at",
        when(overflow, col("head")).otherwise(col("other")).alias("other"),
        (overflow & is_own_cell).alias("own"),
        when(overflow, xxhash64("key", "cell")).alias("cell"),
        *(when(overflow, col(name)).alias(name) for name in ("tally", "sequel")),
    )
    with session_settings(segments.sparkSession, _COPARTITIONED_JOIN_CONF):
        return store(hits)


def _direct_hits(hits: DataFrame) -> DataFrame:
    """Return the hits on the earliest postings, each counting as one segment."""
    return hits.filter("cell IS NULL").withColumns(
        {"last_at": col("at"), "times": lit(1)}
    )


def _position_bounds() -> list[Column]:
    return [F.min("at").alias("at"), F.max("last_at").alias("last_at")]


def _multi_posting_hits(overflow_hits: DataFrame) -> DataFrame:
    """Keep hits that may match a later posting, merging repeats into ``times`` and ``last_at``."""
    grouped = overflow_hits.groupBy("cell", "line", "length", "tally", "sequel", "kin")
    bounds = F.min("at").alias("at"), F.max("at").alias("last_at")
    merged = grouped.agg(
        *bounds, F.count("*").alias("times"), F.max("own").alias("own")
    )
    return (
        merged.withColumn("held", _bloom_may_contain_suffix())
        .filter("held")
        .drop("held", "own")
    )


def _candidate_pairs(hits: DataFrame, candidate_col: str, percent: int) -> DataFrame:
    """Return the pairs of ``line`` and ``candidate_col`` with enough ``shared`` segments."""
    min_shared = _spare(col("length") - _max_edit_distance(percent)).alias("spare")
    overlaps = hits.groupBy("line", candidate_col, min_shared).agg(
        F.sum("times").alias("shared"), (F.min("at") < F.max("last_at")).alias("apart")
    )
    return overlaps.filter("apart AND shared >= spare").drop("apart", "spare")


def _close(
    pairs: DataFrame, texts: DataFrame, counts: Column, percent: int, store: Store
) -> Measured:
    """Return each ``line`` within the edit distance limit of its single candidate, ``other``."""
    line_ids = store(
        pairs.select(explode(array("line", "other")).alias("line")).distinct()
    )
    with_counts = lookup_join(texts, line_ids, "line", "semi").withColumn(
        "counts", counts
    )
    text_lookup = Measured.stored(with_counts, store)
    joined = pairs.repartition(_num_shuffle_partitions(pairs), "line")
    for columns in (
        ("other", "other_length", "other_text", "other_counts"),
        with_counts.columns,
    ):
        joined = lookup_join(
            joined, text_lookup.named(*columns), columns[0], keys_from=pairs
        )
    within_limit = is_within(col("text"), col("other_text"), _limit(percent))
    is_match = when(_full_counts_exceed_limit(percent), False).otherwise(within_limit)
    return Measured.stored(joined.filter(is_match).select("line"), store)


def _assign_clusters(hits: DataFrame) -> DataFrame:
    """Assign each overflow line (``other``) to the ``family`` whose head shares most segments."""
    overlaps = hits.filter("own").groupBy("line", "other").count()
    heads = overlaps.filter(col("count") >= _FAMILY_SEGMENTS).groupBy("line")
    return heads.agg(F.max(struct("count", "other"))["other"]).toDF("other", "family")


def _with_cluster(rows: DataFrame, clusters: Measured) -> DataFrame:
    """Add the cluster of ``other``. An unassigned line heads its own, possibly a singleton."""
    joined = lookup_join(rows, clusters, "other", "left")
    return joined.withColumn("family", coalesce("family", "other"))


def _cluster_postings(overflow_hits: DataFrame) -> DataFrame:
    """Aggregate postings to one per cluster and cell.

    Packed counts and suffix signature are null where members differ, and ``slack`` covers the
    range of their positions.
    """

    def value_range(name: str) -> Column:
        return (F.max(name) - F.min(name)).cast("bigint")

    def value_if_constant(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(name)

    postings = overflow_hits.filter("own").select(
        "cell", coalesce("kin", "line"), *_LEFT_COLUMNS
    )
    by_cluster = postings.toDF("cell", "family", *_RIGHT_COLUMNS).groupBy(
        "cell", "family"
    )
    return by_cluster.agg(
        F.min("other").alias("other"),
        *(F.max(name).alias(name) for name in ("other_length", "other_at")),
        *map(value_if_constant, ("other_tally", "other_sequel")),
        (value_range("other_length") + 2 * value_range("other_at")).alias("slack"),
    )


def _per_segment_hits(
    probes: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Join each probe segment to the clusters that may contain a near-duplicate sharing it."""
    slack = col("slack") + 2 * (col("last_at") - col("at"))
    is_candidate = coalesce(_is_candidate_pair(percent, slack), lit(True))
    return (
        tiled_join(probes, postings, ["cell"], _SEGMENTS_PER_TILE)
        .filter(is_candidate)
        .select(*_MATCH_COLUMNS)
    )


def _shared_segment_hits(
    shared: DataFrame, lines: DataFrame, postings: DataFrame, store: Store
) -> DataFrame:
    """Pair each line once with every cluster that has ``shared`` segments of its own cluster."""
    joined = tiled_join(shared, postings, ["cell"], _SEGMENTS_PER_TILE)
    by_cluster = joined.filter(coalesce(_suffixes_match(), lit(True))).groupBy(
        "kin", "family"
    )
    totals = by_cluster.agg(
        F.min("other").alias("other"),
        *_position_bounds(),
        F.sum("times").alias("times"),
    )
    line_hits = tiled_join(lines, store(totals), ["kin"], _SEGMENTS_PER_TILE)
    return line_hits.filter("other < line").select(*_MATCH_COLUMNS)


def _cluster_hits(
    probes: DataFrame, postings: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Join the lines in ``probes`` to the clusters they hit. ``kin`` is a line's own cluster."""
    segment_cols = ["cell", "sequel", "kin"]
    num_lines = col("users")
    lines = store(probes.select("line", "length", "kin").dropna().distinct())
    usage = probes.groupBy(*segment_cols).agg(
        F.count("*").alias("users"), *_position_bounds(), F.max("times").alias("times")
    )
    frequent = usage.filter(num_lines > _FIRST_HOLDERS).join(
        lines.groupBy("kin").count(), "kin"
    )
    shared = Measured.stored(
        frequent.filter(num_lines * _JOINT_SHARE >= col("count")), store
    )
    if not shared.size:
        return _per_segment_hits(probes, postings, percent)
    remaining = store(lookup_join(probes, shared, segment_cols, "anti"))
    shared_hits = _shared_segment_hits(shared.table, lines, postings, store)
    return shared_hits.union(_per_segment_hits(remaining, postings, percent))


def _cluster_candidate_pairs(
    hits: DataFrame, clusters: Measured, matched: Measured, percent: int, store: Store
) -> DataFrame:
    """Pair each ``line`` not yet ``matched`` with every ``family`` that may contain a match."""
    all_hits = _with_cluster(
        lookup_join(_direct_hits(hits), matched, "line", "anti"), clusters
    ).select(*_MATCH_COLUMNS)
    overflow = hits.filter("cell IS NOT NULL")
    clustered = lookup_join(overflow, clusters.named("line", "kin"), "line", "left")
    with workspace(hits.sparkSession, "crowds") as temp_store:
        unmatched = lookup_join(
            _multi_posting_hits(clustered), matched, "line", "anti", keys_from=overflow
        )
        probes = Measured.stored(unmatched, temp_store)
        if probes.size:
            postings = temp_store(_cluster_postings(clustered))
            all_hits = all_hits.union(
                _cluster_hits(probes.table, postings, percent, temp_store)
            )
        return store(_candidate_pairs(all_hits, "family", percent).drop("shared"))


def _build_comparison_groups(
    pairs: DataFrame, clusters: Measured, compared: DataFrame, store: Store
) -> DataFrame:
    """Build a ``group`` per cluster from its members and its probing lines, flagged ``left``."""
    probes = pairs.join(compared.toDF("line", "tried"), "line", "left")
    heads = Measured.stored(pairs.select("family").distinct(), store)
    members = lookup_join(clusters.table, heads, "family").select("family", "other")
    members = members.union(heads.table.select("family", "family")).toDF(
        "family", "line"
    )
    groups = probes.withColumn("left", lit(True)).unionByName(
        members.distinct().withColumn("left", lit(False)), allowMissingColumns=True
    )
    return store(groups.withColumnRenamed("family", "group"))


def _find_matches_in_groups(
    groups: DataFrame, texts: Measured, percent: int, store: Store
) -> DataFrame:
    """Return each ``left`` line that is a near-duplicate of an earlier member of its ``group``."""
    weight = greatest(lit(1 / _TILE_LINES), col("length") / _TILE_CHARS)
    tiled = tiles(store(lookup_join(groups, texts, "line")), "line", weight, store)
    probes, members = (
        tiled.filter(side).repartition(_num_shuffle_partitions(groups), "tile")
        for side in ("left", "NOT left")
    )
    candidates = members.select(
        "tile", "line", "length", "tally", "counts", "text"
    ).toDF(
        "other_tile",
        "other",
        "other_length",
        "other_tally",
        "other_counts",
        "other_text",
    )
    distance_args = col("text"), col("other_text"), _limit(percent)
    is_candidate = (
        expr("other < line AND NOT other <=> tried")
        & (F.abs(col("length") - col("other_length")) <= _limit(percent))
        & _packed_counts_within_limit(percent)
    )
    is_match = (
        when(~is_candidate, False)
        .when(
            col("length") <= _LONG_CHARS,
            call_function("levenshtein", *distance_args) >= 0,
        )
        .when(_full_counts_exceed_limit(percent), False)
        .when(
            col("length") <= _WHOLE_CHARS, trimmed_distance(*distance_args).isNotNull()
        )
        .otherwise(is_within(*distance_args))
    )
    matches = probes.join(
        candidates.hint("merge"), expr("tile = other_tile") & is_match, "semi"
    )
    return store(matches.select("line").distinct())


def find_near_duplicate_lines(
    texts: DataFrame, duplicates: Measured, percent: int, store: Store
) -> DataFrame:
    """Return each ``line`` whose edit distance to a lower one is within ``percent`` of the longer.

    ``texts`` is a stored table of ``line``, ``length`` and ``text``. ``duplicates`` are excluded.
    """
    passes = list(_plan_passes(texts, percent))
    if not passes:
        return texts.select("line")
    chars = _most_frequent_chars(texts)
    pass_hits = []
    packed_counts = _packed_char_counts(chars)
    counts = _full_char_counts(chars)
    for bands, parts in passes:
        in_range = texts.filter(col("length").between(bands[0].least, bands[-1].high))
        pass_texts = _with_column_evaluated_once(
            lookup_join(in_range, duplicates, "line", "anti"), "tally", packed_counts
        )
        pass_hits.append(
            _first_hits(
                _build_segments(pass_texts, bands, percent), parts, percent, store
            )
        )
    hits = reduce(DataFrame.union, pass_hits)
    best_candidate = F.min(struct(-col("shared"), "other"))["other"].alias("other")
    direct_pairs = _candidate_pairs(_direct_hits(hits), "other", percent)
    best_pairs = store(direct_pairs.groupBy("line").agg(best_candidate))
    matched = _close(best_pairs, texts, counts, percent, store)

    clusters = Measured.stored(_assign_clusters(hits), store)
    pairs = _cluster_candidate_pairs(hits, clusters, matched, percent, store)
    if pairs.isEmpty():
        return matched.table
    groups = _build_comparison_groups(pairs, clusters, best_pairs, store)
    line_ids = Measured.stored(groups.select("line").distinct(), store)
    group_texts = lookup_join(texts, line_ids, "line", "semi")
    with_counts = Measured.stored(
        group_texts.withColumns({"tally": packed_counts, "counts": counts}), store
    )
    cluster_matches = _find_matches_in_groups(groups, with_counts, percent, store)
    return matched.table.union(cluster_matches)
