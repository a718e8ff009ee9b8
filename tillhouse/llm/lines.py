"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Only built-in expressions are used. Exact duplicates are removed first. Lines long enough for their
edit threshold to scale with length are matched by :mod:`tillhouse.llm.long_lines`. Each shorter
line is indexed by its segments and probes that index with its substrings. Texts are joined only to
the resulting candidate pairs, which are verified with a banded bit-parallel edit distance.

High-frequency segments are never used to generate pairs. Their lines are re-keyed by projecting
the text onto subsets of the alphabet. Large groups that differ in only one short slot, such as a
counter or a date, are matched on the edit patterns of that slot. Other lines are compared with the
earliest line for each key, and only those still unmatched are compared with the remaining earlier
lines, in tiles. None of these strategies misses a match within the threshold.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.balance import tiles
from tillhouse.llm.edit_distance import (
    alphabet_keys,
    common_prefix_length,
    edit_distance,
    edit_patterns,
    segment_keys,
)
from tillhouse.llm.expressions import document_key, let
from tillhouse.llm.long_lines import find_near_duplicate_lines
from tillhouse.plans.joins import Measured, lookup_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

_DIGEST_COLUMNS = ["digest", "second_digest"]
_TRIM_CHARS = " \t\r\n"
# A segment shared by more distinct lines than this is treated as a skewed key.
_MAX_LINES_PER_SEGMENT = 16
# A group with more lines than this is a template if they differ only within a span of _SLOT_CHARS.
_TEMPLATE_LINES = 32
_SLOT_CHARS = 16
_LINES_PER_TILE = 256


def _trimmed(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _explode_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode documents into non-blank lines, with ``line`` ids increasing in ``place`` order.

    Every line has a ``length`` and a 128-bit digest. ``text`` is null for lines shorter than
    ``min_chars``.
    """
    sorted_docs = (
        docs.repartitionByRange("doc")
        .dropDuplicates(["doc"])
        .sortWithinPartitions("doc")
    )
    lines = sorted_docs.select(
        "doc", posexplode(split("text", "\n")).alias("number", "text")
    )
    trimmed = lines.withColumn("text", explode(array(_trimmed(col("text")))))
    return trimmed.filter(col("text") != "").select(
        monotonically_increasing_id().alias("line"),
        struct("doc", "number").alias("place"),
        xxhash64("text").alias("digest"),
        xxhash64(lit(1), "text").alias("second_digest"),
        F.length("text").alias("length"),
        when(F.length("text") >= min_chars, col("text")).alias("text"),
    )


def _find_exact_duplicates(lines: DataFrame, store: Store) -> DataFrame:
    """Return each ``line`` that is an exact duplicate of an earlier one."""
    counts = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("line").alias("first"), count("*").alias("n")
    )
    duplicate_digests = store(counts.filter("n > 1").drop("n"))
    return (
        lookup_join(lines, duplicate_digests, _DIGEST_COLUMNS)
        .filter("line > first")
        .select("line")
    )


def _repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive work, with a fixed count so AQE does not coalesce by size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _later_of_close(pairs: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the later ``line`` of each (``one``, ``other``) pair within ``max_edits``."""
    pair_texts = _repartition_for_parallelism(pairs, "one", "other")
    for side in ("one", "other"):
        side_texts = texts.toDF(side, f"{side}_place", f"{side}_text")
        pair_texts = lookup_join(pair_texts, side_texts, side, keys_from=pairs)
    is_match = edit_distance(col("one_text"), col("other_text"), max_edits) >= 0
    later_line = expr("if(one_place > other_place, one, other)")
    return pair_texts.filter(is_match).select(later_line.alias("line")).distinct()


def _find_template_slots(keyed: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Return each template ``group`` with the character counts ``before`` and ``after`` its slot."""
    large_groups = store(
        keyed.groupBy("group").count().filter(col("count") > _TEMPLATE_LINES)
    )
    members = lookup_join(keyed, large_groups, "group").join(
        texts.drop("first"), "line"
    )
    sort_keys = {
        "text": col("text"),
        "reversed": reverse("text"),
        "length": col("length"),
    }
    bounds = members.groupBy("group").agg(
        *(
            array(F.min(value), F.max(value)).alias(name)
            for name, value in sort_keys.items()
        )
    )
    prefix_len, suffix_len = (
        common_prefix_length(col(name)[0], col(name)[1])
        for name in ("text", "reversed")
    )
    min_remaining, max_remaining = (
        col("length")[index] - col("before") for index in (0, 1)
    )
    slots = bounds.withColumn("before", prefix_len).withColumn(
        "after", least(suffix_len, min_remaining)
    )
    short_slots = slots.filter(max_remaining - col("after") <= _SLOT_CHARS)
    return store(short_slots.select("group", "before", "after"))


def _find_template_pairs(
    template_lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Pair each line with one earlier line that shares an edit pattern of its slot, if any."""
    prefix_len = col("before")
    suffix_len = col("after")
    slot = substr("text", prefix_len + 1, F.length("text") - prefix_len - suffix_len)
    template_hash = xxhash64(left("text", prefix_len), right("text", suffix_len))
    slots = template_lines.select(
        "line", "first", template_hash.alias("frame"), slot.alias("slot")
    )
    patterns = store(
        _repartition_for_parallelism(slots, "line")
        .withColumn("pattern", explode(edit_patterns(col("slot"), max_edits)))
        .select("line", "first", xxhash64("frame", "pattern").alias("key"))
    )
    earliest = F.min(struct("first", "line"))["line"].alias("other")
    first_lines = (
        patterns.groupBy("key").agg(earliest, count("*").alias("n")).filter("n > 1")
    )
    candidates = lookup_join(patterns, store(first_lines.drop("n")), "key").filter(
        "line != other"
    )
    return store(
        candidates.groupBy(col("line").alias("one")).agg(F.min("other").alias("other"))
    )


def _find_duplicates_in_groups(
    keyed: DataFrame,
    known_duplicates: DataFrame,
    texts: DataFrame,
    max_edits: int,
    store: Store,
) -> DataFrame:
    """Return ``known_duplicates`` plus near duplicates of an earlier line in the same ``group``."""
    line_info = struct("first", "line", "length")
    earliest = F.min(line_info).alias("head")
    first_lines = store(
        keyed.groupBy("group").agg(earliest, count("*").alias("n")).filter("n > 1")
    )
    later_lines = lookup_join(keyed, first_lines, "group").filter(
        col("line") != col("head.line")
    )

    def build_candidate_pairs(rows: DataFrame) -> DataFrame:
        length_filtered = rows.filter(
            F.abs(col("length") - col("head.length")) <= max_edits
        )
        return store(
            length_filtered.select("line", "head.line").toDF("one", "other").distinct()
        )

    first_line_pairs = build_candidate_pairs(
        later_lines.join(known_duplicates, "line", "anti")
    )
    duplicates = known_duplicates.union(
        store(_later_of_close(first_line_pairs, texts, max_edits))
    )
    remaining = later_lines.filter("n > 2").select(*keyed.columns)
    sides = remaining.withColumn("left", lit(False)).unionByName(
        remaining.join(duplicates, "line", "anti").withColumn("left", lit(True))
    )
    tiled = tiles(store(sides), "line", lit(1 / _LINES_PER_TILE), store)
    right_side = tiled.filter("NOT left").select("tile", line_info.alias("head"))
    candidates = (
        tiled.filter("left")
        .join(right_side, "tile")
        .filter(col("head.first") < col("first"))
    )
    return duplicates.unionByName(
        _later_of_close(build_candidate_pairs(candidates), texts, max_edits)
    )


def _find_duplicates_in_skewed_groups(
    skewed_lines: DataFrame, texts: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Return the ``skewed_lines`` that are within ``max_edits`` of an earlier line in that set."""
    group = explode(alphabet_keys(col("text"), max_edits)).alias("group")
    members = _repartition_for_parallelism(
        texts.join(skewed_lines, "line", "semi"), "line"
    )
    keyed = store(
        members.select("line", "first", F.length("text").alias("length"), group)
    )
    slots = _find_template_slots(keyed, texts, store)
    if slots.isEmpty():
        return _find_duplicates_in_groups(
            keyed, skewed_lines.limit(0), texts, max_edits, store
        )
    template_lines = (
        lookup_join(keyed, slots, "group").select("line", "before", "after").distinct()
    )
    pairs = _find_template_pairs(template_lines.join(texts, "line"), max_edits, store)
    template_duplicates = store(_later_of_close(pairs, texts, max_edits))
    non_template_lines = store(lookup_join(keyed, slots, "group", "anti"))
    return _find_duplicates_in_groups(
        non_template_lines, template_duplicates, texts, max_edits, store
    )


def _find_near_duplicates(
    short_lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Return each of the distinct ``short_lines`` that is within ``max_edits`` of an earlier one."""
    keys = segment_keys(col("text"), col("length"), max_edits).alias("keys")
    lines = store(short_lines.select("line", col("place").alias("first"), "text", keys))
    index_key = explode(F.slice("keys", 1, max_edits + 1))
    segments = lines.select(index_key.alias("key"), col("line").alias("indexed"))
    probes = lines.select(explode("keys").alias("key"), "line")
    skewed_keys = store(
        segments.groupBy("key").count().filter(col("count") > _MAX_LINES_PER_SEGMENT)
    )

    # Index each skewed key once, with a null line id. This avoids join fan-out and lets adaptive
    # query execution split a key that is probed by many lines.
    index = lookup_join(segments, skewed_keys, "key", "anti").unionByName(
        skewed_keys.select("key"), allowMissingColumns=True
    )
    candidates = probes.join(index, "key").filter(
        ~col("line").eqNullSafe(col("indexed"))
    )
    other_line = when(col("indexed").isNotNull(), greatest("line", "indexed"))
    pairs = store(
        candidates.select(least("line", "indexed"), other_line)
        .toDF("one", "other")
        .distinct()
    )

    candidate_ids = pairs.select(
        explode(array("one", "other")).alias("line")
    ).distinct()
    texts = store(lines.drop("keys").join(candidate_ids, "line"))
    skewed_lines = pairs.filter(col("other").isNull()).select(col("one").alias("line"))
    duplicates = _later_of_close(pairs.dropna(), texts, max_edits)
    if skewed_lines.isEmpty():
        return duplicates
    return duplicates.unionByName(
        _find_duplicates_in_skewed_groups(skewed_lines, texts, max_edits, store)
    ).distinct()


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, edit_percent: int = 5
) -> DataFrame:
    """Return the line numbers to remove and the near-duplicate count for each affected ``doc``."""
    if not 0 <= 2 * max_edits < min_chars:
        raise ValueError("min_chars must be more than twice max_edits")
    if not 0 <= edit_percent <= 20:
        raise ValueError("edit_percent must be from 0 to 20")
    long_line_chars = (
        math.ceil(100 * (max_edits + 1) / edit_percent) if edit_percent else sys.maxsize
    )
    docs = docs.select(document_key().alias("doc"), "text")
    with workspace(docs.sparkSession, "lines") as store:
        lines = store(_explode_lines(docs, min_chars))
        length = col("length")
        exact_duplicates = Measured.stored(_find_exact_duplicates(lines, store), store)
        short_lines = lines.filter(length.between(min_chars, long_line_chars - 1))
        long_lines = lines.filter(
            length >= max(min_chars, long_line_chars - max_edits - 1)
        )
        near_duplicates = _find_near_duplicates(
            lookup_join(short_lines, exact_duplicates, "line", "anti"), max_edits, store
        ).union(
            find_near_duplicate_lines(
                long_lines.select("line", "length", "text"),
                exact_duplicates,
                edit_percent,
                store,
            )
        )
        flagged = near_duplicates.distinct().withColumn("near", lit(True))
        duplicates = store(
            flagged.unionByName(exact_duplicates.table, allowMissingColumns=True)
        )
        duplicates_by_doc = lookup_join(lines, duplicates, "line").groupBy("place.doc")
        line_numbers = sort_array(collect_list("place.number")).alias("removed")
        return checkpoint(
            duplicates_by_doc.agg(
                line_numbers, count("near").cast("int").alias("n_near")
            )
        )


def _remaining_text(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(col("removed").isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def dedupe_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Deduplicate lines across the corpus and report what was removed from each row.

    Return ``doc_id``, the remaining ``text``, ``n_removed``, ``n_near`` and ``removed_lines``.

    Lines are split on ``\\n``, compared after trimming spaces, tabs and ``\\r``, and ordered by
    ``doc_id`` (nulls first) and zero-based position. A line is removed if it is an exact or near
    duplicate of any earlier line, even one that was itself removed. Two lines are near duplicates
    if both have at least ``min_chars`` (default 20) characters and are within the edit threshold:
    ``edit_percent`` (default 5) of the longer line's length, rounded down, or ``max_edits``
    (default 2), whichever is greater. ``n_near`` counts lines removed only as near duplicates.

    Blank lines and null or empty texts are preserved, and lines are never truncated for comparison.
    Duplicate rows are treated as one document and get the same result; different texts with the
    same id are ordered by hash.
    """
    rows = docs.select("doc_id", "text", document_key().alias("doc"))
    removed = coalesce("removed", array())
    return lookup_join(
        rows, _find_lines_to_remove(docs, **settings), "doc", "left"
    ).select(
        "doc_id",
        _remaining_text(col("text")).alias("text"),
        size(removed).alias("n_removed"),
        coalesce("n_near", lit(0)).alias("n_near"),
        removed.alias("removed_lines"),
    )


def drop_duplicate_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Return ``docs`` with the text from :func:`dedupe_lines`, dropping rows that it empties."""
    rows = docs.select(struct("*").alias("row"), document_key().alias("doc"))
    with_removals = lookup_join(
        rows, _find_lines_to_remove(docs, **settings), "doc", "left"
    )
    text = _remaining_text(col("row.text"))
    retained_rows = with_removals.filter(
        col("removed").isNull() | (_trimmed(text) != "")
    )
    return retained_rows.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
