"""Test line deduplication against brute force, using synthetic lines and typos."""

import io
import random
from contextlib import redirect_stdout
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    expr,
    greatest,
    levenshtein,
    lit,
    nullif,
    raise_error,
    when,
)

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    run_with_both_plans,
    documents,
    random_text,
    sample_rows,
    table,
    words,
)
from tillhouse.llm import edit_distance, lines, long_lines, queries


def apply_random_edits(text, num_edits, rng, alphabet="abñ🙂"):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@cache
def letters(text):
    return np.bincount([ord(character) % 128 for character in text], minlength=128)


def within(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    left_counts = letters(left)
    right_counts = letters(right)
    if abs(left_counts - right_counts).sum() > 2 * max_edits:
        return False
    frontier = {0: 0}
    for _ in range(max_edits + 1):
        next_frontier = {}
        for diagonal, pos in frontier.items():
            while (
                pos < len(left)
                and pos + diagonal < len(right)
                and left[pos] == right[pos + diagonal]
            ):
                pos += 1
            if pos >= len(left) and pos + diagonal >= len(right):
                return True
            for delta, step in ((0, 1), (-1, 1), (1, 0)):
                next_frontier[diagonal + delta] = max(
                    next_frontier.get(diagonal + delta, 0), pos + step
                )
        frontier = next_frontier
    return False


def is_near_duplicate(left, right):
    return within(left, right, max(2, len(left) // 20, len(right) // 20))


def brute_force(rows):
    seen, by_length, results = set(), {}, {}
    for id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        kept_lines = []
        removed_indices = []
        near_count = 0
        for line_index, raw_line in enumerate((text or "").split("\n")):
            line = raw_line.strip(" \t\r")
            length_deltas = range(-2 - len(line) // 10, 3 + len(line) // 10)
            candidates = (
                other
                for delta in length_deltas
                for other in by_length.get(len(line) + delta, ())
            )
            match_flags = (is_near_duplicate(line, other) for other in candidates)
            is_near = line not in seen and len(line) >= 20 and any(match_flags)
            if line and (is_near or line in seen):
                removed_indices.append(line_index)
            else:
                kept_lines.append(raw_line)
            near_count += is_near
            seen.add(line)
            if len(line) >= 20:
                by_length.setdefault(len(line), set()).add(line)
        results[id, text] = (
            id,
            text and "\n".join(kept_lines),
            len(removed_indices),
            near_count,
            removed_indices,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_distances_and_keys_agree_with_levenshtein(spark, limit):
    rng = random.Random(limit)
    lengths = rng.choices([0, 1, 3, 9, 30, 200], k=1500)
    texts = ["".join(rng.choices("abñ🙂", k=length)) for length in lengths]
    rows = [(text, apply_random_edits(text, rng.randrange(6), rng)) for text in texts]
    left, right = col("one"), col("other")
    expected = nullif(levenshtein(left, right, limit), lit(-1))
    pairs_df = table(
        spark, rows + [row[::-1] for row in rows], one=pa.string(), other=pa.string()
    )
    assert pairs_df.filter(
        ~edit_distance.edit_distance(left, right, limit).eqNullSafe(expected)
    ).isEmpty()

    index_keys, probe_keys = (
        edit_distance.segment_keys(t, F.length(t), limit) for t in (left, right)
    )
    alphabet_keys = (edit_distance.alphabet_keys(side, limit) for side in (left, right))
    keys_overlap = arrays_overlap(
        F.slice(index_keys, 1, limit + 1), probe_keys
    ) & arrays_overlap(*alphabet_keys)
    similar_df = pairs_df.filter(
        expected.isNotNull() & F.length(left).between(2 * limit + 1, F.length(right))
    )
    assert_rows_equal(similar_df.select(keys_overlap).distinct(), [(True,)])


def test_per_row_edit_limit_agrees_with_levenshtein(spark):
    rng = random.Random(2)
    texts = [random_text(rng.randrange(120), n) for n in range(200)]
    texts += ["".join(rng.choices("a\r🙂", k=rng.randrange(300))) for _ in range(100)]
    rows = [
        (text, apply_random_edits(text, rng.randrange(30), rng))
        for text in ["", "ab" * 99, *texts]
    ]
    rows += [(text, text[300:]) for text in texts[:20]]
    pairs_df = table(
        spark, rows + [row[::-1] for row in rows], one=pa.string(), other=pa.string()
    )
    left, right, edits, limit = map(col, ["one", "other", "edits", "limit"])
    limits_df = pairs_df.select(
        left, right, levenshtein(left, right).alias("edits")
    ).withColumn("limit", explode(array(greatest(edits - 1, lit(0)), edits, edits + 5)))
    is_correct = edit_distance.is_within(left, right, limit) == (edits <= limit)
    assert_rows_equal(limits_df.select(is_correct).distinct(), [(True,)])


def test_edit_distance_upper_bound_is_exact_for_scattered_insertions(spark):
    original = words(1000, 3)
    edited = [
        word if pos % 50 else f"{word} inserted" for pos, word in enumerate(original)
    ]
    rows = [
        (" ".join(original), " ".join(edited)),
        (" ".join(edited), " ".join(original)),
    ]
    pairs_df = table(spark, rows, one=pa.string(), other=pa.string())
    upper_bound = edit_distance.edit_distance_upper_bound(
        col("one"), col("other"), lit(200)
    )
    assert_rows_equal(pairs_df.select(upper_bound), [(20 * len(" inserted"),)] * 2)


def test_dedupe_matches_brute_force_with_skew_chains_and_edge_cases(spark):
    rng = random.Random(1)
    template = random_text(9, 0)
    all_lines = [
        apply_random_edits(random_text(6, n % 40), rng.randrange(4), rng)
        for n in range(300)
    ]
    all_lines += [f"{template} {word} {template}" for word in words(300, 1)]
    all_lines += [
        apply_random_edits(template, rng.randrange(1, 5), rng) for _ in range(300)
    ]
    all_lines += [
        f"Order number {rng.randrange(10**6):06} is on its way" for _ in range(600)
    ]
    all_lines += ["", "  ", "Yes", "Yet", " Yes\r", "x" * 19, "x" * 20, "x" * 22] * 3
    all_lines += ["hot line"] * 700
    rng.shuffle(all_lines)
    long_line = random_text(20_000, 2)
    rows = [(n, "\n".join(all_lines[n::300])) for n in range(300)]
    rows += [
        (None, "Yes"),
        (301, None),
        (302, ""),
        (303, long_line),
        (304, f"x{long_line}y\nend"),
        *rows[:3],
    ]
    expected = brute_force(rows)
    assert sum(row[3] for row in expected) > 300
    for actual in run_with_both_plans(
        spark, lambda s: collect_rows(lines.dedupe_lines(documents(s, rows)))
    ):
        assert_rows_equal(actual, expected)


@pytest.mark.parametrize("most_parts", [0, 1000])
def test_edit_limit_scales_with_longer_line(spark, monkeypatch, most_parts):
    monkeypatch.setattr(long_lines, "_PART_SEGMENTS", 100)
    monkeypatch.setattr(long_lines, "_MOST_PARTS", most_parts)
    cases = []
    for replaced_positions in ({20}, {10, 40}):
        original = words(70, len(replaced_positions))
        edited = [
            "changed" if pos in replaced_positions else word
            for pos, word in enumerate(original)
        ]
        cases += [(" ".join(original), 0), (" ".join(edited), 1)]
    for length in (59, 60, 79, 80, 213, 1000):
        for extra_edits in (0, 1):
            for replacement, order in (("🙂", 1), ("", 1), ("", -1)):
                text = random_text(length, len(cases)).replace(" ", "_")[:length]
                num_edits = length // 20 + extra_edits
                positions = {n * length // num_edits for n in range(num_edits)}
                edited = "".join(
                    replacement if pos in positions else c for pos, c in enumerate(text)
                )
                cases += zip((text, edited)[::order], (0, 1 - extra_edits), strict=True)
    # The last line and its source share only segments that also occur in thirty earlier lines.
    prefix = random_text(60, 900)[:140]
    suffixes = [chr(0x4E00 + n) * 60 for n in range(31)]
    cases += [(prefix + suffix, 0) for suffix in suffixes] + [
        (prefix + (suffixes[-1][:9] + "!") * 6, 1)
    ]
    result_df = lines.dedupe_lines(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_near"),
        [(n, case[1]) for n, case in enumerate(cases)],
    )


def test_numbered_lines_need_few_comparisons_per_line(spark, monkeypatch):
    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = lines._later_of_close
    monkeypatch.setattr(lines, "_later_of_close", verify_spy)
    rows = [(n, f"You are visitor {n} of this little site") for n in range(5000)]
    assert_rows_equal(
        lines.drop_duplicate_lines(documents(spark, rows)).select("doc_id"), [(0,)]
    )
    assert sum(pair_counts) < 5 * len(rows)


def count_skewed_join_rows(spark, monkeypatch, texts):
    """Verify the deduplication result and return the row count of the joins on skewed segments."""

    def tiled_join_spy(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    row_counts = []
    original_join = long_lines.tiled_join
    rows = list(enumerate(texts))
    monkeypatch.setattr(long_lines, "tiled_join", tiled_join_spy)
    expected = brute_force(rows)
    assert 0 < sum(row[3] for row in expected) < len(rows) / 2
    assert_rows_equal(lines.dedupe_lines(documents(spark, rows)), expected)
    return sum(row_counts)


def test_variants_just_over_edit_limit_share_segment_lookups(spark, monkeypatch):
    def replace_random_span(text, char, count):
        pos = rng.randrange(len(text) - count)
        return text[:pos] + char * count + text[pos + count :]

    rng = random.Random(4)
    original = random_text(100, 4)[:500] + "."
    non_duplicates = [
        replace_random_span(original, chr(0x4E00 + n), 26) for n in range(300)
    ]
    near_duplicates = [
        replace_random_span(text, "!", 25) for text in rng.sample(non_duplicates, 30)
    ]
    texts = [original, *non_duplicates, *near_duplicates]
    assert 0 < count_skewed_join_rows(spark, monkeypatch, texts) < 20 * len(texts)


def test_repeated_word_is_looked_up_once_per_line_and_cell(spark, monkeypatch):
    non_duplicates = [chr(0x4E00 + n) * 200 + " la" * 600 for n in range(20)]
    texts = [
        *non_duplicates,
        non_duplicates[-1][:100] + "!" * 100 + non_duplicates[-1][200:],
    ]
    assert 0 < count_skewed_join_rows(spark, monkeypatch, texts) < 100 * len(texts)


def test_frequent_line_lookup_avoids_window_over_skewed_segments(
    spark, monkeypatch, as_if_large
):
    def lookup_join_spy(rows, lookup, on, how="inner", keys_from=None):
        with redirect_stdout(plans):
            (rows if keys_from is None else keys_from).explain()
        return original_join(rows, lookup, on, how, keys_from)

    plans = io.StringIO()
    original_join = long_lines.lookup_join
    monkeypatch.setattr(long_lines, "lookup_join", lookup_join_spy)
    non_duplicates = [
        random_text(60, 900)[:140] + chr(0x4E00 + n) * 60 for n in range(20)
    ]
    assert (
        count_skewed_join_rows(
            spark, monkeypatch, [*non_duplicates, non_duplicates[-1] + "!"]
        )
        > 0
    )
    assert "Scan" in plans.getvalue() and "Window" not in plans.getvalue()


def test_character_count_filter_prunes_dissimilar_long_lines(spark, monkeypatch):
    def fail_if_compared(left, right, limit):
        return when(left != right, raise_error(lit("compared"))).otherwise(True)

    for name in ("is_within", "trimmed_distance"):
        monkeypatch.setattr(long_lines, name, fail_if_compared, raising=False)
    rows = [
        (n, random_text(300, 5) + char * 320)
        for n, char in enumerate("abcdefghijklmnop")
    ]
    rows += [(100, "abcdefghijklmnop" * 12)]
    assert lines.dedupe_lines(documents(spark, rows)).filter("n_removed > 0").isEmpty()


def test_character_count_filter_keeps_long_line_pairs_at_edit_limit(spark):
    suffix = random_text(600, 6)[:1799] + "."
    texts = [char * 200 + suffix for char in "ABCDEFGHIJKLMNOP"]
    texts += [
        "P" * 100 + "x" * 100 + suffix,
        "O" * 99 + "y" * 101 + suffix,
        "N" * 100 + suffix,
    ]
    result_df = lines.dedupe_lines(documents(spark, list(enumerate(texts)))).filter(
        "n_near > 0"
    )
    assert_rows_equal(result_df.select("doc_id"), [(16,), (18,)])


def test_long_lines_shuffle_small_fraction_of_substrings(spark, monkeypatch):
    def first_hits_spy(segments_df, *args):
        segment_counts.append(segments_df.count())
        return original_first_hits(segments_df, *args)

    segment_counts = []
    original_first_hits = long_lines._first_hits
    monkeypatch.setattr(long_lines, "_first_hits", first_hits_spy)
    monkeypatch.setattr(long_lines, "_MOST_PARTS", 0)
    rows = [(n, random_text(20 + n, n)) for n in range(150)]
    assert lines.dedupe_lines(documents(spark, rows)).filter("n_removed > 0").isEmpty()
    total_chars = sum(len(text) for _, text in rows)
    assert total_chars / 20 < sum(segment_counts) < total_chars / 6
    assert max(segment_counts) < 0.7 * sum(segment_counts)


@pytest.mark.parametrize("percent", [5, 20])
def test_finds_near_duplicates_within_edit_limit_regardless_of_spacing(spark, percent):
    rng, texts = random.Random(percent), []
    for alphabet in (
        "abcdefg ",
        "ab  ",
        "abcdefghijklmnopqrstuvwxyz ",
        "日本語の文字Ā—🙂",
        "aaab",
    ):
        for length in (20, 57, 60, 75, 113, 116, 228, 235, 470, 1100):
            text, limit = (
                "x" + "".join(rng.choices(alphabet, k=length)),
                length * percent // 100,
            )
            edited_chars = (
                c if pos % (100 // percent) != 3 else "!" for pos, c in enumerate(text)
            )
            variants = [
                "".join(edited_chars),
                apply_random_edits(text, limit + 1, rng, " añ"),
                text + "y" * limit,
            ]
            texts += [f"{line}.".strip() for line in (text, *rng.sample(variants, 2))]
    rng.shuffle(texts)
    docs_df = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    limit = (
        f"greatest(2, int(greatest(length(text), length(earlier)) * {percent} div 100))"
    )
    join_condition = "id < doc_id AND least(length(text), length(earlier)) >= 20"
    join_condition += f" AND levenshtein(text, earlier, {limit}) >= 0"
    expected_df = docs_df.join(
        docs_df.toDF("id", "earlier"), expr(join_condition), "semi"
    ).select("doc_id")
    result_df = lines.dedupe_lines(docs_df, edit_percent=percent).filter(
        "n_removed > 0"
    )
    assert_rows_equal(result_df.select("doc_id"), expected_df)


def test_drop_duplicate_lines_preserves_columns_and_drops_emptied_documents(spark):
    rows = [(1, "a\nb"), (2, "b\n\na"), (3, "b\nc"), (4, None), (5, "\n")]
    expected = [(1, "a\nb"), (3, "c"), (4, None), (5, "\n")]
    assert_rows_equal(
        lines.drop_duplicate_lines(documents(spark, rows)), documents(spark, expected)
    )
    assert lines.dedupe_lines(documents(spark, [])).isEmpty()


def test_dedupe_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force(sample_rows(data_dir, "documents", "doc_id", "text"))
    assert_rows_equal(queries.deduplicated_lines(spark, data_dir), expected)
