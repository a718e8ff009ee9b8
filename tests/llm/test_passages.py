"""Test chaining against naive dynamic programming and passage deduplication against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    run_with_both_plans,
    documents,
    random_text,
    sample_rows,
    words,
)
from tillhouse.llm import chaining, passages, queries
from tillhouse.llm.chaining import Match
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.seeds import CODE_DTYPE, PassageRules


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(1, 20))
    )
)
def test_fenwick_chain_scores_match_dynamic_programming(matches):
    matches, best_scores = sorted(matches), {}
    for match in matches:
        gains = [
            score
            - 0.05 * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in best_scores.items()
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        best_scores[match] = match.length + max([0, *gains])
    assert [
        score for score, _ in chaining.compute_chain_scores(matches)
    ] == pytest.approx([*best_scores.values()])
    assert sorted(sum(chaining.find_collinear_chains(matches, 50), [])) == matches


def test_alignment_extends_over_edits_and_splits_at_large_gap():
    source = list(range(100))
    text = [-1, *source[10:30], -2, -3, *source[30:50], *source[51:70], -4]
    alignments = chaining.align(text, source, [Match(25, 32, 6)], 0.8)
    assert list(alignments) == [(1, 62, 10, 70, 59 / 61)]
    text = [*source[:30], *[-1] * 40, *source[70:]]
    alignments = chaining.align(text, source, [Match(5, 5, 6), Match(80, 80, 6)], 0.8)
    assert sorted(alignments) == [(0, 30, 0, 30, 1.0), (70, 100, 70, 100, 1.0)]


def assert_exact_duplicates_removed(rows, result):
    """Assert all 50-grams seen in earlier documents are removed, and removals resemble their source."""
    tokens_by_id = {
        id: (text or "").encode().lower().split() for id, text in rows if id is not None
    }
    first_doc_by_ngram, duplicate_count = {}, 0
    for row in sorted(
        (row for row in result if row.doc_id in tokens_by_id),
        key=lambda row: row.doc_id,
    ):
        tokens = tokens_by_id[row.doc_id]
        removed_positions = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for pos in range(len(tokens) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(tokens[pos : pos + 50]), row.doc_id
                )
                < row.doc_id
            ):
                duplicate_count += 1
                assert removed_positions.issuperset(range(pos, pos + 50))
        remaining = [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]
        assert (row.text or "").encode().lower().split() == remaining
        assert row.n_removed_words == len(removed_positions)
        for start, end, source_id, source_start, source_end, identity in row.passages:
            source_tokens = set(tokens_by_id[source_id][source_start:source_end])
            assert source_id < row.doc_id and end - start >= 50 and identity >= 0.8
            assert sum(word in source_tokens for word in tokens[start:end]) >= 0.8 * (
                end - start
            )
    assert duplicate_count


def test_removes_injected_duplicates_and_handles_edge_case_rows(spark):
    def pad_passage(passage, seed):
        return f"{random_text(seed % 23, seed)} from{seed} {passage}\nto{seed} {random_text(30, 1000 + seed)}"

    hidden_passage = words(50, 1)
    fuzzy_source = words(150, 2)
    edited = [
        word if pos % 20 else "edited twice" for pos, word in enumerate(fuzzy_source, 1)
    ]
    texts = {
        n: pad_passage(" ".join(hidden_passage[n : n + 45]), 900 + n) for n in range(6)
    }
    texts |= {n: pad_passage(" ".join(hidden_passage), n) for n in (10, 11)}
    texts |= {
        20: pad_passage(" ".join(fuzzy_source), 20),
        21: pad_passage(" ".join(edited), 21),
    }
    texts |= {n: pad_passage(random_text(49, 3), n) for n in (30, 31)}
    texts |= {n: pad_passage(random_text(50, 4), n) for n in range(100, 200)}
    texts |= {
        40: random_text(30_000, 5),
        41: pad_passage(" ".join(words(30_000, 5)[-60:]), 41),
    }
    texts |= {
        50: "la " * 500,
        51: "la " * 300,
        52: f"{random_text(60, 6)} and {random_text(60, 6)}",
    }
    rows = [*texts.items(), (60, None), (61, ""), (None, texts[100]), (101, texts[101])]
    conflicting_rows = [(70, texts[100]), (70, texts[101])]
    expected_removed = {11: 50, 21: 157, 41: 60, 51: 300} | dict.fromkeys(
        range(101, 200), 50
    )

    def deduplicate(session):
        return remove_repeated_passages(
            documents(session, rows + conflicting_rows)
        ).collect()

    for result in run_with_both_plans(spark, deduplicate):
        assert len(result) == len(rows + conflicting_rows)
        assert {
            row.doc_id: row.n_removed_words for row in result if row.passages
        } == expected_removed
        assert_exact_duplicates_removed(rows, result)
        unchanged_rows = [(row.doc_id, row.text) for row in result if not row.passages]
        assert set(unchanged_rows) <= set(rows + conflicting_rows)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_finds_near_duplicate_source_despite_earlier_fragments(spark):
    # The passages and their edits are synthetic.
    rows, expected = [], {}
    for n, length in enumerate([50, 60, 90] * 5):
        source = words(length, n + 1)
        edited = list(source)
        edited[length // 2 : length // 2 + 1] = ["changed"] * (1 + n % 2)
        fragments = [source[pos : pos + 45] for pos in range(length - 44)]
        rows += enumerate(map(" ".join, [*fragments, source, edited]), len(rows))
        expected[len(rows) - 1] = [(0, len(edited), len(rows) - 2)]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert {
        row.doc_id: [passage[:3] for passage in row.passages] for row in result
    } == expected


def test_many_short_duplicates_are_joined_in_batches_without_missing_sources(
    spark, monkeypatch
):
    def spy_hidden_hits(*args):
        hits_df = original_hidden_hits(*args)
        pair_counts.append(hits_df.select("doc_id", "source_id").distinct().count())
        return hits_df

    pair_counts = []
    original_hidden_hits = passages._hidden_hits
    monkeypatch.setattr(passages, "_hidden_hits", spy_hidden_hits)
    monkeypatch.setattr(passages, "_BATCH_ROWS", 20_000)
    # The passage and its edit are synthetic.
    source = words(60, 1)
    texts = [source[:45]] * 40 + [source[pos : pos + 45] for pos in range(16)]
    texts += source, [*source[:30], "changed", *source[31:]]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    removed = [
        (row.doc_id, *passage[:3])
        for row in result_df.collect()
        for passage in row.passages
    ]
    assert removed == [(57, 0, 60, 56)]
    assert sum(pair_counts) >= 39 * 38 / 2 and max(pair_counts) < 0.8 * sum(pair_counts)


def test_position_pairs_sharing_multiple_nearby_seeds_are_joined_once(
    spark, monkeypatch
):
    def spy_tiled_join(*args):
        joined_df = original_join(*args)
        pairs_df = joined_df.select("doc_id", "at", "source_id", "source_at")
        counts.append((pairs_df.count(), pairs_df.distinct().count()))
        return joined_df

    counts, original_join = [], passages.tiled_join
    monkeypatch.setattr(passages, "tiled_join", spy_tiled_join)
    # The passage and its edit are synthetic.
    source = words(60, 1)
    texts = [source[pos : pos + 45] for pos in range(16)]
    texts += source, [*source[:30], "changed", *source[31:]]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    removed = [
        (row.doc_id, *passage[:3])
        for row in result_df.collect()
        for passage in row.passages
    ]
    assert removed == [(17, 0, 60, 16)]
    assert counts and all(0 < total == distinct for total, distinct in counts)


def test_hidden_passages_are_aligned_without_shuffling_excerpts(spark, monkeypatch):
    def spy_salted_join(df, *args, **kwargs):
        shuffles_text.append("text" in df.columns or "source" in df.columns)
        return original_join(df, *args, **kwargs)

    def spy_hidden_passages(*args):
        monkeypatch.setattr(passages, "salted_join", spy_salted_join)
        return original_hidden_passages(*args)

    shuffles_text = []
    original_join = passages.salted_join
    original_hidden_passages = passages._hidden_passages
    monkeypatch.setattr(passages, "_hidden_passages", spy_hidden_passages)
    # The passage and its edit are synthetic.
    source = words(60, 1)
    texts = [source[pos : pos + 45] for pos in range(16)]
    texts += source, [*source[:30], "changed", *source[31:]]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    removed = [
        (row.doc_id, *passage[:3])
        for row in result_df.collect()
        for passage in row.passages
    ]
    assert removed == [(17, 0, 60, 16)]
    assert shuffles_text and not any(shuffles_text)


@pytest.mark.parametrize("identity", [0.5, 0.75, 0.8, 0.9, 1.0])
def test_chain_prefilter_has_no_false_negatives(identity):
    # The word codes and their edits are synthetic.
    def apply_random_edits(codes):
        codes = list(codes)
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(codes) + 1)
            codes[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        return codes

    rng = random.Random(1)
    rules = PassageRules(min_identity=identity)
    rows = []
    for _ in range(1500):
        vocabulary = range(rng.choice([3, 30, 2**32]))
        text, source, matches = [], [], []
        for length in [6] * rng.randint(1, 3) + [0]:
            gap, seed = (
                rng.choices(vocabulary, k=k) for k in (rng.randrange(30), length)
            )
            text, source = text + apply_random_edits(gap), source + gap
            matches.append([len(text), len(source), length])
            text, source = text + seed, source + seed
        text, source = (
            np.array(codes, CODE_DTYPE).tobytes() for codes in (text, source)
        )
        rows.append({"text": text, "source": source, "matches": matches[:-1]})
    full_text_fields = {"text_skipped": 0, "source_skipped": 0, "own": False}
    has_passage = np.array(
        [bool(rules.align(row | full_text_fields)[0]) for row in rows]
    )
    is_candidate = rules.may_hold_passages(pa.array(rows))
    assert (
        has_passage.any() and is_candidate[has_passage].all() and not is_candidate.all()
    )


def test_duplicates_below_min_length_are_not_aligned_pairwise(spark):
    align_calls = spark.sparkContext.accumulator(0)

    class CountingRules(PassageRules):
        def align(self, row):
            align_calls.add(1)
            return PassageRules.align(self, row)

    rows = [
        (n, f"{random_text(20, n + 1)} {random_text(48, 0)} {random_text(20, n + 100)}")
        for n in range(60)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), CountingRules())
    assert result_df.filter("n_removed_words > 0").isEmpty()
    assert 0 < align_calls.value < 5 * len(rows)


def test_sample_deduplication_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = sample_rows(data_dir, "documents", "doc_id", "text")
    assert_exact_duplicates_removed(
        rows, queries.deduplicated_passages(spark, data_dir).collect()
    )
