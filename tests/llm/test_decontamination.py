"""Test SimHash fingerprints, their index, and benchmark contamination in synthetic documents."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_overlap, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    run_with_both_plans,
    documents,
    random_text,
    sample_rows,
    table,
    words,
)
from tillhouse.llm import decontamination, queries, simhash


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(80)]
    windows = [(size, rng.randrange(81 - size)) for size in range(1, 64, 2)]

    def bitwise_majority(values):
        return to_signed_int64(
            sum(
                (2 * sum(h >> b & 1 for h in values) > len(values)) << b
                for b in range(64)
            )
        )

    windows_df = spark.createDataFrame(
        [(*window, hashes) for window in windows],
        "size int, start int, words array<bigint>",
    )
    expected = [
        (size, start, bitwise_majority(hashes[start : start + size]))
        for size, start in windows
    ]
    assert_rows_equal(simhash.fingerprints(windows_df), expected)


@pytest.mark.parametrize("radius", [0, 2, 7, 9])
def test_fingerprints_within_hamming_radius_share_a_key(spark, radius):
    rng, pairs = random.Random(radius), []
    for _ in range(1000):
        bits = rng.getrandbits(64)
        flip_mask = sum(1 << b for b in rng.sample(range(64), radius))
        pairs.append((to_signed_int64(bits), to_signed_int64(bits ^ flip_mask)))
    pairs_df = spark.createDataFrame(pairs, "fingerprint long, near long").withColumn(
        "size", lit(63)
    )
    indexed_df = pairs_df.select(simhash.index_keys(radius), "near", "size")
    keys_overlap = arrays_overlap("keys", simhash.probe_keys())
    assert_rows_equal(
        indexed_df.toDF("keys", "fingerprint", "size").select(keys_overlap).distinct(),
        [(True,)],
    )


def test_finds_items_across_lengths_and_offsets(spark):
    items = {length: words(length, 1000 + length) for length in [*range(3, 82), 400]}
    benchmark_rows = [(id, " ".join(item)) for id, item in items.items()]
    benchmark_rows += [
        (-30, benchmark_rows[27][1]),
        (0, None),
        (1, "?!"),
        benchmark_rows[0],
    ]
    instruction = random_text(40, 5)
    benchmark_rows += [
        (500 + n, f"{instruction} {random_text(6, 500 + n)}") for n in range(20)
    ]

    cases = []
    for length, item in items.items():
        for offset in (0, 1 + length % 16, 17):
            text = f"{random_text(offset, 1)}\n{', '.join(item).upper()}! {random_text(offset % 5, 2)}"
            cases.append(
                (text, [(id, offset, 1.0) for id in [-30] * (length == 30) + [length]])
            )
    edited = [*items[54][:27], "changed", *items[54][28:]]
    cases += [
        (" ".join(edited), [(54, 0, 0.9)]),
        (random_text(30_000, 3) + " " + " ".join(items[20]), [(20, 30_000, 1.0)]),
        (" ".join(items[54][:35]), []),
        (" ".join(sorted(items[21])), []),
        (f"{instruction} {random_text(6, 499)}", []),
        (None, []),
        ("", []),
    ]
    rows = [(id, text) for id, (text, _) in enumerate(cases)] + [
        (None, cases[0][0])
    ] * 2
    expected = [(id, bool(matches), matches) for id, (_, matches) in enumerate(cases)]
    expected += [(None, True, cases[0][1])] * 2

    def search(session):
        input_dfs = documents(session, rows), benchmark(session, benchmark_rows)
        result_df = decontamination.find_contamination(*input_dfs)
        return [
            (id, flag, list(map(tuple, matches)))
            for id, flag, matches in result_df.collect()
        ]

    for actual in run_with_both_plans(spark, search):
        assert_rows_equal(actual, expected)


def test_finds_edited_or_truncated_items_meeting_similarity_threshold(spark):
    def get_shingles(tokens):
        return set(zip(*(tokens[n:] for n in range(5)), strict=False))

    rng, rows, expected = random.Random(2), [], []
    items = {id: words(rng.randint(30, 80), 2000 + id) for id in range(150)}
    for id, item in items.items():
        min_length = len(item) - (len(item) - 4) // 5
        variants = [item[:min_length], item[-min_length:], item[: min_length - 1]]
        for edits in (1, 1, 2, 2, 3):
            variants.append(variant := list(item))
            for pos in rng.sample(range(len(item)), edits):
                variant[pos : pos + rng.randrange(2)] = ["changed"] * rng.randrange(3)
        for variant in variants:
            if 5 * len(get_shingles(variant) & get_shingles(item)) >= 4 * len(
                get_shingles(item)
            ):
                expected.append((len(rows), id))
            prefix, suffix = (words(rng.randrange(20), seed) for seed in (1, 2))
            rows.append((len(rows), " ".join(prefix + variant + suffix)))
    benchmark_df = benchmark(
        spark, [(id, " ".join(item)) for id, item in items.items()]
    )
    result = decontamination.find_contamination(
        documents(spark, rows), benchmark_df
    ).collect()
    actual = [(row.doc_id, match.item_id) for row in result for match in row.matches]
    assert len(actual) == len(expected)
    assert_rows_equal(actual, expected)


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    item = random_text(20, 1)
    clean_rows = [(1, random_text(50, 2)), (2, None)]
    docs_df = documents(spark, [*clean_rows, (1, item)])
    benchmark_df = benchmark(spark, [(None, item)])
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        documents(spark, clean_rows),
    )
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, benchmark(spark, [])), docs_df
    )
    assert decontamination.find_contamination(
        documents(spark, []), benchmark_df
    ).isEmpty()


def test_sharded_search_agrees_with_brute_force_on_sample_data(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SHARD_ROWS", 20_000)

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def get_shingles(tokens):
        return set(zip(*(tokens[n:] for n in range(5)), strict=False))

    data_dir = f"{data_root}/sf0.01"
    items = {
        id: tokenize(text)
        for id, text in sample_rows(data_dir, "benchmark", "item_id", "text")
    }
    docs = {
        id: tokenize(text)
        for id, text in sample_rows(data_dir, "documents", "doc_id", "text")
    }
    result = queries.contaminated_documents(spark, data_dir).collect()
    matches = {(row.doc_id, match.item_id) for row in result for match in row.matches}
    exact_matches = {
        (d, i) for d in docs for i in items if " ".join(items[i]) in " ".join(docs[d])
    }
    assert len(result) == len(docs) and exact_matches and exact_matches <= matches
    for doc_id, item_id in matches:
        assert len(
            get_shingles(docs[doc_id]) & get_shingles(items[item_id])
        ) >= 0.8 * len(get_shingles(items[item_id]))
