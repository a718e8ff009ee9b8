"""Test byte-level BPE: ids against tiktoken, offsets against tokenizers, and round trips."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, sample_rows
from tillhouse.llm import byte_bpe
from tillhouse.llm.__main__ import main
from tillhouse.session import session_settings

TEST_CHARS = [*"  \n\t\r'sStdl1²٣.,é×ñß漢🙂\x00\x1c\x85\xa0\u2003\u0301\u200b"]
TEST_CHARS += [" the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def bpe(spark):
    return byte_bpe.ByteBpe(spark)


@pytest.fixture(scope="module")
def encode():
    settings = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": byte_bpe.read_ranks(),
    }
    return tiktoken.Encoding("plain", special_tokens={}, **settings).encode_ordinary


def random_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices(TEST_CHARS, k=rng.randrange(40))) for _ in range(count)]


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe, encode):
    texts = [
        *random_texts(2000),
        None,
        "",
        " ",
        "a" * 20_000,
        random_text(3000, 1) * 150,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    encoded_df = bpe.encode(documents(spark, rows), offsets=False)
    assert_rows_equal(
        encoded_df.withColumn("text", bpe.decode(col("ids"))),
        [(id, encode(text or ""), text or "") for id, text in rows],
    )
    assert bpe.encode(documents(spark, [])).isEmpty()
    assert_rows_equal(bpe.encode(documents(spark, [(1, None)])), [(1, [], [], [])])


def test_word_cache_encodes_only_cache_misses():
    def encode_words(uncached_words):
        misses.append(uncached_words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in misses[-1]], pa.list_(pa.int32())
        )

    misses = []
    cache = byte_bpe.WordTokenCache(max_bytes=6)
    for text in ("aa bb", "cc bb", "", "dd aa", "cc bb aa", "overlong", "overlong"):
        ids = cache.ids_of(pa.array(text.split(), pa.large_string()), encode_words)
        assert ids.to_pylist() == [list(word.encode()) for word in text.split()]
    assert misses == [
        ["aa", "bb"],
        ["cc"],
        [],
        ["dd"],
        ["bb"],
        ["overlong"],
        ["overlong"],
    ]


def test_token_ids_are_independent_of_previous_batches(spark, bpe, encode):
    rows = list(enumerate([*random_texts(600), *[None] * 20, *random_texts(100)]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        encoded_df = bpe.encode(documents(spark, rows), offsets=False)
        assert_rows_equal(encoded_df, [(id, encode(text or "")) for id, text in rows])


def test_offsets_match_tokenizers_library_on_full_texts(spark, bpe):
    texts = random_texts(300)
    tokenizer = byte_bpe.build_tokenizer(byte_bpe.read_ranks())
    for row in bpe.encode(documents(spark, enumerate(texts))).collect():
        expected = tokenizer.encode(texts[row.doc_id]).offsets
        assert list(zip(row.starts, row.ends, strict=True)) == expected


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe, encode):
    ids = encode("a🙂")
    assert len(ids) > 2
    cases = [
        (ids, "a🙂"),
        (ids[:-1], "a\ufffd"),
        ([-1, 10**6, None], "\ufffd" * 3),
        (None, ""),
    ]
    ids_df = spark.createDataFrame([case[:1] for case in cases], "ids array<int>")
    decoded_df = ids_df.select(bpe.decode(col("ids")))
    assert_rows_equal(decoded_df, [case[1:] for case in cases], ordered=True)


def test_cli_writes_expected_digests_for_sample_data(
    spark, data_root, encode, tmp_path
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = f"{data_root}/sf0.01"
    expected = [
        (id, len(encode(text)), digest(" ".join(map(str, encode(text)))), digest(text))
        for id, text in sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    main(["tokens", data_dir, str(tmp_path / "digests")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "digests")), expected)
