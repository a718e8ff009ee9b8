"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text.

The ``tokenizers`` library handles pre-tokenization and merges. It operates on characters, so each
vocabulary byte is mapped to a printable character, and decoding inverts that mapping. Most words
repeat, so each task caches recent words and only sends cache misses to the library.
"""

import base64
import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    lengths_to_offsets,
    make_list_array,
    map_slices,
    make_struct_array,
)
from tillhouse.llm.expressions import text_or_empty

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern expected by the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_FIELD = "ids: array<int>"
_OFFSET_FIELDS = "starts: array<int>, ends: array<int>"
_DECODED_FIELD = "decoded: binary"
_WORDS_PER_CALL = 1024
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallback_chars = map(chr, itertools.count(256))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read base64 tokens and their ranks from ``path`` or the default in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a tokenizer that always merges the adjacent pair whose combined bytes rank lowest."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    byte_to_char = bytes_to_unicode()
    vocabulary = {
        "".join(byte_to_char[byte] for byte in token): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array from token id to raw bytes, with null for unused ids."""
    char_to_byte = {
        character: byte for byte, character in enumerate(bytes_to_unicode())
    }
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in tokenizer.get_vocab().items()
    }
    return pa.array(
        [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
    )


def _words(data: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Split texts before each space that follows a character known not to be whitespace.

    The split pattern never matches or looks ahead across such a boundary, so the words can be
    encoded independently. Visible ASCII qualifies, as does all of U+00C0 to U+07FF.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & is_visible[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_lengths: np.ndarray
) -> pa.ListArray:
    """Encode each word as a list of token ids."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(word_list), _WORDS_PER_CALL):
        ids += tokenizer.encode(
            word_list[start : start + _WORDS_PER_CALL], is_pretokenized=True
        ).ids
    ids = np.array(ids, np.int32)
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    return make_list_array(
        np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets), ids
    )


class WordTokenCache:
    """Per-task LRU cache of token ids by word, holding up to ``max_bytes`` of words."""

    def __init__(self, max_bytes: int = 4 * 1024 * 1024) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for the distinct ``words``, passing only cache misses to ``encode``."""
        positions = pc.index_in(self._words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        unordered_ids = pa.concat_arrays(
            [self._ids.filter(positions.is_valid()), encode(words.take(misses))]
        )
        ids = unordered_ids.take(np.argsort(np.concatenate([hits, misses])))

        recent_words = pa.concat_arrays(
            [words, self._words.filter(positions.is_null())]
        )
        num_retained = (
            pc.binary_length(recent_words)
            .to_numpy()
            .cumsum()
            .searchsorted(self._max_bytes, "right")
        )
        self._words = recent_words[:num_retained]
        self._ids = pa.concat_arrays([ids, self._ids.filter(positions.is_null())])[
            :num_retained
        ]
        return ids


def _encode(
    texts: pa.Array,
    tokenizer: Tokenizer,
    token_bytes: pa.Array,
    cache: WordTokenCache,
    offsets: bool,
) -> dict[str, pa.Array]:
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
    token_lengths = pc.binary_length(token_bytes).fill_null(0).to_numpy()
    words = _words(data, text_offsets).dictionary_encode()
    ids_by_word = cache.ids_of(
        words.dictionary,
        lambda uncached: _encode_words(uncached, tokenizer, token_lengths),
    )
    ids = ids_by_word.take(words.indices).flatten().to_numpy()

    token_offsets = lengths_to_offsets(token_lengths[ids])
    row_offsets = np.searchsorted(token_offsets, text_offsets)
    if not offsets:
        return {"ids": make_list_array(row_offsets, ids)}
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    text_char_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(row_offsets))
    starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_char_starts
    ends = char_offsets[token_offsets[1:]] - text_char_starts
    return {
        "ids": make_list_array(row_offsets, ids),
        "starts": make_list_array(row_offsets, starts.astype(np.int32)),
        "ends": make_list_array(row_offsets, ends.astype(np.int32)),
    }


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return pc.binary_join(
        make_list_array(
            row_offsets, token_bytes.take(valid_ids).fill_null(_REPLACEMENT_BYTES)
        ),
        b"",
    )


class ByteBpe:
    """Byte-level BPE tokenizer with a broadcast vocabulary. Encoding and decoding never shuffle."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        tokenizer = build_tokenizer(read_ranks(ranks_path))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._token_bytes = spark.sparkContext.broadcast(_token_bytes(tokenizer))

    def encode(
        self, docs: DataFrame, offsets: bool = True, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each row, including duplicates, returning ``doc_id`` and ``ids``.

        ``offsets`` adds ``starts`` and ``ends``, the 0-based, end-exclusive character offsets.
        Tokens that share a multi-byte character each span all of it. Null and empty texts have no
        tokens, long texts are not truncated, and special tokens are treated as ordinary text.

        ``decoded`` adds a column with the :meth:`decode_bytes` result for the ids. Decoding in a
        separate UDF would require a second Python worker per task.
        """
        tokenizer = self._tokenizer
        token_bytes = self._token_bytes
        cache = WordTokenCache()

        def encode_slice(texts: pa.Array) -> pa.Array:
            fields = _encode(texts, tokenizer.value, token_bytes.value, cache, offsets)
            if decoded:
                fields["decoded"] = _decode(fields["ids"], token_bytes.value)
            return make_struct_array(**fields)

        ddl_fields = itertools.compress(
            [_IDS_FIELD, _OFFSET_FIELDS, _DECODED_FIELD], [True, offsets, decoded]
        )
        tokens = map_slices(
            text_or_empty(), encode_slice, f"struct<{', '.join(ddl_fields)}>"
        )
        return docs.select("doc_id", tokens.alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def decode_bytes(self, ids: Column) -> Column:
        """Decode token id lists to bytes. Null lists become empty; unknown ids become U+FFFD."""
        token_bytes = self._token_bytes
        return map_slices(
            ids, lambda chunk: _decode(chunk, token_bytes.value), "binary"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token id lists to text.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are
        restored. A character truncated at either end of the list becomes U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))
