"""Hashes of words and of runs of words, computed inside tasks.

Words are separated by ASCII white space, and A-Z counts as a-z.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import lengths_to_offsets

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# The odd multipliers of SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64 bits for each word of the non-null ``texts``, and the bounds of each text among them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    indices = coded.indices.to_numpy()
    filled = (pc.binary_length(coded.dictionary).to_numpy() > 0)[indices]
    text_bounds = lengths_to_offsets(pc.list_value_length(split).to_numpy())
    return hashes[indices[filled]], lengths_to_offsets(filled)[text_bounds]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLE
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, built by doubling the length of the runs."""
    runs = words.astype(np.uint64, copy=False)
    length = 1
    while length < size:
        step = min(length, size - length)
        runs = combine_hashes(runs[:-step], runs[step:])
        length = length + step
    return runs
