"""Row-level steps of the repeated passage search: seed extraction, chaining and alignment."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import lengths_to_offsets, make_list_array, make_struct_array
from tillhouse.llm.chaining import (
    Match,
    align,
    find_collinear_chains,
    compute_edit_cost,
    merge_seeds,
)
from tillhouse.llm.words import combine_hashes, ngram_hashes, word_hashes

# Word hashes are truncated to this type for aligning excerpts.
CODE_DTYPE = np.dtype("<u4")
# Tolerance for floating-point rounding in the pruning bounds.
_SLACK = 0.01


def _minimizer_positions(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each window, taking the first on ties."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    return sliding_window_view(hashes, window).argmin(axis=1) + np.arange(
        len(hashes) - window + 1
    )


def _repeat_counts(
    hashes: np.ndarray, positions: np.ndarray, max_gap: int
) -> np.ndarray:
    """Count the previous occurrences of each hash, resetting after a gap above ``max_gap``."""
    order = np.argsort(hashes, kind="stable")
    index = np.arange(len(hashes))
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (np.diff(hashes[order]) == 0) & (
        np.diff(positions[order]) <= max_gap
    )
    counts = np.empty(len(hashes), np.uint64)
    counts[order] = index - np.maximum.accumulate(np.where(is_repeat, 0, index))
    return counts


def word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as one :data:`CODE_DTYPE` value per word, so Spark can slice excerpts."""
    words, offsets = word_hashes(texts)
    codes = words.astype(CODE_DTYPE)
    return pa.array(
        [codes[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _words_by_row(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word codes, prefixed by row index to keep rows distinct, and the row of each."""
    counts = pc.binary_length(excerpts).to_numpy() // CODE_DTYPE.itemsize
    rows = np.repeat(np.arange(len(excerpts)), counts)
    return (
        rows << 8 * CODE_DTYPE.itemsize
        | np.frombuffer(b"".join(excerpts.to_pylist()), CODE_DTYPE),
        rows,
    )


def _shared_ngram_mask(text: np.ndarray, source: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the ``size``-word n-grams in ``text`` that also occur in ``source``."""
    ngrams, source_ngrams = (
        pa.array(ngram_hashes(words, size)) for words in (text, source)
    )
    return pc.is_in(ngrams, source_ngrams).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and seeding parameters for detecting repeated passages.

    A passage has at least ``min_words`` words and ``min_identity`` identity with its source.
    A seed is an n-gram of ``seed_words`` words, selected from each ``window`` consecutive n-grams.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    window: int = 10

    def __post_init__(self) -> None:
        if self.seed_words + self.window - 1 > self.min_words:
            raise ValueError("A passage must be long enough for one window of seeds")

    @property
    def min_span(self) -> int:
        """Minimum number of words from a passage's first seed to the end of its last."""
        return self.min_words - 2 * (self.window - 1)

    def seeds(self, texts: pa.Array) -> pa.Array:
        """Return the hash and position of every seed in each text."""
        words, offsets = word_hashes(texts)
        ngrams = ngram_hashes(words, self.seed_words)
        minimizers = _minimizer_positions(ngrams, self.window)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        in_one_text = (
            text_ids[: len(minimizers)] == text_ids[len(words) - len(minimizers) :]
        )
        is_seed = np.zeros(len(ngrams), bool)
        is_seed[minimizers[in_one_text]] = True
        positions = np.flatnonzero(is_seed)
        # Hash in the repeat count so that seeds in periodic text chain like any others.
        repeats = _repeat_counts(
            ngrams[positions],
            positions + text_ids[positions] * self.min_words,
            self.window,
        )
        seeds = make_struct_array(
            seed=combine_hashes(ngrams[positions], repeats).view(np.int64),
            at=(positions - offsets[text_ids[positions]]).astype(np.int32),
        )
        return make_list_array(np.searchsorted(positions, offsets), seeds)

    def chain(self, hits: dict, seed_length: int) -> list[tuple]:
        """Chain hits per source, skipping runs of hits (across sources) too short for a passage."""
        positions = np.array(hits["at"])
        gaps = np.flatnonzero(np.diff(positions) - seed_length > self.min_words) + 1
        by_source = defaultdict(list)
        for start, end in pairwise([0, *gaps, len(positions)]):
            if positions[end - 1] + seed_length - positions[start] >= self.min_span:
                for i in range(start, end):
                    seed = hits["at"][i], hits["source_at"][i]
                    by_source[hits["source_id"][i]].append(seed)
        return [
            (source_id, chain)
            for source_id, seeds in by_source.items()
            for chain in find_collinear_chains(
                merge_seeds(seeds, seed_length), self.min_words
            )
        ]

    def _passages(
        self,
        text: memoryview,
        source: memoryview,
        chain: list[Match],
        exact_matches: dict[int, int],
    ) -> Iterator[tuple]:
        """Yield the passages along ``chain``, then those around any uncovered ``exact_matches``.

        ``exact_matches`` maps positions in the text to positions in the source.
        """
        while chain:
            for passage in align(text, source, chain, self.min_identity):
                if passage.end - passage.start >= self.min_words:
                    yield passage
                    for pos in range(passage.start, passage.end - self.min_words + 1):
                        exact_matches.pop(pos, None)
            chain = (
                [Match(*exact_matches.popitem(), self.min_words)]
                if exact_matches
                else []
            )

    def may_hold_passages(self, excerpts: pa.StructArray) -> np.ndarray:
        """Return a mask that is False where aligning ``text`` and ``source`` cannot yield a passage.

        A passage starts and ends with a seed, or with an exact match long enough to offset the cost
        of an edit, and at least ``min_identity`` of the words it spans must occur in the source.
        """
        text, rows = _words_by_row(excerpts.field("text"))
        source, _ = _words_by_row(excerpts.field("source"))
        anchor_size = min(
            max(math.ceil(compute_edit_cost(self.min_identity) - _SLACK), 1),
            self.seed_words,
        )
        starts = np.flatnonzero(_shared_ngram_mask(text, source, anchor_size))
        rows, ends = rows[starts], starts + anchor_size

        prefix_scores = lengths_to_offsets(_shared_ngram_mask(text, source, 1))
        prefix_scores = prefix_scores - self.min_identity * np.arange(
            len(prefix_scores)
        )
        # Shift each row's scores far enough below the previous row's that no span crosses rows.
        row_shift = rows * len(prefix_scores)
        running_min = np.minimum.accumulate(
            np.concatenate([[np.inf], prefix_scores[starts] - row_shift])
        )
        n_valid_starts = np.searchsorted(starts, ends - self.min_words, "right")
        is_candidate = (
            prefix_scores[ends] - row_shift + _SLACK >= running_min[n_valid_starts]
        )
        return np.bincount(rows[is_candidate], minlength=len(excerpts)) > 0

    def align(self, row: dict) -> tuple[list, list]:
        """Align one chain; return its passages and the long seeds its source does not resolve."""
        text, source = (
            np.frombuffer(row[side], CODE_DTYPE) for side in ("text", "source")
        )
        offset = row["text_skipped"]
        source_offset = row["source_skipped"]
        chain = [
            Match(a - offset, b - source_offset, size) for a, b, size in row["matches"]
        ]
        ngrams = ngram_hashes(text, self.min_words)
        matched = np.zeros(len(text), bool)
        for match in chain:
            matched[match.start : match.end - self.seed_words + 1] = True
        first_seeds = _minimizer_positions(
            ngram_hashes(text, self.seed_words), self.window
        )
        unresolved = matched[first_seeds[: len(ngrams)]]

        passages = []
        if not row["own"]:
            source_index = {
                ngram: pos
                for pos, ngram in enumerate(
                    ngram_hashes(source, self.min_words).tolist()
                )
            }
            exact_matches = {
                pos: source_index[ngram]
                for pos, ngram in enumerate(ngrams.tolist())
                if ngram in source_index
            }
            unresolved[list(exact_matches)] = False
            alignments = self._passages(text.data, source.data, chain, exact_matches)
            passages = [
                (a + offset, b + offset, c + source_offset, d + source_offset, identity)
                for a, b, c, d, identity in alignments
            ]
        positions = np.flatnonzero(unresolved)
        positions = positions[
            _repeat_counts(ngrams[positions], positions, self.window) == 0
        ]
        long_seeds = zip(
            ngrams[positions].view(np.int64).tolist(),
            (positions + offset).tolist(),
            strict=True,
        )
        return passages, list(long_seeds)
