"""Hashed word and prefix features for a batch of texts. Prefixes match the inflected forms of a stem."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexlake.llm.word_cache import get_bytes_and_offsets

SLOT_BITS = 22
N_SLOTS = 1 << SLOT_BITS
_PREFIX_BYTES = range(3, 9)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FeatureCounts(NamedTuple):
    """Feature counts as a sparse COO matrix sorted by row, plus each row's word count."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


class FeatureOccurrences(NamedTuple):
    """The row and word position of every feature occurrence, plus each row's word count."""

    rows: np.ndarray
    positions: np.ndarray
    features: np.ndarray
    n_words: np.ndarray

    def count(self) -> FeatureCounts:
        return _count(self.rows << SLOT_BITS | self.features, self.n_words)

    def windows(self, size: int, shift: int) -> tuple[np.ndarray, FeatureCounts]:
        """Split rows longer than ``size`` words into windows of that size, starting ``shift`` words before the row.

        Return the source row of each window that contains a feature, and the counts with one row per such window.
        """
        in_long_row = self.n_words[self.rows] > size
        window_keys = (
            self.rows[in_long_row] << 32 | (self.positions[in_long_row] + shift) // size
        )
        windows, window_ids = np.unique(window_keys, return_inverse=True)
        return windows >> 32, _count(
            window_ids << SLOT_BITS | self.features[in_long_row],
            np.full(len(windows), size),
        )


class FeatureSet:
    """A subset of the hash slots, assigned feature ids in the order given."""

    def __init__(self, slots: np.ndarray):
        self._numbers = np.full(N_SLOTS, -1, np.int32)
        self._numbers[slots] = np.arange(len(slots))

    def count(self, texts: pa.Array) -> FeatureCounts:
        n_words, matches = self._scan(texts)
        rows = np.repeat(np.arange(len(texts)), n_words)
        return _count(
            np.concatenate(
                [
                    rows[word_indices] << SLOT_BITS | features
                    for word_indices, features in matches
                ]
            ),
            n_words,
        )

    def find(self, texts: pa.Array) -> FeatureOccurrences:
        n_words, matches = self._scan(texts)
        word_indices, features = map(np.concatenate, zip(*matches))
        row_ends = np.cumsum(n_words)
        rows = np.searchsorted(row_ends, word_indices, "right")
        return FeatureOccurrences(
            rows, word_indices - (row_ends - n_words)[rows], features, n_words
        )

    def _scan(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return each text's word count and, per feature type, the matching words' batch indices and feature ids."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                pc.utf8_lower(texts).cast(pa.string()), " " * 8, ""
            )
        )
        starts, ends = _words(data)
        ids_by_type = (
            (mask, self._numbers[slots])
            for mask, slots in _iter_feature_slots(data, starts, ends)
        )
        matches = (
            (np.flatnonzero(mask)[ids >= 0], ids[ids >= 0]) for mask, ids in ids_by_type
        )
        return np.diff(np.searchsorted(starts, offsets)), matches


def _count(packed_keys: np.ndarray, n_words: np.ndarray) -> FeatureCounts:
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    return FeatureCounts(
        unique_keys >> SLOT_BITS, unique_keys & (N_SLOTS - 1), counts, n_words
    )


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words: runs of ASCII letters, digits and non-ASCII characters.

    East Asian text has no spaces, so each of its characters starts a word.
    """
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    prev_in_word = np.append(False, in_word[:-1])
    starts = np.flatnonzero(in_word & (~prev_in_word | (data >= 0xE3)))
    ends = np.flatnonzero(prev_in_word & ~in_word)
    return starts, ends[np.searchsorted(ends, starts, "right")]


def _iter_feature_slots(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield a mask of the words that have it and their hash slots."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts]
    for n_bytes in _PREFIX_BYTES:
        has_prefix = lengths >= n_bytes
        yield has_prefix, _hash_to_slot(
            prefixes[has_prefix] << np.uint64(64 - 8 * n_bytes)
        )
    # Hash a whole word from its length and its first and last eight bytes.
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    first = prefixes << unused_bits
    last = uint64_view[np.maximum(starts, ends - 8)] << unused_bits
    yield lengths > 0, _hash_to_slot(
        (first ^ first >> np.uint64(29)) * _HASH_MULTIPLIER
        + last
        + lengths.astype(np.uint64)
    )


def _hash_to_slot(values: np.ndarray) -> np.ndarray:
    return (
        (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
        >> np.uint64(64 - SLOT_BITS)
    ).astype(np.intp)
