"""Tokenize a batch of texts by encoding only its distinct words, which are a small fraction of the total."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ID_TYPE = np.dtype("<u4")
_N_SLOTS = 1 << 21


class WordCache:
    """Per-worker cache of each word's token ids, limited to about ``max_bytes`` of memory.

    ``encode_words`` receives the distinct uncached words and returns each one's token ids as ``ID_TYPE`` bytes.
    Entries are stored in two Arrow arrays, which take a sixth of the memory of a dict. Words are looked up by hash
    and then compared for equality; on a hash collision the new word is not cached. Entry 0 is the empty word, the
    sentinel for a free slot.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 10 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([b""], pa.binary())
        self._entry_at = np.zeros(_N_SLOTS, np.int32)

    def encode(
        self, texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's token ids as ``ID_TYPE`` bytes.

        ``mark_word_starts`` returns a mask of the bytes that start a word. No token may span such a boundary.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(mark_word_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = sliced(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return sliced(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_bytes = words.to_numpy(False)
        slots = (
            np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64, len(words))
            % _N_SLOTS
        )
        entries = self._entry_at[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(False)
        new_ids = pa.array(
            self._encode_words(word_bytes[is_miss].tolist()), pa.binary()
        )
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

        should_cache = is_miss & (entries == 0)
        self._entry_at[slots[should_cache]] = len(self._words) + np.arange(
            should_cache.sum()
        )
        self._words = pa.concat_arrays([self._words, words.filter(should_cache)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(should_cache)])
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._entry_at[self._entry_at >= n_retained] = 0
        return ids


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliced(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array over ``data`` without copying it. This is the inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
