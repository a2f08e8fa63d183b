"""In-memory joins and aggregations on a task's arrays, for intermediate results that are too large to shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_CHUNK = 1 << 18


def coded(values: np.ndarray | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, including nulls. Return the codes and distinct values in order of appearance."""
    array = (
        values.combine_chunks()
        if isinstance(values, pa.ChunkedArray)
        else pa.array(values)
    )
    encoded = array.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_rows(*columns: pa.ChunkedArray) -> np.ndarray:
    """Return an integer code for each row, numbering distinct rows in order of first appearance."""
    row_codes = 0
    for codes, dictionary in map(coded, columns):
        row_codes, _ = coded(row_codes * len(dictionary) + codes)
    return row_codes


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of ``values`` for each. Keys must be non-negative."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values[order], starts)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position in each range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(sizes) + sizes)[range_indices],
    )


def matches(keys: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``probes`` to ascending ``keys`` and return the probe index and key index of every match."""
    starts = np.searchsorted(keys, probes)
    matched = (
        np.flatnonzero(keys.take(starts, mode="clip") == probes)
        if len(keys)
        else starts[:0]
    )
    range_indices, key_indices = expand_ranges(
        starts[matched],
        np.searchsorted(keys, probes[matched], "right") - starts[matched],
    )
    return matched[range_indices], key_indices


def stretches(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``ROWS_PER_CHUNK``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + ROWS_PER_CHUNK, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop
