"""HyperMinHash sketches of word shingles (Yu and Weber, IEEE TKDE 2020).

A single hash function partitions a set's elements into buckets. Each bucket stores its minimum hash in floating-point
form: six bits for the leading-zero count and ten for the bits after the leading 1. That is a quarter of MinHash's size.
"""

from __future__ import annotations

import numpy as np
import xxhash

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS
REGISTER_TYPE = np.dtype("<u2")
N_PLANES = 4

_FRACTION_BITS = 53
_BUCKET_STARTS = np.arange(N_BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return all n-grams of ``width`` words. Shorter input yields one shingle, and empty input yields none."""
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of ``shingles(words, width)``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    combined = word_hashes
    for shift in range(1, min(width, len(words))):
        combined = combined[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
    sorted_hashes = np.sort(_splitmix64_mix(combined))
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a sorted set of hashes. The register of an empty bucket is 0."""
    bucket_offsets = np.searchsorted(hashes, _BUCKET_STARTS)
    is_filled = bucket_offsets < np.append(bucket_offsets[1:], len(hashes))
    min_hashes = (
        hashes[bucket_offsets[is_filled]]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(min_hashes, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(N_BUCKETS, REGISTER_TYPE)
    registers[is_filled] = (_FRACTION_BITS - bit_length + 1) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false-negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (N_BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit key per LSH band for each row of registers. Each row must represent a non-empty set.

    Sketches are densified (Shrivastava, ICML 2017): each empty bucket copies the first filled bucket in its own probe
    order, so that short texts do not all collide on their empty buckets.
    """
    bucket_ids = np.arange(N_BUCKETS, dtype=np.uint64)
    probe_ranks = (
        _splitmix64_mix(
            bucket_ids[:, None] * np.uint64(N_BUCKETS) + bucket_ids + np.uint64(1)
        )
        .argsort()
        .astype(np.uint8)
    )
    values = registers | bucket_ids << np.uint64(16)
    for row in np.flatnonzero((registers == 0).any(axis=1)):
        filled = np.flatnonzero(registers[row])
        empty = np.flatnonzero(registers[row] == 0)
        values[row, empty] = values[
            row, filled[probe_ranks[empty].take(filled, axis=1).argmin(axis=1)]
        ]
    n_bands = N_BUCKETS // width
    register_hashes = _splitmix64_mix(values | bucket_ids << np.uint64(32))[
        :, : n_bands * width
    ]
    return (
        register_hashes.reshape(len(registers), n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of each pair of register rows, and the number of buckets used.

    Different minima can round to the same register, so the expected number of collisions is subtracted. Minima are
    approximately exponential with rates proportional to set size, making this a short sum over leading-zero counts.
    """
    n_used = ((left != 0) | (right != 0)).sum(axis=1)
    n_equal = ((left == right) & (left != 0)).sum(axis=1)
    left_rate = left_sizes[:, None] / N_BUCKETS
    right_rate = right_sizes[:, None] / N_BUCKETS
    rate = left_rate + right_rate
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    joint_density = (
        left_rate
        * right_rate
        / rate
        * (np.exp(-rate * lower_bounds) - np.exp(-2 * rate * lower_bounds))
    )
    expected_collisions = N_BUCKETS * (
        joint_density * lower_bounds / (1 << MANTISSA_BITS)
    ).sum(axis=1)
    return np.maximum(n_equal - expected_collisions, 0) / n_used, n_used


def bit_planes(registers: np.ndarray) -> np.ndarray:
    """Pack each row of registers into 64-bit words, with ``N_PLANES`` bits per bucket: a filled flag and its low bits.

    Buckets that differ in any plane have different registers, so the planes give an upper bound on ``estimate_jaccard``.
    """
    planes = [
        registers != 0,
        *(registers >> bit & 1 == 1 for bit in range(N_PLANES - 1)),
    ]
    return np.packbits(np.concatenate(planes, axis=1), axis=1).view(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
