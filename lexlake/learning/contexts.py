"""Distributional similarity of terms, computed as the cosine of their context vectors.

A term's *context vector* holds the t-score of each word that co-occurs with it at least twice as often as expected by
chance. A dot product is a sum over these context words, so the contexts are partitioned into shards of bounded size,
each shard computes a partial sum for every pair, and only the partial sums are shuffled. Words are represented by
64-bit hashes and transferred as packed rows, which hold one array per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from lexlake.functions.text import words
from lexlake.learning.term_pairs import PAIR_COLUMNS
from lexlake.plans.joins import lookup, prefilter, union_all
from lexlake.plans.scratch import materialize
from lexlake.plans.sparse import coded, matches, stretches, sum_by_key, expand_ranges
from lexlake.plans.tasks import stream_batches

TOKENS_PER_SHARD = 5_000_000
PAIRS_PER_TASK = 5_000_000
# Number of (term, context) co-occurrences a task buffers before aggregating them.
SIGHTINGS_AT_ONCE = 3_000_000

_OFFSETS = (-2, -1, 1, 2)
_PARCELS_PER_TASK = 64
_SPREAD_CELLS = 1 << 20
_SIGHTINGS = "shard int, sightings struct<term: array<bigint>, context: array<bigint>, observed: array<bigint>>"

ColumnArrays = Sequence[np.ndarray]


def compute_context_similarities(
    pairs: DataFrame, texts: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return ``term, synonym, similarity`` for the pairs whose context vectors overlap.

    ``pairs`` must be distinct and materialized. ``texts`` has a ``text`` column, and ``frequencies`` is a
    materialized table with the ``count`` of each ``term`` in those texts.
    """
    counts = frequencies.select(xxhash64("term").alias("word"), "count")
    hashed_pairs = pairs.select(
        *PAIR_COLUMNS, xxhash64("term").alias("one"), xxhash64("synonym").alias("other")
    )
    # Pair each term with itself: that dot product is the squared norm of its context vector.
    self_pairs = hashed_pairs.selectExpr(
        "explode(array(one, other)) AS one"
    ).selectExpr("one", "one AS other")
    target_pairs = hashed_pairs.select("one", "other").union(self_pairs).distinct()
    for side in ("one", "other"):
        target_pairs = lookup(
            target_pairs, counts.toDF(side, f"{side}_count"), [side], "inner"
        )
    target_pairs = materialize(
        target_pairs.select("one", "other", "one_count", "other_count")
    )
    dot_products = materialize(_compute_dot_products(target_pairs, texts, counts))
    scored_pairs = hashed_pairs.join(dot_products, ["one", "other"])
    for side in ("one", "other"):
        norms = dot_products.filter("one = other").select(
            side, sqrt("product").alias(f"{side}_norm")
        )
        scored_pairs = lookup(scored_pairs, norms, [side], "inner")
    return scored_pairs.selectExpr(
        *PAIR_COLUMNS, "product / (one_norm * other_norm) AS similarity"
    )


def _compute_dot_products(
    target_pairs: DataFrame, texts: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return non-zero dot products as ``one, other, product``, with one task per context shard and pair group."""
    n_tokens = counts.agg(F.sum("count")).first()[0] or 0
    n_pairs, n_target_tokens = target_pairs.selectExpr(
        "count(*)", "sum(if(one = other, one_count, 0))"
    ).first()
    n_shards = max(
        (n_target_tokens or 0) // TOKENS_PER_SHARD + 1,
        target_pairs.sparkSession.sparkContext.defaultParallelism,
    )
    n_groups = n_pairs // PAIRS_PER_TASK + 1

    windows = prefilter(
        _extract_context_windows(texts),
        target_pairs.filter("one = other").selectExpr("one AS term"),
        ["term"],
    )
    cooccurrences = stream_batches(
        windows, partial(_count_cooccurrences, n_shards), _SIGHTINGS
    )
    by_shard = union_all(
        [
            cooccurrences,
            _pack_rows(counts, "counts", pmod("word", lit(n_shards)).alias("shard")),
        ]
    )
    by_group = _pack_rows(
        target_pairs,
        "pairs",
        pmod(xxhash64("one", "other"), lit(n_groups)).alias("group"),
    )
    packed_rows = union_all(
        [
            by_shard.withColumn("group", expr(f"explode(sequence(0, {n_groups - 1}))")),
            by_group.withColumn("shard", expr(f"explode(sequence(0, {n_shards - 1}))")),
        ]
    )
    partition_id = (col("shard") * n_groups + col("group")).cast("int")
    partitioned = packed_rows.repartitionById(n_shards * n_groups, partition_id).select(
        "sightings", "counts", "pairs"
    )
    partial_sums = stream_batches(
        partitioned,
        partial(_compute_shard_dot_products, n_tokens),
        "one bigint, other bigint, product double",
    )
    return partial_sums.groupBy("one", "other").agg(F.sum("product").alias("product"))


def _extract_context_windows(texts: DataFrame) -> DataFrame:
    """Return one row per token with its hashed ``term`` and the word at each offset (null outside the text)."""
    radius = max(_OFFSETS)
    padding = array_repeat(lit(None).cast("long"), radius)
    hashed = texts.select(
        transform(words("text"), lambda word: xxhash64(lower(word))).alias("term")
    )
    context_cols = (
        F.slice(concat(padding, "term", padding), radius + offset + 1, size("term"))
        for offset in _OFFSETS
    )
    return hashed.select(inline(arrays_zip("term", *context_cols)))


def _pack_rows(df: DataFrame, name: str, partition_key: Column) -> DataFrame:
    grouped = df.groupBy(
        partition_key, pmod(F.hash(*df.columns), lit(_PARCELS_PER_TASK)).alias("parcel")
    )
    collected = grouped.agg(
        sort_array(collect_list(struct(*df.columns))).alias(name)
    ).drop("parcel")
    return collected.withColumn(
        name, struct(*(col(name)[column].alias(column) for column in df.columns))
    )


def _count_cooccurrences(
    n_shards: int, batches: Iterator[list[pa.Array]]
) -> Iterator[tuple]:
    """Yield (term, context) co-occurrence counts as packed rows, one per shard each time the buffer is flushed."""

    def pack_by_shard(parts: list[ColumnArrays]) -> tuple:
        columns = _sum_cooccurrences(parts)
        shard_ids = columns[1] % n_shards
        order = np.argsort(shard_ids, kind="stable")
        offsets = np.searchsorted(shard_ids[order], np.arange(n_shards + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column[order]) for column in columns
        ]
        return np.arange(n_shards, dtype=np.int32), pa.StructArray.from_arrays(
            list_arrays, ["term", "context", "observed"]
        )

    buffer, n_buffered = [], 0
    for term, *context_cols in batches:
        for context in context_cols:
            center_terms = term.filter(context.is_valid()).to_numpy()
            buffer.append(
                (
                    center_terms,
                    context.drop_null().to_numpy(),
                    np.ones_like(center_terms),
                )
            )
            n_buffered += len(center_terms)
        if n_buffered >= SIGHTINGS_AT_ONCE:
            yield pack_by_shard(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pack_by_shard(buffer)


def _compute_shard_dot_products(
    n_tokens: int, batches: Iterator[list[pa.Array]]
) -> Iterator[ColumnArrays]:
    """Yield each pair's partial dot product over the contexts in one shard."""
    cooccurrences = []
    counts = []
    pairs = []
    n_buffered = 0
    for batch in batches:
        for parts, packed in zip((cooccurrences, counts, pairs), batch):
            parts.append([np.array(column.flatten()) for column in packed.flatten()])
        n_buffered += len(cooccurrences[-1][0])
        if n_buffered >= SIGHTINGS_AT_ONCE:
            cooccurrences = [_sum_cooccurrences(cooccurrences)]
            n_buffered = 0
    if not cooccurrences:
        return
    left, right, *frequencies = _concat_columns(pairs)
    terms, first_indices, row_ids = np.unique(
        np.concatenate([left, right]), return_index=True, return_inverse=True
    )
    contexts, context_counts = _concat_columns(counts)
    order = np.argsort(contexts)
    window_totals = len(_OFFSETS) * np.concatenate(frequencies)[first_indices]
    flat_indices, weights = _build_context_vectors(
        _sum_cooccurrences(cooccurrences),
        terms,
        window_totals,
        contexts[order],
        context_counts[order] / n_tokens,
    )
    if len(flat_indices):
        products = _sparse_row_dot_products(
            flat_indices, weights, (len(terms), len(contexts)), *np.split(row_ids, 2)
        )
        for chunk in stretches(products > 0):
            yield [
                column[chunk][products[chunk] > 0] for column in (left, right, products)
            ]


def _sparse_row_dot_products(
    flat_indices: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the dot products of the ``left`` and ``right`` rows of a sparse matrix.

    The longer row of each pair is scattered into a dense buffer, a block of rows at a time, and then indexed by the
    shorter row's non-zero entries.
    """
    n_rows, n_cols = shape
    indptr = np.searchsorted(flat_indices, np.arange(n_rows + 1) * n_cols)
    col_indices = flat_indices % n_cols
    row_nnz = np.diff(indptr)
    products = np.zeros(len(left))
    shorter, longer = np.where(
        row_nnz[left] <= row_nnz[right], (left, right), (right, left)
    )
    order = np.argsort(longer)
    block_size = _SPREAD_CELLS // n_cols + 1
    (long_rows, slots), dense = np.unique(longer[order], return_inverse=True), np.zeros(
        block_size * n_cols
    )
    for start in range(0, len(long_rows), block_size):
        rows = long_rows[start : start + block_size]
        block = slice(*np.searchsorted(slots, [start, start + block_size]))
        row_idx, long_idx = expand_ranges(indptr[rows], row_nnz[rows])
        dense_idx = row_idx * n_cols + col_indices[long_idx]
        block_pairs = order[block]
        row_offsets = (slots[block] - start) * n_cols
        dense[dense_idx] = weights[long_idx]
        for chunk in stretches(row_nnz[shorter[block_pairs]]):
            chunk_pairs = block_pairs[chunk]
            pair_idx, short_idx = expand_ranges(
                indptr[shorter[chunk_pairs]], row_nnz[shorter[chunk_pairs]]
            )
            products[chunk_pairs] = np.bincount(
                pair_idx,
                weights[short_idx]
                * dense[row_offsets[chunk][pair_idx] + col_indices[short_idx]],
                len(chunk_pairs),
            )
        dense[dense_idx] = 0
    return products


def _build_context_vectors(
    cooccurrences: ColumnArrays,
    terms: np.ndarray,
    window_totals: np.ndarray,
    contexts: np.ndarray,
    context_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-major flat indices and t-scores of the non-zero entries in the term-context matrix.

    ``terms`` and ``contexts`` must be sorted in ascending order.
    """
    match_idx, term_idx = matches(terms, cooccurrences[0])
    context_idx = np.searchsorted(contexts, cooccurrences[1][match_idx])
    observed = cooccurrences[2][match_idx]
    expected = window_totals[term_idx] * context_probs[context_idx]
    is_informative = observed >= 2 * expected
    t_score = (observed - expected) / np.sqrt(observed)
    return sum_by_key(
        (term_idx * len(contexts) + context_idx)[is_informative],
        t_score[is_informative],
    )


def _sum_cooccurrences(parts: list[ColumnArrays]) -> ColumnArrays:
    """Sum counts per (term, context) into ``term, context, observed``, grouped by context for better compression."""
    term, context, observed = _concat_columns(parts)
    (term, terms), (context, contexts) = coded(term), coded(context)
    keys, observed = sum_by_key(context * len(terms) + term, observed)
    context, term = np.divmod(keys, len(terms))
    return terms.to_numpy()[term], contexts.to_numpy()[context], observed


def _concat_columns(parts: list[ColumnArrays]) -> ColumnArrays:
    return [np.concatenate(column) for column in zip(*parts)]
