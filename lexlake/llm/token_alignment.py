"""Align a byte-level BPE tokenizer (A) with a SentencePiece model (B) for distillation or tokenizer transplantation.

A text is split into groups at the byte offsets where both tokenizations have a token boundary, and the two tokens that
end each group are linked. Most groups have one token per side with identical bytes. An identity map provides their
B id, so only the A id is stored, and they are counted in dense vectors the size of A's vocabulary. Only the remaining
(irregular) links are shuffled as id pairs.

In every link, one token is a suffix of the other. The number of distinct pairs is therefore bounded by the vocabularies
(``TokenAligner.max_pairs``) regardless of corpus size, as are the per-task counts and the broadcast count table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lexlake.llm import byte_bpe, sentence_pieces
from lexlake.llm.corpus import select_texts
from lexlake.llm.piece_model import PieceModel
from lexlake.llm.token_groups import TokenGroups, TokenBatch
from lexlake.llm.word_cache import ID_TYPE, get_bytes_and_offsets, sliced
from lexlake.plans.tasks import map_batches, stream_batches

# An (A id, B id) pair packed into one 64-bit integer.
_PAIR_TYPE = np.dtype("<u8")


class TokenAligner:
    """Aligns the output of two tokenizers. Their files only need to exist on the driver."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, model_path: str):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        model = Path(model_path).read_bytes()
        self._spark = spark
        self._vocabularies = (
            byte_bpe.token_bytes(tokenizer_json),
            PieceModel(model).surfaces(),
        )
        self.identity_map = _build_identity_map(*self._vocabularies)
        vocab_arrays = [
            pa.array(vocabulary, pa.binary()) for vocabulary in self._vocabularies
        ]
        self._shared = spark.sparkContext.broadcast(
            (tokenizer_json, model, vocab_arrays, self.identity_map)
        )

    def max_pairs(self) -> int:
        """Return an upper bound on distinct linked id pairs: those where one token is a suffix of the other."""
        a, b = map(Counter, self._vocabularies)
        n_b_suffix_pairs = sum(
            n * b[token[start:]]
            for token, n in a.items()
            for start in range(len(token))
        )
        return n_b_suffix_pairs + sum(
            n * a[token[start:]]
            for token, n in b.items()
            for start in range(1, len(token))
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_a, n_b, n_groups, groups, identical, irregular`` for every row, including duplicates.

        B prepends a space to the text, so one is also prepended for A. Special-token strings are treated as plain text.
        ``groups`` has the format ``a1,a2|b1;a3|b2,b3``. ``identical`` holds the A id of each link in the identity map,
        and ``irregular`` holds both ids of every other link, as little-endian uint32. A text yields no tokens if it is
        null or empty, or if either tokenizer fails to round-trip its bytes (e.g. B on U+2581).
        """
        broadcast_state = self._shared

        def align_batch(doc_id: pa.Array, text: pa.Array) -> tuple:
            tokenizer_json, model, vocab_arrays, identity_map = broadcast_state.value
            prefixed_text = pc.binary_join_element_wise(" ", text, "")
            a = TokenBatch(
                *_unpack_binary_array(
                    byte_bpe.encode_texts(tokenizer_json, prefixed_text), ID_TYPE
                )
            )
            pieces = sentence_pieces.encode_texts(model, text)
            b = TokenBatch(
                pieces.flatten().to_numpy().view(ID_TYPE), pieces.offsets.to_numpy()
            )
            groups = TokenGroups.of(a, b, vocab_arrays, prefixed_text)
            links, offsets = groups.links(), groups.bounds()
            is_identical = identity_map[links[:, 0]] == links[:, 1]
            identical_offsets = np.append(0, np.cumsum(is_identical))[offsets]
            sizes = map(np.diff, (groups.a.bounds, groups.b.bounds, offsets))
            packed_links = _packed(links[is_identical, 0], identical_offsets), _packed(
                links[~is_identical], offsets - identical_offsets
            )
            return doc_id, *sizes, groups.written(), *packed_links

        size_fields = "n_a bigint, n_b bigint, n_groups bigint"
        schema = f"doc_id bigint, {size_fields}, groups string, identical binary, irregular binary"
        return map_batches(select_texts(docs), align_batch, schema)

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """Return ``a_id, b_id, n_links, is_best`` for each linked pair in a materialized result of ``align``.

        ``is_best`` marks the most frequent pair for each B id, including ties. Counts are pre-aggregated per task.
        """
        vocab_size = len(self.identity_map)

        def count_identical(
            batches: Iterator[list[pa.Array]],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            totals = np.zeros(vocab_size, np.int64)
            for (identical,) in batches:
                totals += np.bincount(
                    _unpack_binary_array(identical, ID_TYPE)[0], minlength=vocab_size
                )
            yield np.flatnonzero(totals), totals[totals > 0]

        total_links = F.sum("n_links").alias("n_links")
        identity_df = self._spark.createDataFrame(
            pa.table({"a_id": np.arange(vocab_size), "b_id": self.identity_map})
        )
        partial_id_counts = stream_batches(
            aligned.select("identical"), count_identical, "a_id bigint, n_links bigint"
        )
        partial_pair_counts = stream_batches(
            aligned.select("irregular"),
            _count_pairs,
            "a_id bigint, b_id bigint, n_links bigint",
        )
        identical_counts = (
            partial_id_counts.groupBy("a_id")
            .agg(total_links)
            .join(broadcast(identity_df), "a_id")
        )
        counts = (
            partial_pair_counts.groupBy("a_id", "b_id")
            .agg(total_links)
            .unionByName(identical_counts)
        )
        return counts.selectExpr(
            "*", "n_links = max(n_links) OVER (PARTITION BY b_id) AS is_best"
        )

    def score(
        self,
        aligned: DataFrame,
        counts: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Score each row's links by their frequency in ``counts``, as ``keep_cols`` plus ``n_links, n_best, count_sum``.

        ``counts`` is a result of ``link_counts`` for this or another corpus. Pairs missing from it count as 0.
        """
        count_table = self._spark.sparkContext.broadcast(
            _CountTable(counts.toArrow(), self.identity_map)
        )

        def score_batch(
            identical: pa.Array, irregular: pa.Array, *passthrough: pa.Array
        ) -> tuple:
            return *passthrough, *count_table.value.totals(identical, irregular)

        schema = aligned.select(*keep_cols).schema.toNullable()
        schema = (
            schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
        )
        return map_batches(
            aligned.select("identical", "irregular", *keep_cols),
            score_batch,
            schema.toDDL(),
        )


class _CountTable:
    """Lookup table for ``is_best`` and ``n_links``: indexed by A id for identity-map pairs, hashed for the rest."""

    def __init__(self, counts: pa.Table, identity_map: np.ndarray):
        a_ids, b_ids, *values = (
            counts[name].to_numpy() for name in ("a_id", "b_id", "is_best", "n_links")
        )
        values = np.array(values, np.int64)
        is_identical = identity_map[a_ids] == b_ids
        self._by_a_id = np.zeros((2, len(identity_map)), np.int64)
        self._by_a_id[:, a_ids[is_identical]] = values[:, is_identical]
        self._pairs = (
            np.column_stack([a_ids, b_ids])[~is_identical]
            .astype(ID_TYPE)
            .ravel()
            .view(_PAIR_TYPE)
        )
        # Append a column of zeros as the default for unknown pairs.
        self._by_pair = np.pad(values[:, ~is_identical], ((0, 0), (0, 1)))

    def totals(self, identical: pa.Array, irregular: pa.Array) -> list[np.ndarray]:
        (ids, id_offsets), (pairs, pair_offsets) = _unpack_binary_array(
            identical, ID_TYPE
        ), _unpack_binary_array(irregular, _PAIR_TYPE)
        pair_indices = (
            pc.index_in(pairs, pa.array(self._pairs))
            .fill_null(len(self._pairs))
            .to_numpy()
        )
        sums = (
            _sum_segments(by_a_id[ids], id_offsets)
            + _sum_segments(by_pair[pair_indices], pair_offsets)
            for by_a_id, by_pair in zip(self._by_a_id, self._by_pair)
        )
        return [np.diff(id_offsets + pair_offsets), *sums]


def _build_identity_map(
    vocab_a: Sequence[bytes], vocab_b: Sequence[bytes]
) -> np.ndarray:
    """Map each A id to the B id with the same bytes, or -1. A regular piece overrides an earlier byte-fallback token."""
    b_ids = {token: token_id for token_id, token in enumerate(vocab_b)}
    return np.array([b_ids.get(token, -1) for token in vocab_a], np.int64)


def _count_pairs(batches: Iterator[list[pa.Array]]) -> Iterator[tuple[np.ndarray, ...]]:
    totals = pa.table(
        {"values": pa.array([], pa.uint64()), "counts": pa.array([], pa.int64())}
    )
    for (irregular,) in batches:
        batch_counts = pa.Table.from_struct_array(
            pc.value_counts(_unpack_binary_array(irregular, _PAIR_TYPE)[0])
        )
        grouped = pa.concat_tables([totals, batch_counts]).group_by(
            "values", use_threads=False
        )
        totals = grouped.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
    a_ids, b_ids = (
        totals["values"].to_numpy().view(ID_TYPE).reshape(-1, 2).T.astype(np.int64)
    )
    yield a_ids, b_ids, totals["counts"].to_numpy()


def _packed(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``rows`` delimited by ``offsets`` into one binary value."""
    return sliced(rows.ravel().view(np.uint8), offsets * rows[:1].nbytes)


def _unpack_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(values)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets.astype(np.int64) // dtype.itemsize,
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])
