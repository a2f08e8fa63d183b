"""Vectorized term counting that emits postings in segment storage order.

Per-row counting is interpreted token by token and leaves the postings in document order. Here each task instead
dictionary-encodes the terms in a few megabytes of text and sorts the integer codes. Spark's own sort then only has
to merge a few long, presorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, inline_outer, lower

from lexlake.plans.tasks import stream_batches

# Roughly one million tokens. A task buffers at most this much input plus one batch.
CHUNK_BYTES = 8 << 20
_POSTINGS_PER_BATCH = 32_768
_POSTINGS_PER_ROW = 512

_PLACE = ["doc_id", "seq", "field"]
_POSTING = "struct<doc_id: bigint, seq: bigint, field: string, dl: bigint, term: string, tf: bigint>"


def invert(fields: DataFrame, words_col: str = "words") -> DataFrame:
    """Explode the words of each ``index_id, doc_id, seq, field`` into one row per ``term``, with ``tf`` and ``dl``.

    Rows where ``words_col`` is null pass through with a null term. Only those rows retain values in any extra columns.
    """
    passthrough_schema = fields.drop(words_col, *_PLACE).schema
    # Spaces are neither cased nor case-ignorable, so lower-casing the joined text equals lower-casing each word.
    texts = fields.select(
        *passthrough_schema.names,
        *_PLACE,
        lower(array_join(words_col, " ")).alias("_text"),
    )
    column_names = texts.columns
    chunk_bytes = CHUNK_BYTES

    def invert_batches(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        buffer, buffered_bytes = [], 0
        for columns in batches:
            batch = pa.record_batch(columns, names=column_names)
            if (null_text_rows := batch.filter(batch["_text"].is_null())).num_rows:
                null_arrays = (
                    pa.nulls(len(null_text_rows), dtype)
                    for dtype in (pa.int64(), pa.string(), pa.int64())
                )
                yield [
                    *null_text_rows.select(passthrough_schema.names).columns,
                    _build_posting_lists(
                        np.arange(len(null_text_rows)), null_text_rows, *null_arrays
                    ),
                ]
            buffer.append(batch.filter(pc.not_equal(batch["_text"], "")))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= chunk_bytes:
                yield from _postings(buffer, passthrough_schema.names)
                buffer, buffered_bytes = [], 0
        yield from _postings(buffer, passthrough_schema.names)

    passthrough_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}"
        for column in passthrough_schema
    )
    packed = stream_batches(
        texts, invert_batches, f"{passthrough_ddl}, _postings array<{_POSTING}>"
    )
    return packed.select(*passthrough_schema.names, inline_outer("_postings"))


def _postings(
    batches: list[pa.RecordBatch], passthrough_cols: list[str]
) -> Iterator[list[pa.Array]]:
    """Yield postings sorted by index, term, field, block and row, packed into lists that each belong to one index."""
    if not any(map(len, batches)):
        return
    (fields,) = (
        pa.Table.from_batches([batch for batch in batches if len(batch)])
        .combine_chunks()
        .to_batches()
    )
    token_lists = pc.split_pattern(fields["_text"], " ")
    lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
    terms, token_codes = _dictionary_encode_sorted(token_lists.flatten())
    term_row_keys, tf = np.unique(
        token_codes * len(lengths) + np.repeat(np.arange(len(lengths)), lengths),
        return_counts=True,
    )
    term_codes, row_ids = np.divmod(term_row_keys, len(lengths))

    (index_ids, index_codes), (field_names, field_codes) = _dictionary_encode_sorted(
        fields["index_id"]
    ), _dictionary_encode_sorted(fields["field"])
    posting_list_ids = (index_codes[row_ids] * len(terms) + term_codes) * len(
        field_names
    ) + field_codes[row_ids]
    block_ids = np.ceil(2 * np.log2(lengths[row_ids] / tf)).astype(np.int64)
    sort_order = np.argsort(
        posting_list_ids * (block_ids.max() + 1) + block_ids, kind="stable"
    )
    for start in range(0, len(sort_order), _POSTINGS_PER_BATCH):
        batch_indices = sort_order[start : start + _POSTINGS_PER_BATCH]
        batch_rows = row_ids[batch_indices]
        offsets = np.union1d(
            np.flatnonzero(np.diff(index_codes[batch_rows])) + 1,
            np.arange(0, len(batch_indices), _POSTINGS_PER_ROW),
        )
        list_index_ids = index_ids.take(index_codes[batch_rows[offsets]])
        passthrough_arrays = (
            (
                list_index_ids
                if name == "index_id"
                else pa.nulls(len(offsets), fields[name].type)
            )
            for name in passthrough_cols
        )
        posting_arrays = (
            pa.array(lengths[batch_rows]),
            terms.take(term_codes[batch_indices]),
            pa.array(tf[batch_indices]),
        )
        yield [
            *passthrough_arrays,
            _build_posting_lists(
                offsets, fields.select(_PLACE).take(batch_rows), *posting_arrays
            ),
        ]


def _build_posting_lists(
    offsets: np.ndarray,
    keys: pa.RecordBatch,
    dl: pa.Array,
    term: pa.Array,
    tf: pa.Array,
) -> pa.Array:
    postings = pa.StructArray.from_arrays(
        [*keys.select(_PLACE).columns, dl, term, tf], [*_PLACE, "dl", "term", "tf"]
    )
    return pa.ListArray.from_arrays(
        np.append(offsets, len(postings)).astype(np.int32), postings
    )


def _dictionary_encode_sorted(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values sorted bytewise, and each input value's index into that dictionary."""
    encoded = values.dictionary_encode(null_encoding="encode")
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(sort_order), np.int64)
    ranks[sort_order] = np.arange(len(sort_order))
    return encoded.dictionary.take(sort_order), ranks[encoded.indices.to_numpy()]
