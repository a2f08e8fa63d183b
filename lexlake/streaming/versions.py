"""Track each document's current version in Spark's state store to determine which version a change supersedes.

A built-in aggregation would emit the new version but not the old one, so this is a custom stateful operator. Each state
row covers a fixed-size range of consecutive IDs. This bounds the row size and amortizes the per-group Python call
overhead when documents arrive in ID order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexlake.operators.documents import get_accepted_changes, is_add
from lexlake.plans.tasks import map_batches

IDS_PER_STATE_ROW = 32
# For payloads of only a few numbers. These state rows are still smaller than default rows with text payloads.
IDS_PER_WIDE_STATE_ROW = 512

_INPUT_SCHEMA = "index_id string, doc_id bigint, seq bigint, memo array<string>"
VERSION_SCHEMA = f"{_INPUT_SCHEMA}, batch bigint"
_STATE_SCHEMA = "doc_ids array<bigint>, seqs array<bigint>, memos array<array<string>>, batches array<bigint>"
_OUTPUT_COLUMNS = ["index_id", "doc_id", "seq", "memo", "batch", "sign"]


def compute_version_changes(
    changes: DataFrame,
    payload: Column,
    initial_state: DataFrame | None = None,
    ids_per_row: int = IDS_PER_STATE_ROW,
) -> DataFrame:
    """Return a changelog of versions that become current (``sign`` 1) or are retracted (``sign`` -1).

    The output columns are ``index_id, doc_id, seq, memo, batch, sign``. ``payload`` is an array of strings stored in
    ``memo`` for each added version; ``memo`` is null for deletes. ``batch`` is the ID of the micro-batch in which the
    version arrived. Stale and duplicate changes emit no rows, nor do changes superseded within their own batch. Deletes
    take precedence when ``seq`` is tied.

    ``initial_state`` optionally seeds the state with one version per document. It is a stream of ``VERSION_SCHEMA``
    rows with a negative ``batch``, all of which must arrive in the first micro-batch. These versions are emitted only
    when superseded.

    ``ids_per_row`` determines the state key, so it must not change between runs of a stream.
    """
    updates = get_accepted_changes(changes).select(
        "index_id",
        col("doc_id").cast("long"),
        col("seq").cast("long"),
        when(is_add(), payload).alias("memo"),
    )
    updates = map_batches(updates, _get_latest_changes, _INPUT_SCHEMA).withColumn(
        "batch", lit(0).cast("long")
    )
    return (
        (updates if initial_state is None else updates.unionByName(initial_state))
        .withColumn("state_row", expr(f"doc_id div {ids_per_row}"))
        .groupBy("index_id", "state_row")
        .applyInPandasWithState(
            _update_version_state,
            f"{VERSION_SCHEMA}, sign int",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_latest_changes(*columns: pa.Array) -> list[pa.Array]:
    """Return the latest change per document within an Arrow batch, to reduce shuffle volume for hot keys."""
    index_id, doc_id, seq, payload = columns
    keys = np.column_stack([index_id.dictionary_encode().indices, doc_id])
    order = np.lexsort([payload.is_null().to_numpy(False), seq, *keys.T])
    is_last = np.append((keys[order[1:]] != keys[order[:-1]]).any(axis=1), True)
    return [column.take(order[is_last]) for column in columns]


def _update_version_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        {doc_id: tuple(version) for doc_id, *version in zip(*state.get)}
        if state.exists
        else {}
    )
    latest = {}
    current_batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    for chunk in chunks:
        for doc_id, seq, payload, batch_id in zip(
            *(chunk[name].tolist() for name in ("doc_id", "seq", "memo", "batch"))
        ):
            version = seq, None if payload is None else list(payload)
            if batch_id < 0:
                previous[doc_id] = *version, batch_id
            elif _supersedes(version, latest.get(doc_id)):
                latest[doc_id] = *version, current_batch_id
    updates = {
        doc_id: version
        for doc_id, version in latest.items()
        if _supersedes(version, previous.get(doc_id))
    }
    if updates or not state.exists:
        current = previous | updates
        state.update((list(current), *map(list, zip(*current.values()))))
    if updates:
        rows = [(key[0], doc_id, *version, 1) for doc_id, version in updates.items()]
        rows += [
            (key[0], doc_id, *previous[doc_id], -1)
            for doc_id in updates
            if doc_id in previous
        ]
        yield pd.DataFrame(rows, columns=_OUTPUT_COLUMNS)


def _supersedes(version: tuple, existing: tuple | None) -> bool:
    return existing is None or (version[0], version[1] is None) > (
        existing[0],
        existing[1] is None,
    )
