"""Count terms and postings for multiple index snapshots in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize
from lexlake.plans.sieve import BloomFilter
from lexlake.plans.sizing import fits_broadcast
from lexlake.schema import POSTING_LIST_KEY
from lexlake.storage import index_reader
from lexlake.storage.index_reader import VERSION_KEY, Snapshot


def compute_term_totals(snapshots: Sequence[Snapshot]) -> list[DataFrame]:
    """Return ``index_id, n_terms, n_postings`` per snapshot. Each must extend the previous one by appends only.

    Such snapshots share segments, and a posting is valid from the first snapshot that contains its segment until the
    first that retires it. The postings can therefore be aggregated once rather than once per snapshot.
    """
    if not all(later.extends(earlier.extent) for earlier, later in pairwise(snapshots)):
        raise ValueError(
            "the snapshots must be in order, with no compaction between them"
        )
    last_snapshot = snapshots[-1]
    positions = range(len(snapshots))
    validity_ends = last_snapshot.retired.filter("live").groupBy(*VERSION_KEY)
    validity_ends = materialize(
        validity_ends.agg(
            F.min(_first_snapshot_position("retired_in", "retired", snapshots)).alias(
                "_until"
            )
        )
    )
    postings = _attach_validity_end(last_snapshot.written_postings, validity_ends)
    postings = postings.withColumn(
        "_from", _first_snapshot_position("segment", "segments", snapshots)
    )
    doc_frequencies = postings.groupBy(*POSTING_LIST_KEY).agg(
        *(
            expr(f"count_if(_from <= {i} AND coalesce(_until > {i}, true)) AS df_{i}")
            for i in positions
        )
    )
    agg_exprs = (
        expr(f"(count_if(df_{i} > 0) AS n_terms, sum(df_{i}) AS n_postings) AS at_{i}")
        for i in positions
    )
    totals = materialize(doc_frequencies.groupBy("index_id").agg(*agg_exprs))
    return [
        totals.select("index_id", f"at_{i}.*").filter("n_terms > 0") for i in positions
    ]


def _first_snapshot_position(
    column: str, extent_key: str, snapshots: Sequence[Snapshot]
) -> Column:
    """Return the position of the first snapshot whose ``extent[extent_key]`` lists the table named in ``column``."""
    positions = {
        name: i
        for i, snapshot in reversed(list(enumerate(snapshots)))
        for name in snapshot.extent[extent_key]
    }
    cases = (when(col(column) == name, i) for name, i in positions.items())
    return coalesce(*cases, lit(len(snapshots)))


def _attach_validity_end(postings: DataFrame, validity_ends: DataFrame) -> DataFrame:
    """Add ``_until`` to retired postings, using a broadcast join or Bloom filter to avoid shuffling most others."""
    if fits_broadcast(validity_ends, index_reader.MAX_RETIRED_BYTES):
        return postings.join(broadcast(validity_ends), VERSION_KEY, "left")
    bloom_filter = BloomFilter.of(validity_ends, *VERSION_KEY)
    joined = lookup(
        bloom_filter.passed(postings, *VERSION_KEY), validity_ends, VERSION_KEY
    )
    return bloom_filter.stopped(postings, *VERSION_KEY).unionByName(
        joined, allowMissingColumns=True
    )
