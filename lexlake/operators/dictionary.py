"""The term dictionary of a stored index, with per-block statistics for each posting list.

Posting lists are split into blocks by *spacing* (``dl / tf``, field tokens per occurrence of the term), on a log scale
with two blocks per doubling. A BM25 weight decreases with spacing and increases with ``tf``, so the first blocks hold
the highest-weighted postings, and the min and max of both values bound a block's weights for any BM25 parameters and
any average field length.

A block may have several additive rows: each is either a partial aggregate over part of a large segment or a delta for
later inserts and deletes. Deletes do not change the min and max, so the bounds remain valid and only get looser until
the next full rebuild.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lexlake.plans.tasks import map_batches
from lexlake.schema import POSTING_LIST_KEY

DICTIONARY_SCHEMA = """
    index_id string, field string, term string, block tinyint, df bigint, cf bigint,
    min_tf bigint, max_tf bigint, min_spacing double, max_spacing double"""


def posting_block_id() -> Column:
    return expr("tinyint(ceil(2 * log2(dl / tf)))")


def build_dictionary(postings: DataFrame) -> DataFrame:
    """Aggregate ``df``, ``cf`` and min/max statistics into one row per posting list and ``block``.

    Postings with a ``sign`` of 1 are added to the counts, and those with -1 are subtracted.
    """
    spacing = col("dl") / col("tf")
    return postings.groupBy(*POSTING_LIST_KEY, "block").agg(
        F.sum("sign").alias("df"),
        F.sum(col("sign") * col("tf")).alias("cf"),
        F.min("tf").alias("min_tf"),
        F.max("tf").alias("max_tf"),
        F.min(spacing).alias("min_spacing"),
        F.max(spacing).alias("max_spacing"),
    )


def aggregate_posting_runs(postings: DataFrame) -> DataFrame:
    """Build a dictionary with one row per run of consecutive postings from the same block.

    The totals are correct for any input order. In storage order each block of a file is a single run, so no shuffle,
    sort or buffering is needed, and the output is ordered by term.
    """
    return map_batches(
        postings.select(*POSTING_LIST_KEY, "block", "tf", "dl"),
        _runs,
        DICTIONARY_SCHEMA,
    )


def _runs(*columns: pa.Array) -> list[pa.Array]:
    keys, (tf, dl) = columns[:-2], (column.to_numpy() for column in columns[-2:])
    key_changes = (
        pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False) for key in keys
    )
    run_starts = np.flatnonzero(np.append(True, np.any(list(key_changes), axis=0)))
    totals = np.diff(run_starts, append=len(tf)), np.add.reduceat(tf, run_starts)
    min_max = (
        ufunc.reduceat(values, run_starts)
        for values in (tf, dl / tf)
        for ufunc in (np.minimum, np.maximum)
    )
    return [
        *(key.take(run_starts) for key in keys),
        *map(pa.array, (*totals, *min_max)),
    ]


def merge_blocks(dictionary: DataFrame) -> DataFrame:
    """Merge each block's rows into one, dropping blocks with no remaining postings."""
    sum_aggs = (F.sum(name).alias(name) for name in ("df", "cf"))
    min_aggs = (F.min(name).alias(name) for name in ("min_tf", "min_spacing"))
    max_aggs = (F.max(name).alias(name) for name in ("max_tf", "max_spacing"))
    return (
        dictionary.groupBy(*POSTING_LIST_KEY, "block")
        .agg(*sum_aggs, *min_aggs, *max_aggs)
        .filter("df > 0")
    )


def aggregate_blocks(dictionary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``df``, ``cf`` and any ``extra_aggs`` for each non-empty posting list."""
    sum_aggs = F.sum("df").alias("df"), F.sum("cf").alias("cf")
    return (
        dictionary.groupBy(*POSTING_LIST_KEY)
        .agg(*sum_aggs, *extra_aggs)
        .filter("df > 0")
    )
