"""Remove boilerplate lines that appear in many documents, using only built-in Spark functions.

Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared after trimming
ASCII whitespace and lowercasing ASCII letters. Blank lines are never removed. Each line is identified by the first
128 bits of its SHA-256 hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sha2,
    split,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from lexlake.llm.corpus import select_keyed_texts
from lexlake.llm.line_runs import LineRunStore
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import frees_scratch, materialize, new_scratch_path
from lexlake.plans.sieve import BloomFilter
from lexlake.sources.identity import require_same_input

_WHITESPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@frees_scratch
def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    n_batches: int = 5,
    folder: str | None = None,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents.

    Returns ``doc_id, n_lines, n_dropped, text`` for every row. Frequent lines are removed everywhere, including
    their first occurrences, so the corpus is hashed once and added to a ``LineRunStore`` in ``n_batches`` batches
    before any text is cleaned. Rerunning with the same ``folder`` resumes after the last committed batch and rejects
    different input. A line counts once per document, and rows with the same id and text count as one document.
    Null texts and texts with every line removed become empty strings.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, got {n_batches}")
    batch_col = pmod("witness", lit(n_batches)).cast("int")
    line_hashes = materialize(
        compute_line_hashes(docs).withColumn("batch", batch_col), split_by="batch"
    )
    if folder:
        require_same_input(folder, "corpus", line_hashes)
    runs = LineRunStore(
        docs.sparkSession,
        folder or new_scratch_path(docs.sparkSession, "line-runs"),
        min_documents,
    )
    for batch_id in range(n_batches):
        runs.add(line_hashes.filter(col("batch") == batch_id), f"batch-{batch_id}")
    return _remove_lines(docs, line_hashes, runs)


@frees_scratch
def clean_batch(runs: LineRunStore, docs: DataFrame, label: str) -> DataFrame:
    """Add a batch of new documents to ``runs`` and clean it like ``drop_frequent_lines``, using the counts so far."""
    line_hashes = materialize(compute_line_hashes(docs))
    runs.add(line_hashes, label)
    return _remove_lines(docs, line_hashes, runs)


def compute_line_hashes(docs: DataFrame) -> DataFrame:
    """Return ``key, witness, number, hash`` for each non-blank line. ``witness`` is a fingerprint of ``key``."""
    lines = select_keyed_texts(docs).select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_WHITESPACE))).filter(
        "line != ''"
    )
    digest = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    return trimmed.select(
        "key", _key_fingerprint().alias("witness"), "number", digest.alias("hash")
    )


def _key_fingerprint() -> Column:
    return xxhash64("key", isnull("key.doc_id"))


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _remove_lines(
    docs: DataFrame, line_hashes: DataFrame, runs: LineRunStore
) -> DataFrame:
    """Remove frequent lines by line number. A Bloom filter lets nearly all unaffected texts skip the shuffle."""
    frequent_lines = lookup(
        line_hashes.drop("witness"), materialize(runs.frequent()), ["hash"], "left_semi"
    )
    dropped_by_doc = materialize(
        frequent_lines.groupBy("key").agg(collect_set("number").alias("dropped"))
    )
    texts = select_keyed_texts(docs)
    bloom_filter = BloomFilter.of(dropped_by_doc, "key")
    candidates = lookup(bloom_filter.passed(texts, "key"), dropped_by_doc, ["key"])
    with_lines = candidates.unionByName(
        bloom_filter.stopped(texts, "key"), True
    ).withColumn("lines", split("text", "\n"))
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return with_lines.selectExpr(
        "key.doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        f"if(dropped IS NULL, text, array_join({remaining_lines_sql}, chr(10))) AS text",
    )
