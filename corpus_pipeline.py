"""Turn raw documents into packed training sequences: filter, deduplicate, anonymize and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the last
preserve the input columns. See ``lexlake.llm`` for how null ids and texts, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lexlake.llm.byte_bpe import resolve_tokenizer_path
from lexlake.llm.exact_dedup import drop_exact_duplicates
from lexlake.llm.jobs import BYTE_BPE, SEQUENCE_TOKENS
from lexlake.llm.near_dedup import drop_near_duplicates
from lexlake.llm.packing import pack_pieces
from lexlake.llm.pii import with_pseudonymized_text
from lexlake.llm.quality import drop_low_quality
from lexlake.plans.scratch import frees_scratch, materialize
from lexlake.sources.identity import require_same_input
from lexlake.sources.tables import read_table
from lexlake.storage.commits import CommitLog
from lexlake.storage.table_store import publish_tables, read_published


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the default quality policy. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of texts that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def pii_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, keeping every row. ``n_chars`` is recomputed if present."""
    pseudonymized_df = with_pseudonymized_text(docs)
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row, or each chunk of a long row, and their position in 2,048-token sequences."""
    return pack_pieces(docs, resolve_tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii_surrogates", pii_surrogates),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    If ``output_dir`` is set, each result is persisted there under the stage name, and an interrupted run resumes after
    the last completed stage. Reusing the directory with different input documents raises an error.
    """
    if output_dir:
        require_same_input(output_dir, "corpus", read_table(spark, sf_dir, "documents"))
    return _run_stages(spark, sf_dir, len(STAGES), output_dir)


@frees_scratch
def _run_stages(
    spark: SparkSession, sf_dir: str, n_stages: int, output_dir: str | None
) -> DataFrame:
    """Run the first ``n_stages`` stages. Upstream scratch tables are freed once the result is written."""
    if n_stages == 0:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[n_stages - 1]
    if output_dir and CommitLog(spark, output_dir).find(name):
        return read_published(spark, output_dir, name)
    result_df = stage(
        spark, _run_stages(spark, sf_dir, n_stages - 1, output_dir), sf_dir
    )
    return (
        publish_tables(output_dir, name, **{name: result_df})[name]
        if output_dir
        else materialize(result_df)
    )
