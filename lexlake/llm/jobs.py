"""Job entry points that run the corpus operators on a directory of ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    to_json,
    transform,
)

from lexlake.llm import quality, sentence_pieces, toxicity
from lexlake.llm.byte_bpe import resolve_tokenizer_path, replace_ids_with_checksum
from lexlake.llm.exact_dedup import find_exact_duplicates
from lexlake.llm.fill_in_middle import InfillingConfig, apply_fim_transform, restore
from lexlake.llm.licenses import BASE_NOTICES, find_notices
from lexlake.llm.line_dedup import drop_frequent_lines
from lexlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from lexlake.llm.packing import compute_packing_layout
from lexlake.llm.pii import pseudonymize
from lexlake.llm.token_alignment import TokenAligner
from lexlake.llm.token_store import TokenStore
from lexlake.llm.warc_reader import assemble_captures, read_records, resolve_revisits
from lexlake.llm.warc_writer import write_archives
from lexlake.plans.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from lexlake.plans.sizing import repartition_to_all_cores
from lexlake.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = sentence_pieces.encode(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "round_trip", "ids"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices, with a summary of exact MIT, Apache 2 and CC BY-NC matches."""

    def format_labels(labels: str) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda notice: (notice.edits == 0) & notice.phrase.isin(phrases)
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    scanned = find_notices(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("notices.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("notices").alias("notices"),
    )


def near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    clusters = find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC transactions, read them back, and summarize each assembled capture."""

    def page_id_sql(metadata_column: str) -> str:
        return f"bigint(get(filter(flatten({metadata_column}.fields), field -> field.name = 'page-id'), 0).value)"

    archive_dir = output_dir or new_scratch_path(spark, "archives")
    with scratch_scope() as keep:
        archives = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        captures = keep(
            assemble_captures(
                materialize(read_records(archives, archive_dir, payloads=False))
            )
        )
    return resolve_revisits(captures).selectExpr(
        f"{page_id_sql('metadata')} AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "substring_index(response.payload_digest, ':', -1) AS payload_digest",
        "response.record_type",
        f"{page_id_sql('original.metadata')} AS refers_to",
        "response.target_uri",
        "size(requests) AS n_requests",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity. A third of the ids are held out, and their labels are never used.

    The remaining labels provide the positive examples, and their mean over distinct texts is the class prior.
    """
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & col("toxic").isin(0, 1)
    )
    model = toxicity.train(
        docs,
        labels.filter("toxic = 1"),
        prior=toxicity.estimate_class_prior(docs, labels),
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as seekable Zstandard files, read them back, and summarize each document."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    return replace_ids_with_checksum(store.read_all())


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among those with identical text after whitespace normalization."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each document's quality metrics and failed rules, and evaluate it against the base and standard policies.

    If ``output_dir`` is set, the report is written to ``ledger`` and each rule's contribution to ``ablations``.
    """
    report = quality.QualityReport.build(
        _read_documents(spark, data_dir), output_dir and f"{output_dir}/ledger"
    )
    if output_dir:
        report.ablations(quality.BASE, quality.STANDARD).write.parquet(
            f"{output_dir}/ablations"
        )
    return report.rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~report.passes(quality.BASE)).alias("base_failed"),
        report.passes(quality.STANDARD).alias("kept"),
        lit(quality.STANDARD.version).alias("policy"),
        "failures",
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the position of each document, or each chunk of a long one, in ``capacity``-token training sequences."""
    return compute_packing_layout(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
        capacity,
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogates' spans."""
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"))
    return pseudonymized.select(
        "doc_id", "text", size("spans").cast("bigint").alias("n_replaced"), "spans"
    )


def fill_in_middle(
    spark: SparkSession,
    data_dir: str,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Apply the line-level FIM transform to each document, invert it, and return the digests of both texts."""
    config = InfillingConfig(seed, percent, spm_percent)
    outputs = apply_fim_transform(
        _read_documents(spark, data_dir), config
    ).withColumnRenamed("n_units", "n")
    summary_columns = [
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
    ]
    restored = restore(
        outputs.withColumn("output_sha256", sha2("output", 256)),
        config,
        summary_columns,
    )
    return restored.select(*summary_columns, sha2("text", 256).alias("restored_sha256"))


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents. Write all line records to ``output_dir`` if set."""
    cleaned = drop_frequent_lines(
        read_table(spark, data_dir, "documents"), min_documents, folder=output_dir
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers. Write counts of aligned id pairs to ``output_dir`` if set."""
    aligner = TokenAligner(
        spark,
        *(
            resolve_tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_BPE, PIECE_MODEL)
        ),
    )
    digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    aligned = materialize(
        aligner.align(_read_documents(spark, data_dir))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    counts = aligner.link_counts(aligned)
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups"]
    counts = write_table(counts, output_dir) if output_dir else counts
    scored = aligner.score(aligned, counts, [*summary_columns, "groups_sha256"])
    return scored.select(
        *summary_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_all_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )
