"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pytest

import corpus_pipeline
from lexlake import ChangedInputError
from lexlake.llm import jobs
from lexlake.llm.licenses import BASE_NOTICES
from lexlake.llm.packing import assemble_sequences
from lexlake.llm.quality import STANDARD
from lexlake.plans.scratch import materialize
from tests.brute_force import read_rows
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.llm.test_dedup import reference_components
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_sentence_pieces import REFERENCE_TOKENIZER
from tests.llm.test_token_alignment import reference_scores
from tests.llm.test_token_store import ids_of
from tests.support import (
    DATA_DIR,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

TABLES = ("sample_dir", "awkward_dir", "empty_dir")


def read_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_rows(data_dir, "documents", "doc_id")
    }


def read_labels(data_dir, label_col):
    return {
        row["doc_id"]: row[label_col] for row in read_rows(data_dir, "labels", "doc_id")
    }


def check_sentence_piece_ids(rows, data_dir):
    encoded = (
        (doc_id, REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in read_texts(data_dir).items()
    )
    assert_same_rows(rows, [(doc_id, len(ids), True, ids) for doc_id, ids in encoded])


def check_license_scan(rows, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        phrases = [(notice.label, notice.phrase.split()) for notice in BASE_NOTICES]
        matches = {
            i: label
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values()))))
        )
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


def check_warc_round_trip(rows, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_rows(data_dir, "pages", "page_id")
    }
    last_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_page_ids[payload] == page_id
            else ("revisit", last_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows([row[:5] for row in rows], expected)


def check_toxicity_scores(rows, data_dir):
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in read_texts(data_dir)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = read_labels(data_dir, "toxic")
    preds_on_toxic = [
        row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == 1
    ]
    preds_on_non_toxic = [
        row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == 0
    ]
    if len(rows) >= 1000:
        assert sum(preds_on_toxic) >= 0.65 * len(preds_on_toxic) and sum(
            preds_on_non_toxic
        ) <= 0.03 * len(preds_on_non_toxic)


def check_token_files(rows, data_dir):
    encoded = {doc_id: ids_of(text) for doc_id, text in read_texts(data_dir).items()}
    lengths = [len(ids) // 4 for ids in encoded.values()]
    assert_same_rows(
        rows,
        zip(
            encoded,
            accumulate(lengths, initial=0),
            lengths,
            map(zlib.crc32, encoded.values()),
        ),
    )


def check_quality_rules(rows, data_dir):
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_texts(data_dir).items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_labels(data_dir, "quality")
    if len(rows) >= 1000:
        label_matches = [
            row.kept == labels[row.doc_id]
            for row in rows
            if row.doc_id in labels and not row.base_failed
        ]
        assert sum(label_matches) >= 0.99 * len(label_matches)


def check_sequences(rows, data_dir):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1
    assert {row.doc_id for row in rows} <= read_texts(data_dir).keys()


def check_pipeline(rows, data_dir):
    assert rows or len(read_texts(data_dir)) < 1000
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32)
        for row in rows
    )
    check_sequences(rows, data_dir)


def check_best_fit_packing(rows, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        ids = ids_of(text)
        ends = range(len(ids) // 4, 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[4 * start : 4 * end]),
                )
            )
    assert_same_rows([row[:5] for row in rows], expected)
    check_sequences(rows, data_dir)


def check_pii_surrogates(rows, data_dir):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b\d{16}\b|[0-9a-fA-F]{40}|AKIA\w+"
    )
    texts = read_texts(data_dir)
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        original, masked = texts[row.doc_id], row.text or ""
        assert pii_pattern.split(masked) == pii_pattern.split(original)
        assert row.n_replaced == len(pii_pattern.findall(original))
        assert not any(mention in masked for mention in pii_pattern.findall(original))


def check_token_alignment(rows, data_dir):
    scores = reference_scores(read_texts(data_dir).items())
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in scores
    ]
    assert_same_rows(rows, expected)


CHECKS = {
    corpus_pipeline.run: check_pipeline,
    jobs.near_dedup: None,
    jobs.exact_dedup: None,
    jobs.sentence_piece_ids: check_sentence_piece_ids,
    jobs.license_scan: check_license_scan,
    jobs.warc_round_trip: check_warc_round_trip,
    jobs.toxicity_scores: check_toxicity_scores,
    jobs.token_files: check_token_files,
    jobs.quality_rules: check_quality_rules,
    jobs.best_fit_packing: check_best_fit_packing,
    jobs.pii_surrogates: check_pii_surrogates,
    jobs.fill_in_middle: None,
    jobs.line_dedup: None,
    jobs.token_alignment: check_token_alignment,
}


@pytest.fixture(scope="module", params=TABLES)
def results(request, spark):
    """Run the jobs concurrently on one dataset, since a single job leaves most cores idle on small tables."""
    data_dir = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            job: pool.submit(lambda job=job: job(spark, data_dir).collect())
            for job in CHECKS
        }


@pytest.mark.parametrize("job", CHECKS, ids=lambda job: job.__name__)
def test_job(job, results):
    data_dir, futures = results
    if check := CHECKS[job]:
        check(futures[job].result(), data_dir)
    else:
        assert_same_rows(
            futures[job].result(), run_sql(get_reference_sql(job), data_dir)[1]
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    # The email address is synthetic test data.
    text = generate_text(1, 300)
    pii_text = f"{generate_text(2, 50)} write to ann@example.org"
    rows = [
        (1, text),
        (1, text),
        (2, text.replace(" ", "\n", 1)),
        (3, f"{text} end"),
        (None, text.title()),
    ]
    rows += [
        (4, pii_text),
        (5, None),
        (6, ""),
        (7, "too short"),
        (None, generate_text(3, 30_000)),
    ]
    docs = with_conflicting_columns(corpus(spark, rows)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input_rows = collect_sorted_rows(
            docs.filter("doc_id = 4"), "text", "n_chars"
        )
        docs = materialize(stage(spark, docs, ""))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert doc_ids_by_stage[:4] == [
        [None, None, 1, 1, 2, 3, 4],
        [None, None, 1, 3, 4],
        [None, 1, 4],
        [None, 1, 4],
    ]
    ((masked, n_chars),) = stage_input_rows
    assert (
        "ann@example" not in masked
        and masked.startswith(pii_text[:-15])
        and n_chars == len(masked)
    )
    assert collect_sorted_rows(docs.filter("doc_id = 4"), "ids_crc32") == [
        (zlib.crc32(ids_of(masked)),)
    ]


def test_training_sequences_require_only_last_stage_output(spark):
    rows = [
        (1, generate_text(1, 300)),
        (1, generate_text(1, 300)),
        (1, generate_text(2, 300)),
        (2, None),
        (None, generate_text(3, 3000)),
    ]
    _, last_stage = corpus_pipeline.STAGES[-1]
    packed_df = materialize(last_stage(spark, corpus(spark, rows), ""))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = ids_of(text or "")
        expected += [
            (doc_id, ids[max(end - 4 * 2048, 0) : end])
            for end in range(len(ids), 0, -4 * 2048)
        ]
    actual = [
        (row.doc_id, sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_pipeline_resumes_after_failure_and_matches_reference(
    spark, sample_dir, root, monkeypatch
):
    data_dir, (*upstream, (last_name, last_stage)) = (
        str(DATA_DIR / "sf0.001"),
        corpus_pipeline.STAGES,
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream, (last_name, lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, root)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in upstream), (last_name, last_stage)],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, root)

    passing_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            jobs.quality_rules(spark, data_dir).filter("kept"), "doc_id"
        )
    ]
    components = reference_components(
        [read_texts(data_dir)[doc_id] for doc_id in passing_ids], 5
    )
    expected = [(passing_ids[i],) for i, *_, is_kept in components if is_kept]
    assert (
        100 < len(expected) < len(passing_ids)
        and collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == expected
    )
    with pytest.raises(ChangedInputError):
        corpus_pipeline.run(spark, sample_dir, root)


def test_quality_job_writes_ablations_alongside_report(spark, sample_dir, root):
    n_kept = jobs.quality_rules(spark, sample_dir, root).filter("kept").count()
    ablations_df = spark.read.parquet(f"{root}/ablations").filter(
        f"policy = '{STANDARD.version}'"
    )
    assert collect_sorted_rows(ablations_df, "rule", "n_kept") == [
        (rule, n_kept) for rule in sorted(STANDARD.rules)
    ]
