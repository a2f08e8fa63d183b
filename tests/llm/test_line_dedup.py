"""Tests for frequent-line removal against an in-memory reference, and for the line run store."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from lexlake import ChangedInputError, StreamTable
from lexlake.llm.line_dedup import clean_batch, drop_frequent_lines, compute_line_hashes
from lexlake.llm.line_runs import LineRunStore
from lexlake.llm.line_stream import LineDedupStream
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_plan_metrics,
    collect_sorted_rows,
)


def reference_line_dedup(rows, min_documents, seen_rows=None):
    def normalize(line):
        return line.encode().strip(b" \t\n\v\f\r").lower()

    documents = {(doc_id, text or "") for doc_id, text in seen_rows or rows}
    doc_frequency = Counter(
        line for _, text in documents for line in set(map(normalize, text.split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def pages(seed, doc_ids):
    rng = random.Random(seed)

    def generate_line():
        stem = f"{rng.choice(['Line', 'LINE', 'É', 'é', 'éX', 'éx'])} {int(rng.paretovariate(0.6))}"
        return rng.choice(
            ["", " ", stem, stem, f"\t{stem} \r", f"\v{stem}\f", f"\xa0{stem}"]
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize(
    ("session", "min_documents", "n_batches"), [("spark", 10, 5), ("large", 3, 2)]
)
def test_removes_frequent_lines_from_all_documents(
    request, session, min_documents, n_batches
):
    rows = (
        pages(1, range(100, 400))
        + list(enumerate(EDGE_CASE_TEXTS))
        + [(7, "a repeated row")] * 12
    )
    rows += [
        (None, "Line 1\nown"),
        (None, "line 1"),
        (500, "\n".join(f"line 1\nown {n}" for n in range(60_000))),
    ]
    rows += [(600 + n, "at the limit") for n in range(min_documents)]
    rows += [(700 + n, "one short\none short") for n in range(min_documents - 1)]
    docs = with_conflicting_columns(
        corpus(request.getfixturevalue(session), rows)
    ).selectExpr("*", "1 batch", "2 lines")
    cleaned_df = drop_frequent_lines(docs, min_documents, n_batches)
    assert_same_rows(cleaned_df.collect(), reference_line_dedup(rows, min_documents))
    assert not any(
        keyword in get_executed_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_corpus(spark):
    assert drop_frequent_lines(corpus(spark, []), n_batches=2).collect() == []


def test_line_counts_accumulate_across_batches_compactions_and_restarts(spark, root):
    seen_rows, level_sizes = [], []
    for batch_id in range(5):
        # Each batch after the first replays ten documents, which must not be counted twice.
        rows = (
            pages(batch_id, range(30 * batch_id, 30 * batch_id + 30)) + seen_rows[:10]
        )
        seen_rows += rows
        store = LineRunStore(spark, root, min_documents=4, runs_per_level=2)
        cleaned_df = clean_batch(store, corpus(spark, rows), f"day-{batch_id}")
        assert_same_rows(cleaned_df.collect(), reference_line_dedup(rows, 4, seen_rows))
        level_sizes.append(list(map(len, store.levels)))
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    with pytest.raises(ValueError, match="count up to 4"):
        LineRunStore(spark, root, min_documents=5)


def test_runs_are_not_shuffled_and_frequent_line_is_stored_once(large, root):
    def make_batch(start):
        docs = large.range(start, start + 5000, numPartitions=4)
        return compute_line_hashes(
            docs.selectExpr("id AS doc_id", "'footer' || chr(10) || id AS text")
        )

    store = LineRunStore(large, root)
    store.add(make_batch(0), "first")
    store.add(make_batch(5000), "second")
    assert get_plan_metrics(store.frequent(), "Scan parquet", "numOutputRows") == [
        5001,
        5000,
    ]
    assert "Exchange" not in get_executed_plan(store.frequent())
    unseen_df = store.unrecorded(make_batch(9000))
    assert unseen_df.count() == 4000
    assert (
        get_executed_plan(unseen_df).count("SortMergeJoin")
        == get_executed_plan(unseen_df).count("LeftAnti")
        == 2
    )
    shuffled_by_line, shuffled_by_line_and_doc = get_plan_metrics(
        unseen_df, "Exchange", "shuffleRecordsWritten"
    )
    assert shuffled_by_line <= 5000 + 4 * 10 and shuffled_by_line_and_doc == 10_000


def test_resumes_after_interruption_and_rejects_changed_input(spark, root, monkeypatch):
    rows = pages(2, range(80))
    original_add = LineRunStore.add

    def add_then_fail(self, lines, label):
        original_add(self, lines, label)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LineRunStore, "add", add_then_fail)
        drop_frequent_lines(corpus(spark, rows), 3, 2, root)
    ((first_run,),) = LineRunStore(spark, root, 3).levels
    assert_same_rows(
        collect_sorted_rows(drop_frequent_lines(corpus(spark, rows), 3, 2, root)),
        reference_line_dedup(rows, 3),
    )
    assert LineRunStore(spark, root, 3).levels[0][:-1] == [first_run]
    with pytest.raises(ChangedInputError):
        drop_frequent_lines(make_numbered_corpus(spark, ["other"]), 3, 2, root)


def test_stream_processes_batches_exactly_once_across_crash_and_compaction(
    spark, root, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    def run_stream():
        job = LineDedupStream(spark, root, min_documents=4, runs_per_level=2)
        source_df = spark.readStream.schema("doc_id bigint, text string").parquet(
            f"{root}/inbox"
        )
        job.start(
            with_conflicting_columns(source_df), compact_every=2
        ).awaitTermination()
        return job

    first_batch = pages(3, range(100, 140)) + list(enumerate(EDGE_CASE_TEXTS))
    second_batch = (
        pages(4, range(140, 180)) + first_batch[:10] + [(None, "Line 1\nown")] * 2
    )
    corpus(spark, first_batch).write.mode("append").parquet(f"{root}/inbox")
    run_stream()
    corpus(spark, second_batch).write.mode("append").parquet(f"{root}/inbox")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StreamTable, "write", crash)
        run_stream()
    job = run_stream()
    assert list(map(len, job.runs.levels)) == [0, 1]
    expected = [
        *reference_line_dedup(first_batch, 4),
        *reference_line_dedup(second_batch, 4, first_batch + second_batch),
    ]
    assert_same_rows(job.table("documents").collect(), expected)
