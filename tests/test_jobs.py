"""Run every job on sample tables, edge-case tables (using the large-data plans) and empty tables.

Each job is compared with its reference SQL. Jobs that cannot be expressed in SQL have custom checks here.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
import regex

from lexlake.jobs import collect_jobs
from lexlake.jobs.learning import TRAINING_CUTOFF
from lexlake.jobs.lifecycle import WEEK_STARTS
from tests import brute_force
from tests.brute_force import read_current_indexes, read_rows, tokens
from tests.support import assert_same_rows, run_sql, get_reference_sql

JOBS = collect_jobs()
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "large",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Submit the selected jobs concurrently before their tests, since one job on small tables leaves most cores idle."""

    def run_job(job, session, data_dir):
        result = job(session, data_dir)
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job,
            JOBS[case["name"]],
            get_fixture(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
            get_fixture(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", JOBS)
def test_job(name, tables, results, request):
    columns, rows = results.pop((name, tables)).result()
    data_dir = request.getfixturevalue(tables)
    if sql := get_reference_sql(JOBS[name]):
        expected_columns, expected_rows = run_sql(sql, data_dir)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
        assert rows or tables == "empty_dir"
    else:
        CHECKS[name](rows, data_dir)


def read_all_documents(data_dir):
    indexes = read_current_indexes(data_dir)
    return {
        (index_id, doc_id): row
        for index_id, rows in indexes.items()
        for doc_id, row in rows.items()
    }


def reference_request_scores(data_dir):
    indexes = read_current_indexes(data_dir)
    return {
        request["query_id"]: brute_force.scores(
            indexes.get(request["index_id"], {}), request["query_text"]
        )
        for request in read_rows(data_dir, "search_requests", "query_id")
    }


def assert_estimates_within_tolerance(estimates, exact_counts, relative_error):
    assert estimates.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert (estimates[key] == 0) == (exact_count == 0)
        assert abs(estimates[key] - exact_count) <= max(
            relative_error * exact_count, 2
        ), key


def check_typed_field_ingest(rows, data_dir):
    documents = read_all_documents(data_dir)
    assert_same_rows(
        rows,
        [
            (*key, *brute_force.parse_attributes(row["attrs"]))
            for key, row in documents.items()
        ],
    )


def check_expression_search(rows, data_dir):
    indexes = read_current_indexes(data_dir)
    expected = []
    for search in read_rows(data_dir, "saved_searches", "search_id"):
        documents = (
            indexes.get(search["index_id"], {})
            if search["kind"] == "expression"
            else {}
        )
        with suppress(SyntaxError):
            hits = [
                doc_id
                for doc_id, row in documents.items()
                if brute_force.matches_expression(search["query_text"], row)
            ]
            expected += [(search["search_id"], doc_id) for doc_id in hits]
    assert_same_rows(rows, expected)


def check_approx_search_topk(rows, data_dir):
    hits_by_query = defaultdict(list)
    for row in sorted(rows):
        hits_by_query[row.query_id].append(row)
    in_exact_topk = []
    for query_id, scores in reference_request_scores(data_dir).items():
        hits = hits_by_query.pop(query_id, [])
        assert [row.rank for row in hits] == list(range(1, min(len(scores), 10) + 1))
        assert hits == sorted(hits, key=lambda row: (-round(row.score, 6), row.doc_id))
        assert all(math.isclose(row.score, scores[row.doc_id]) for row in hits)
        if len(scores) > 10:
            in_exact_topk += [
                row.score >= sorted(scores.values())[-10] - 1e-6 for row in hits
            ]
    assert not hits_by_query
    assert sum(in_exact_topk) >= 0.95 * len(in_exact_topk)


def check_approx_hit_counts(rows, data_dir):
    exact_counts = {
        query_id: len(scores)
        for query_id, scores in reference_request_scores(data_dir).items()
    }
    assert len(rows) == len(exact_counts)
    assert_estimates_within_tolerance(dict(rows), exact_counts, 0.1)


def check_approx_vocabulary_size(rows, data_dir):
    exact_counts = {}
    for index_id, documents in read_current_indexes(data_dir).items():
        title_terms, body_terms = (
            {t for row in documents.values() for t in row["counts"][f]}
            for f in brute_force.FIELDS
        )
        for field, terms in {
            "title": title_terms,
            "body": body_terms,
            "both": title_terms | body_terms,
        }.items():
            exact_counts[index_id, field] = len(terms)
    assert_estimates_within_tolerance(
        {row[:2]: row.approx_terms for row in rows}, exact_counts, 0.05
    )


def check_approx_popular_queries(rows, data_dir):
    requests = read_rows(data_dir, "search_requests", "query_id")
    normalized_queries = [
        (row["index_id"], " ".join(tokens(row["query_text"]))) for row in requests
    ]
    counts = Counter(
        (index_id, query)
        for index_id, query in normalized_queries
        if index_id is not None and query
    )
    totals = Counter(index_id for index_id, _ in counts.elements())
    estimates = {row[:2]: row.approx_requests for row in rows}
    assert estimates.keys() >= {
        key for key, count in counts.items() if 50 * count >= totals[key[0]]
    }
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= 0.01 * totals[key[0]] <= counts[key]


def check_approx_read_size_quantiles(rows, data_dir):
    sizes = defaultdict(list)
    for request in read_rows(data_dir, "read_requests", "request_id"):
        path = request["path"]
        start = request["range_start"]
        end = request["range_end"]
        if (
            request["op"] == "range"
            and None not in (path, start, end)
            and 0 <= start <= end
        ):
            sizes[path.rpartition(".")[2] if "." in path else ""].append(end - start)
    assert sorted(row.extension for row in rows) == sorted(sizes)
    for row in rows:
        values = sizes[row.extension]
        assert (row.n_reads, row.max_bytes) == (len(values), max(values))
        for quantile, value in (
            (0.5, row.p50_bytes),
            (0.9, row.p90_bytes),
            (0.99, row.p99_bytes),
        ):
            assert value in values
            assert (
                sum(size < value for size in values) / len(values) <= quantile + 0.005
            )
            assert (
                sum(size <= value for size in values) / len(values) >= quantile - 0.005
            )


def check_stemmed_search(rows, data_dir):
    documents = read_all_documents(data_dir)
    searches = {
        row["search_id"]: row
        for row in read_rows(data_dir, "saved_searches", "search_id")
    }
    assert bool(rows) == bool(documents)
    assert len({(row.search_id, row.rank) for row in rows}) == len(rows)
    for row in rows:
        assert row.index_id == searches[row.search_id]["index_id"]
        assert row.title == documents[row.index_id, row.doc_id]["title"]

    def get_terms(document):
        return {
            term for term_counts in document["counts"].values() for term in term_counts
        }

    # Only the edge-case tables contain inflected words.
    if any("whales" in get_terms(document) for document in documents.values()):
        hits = (
            (documents[row.index_id, row.doc_id], searches[row.search_id]["query_text"])
            for row in rows
        )
        assert any(
            "whales" in get_terms(hit) and get_terms(hit).isdisjoint(tokens(text))
            for hit, text in hits
        )


def check_article_search(rows, data_dir):
    analyze = brute_force.build_analyzer(data_dir)
    indexes = defaultdict(dict)
    expected = []
    for row in read_rows(data_dir, "articles", "doc_id"):
        counts = {
            field: Counter(analyze(row["index_id"], row[field]))
            for field in brute_force.FIELDS
        }
        indexes[row["index_id"]][row["doc_id"]] = {"counts": counts}
    indexes.pop(None, None)
    for row in read_rows(data_dir, "article_searches", "query_id"):
        scores = brute_force.scores(
            indexes[row["index_id"]],
            " ".join(analyze(row["index_id"], row["query_text"])),
        )
        top_hits = sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))[
            :10
        ]
        expected += [
            (row["query_id"], rank, *hit) for rank, hit in enumerate(top_hits, start=1)
        ]
    assert_same_rows(rows, expected)


def check_index_publish(rows, data_dir):
    feed = [
        row
        for row in read_rows(data_dir, "doc_feed", "seq")
        if None not in (row["index_id"], row["doc_id"])
    ]
    published_sql = "SELECT index_id FROM index_metadata JOIN index_directories USING (index_id) WHERE path = 'meta.json'"
    published_ids, expected = {
        index_id for (index_id,) in run_sql(published_sql, data_dir)[1]
    }, []
    first_batch = [row for row in feed if row["sent_at"] < WEEK_STARTS[-1]]
    second_batch = [row for row in feed if row["sent_at"] >= WEEK_STARTS[-1]]
    for commit_number, batch, cumulative_feed in (
        (1, first_batch, first_batch),
        (2, second_batch, feed),
    ):
        last_ops = {
            (row["index_id"], row["doc_id"]): row["op"] for row in cumulative_feed
        }
        n_docs = Counter(
            index_id for (index_id, _), op in last_ops.items() if op == "add"
        )
        changed_ids = {row["index_id"] for row in batch}
        expected += [
            (
                commit_number,
                index_id,
                "replaced" if index_id in published_ids else "inserted",
                n_docs[index_id],
            )
            for index_id in changed_ids
        ]
        published_ids |= changed_ids
    assert_same_rows([(*row[:3], row.live_docs) for row in rows], expected)
    for row in rows:
        segments = json.loads(row.manifest)["segments"]
        assert len({segment["segment_id"] for segment in segments}) == len(segments)
        assert (
            sum(segment["max_doc"] - segment["deleted_docs"] for segment in segments)
            == row.live_docs
        )


def check_learned_ranking(rows, data_dir):
    documents = read_all_documents(data_dir)
    requests = {
        row["query_id"]: row
        for row in read_rows(data_dir, "search_requests", "query_id")
    }
    grades = {}
    for label in read_rows(data_dir, "relevance_labels", "label_id"):
        pair, request = (label["query_id"], label["doc_id"]), requests.get(
            label["query_id"]
        )
        if (
            label["grade"] is not None
            and request
            and (request["index_id"], label["doc_id"]) in documents
        ):
            grades[pair] = max(label["grade"], grades.get(pair, label["grade"]))
    held_out_pairs = [
        pair for pair in grades if requests[pair[0]]["requested_at"] >= TRAINING_CUTOFF
    ]
    assert sorted(row[:2] for row in rows) == sorted(held_out_pairs)
    assert all(math.isfinite(row.score) for row in rows)
    if len(grades) - len(held_out_pairs) >= 500:
        preference_pairs = [
            (a, b)
            for a in rows
            for b in rows
            if a.query_id == b.query_id and grades[a[:2]] > grades[b[:2]]
        ]
        assert sum(a.score > b.score for a, b in preference_pairs) >= 0.85 * len(
            preference_pairs
        )


def check_category_prediction(rows, data_dir):
    documents = read_all_documents(data_dir)
    training_keys = {
        key
        for key, row in documents.items()
        if row["category"] and row["sent_at"] < TRAINING_CUTOFF
    }
    expected = [
        (*key, bool(row["category"]))
        for key, row in documents.items()
        if key not in training_keys
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted for row in rows} <= {
        documents[key]["category"] for key in training_keys
    }
    assert_consistent_for_equal_texts(rows, documents)
    if len(training_keys) >= 1000:
        is_correct = [
            row.predicted == documents[row[:2]]["category"]
            for row in rows
            if row.held_out
        ]
        assert sum(is_correct) >= 0.8 * len(is_correct)


def check_topic_shards(rows, data_dir):
    documents = read_all_documents(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(documents)
    assert {row.shard for row in rows} <= set(range(24))
    assert_consistent_for_equal_texts(rows, documents)
    if len(rows) >= 2000:
        categories_by_shard = defaultdict(Counter)
        for row in rows:
            if category := documents[row[:2]]["category"]:
                categories_by_shard[row.shard][category] += 1
        assert max(Counter(row.shard for row in rows).values()) <= len(rows) / 2
        assert sum(max(c.values()) for c in categories_by_shard.values()) >= 0.5 * sum(
            c.total() for c in categories_by_shard.values()
        )


def check_learned_synonyms(rows, data_dir):
    vocabulary = {
        term
        for row in read_all_documents(data_dir).values()
        for term_counts in row["counts"].values()
        for term in term_counts
    }
    assert sorted((row.term, row.synonym) for row in rows) == sorted(
        (row.synonym, row.term) for row in rows
    )
    assert rows or len(vocabulary) < 1000
    for row in rows:
        assert row.term != row.synonym and row.term in vocabulary
        assert 0 < row.similarity <= 1 + 1e-9
        assert row.n_rewrites + row.n_shared_documents + row.n_title_fetches > 0


def check_article_synonyms(rows, data_dir):
    analyze = brute_force.build_analyzer(data_dir)
    indexes = defaultdict(dict)
    rewrites = Counter()
    fetched_without_term = defaultdict(set)
    for row in read_rows(data_dir, "articles", "doc_id"):
        terms = {
            term
            for field in brute_force.FIELDS
            for term in analyze(row["index_id"], row[field])
        }
        indexes[row["index_id"]][row["doc_id"]] = terms
    indexes.pop(None, None)
    for row in read_rows(data_dir, "article_searches", "query_id"):
        index_id, doc_id = row["index_id"], row["fetched_doc_id"]
        query_terms, previous_terms = (
            set(analyze(index_id, row[name]))
            for name in ("query_text", "previous_text")
        )
        if len(query_terms - previous_terms) == len(previous_terms - query_terms) == 1:
            rewrites[frozenset(query_terms ^ previous_terms)] += 1
        for term in query_terms - indexes[index_id].get(doc_id, query_terms):
            fetched_without_term[term].add((index_id, doc_id))

    expected = []
    for (term_a, term_b), n_rewrites in rewrites.items():
        pairs = [(term_a, term_b), (term_b, term_a)]
        trials = [
            (alias, indexes[index_id], doc_id)
            for term, alias in pairs
            for index_id, doc_id in fetched_without_term[term]
        ]
        n_alias_matches = sum(alias in index[doc_id] for alias, index, doc_id in trials)
        expected_by_chance = sum(
            sum(alias in terms for terms in index.values()) / len(index)
            for alias, index, _ in trials
        )
        similarity = round(
            (n_alias_matches - expected_by_chance) / (len(trials) + 1), 9
        )
        if similarity >= 0.5 and not regex.fullmatch(f"(?:{term_a}){{e<=2}}", term_b):
            expected += [
                (*pair, similarity, n_rewrites, len(trials), n_alias_matches)
                for pair in pairs
            ]
    assert_same_rows(rows, expected)
    assert rows or len(rewrites) < 100


def assert_consistent_for_equal_texts(rows, documents):
    predictions = {
        (documents[row[:2]]["title"], documents[row[:2]]["body"], row[-1])
        for row in rows
    }
    assert len(predictions) == len({prediction[:2] for prediction in predictions})


CHECKS = {
    "typed_field_ingest": check_typed_field_ingest,
    "expression_search": check_expression_search,
    "approx_search_topk": check_approx_search_topk,
    "approx_hit_counts": check_approx_hit_counts,
    "approx_vocabulary_size": check_approx_vocabulary_size,
    "approx_popular_queries": check_approx_popular_queries,
    "approx_read_size_quantiles": check_approx_read_size_quantiles,
    "stemmed_search": check_stemmed_search,
    "article_search": check_article_search,
    "index_publish": check_index_publish,
    "learned_ranking": check_learned_ranking,
    "category_prediction": check_category_prediction,
    "topic_shards": check_topic_shards,
    "learned_synonyms": check_learned_synonyms,
    "article_synonyms": check_article_synonyms,
}
