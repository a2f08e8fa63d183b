"""Tests for scans and shuffles in the physical plans of the core jobs."""

from __future__ import annotations

import re

from lexlake import CorpusIndex, fetch_documents
from lexlake.jobs import indexing, ranking
from lexlake.jobs.inputs import read_current_documents
from tests.support import get_executed_plan, get_plan_metrics, table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_build_postings_drops_old_versions_before_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(indexing.build_postings(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange ")[1])
    assert plan.count("regexp_extract_all") == 1
    assert "attrs" not in plan and "Python" not in plan


def test_stored_fields_prunes_body_column(spark, sample_dir):
    assert "body" not in get_executed_plan(indexing.stored_fields(spark, sample_dir))


def test_search_filters_terms_before_aggregation_and_shuffle_without_auto_broadcast(
    large, sample_dir
):
    corpus = read_current_documents(large, sample_dir)
    query_terms = table(
        large, "index_id string, term string", [(corpus.first().index_id, "the")]
    )
    postings = CorpusIndex(corpus).covering(query_terms).postings_of(query_terms)
    plan = get_executed_plan(postings)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(index_id", plan)
    assert (
        plan.index("partial_count")
        < plan.index("BroadcastHashJoin")
        < plan.index("posexplode")
    )
    assert count_shuffles(plan[: plan.index("posexplode")]) == 0


def test_ranked_search_uses_no_python_udfs(large, sample_dir):
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(ranking.search_topk(large, sample_dir))
    )


def test_fetching_few_hits_does_not_shuffle_document_store(large):
    document_store = large.range(200_000).selectExpr(
        "'a' AS index_id", "id AS doc_id", "string(id) AS title"
    )
    hits = table(large, "index_id string, doc_id bigint", [("a", 5), ("a", -1)])
    assert (
        max(
            get_plan_metrics(
                fetch_documents(hits, document_store),
                "Exchange",
                "shuffleRecordsWritten",
            )
        )
        == 2
    )
