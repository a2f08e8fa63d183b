"""DuckDB SQL reference queries for the expected output of the ``lifecycle`` jobs."""

from lexlake.jobs.inputs_sql import (
    CHANGES,
    HITS,
    INDEX,
    INDEX_OF_DOCS,
    REQUESTS,
    current,
    saved_queries_cte,
    snapshot,
    tokens,
)

INDEX_AND_SEARCH = f"""
WITH {INDEX}, {REQUESTS}, {HITS}
SELECT query_id, rank, index_id, doc_id, score, title FROM ranked JOIN docs USING (index_id, doc_id)"""

INDEX_BUILD = f"""
WITH {INDEX}
SELECT index_id, index_id NOT IN (SELECT index_id FROM index_directories) AS newly_registered,
    (SELECT count(DISTINCT seq) FROM doc_feed WHERE index_id = i.index_id AND doc_id IS NULL) AS n_rejected,
    (SELECT count(*) FROM docs WHERE index_id = i.index_id) AS n_docs,
    (SELECT count(*) FROM occurrences WHERE index_id = i.index_id AND field = 'title') AS title_tokens,
    (SELECT count(*) FROM occurrences WHERE index_id = i.index_id AND field = 'body') AS body_tokens,
    (SELECT count(*) FROM dictionary WHERE index_id = i.index_id) AS n_terms,
    (SELECT count(*) FROM postings WHERE index_id = i.index_id) AS n_postings
FROM (SELECT DISTINCT index_id FROM doc_feed WHERE index_id IS NOT NULL) i"""

INDEX_APPEND = " UNION ALL ".join(
    f"""(
    WITH docs AS {current(f"(SELECT * FROM doc_feed WHERE sent_at < TIMESTAMP '{period_end}')")}, {INDEX_OF_DOCS}
    SELECT {commit_no} AS commit_no, index_id, count(*) AS n_docs,
        (SELECT count(*) FROM occurrences WHERE index_id = docs.index_id) AS n_tokens,
        (SELECT count(*) FROM dictionary WHERE index_id = docs.index_id) AS n_terms,
        (SELECT count(*) FROM postings WHERE index_id = docs.index_id) AS n_postings
    FROM docs GROUP BY index_id)"""
    for commit_no, period_end in enumerate(
        ["2025-03-08", "2025-03-15", "2025-03-22", "infinity"], start=1
    )
)

INCREMENTAL_SEARCH = f"""
WITH {INDEX}, {saved_queries_cte("terms")}, {HITS}
SELECT query_id AS search_id, rank, index_id, doc_id, score, title FROM ranked JOIN docs USING (index_id, doc_id)"""

READER_RELOAD_SEARCH = f"""
WITH {CHANGES}, {saved_queries_cte("report")},
terms AS (
    SELECT reloaded, index_id, doc_id, unnest({tokens("title")} || {tokens("body")}) AS term
    FROM (SELECT false AS reloaded, * FROM {snapshot("2025-03-15")}
        UNION ALL SELECT true, * FROM {snapshot("infinity")})),
hits AS (
    SELECT query_id, doc_id, bool_or(NOT reloaded) AS was_hit, bool_or(reloaded) AS is_hit
    FROM (SELECT query_id, index_id, unnest({tokens("query_text")}) AS term FROM queries)
        JOIN terms USING (index_id, term)
    GROUP BY ALL)
SELECT query_id AS search_id, count(*) FILTER (was_hit) AS hits_before, count(*) FILTER (is_hit) AS hits_after,
    count(*) FILTER (is_hit AND NOT was_hit) AS gained, count(*) FILTER (was_hit AND NOT is_hit) AS lost
FROM queries LEFT JOIN hits USING (query_id) GROUP BY query_id"""

COMMIT_RECOVERY = f"""
WITH {CHANGES},
visible AS (
    SELECT index_id, count(b.seq) AS docs_before, count(a.seq) AS docs_after,
        count(*) FILTER (a.seq IS DISTINCT FROM b.seq) AS docs_changed
    FROM (SELECT DISTINCT index_id, doc_id FROM changes)
        LEFT JOIN {snapshot("infinity")} b USING (index_id, doc_id)
        LEFT JOIN {current("changes")} a USING (index_id, doc_id)
    GROUP BY index_id),
pending AS (
    SELECT index_id, count(*) FILTER (committed_at IS NULL) AS pending_rows,
        count(DISTINCT commit_id) FILTER (committed_at IS NULL) AS pending_commits
    FROM changes GROUP BY index_id)
SELECT * FROM pending JOIN visible USING (index_id)"""

INDEX_COMPACTION = f"""
WITH {CHANGES},
versions AS (
    SELECT index_id, commit_id, op = 'add' AS added, seq = max(seq) OVER (PARTITION BY index_id, doc_id) AS newest,
        len(list_distinct({tokens("title")})) + len(list_distinct({tokens("body")})) AS n_postings
    FROM changes WHERE committed_at IS NOT NULL)
SELECT index_id, count(DISTINCT commit_id) AS commits_before, count(*) FILTER (added) AS versions_before,
    sum(if(added, n_postings, 0))::BIGINT AS postings_before, count(*) FILTER (added AND newest) AS docs_after,
    sum(if(added AND newest, n_postings, 0))::BIGINT AS postings_after
FROM versions GROUP BY index_id"""

INDEX_REBUILD = f"""
WITH {INDEX}
SELECT index_id, index_id IN (SELECT index_id FROM index_directories) AS was_registered,
    (SELECT count(DISTINCT path) FROM index_metadata WHERE index_id = i.index_id) AS purged_paths,
    (SELECT count(*) FROM docs WHERE index_id = i.index_id) AS n_docs,
    (SELECT count(*) FROM postings WHERE index_id = i.index_id) AS n_postings
FROM (SELECT DISTINCT index_id FROM catalog_calls WHERE op = 'purge' AND index_id IS NOT NULL) i"""

_INDEX_SIZE_COLUMNS = """
    (SELECT count(*) FROM docs WHERE index_id = i.stored_as) AS n_docs,
    (SELECT count(*) FROM occurrences WHERE index_id = i.stored_as) AS n_tokens,
    (SELECT count(*) FROM dictionary WHERE index_id = i.stored_as) AS n_terms,
    (SELECT count(*) FROM postings WHERE index_id = i.stored_as) AS n_postings"""

DELETE_BY_QUERY = f"""
WITH {saved_queries_cte("filtered")},
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM queries WHERE index_id = d.index_id
            AND list_has_any({tokens("query_text")}, {tokens("d.title")} || {tokens("d.body")})
            AND (limits.category IS NULL OR d.category = limits.category
                OR starts_with(d.category, limits.category || '/'))
            AND (limits.published_from IS NULL OR d.published_at >= limits.published_from)
            AND (limits.published_to IS NULL OR d.published_at < limits.published_to)) AS doomed
    FROM {current("doc_feed")} d),
docs AS (SELECT * FROM judged WHERE NOT doomed), {INDEX_OF_DOCS}
SELECT stored_as AS index_id, docs_deleted, {_INDEX_SIZE_COLUMNS}
FROM (SELECT index_id AS stored_as, count(*) FILTER (doomed) AS docs_deleted FROM judged GROUP BY ALL) i"""

INDEX_RESHARD = f"""
WITH numbered AS (
    SELECT index_id, doc_id, title, body, row_number() OVER (PARTITION BY index_id ORDER BY doc_id) - 1 AS place,
        count(*) OVER (PARTITION BY index_id) AS n, (count(*) OVER () + 24) // 25 AS most
    FROM {current("doc_feed")}),
placed AS (
    SELECT *, (place * ((n + most - 1) // most) // n)::INT AS shard, shard || ' ' || index_id AS stored_as
    FROM numbered),
docs AS (SELECT stored_as AS index_id, doc_id, title, body FROM placed), {INDEX_OF_DOCS}
SELECT index_id, shard, first_doc_id, last_doc_id, {_INDEX_SIZE_COLUMNS}
FROM (SELECT index_id, shard, stored_as, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
    FROM placed GROUP BY ALL) i"""

_RETAINED_DOCS = f"(SELECT * FROM {current('doc_feed')} WHERE (published_at < TIMESTAMP '2023-06-01') IS NOT TRUE)"

CATALOG_READER_SEARCH = " UNION ALL ".join(
    f"""(
    WITH {CHANGES}, docs AS {docs_sql}, {INDEX_OF_DOCS}, {REQUESTS}, {HITS}
    SELECT {stage} AS stage, query_id, rank, doc_id, score, title FROM ranked JOIN docs USING (index_id, doc_id))"""
    for stage, docs_sql in enumerate(
        [snapshot("infinity"), current("doc_feed"), _RETAINED_DOCS, _RETAINED_DOCS],
        start=1,
    )
)
