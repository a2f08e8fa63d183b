"""DuckDB reference queries for the jobs in ``behaviour``."""

from lexlake.jobs.inputs_sql import HITS, INDEX, REQUESTS, bm25_sql, normalize_query_sql

_NORMALIZED_REQUESTS = f"""asked AS (
    SELECT DISTINCT *, {normalize_query_sql("query_text")} AS query FROM search_requests
    WHERE index_id IS NOT NULL AND query <> '')"""

ZERO_HIT_QUERIES = f"""
WITH {INDEX}, {REQUESTS}, {HITS}, {_NORMALIZED_REQUESTS}
SELECT index_id, query, count(*) AS n_requests, count(DISTINCT user_id) AS n_users, max(requested_at)::DATE AS last_day
FROM asked ANTI JOIN hits USING (query_id) GROUP BY ALL"""

QUERY_REWRITES = f"""
WITH {_NORMALIZED_REQUESTS},
attempts AS (
    SELECT *, EXISTS (SELECT 1 FROM doc_fetches WHERE query_id = asked.query_id) AS succeeded
    FROM asked WHERE user_id IS NOT NULL),
paired AS (
    SELECT *, lead(attempts) OVER (PARTITION BY index_id, user_id ORDER BY requested_at, query_id) AS retry
    FROM attempts)
SELECT index_id, query AS from_query, retry.query AS to_query,
    count(*) AS n_rewrites, count(DISTINCT user_id) AS n_users
FROM paired
WHERE NOT succeeded AND retry.succeeded AND query <> retry.query
    AND retry.requested_at <= requested_at + INTERVAL 5 MINUTE
GROUP BY ALL"""

SEARCH_ENGAGEMENT = """
WITH requests AS (
    SELECT DISTINCT query_id, index_id, user_id, requested_at::DATE AS day,
        (SELECT count(DISTINCT fetch_id) FROM doc_fetches WHERE query_id = r.query_id) AS n_fetches
    FROM search_requests r WHERE index_id IS NOT NULL)
SELECT index_id, day, count(*) AS n_requests, count(DISTINCT user_id) AS n_users, sum(n_fetches)::BIGINT AS n_fetches,
    avg((n_fetches > 0)::INT) AS fetch_rate,
    (SELECT avg((week.n_fetches > 0)::INT) FROM requests week
     WHERE week.index_id = r.index_id AND week.day BETWEEN r.day - 6 AND r.day) AS fetch_rate_7d
FROM requests r GROUP BY index_id, day"""

QUERY_GROUPS = f"""
WITH RECURSIVE {_NORMALIZED_REQUESTS},
leads AS (SELECT DISTINCT index_id, query, doc_id FROM asked JOIN doc_fetches USING (query_id, index_id)),
links AS (SELECT index_id, a.query AS reached, b.query AS neighbour FROM leads a JOIN leads b USING (index_id, doc_id)),
reachable AS (
    SELECT index_id, query, query AS reached FROM asked
    UNION SELECT index_id, query, neighbour FROM reachable JOIN links USING (index_id, reached))
SELECT index_id, query, min(reached) AS group_query, count(*) OVER (PARTITION BY index_id, min(reached)) AS group_size
FROM reachable GROUP BY index_id, query"""

DOCUMENT_AUTHORITY = """
WITH RECURSIVE fetches AS (SELECT DISTINCT * FROM doc_fetches WHERE index_id IS NOT NULL AND doc_id IS NOT NULL),
nodes AS (SELECT index_id, doc_id, count(*) OVER (PARTITION BY index_id)::DOUBLE AS n
    FROM fetches GROUP BY index_id, doc_id),
moves AS (
    SELECT index_id, doc_id, lead(doc_id) OVER (PARTITION BY index_id, query_id ORDER BY fetched_at, fetch_id) AS target
    FROM fetches WHERE query_id IS NOT NULL QUALIFY target <> doc_id),
exits AS (
    SELECT * FROM moves
    UNION ALL SELECT index_id, idle.doc_id, nodes.doc_id
    FROM (SELECT * FROM nodes ANTI JOIN moves USING (index_id, doc_id)) idle JOIN nodes USING (index_id)),
edges AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY index_id, doc_id) AS share FROM exits
    UNION ALL SELECT index_id, doc_id, doc_id, 0 FROM nodes),
walk AS (
    SELECT 0 AS step, index_id, doc_id, n, 1 / n AS authority FROM nodes
    UNION ALL SELECT step + 1, index_id, target, n, 0.15 / n + 0.85 * sum(authority * share)
    FROM walk JOIN edges USING (index_id, doc_id) WHERE step < 20 GROUP BY step, index_id, target, n)
SELECT index_id, doc_id, authority FROM walk WHERE step = 20"""

RANKING_QUALITY = f"""
WITH {INDEX}, {REQUESTS}, {HITS},
grades AS (
    SELECT query_id, doc_id, max(grade) AS grade,
        row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS ideal_rank
    FROM relevance_labels SEMI JOIN queries USING (query_id) WHERE grade > 0 GROUP BY query_id, doc_id)
SELECT query_id,
    coalesce(sum(grade / log2(rank + 1)), 0) / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg,
    coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM grades LEFT JOIN ranked USING (query_id, doc_id) GROUP BY query_id"""

SCORE_TUNING = f"""
WITH {INDEX}, {REQUESTS}, {HITS},
settings AS (SELECT k1::DOUBLE AS k1, b::DOUBLE AS b FROM unnest([0.6, 1.2, 2.0]) x(k1), unnest([0.3, 0.75, 1.0]) y(b)),
relevant AS (SELECT query_id, doc_id FROM relevance_labels SEMI JOIN queries USING (query_id) WHERE grade >= 2),
orders AS (
    SELECT k1, b, query_id, doc_id,
        row_number() OVER (PARTITION BY k1, b, query_id ORDER BY round(sum({bm25_sql("k1", "b")}), 6) DESC, doc_id) AS rank
    FROM matches SEMI JOIN relevant USING (query_id), settings GROUP BY k1, b, query_id, doc_id QUALIFY rank <= 10),
firsts AS (SELECT k1, b, query_id, min(rank) AS rank FROM orders JOIN relevant USING (query_id, doc_id) GROUP BY ALL)
SELECT k1, b, n_queries, coalesce(sum(1 / rank), 0) / nullif(n_queries, 0) AS mrr
FROM settings LEFT JOIN firsts USING (k1, b), (SELECT count(DISTINCT query_id) AS n_queries FROM relevant)
GROUP BY k1, b, n_queries"""
