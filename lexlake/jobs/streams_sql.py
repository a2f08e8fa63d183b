"""DuckDB SQL reference queries for the expected output of the ``streams`` jobs after their final batch."""

from lexlake.jobs.catalog_sql import UPSERTED
from lexlake.jobs.inputs_sql import (
    HITS,
    INDEX,
    REQUESTS,
    current,
    saved_queries_cte,
    tokens,
)

STREAM_INGEST = f"WITH {INDEX} SELECT * FROM postings"

STREAM_TAKEOVER = f"""
WITH {INDEX}, built AS {current("(SELECT * FROM doc_feed WHERE sent_at < TIMESTAMP '2025-03-15')")}
SELECT index_id, (SELECT count(*) FROM built WHERE index_id = i.index_id) AS docs_built,
    (SELECT count(*) FROM built ANTI JOIN docs USING (seq) WHERE index_id = i.index_id) AS docs_retired,
    (SELECT count(*) FROM docs WHERE index_id = i.index_id) AS n_docs,
    (SELECT count(*) FROM occurrences WHERE index_id = i.index_id) AS n_tokens,
    (SELECT count(*) FROM dictionary WHERE index_id = i.index_id) AS n_terms,
    (SELECT count(*) FROM postings WHERE index_id = i.index_id) AS n_postings
FROM (SELECT DISTINCT index_id FROM doc_feed WHERE index_id IS NOT NULL AND doc_id IS NOT NULL) i"""

STREAM_TERM_STATS = f"WITH {INDEX} SELECT * FROM dictionary"

STREAM_SEARCH = (
    f"WITH {INDEX}, {REQUESTS}, {HITS} SELECT query_id, rank, doc_id, score FROM ranked"
)

STREAM_METADATA_UPSERT = (
    f"WITH {UPSERTED} SELECT index_id, path, content_hex, last_seq FROM upserted"
)

STREAM_ALERTS = f"""
WITH {saved_queries_cte("alert")}
SELECT query_id AS search_id, doc_id, min(seq) AS first_seq, first(title ORDER BY seq) AS title,
    count(DISTINCT seq) AS n_versions
FROM queries JOIN doc_feed USING (index_id)
WHERE op = 'add' AND doc_id IS NOT NULL AND list_has_any({tokens("title")} || {tokens("body")}, {tokens("query_text")})
GROUP BY query_id, doc_id"""

STREAM_SEARCH_TRAFFIC = f"""
WITH {REQUESTS}
SELECT index_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
    count(DISTINCT user_id) AS n_users, count(*) FILTER (logged_at > requested_at + INTERVAL 1 HOUR) AS n_late
FROM queries WHERE index_id IS NOT NULL GROUP BY ALL"""

STREAM_SEARCH_SESSIONS = f"""
WITH {REQUESTS},
gaps AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY index_id, user_id ORDER BY requested_at)
        + INTERVAL 30 MINUTE AS opens
    FROM queries WHERE index_id IS NOT NULL AND user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY index_id, user_id ORDER BY requested_at) AS number FROM gaps)
SELECT index_id, user_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS n_requests
FROM numbered GROUP BY index_id, user_id, number"""

STREAM_FETCH_ATTRIBUTION = """
SELECT DISTINCT fetch_id, query_id, doc_id, query_text,
    (epoch_us(fetched_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM doc_fetches JOIN search_requests USING (query_id, index_id) WHERE wait_seconds BETWEEN 0 AND 600"""
