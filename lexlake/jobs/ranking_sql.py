"""DuckDB SQL reference queries for the expected output of the ``ranking`` jobs."""

from lexlake.jobs.inputs_sql import (
    CHANGES,
    HITS,
    INDEX,
    INDEX_OF_DOCS,
    REQUESTS,
    current,
    saved_queries_cte,
    tokens,
)

SINGLE_QUERY_SEARCH = f"""
WITH docs AS (
    SELECT lang AS index_id, doc_id, split_part(text, chr(10), 1) AS title, text[length(title) + 2:] AS body
    FROM documents WHERE lang = 'en'),
{INDEX_OF_DOCS},
queries AS (SELECT 0 AS query_id, 'en' AS index_id, 'license anti' AS query_text, NULL::VARCHAR[] AS default_fields),
{HITS}
SELECT rank, doc_id, score, title FROM ranked JOIN docs USING (doc_id)"""

RELEVANCE_SCORE = f"""
WITH {INDEX}, {saved_queries_cte("terms")}, {HITS} SELECT query_id AS search_id, doc_id, index_id, score FROM hits"""

SEARCH_TOPK = f"""
WITH {INDEX}, {saved_queries_cte("terms")}, {HITS} SELECT query_id AS search_id, rank, index_id, doc_id, score FROM ranked"""

BATCH_SEARCH = f"""
WITH {INDEX}, {REQUESTS}, {HITS} SELECT query_id, rank, index_id, doc_id, score, total_hits FROM ranked"""

SNAPSHOT_SEARCH = f"""
WITH {CHANGES},
readers AS (SELECT DISTINCT index_id, reader_loaded_at FROM search_requests),
seen AS (
    SELECT index_id, reader_loaded_at, doc_id, seq, op
    FROM readers JOIN changes USING (index_id) WHERE committed_at <= reader_loaded_at),
docs AS (
    SELECT s.index_id || '@' || reader_loaded_at AS index_id, s.doc_id, title, body
    FROM {current("seen", "index_id, reader_loaded_at, doc_id")} s JOIN changes USING (seq)),
{INDEX_OF_DOCS},
queries AS (
    SELECT query_id, index_id || '@' || reader_loaded_at AS index_id, query_text, NULL::VARCHAR[] AS default_fields
    FROM search_requests),
{HITS}
SELECT query_id, rank, doc_id, score FROM ranked"""

FEDERATED_SEARCH = f"""
WITH docs AS (
    SELECT '' AS index_id, struct_pack(d.index_id, d.doc_id) AS doc_id, title, body FROM {current("doc_feed")} d),
{INDEX_OF_DOCS},
queries AS (
    SELECT search_id AS query_id, '' AS index_id, query_text, NULL::VARCHAR[] AS default_fields
    FROM saved_searches WHERE kind = 'global'),
{HITS}
SELECT query_id AS search_id, rank, unnest(doc_id), score FROM ranked"""


def _expand_queries_sql(queries: str) -> str:
    return f"""(
    WITH queries AS (SELECT * FROM {queries}), {HITS},
    title_terms AS (
        SELECT query_id, unnest(list_distinct({tokens("title")})) AS term
        FROM ranked JOIN docs USING (index_id, doc_id)),
    chosen AS (
        SELECT query_id, term FROM title_terms ANTI JOIN query_terms USING (query_id, term) GROUP BY query_id, term
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, term) <= 5)
    SELECT query_id, index_id, default_fields, concat_ws(' ', query_text, string_agg(term, ' ')) AS query_text
    FROM queries LEFT JOIN chosen USING (query_id) GROUP BY query_id, index_id, default_fields, query_text)"""


FEEDBACK_SEARCH = f"""
WITH {INDEX},
original AS (WITH {saved_queries_cte("report")} SELECT * FROM queries),
widened_once AS {_expand_queries_sql("original")},
widened_twice AS {_expand_queries_sql("widened_once")},
queries AS (SELECT * FROM widened_twice), {HITS}
SELECT query_id AS search_id, rank, doc_id, score FROM ranked"""

MORE_LIKE_THIS = f"""
WITH {INDEX},
held AS (SELECT index_id, doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
telling AS (
    SELECT index_id, doc_id, term, tf * ln(n_docs / df) AS weight
    FROM held JOIN vocabulary USING (index_id, term) JOIN sizes USING (index_id)
        SEMI JOIN doc_fetches USING (index_id, doc_id)
    WHERE field = 'body' AND df > 1 AND df < n_docs
    QUALIFY row_number() OVER (PARTITION BY index_id, doc_id ORDER BY round(weight, 6) DESC, term) <= 5),
scored AS (
    SELECT index_id, telling.doc_id, held.doc_id AS related_doc_id, sum(weight) AS score
    FROM telling JOIN held USING (index_id, term) WHERE telling.doc_id <> held.doc_id GROUP BY ALL)
SELECT index_id, doc_id,
    row_number() OVER (PARTITION BY index_id, doc_id ORDER BY round(score, 6) DESC, related_doc_id)::INT AS rank,
    related_doc_id, score
FROM scored QUALIFY rank <= 10"""
