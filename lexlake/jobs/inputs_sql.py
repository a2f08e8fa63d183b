"""Common table expressions shared by the jobs' DuckDB reference queries.

The queries favour simplicity over speed so that they verify the jobs independently instead of mirroring their logic.
"""


def tokens(text: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+'), lambda w: lower(w))"


def normalize_query_sql(text: str) -> str:
    return f"coalesce(array_to_string({tokens(text)}, ' '), '')"


def current(changes: str, keys: str = "index_id, doc_id") -> str:
    return f"""(
        SELECT * FROM {changes} WHERE index_id IS NOT NULL AND doc_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC) = 1 AND op = 'add')"""


def saved_queries_cte(kind: str) -> str:
    """Build the ``queries`` CTE for saved searches of the given ``kind``. Only term searches use ``default_fields``."""
    fields = "default_fields" if kind == "terms" else "NULL::VARCHAR[]"
    return f"""queries AS (
        SELECT search_id AS query_id, index_id, query_text, slop, limits, {fields} AS default_fields
        FROM saved_searches WHERE kind = '{kind}')"""


def bm25_sql(k1: str = "1.2", b: str = "0.75") -> str:
    return f"""ln(1 + (n_docs - df + 0.5::DOUBLE) / (df + 0.5)) * ({k1} + 1) * tf
        / (tf + {k1} * (1 - {b} + {b} * dl / avgdl))"""


REQUESTS = "queries AS (SELECT DISTINCT *, NULL::VARCHAR[] AS default_fields FROM search_requests)"

DOCS = f"docs AS {current('doc_feed')}"

INDEX_OF_DOCS = f"""
fields AS (
    SELECT index_id, doc_id, 'title' AS field, {tokens("title")} AS terms FROM docs
    UNION ALL SELECT index_id, doc_id, 'body', {tokens("body")} FROM docs),
occurrences AS (
    SELECT index_id, doc_id, field, unnest(range(len(terms)))::INT AS position, unnest(terms) AS term,
        len(terms) AS dl
    FROM fields),
postings AS (SELECT index_id, field, term, doc_id, count(*) AS tf, dl FROM occurrences GROUP BY ALL),
dictionary AS (SELECT index_id, field, term, count(*) AS df, sum(tf)::BIGINT AS cf FROM postings GROUP BY ALL),
vocabulary AS (SELECT index_id, term, count(DISTINCT doc_id) AS df FROM postings GROUP BY ALL),
sizes AS (
    SELECT index_id, field, count(*) AS n_docs, sum(len(terms))::BIGINT AS total_tokens, avg(len(terms)) AS avgdl
    FROM fields GROUP BY ALL)"""

INDEX = f"{DOCS}, {INDEX_OF_DOCS}"

HITS = f"""
query_terms AS (
    SELECT DISTINCT query_id, index_id, default_fields, unnest({tokens("query_text")}) AS term FROM queries),
matches AS (
    SELECT * FROM query_terms JOIN postings USING (index_id, term)
        JOIN dictionary USING (index_id, field, term) JOIN sizes USING (index_id, field)
    WHERE default_fields IS NULL OR list_contains(default_fields, field)),
hits AS (SELECT query_id, index_id, doc_id, sum({bm25_sql()}) AS score FROM matches GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS total_hits,
        row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id)::INT AS rank
    FROM hits QUALIFY rank <= 10)"""

CHANGES = """changes AS (
    SELECT DISTINCT f.*, c.committed_at FROM doc_feed f LEFT JOIN commit_log c USING (commit_id)
    WHERE f.index_id IS NOT NULL AND f.doc_id IS NOT NULL)"""

STORED_FILES = """stored AS (
    SELECT * FROM (
        SELECT object_key[5:strpos(object_key, '/') - 1] AS index_id, object_key[strpos(object_key, '/') + 1:] AS path,
            content_length AS n_bytes, *
        FROM store_objects WHERE is_file AND starts_with(object_key, 'idx-') AND contains(object_key, '/'))
    WHERE index_id <> '' AND path <> '')"""


def snapshot(as_of: str) -> str:
    return current(f"(SELECT * FROM changes WHERE committed_at <= TIMESTAMP '{as_of}')")
