"""DuckDB reference queries for the jobs in ``indexing``."""

from lexlake.jobs.inputs_sql import DOCS, INDEX

STORED_FIELDS = f"WITH {DOCS} SELECT index_id, doc_id, seq, title FROM docs"

INDEX_SINK = STORED_FIELDS

TOKENIZE_FIELDS = f"WITH {INDEX} SELECT * FROM occurrences"

BUILD_POSTINGS = f"WITH {INDEX} SELECT * FROM postings"

TERM_STATS = f"WITH {INDEX} SELECT * FROM dictionary"

FIELD_STATS = f"WITH {INDEX} SELECT * FROM sizes"

FETCH_DOCUMENTS = f"""
WITH {DOCS}
SELECT DISTINCT fetch_id, index_id, doc_id, seq IS NOT NULL AS found, title
FROM doc_fetches LEFT JOIN docs USING (index_id, doc_id)"""

INDEX_SCAN = f"""
WITH {INDEX}
SELECT * FROM postings
WHERE index_id = (SELECT index_id FROM docs GROUP BY index_id ORDER BY count(*) DESC, index_id LIMIT 1)"""

DOCUMENT_STORE_FETCH = FETCH_DOCUMENTS

ACTIVE_INDEX_SCAN = (
    f"WITH {INDEX} SELECT * FROM postings SEMI JOIN doc_fetches USING (index_id)"
)
