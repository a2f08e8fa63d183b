"""DuckDB reference queries for the jobs in ``catalog``."""

_CATALOG_ROWS = """catalog_rows AS (
    SELECT 'directories' AS table_name, index_id, '' AS path, NULL::BOOLEAN AS deleted, NULL::VARCHAR AS content_hex
    FROM index_directories
    UNION SELECT 'files', index_id, path, deleted, NULL FROM index_files
    UNION SELECT 'metadata', index_id, path, NULL, hex(content) FROM index_metadata)"""

UPSERTED = """
last_writes AS (
    SELECT index_id, path, max(seq) AS last_seq, arg_max(content, seq) AS written FROM catalog_calls
    WHERE op = 'write' AND index_id IS NOT NULL AND path IS NOT NULL AND content IS NOT NULL GROUP BY ALL),
upserted AS (
    SELECT DISTINCT index_id, path, hex(coalesce(written, content)) AS content_hex, last_seq,
        CASE WHEN content IS NULL THEN 'inserted' WHEN written IS NULL THEN 'untouched' ELSE 'replaced' END AS outcome
    FROM index_metadata FULL JOIN last_writes USING (index_id, path))"""

REGISTER_INDEXES = """
SELECT index_id, index_id NOT IN (SELECT index_id FROM index_directories) AS is_new
FROM (SELECT index_id FROM index_directories UNION SELECT index_id FROM catalog_calls WHERE op = 'open')
WHERE index_id IS NOT NULL"""

METADATA_UPSERT = (
    f"WITH {UPSERTED} SELECT index_id, path, content_hex, outcome FROM upserted"
)

METADATA_LOOKUP = """
SELECT DISTINCT request_id, index_id, path, content IS NOT NULL AS found, hex(content) AS content_hex
FROM read_requests LEFT JOIN index_metadata USING (index_id, path) WHERE op = 'read'"""

METADATA_EXISTS = """
SELECT DISTINCT index_id, path, content IS NOT NULL AS present
FROM read_requests LEFT JOIN index_metadata USING (index_id, path)
WHERE op IN ('exists', 'read') AND index_id IS NOT NULL AND path IS NOT NULL"""

METADATA_PURGE = """
SELECT DISTINCT index_id, path, hex(content) AS content_hex
FROM index_metadata ANTI JOIN (SELECT index_id FROM catalog_calls WHERE op = 'purge') USING (index_id)"""

CASCADE_DELETE = f"""
WITH {_CATALOG_ROWS}
SELECT table_name, index_id, path
FROM catalog_rows ANTI JOIN (SELECT index_id FROM catalog_calls WHERE op = 'drop') USING (index_id)"""

CONSTRAINT_AUDIT = """
WITH audited AS (
    SELECT 'directories' AS table_name, index_id, NULL::VARCHAR AS path, index_id AS key, index_id IS NULL AS has_null
    FROM index_directories
    UNION ALL SELECT 'files', index_id, path, index_id || path, index_id || path || deleted IS NULL FROM index_files
    UNION ALL SELECT 'metadata', index_id, path, index_id || path, index_id || path || hex(content) IS NULL
    FROM index_metadata
    UNION ALL SELECT 'writes', index_id, path, NULL, index_id || path || hex(content) IS NULL
    FROM catalog_calls WHERE op = 'write'),
offending AS (
    SELECT 'not_null' AS rule, * FROM audited WHERE has_null
    UNION ALL SELECT 'primary_key', * FROM audited QUALIFY count(key) OVER (PARTITION BY table_name, index_id, path) > 1
    UNION ALL SELECT 'foreign_key', * FROM audited ANTI JOIN index_directories USING (index_id)
    WHERE index_id IS NOT NULL)
SELECT table_name, rule, index_id, path, count(*) AS n_rows FROM offending GROUP BY ALL"""

CATALOG_APPLY = f"""
WITH {_CATALOG_ROWS},
accepted AS (
    SELECT * FROM catalog_calls c
    WHERE op = 'open' AND index_id IS NOT NULL
        OR op = 'write' AND path IS NOT NULL AND content IS NOT NULL AND coalesce(
        (SELECT arg_max(op, seq) = 'open' FROM catalog_calls
         WHERE index_id = c.index_id AND seq < c.seq AND op IN ('open', 'drop')),
        index_id IN (SELECT index_id FROM index_directories))),
entered AS (
    SELECT *, NULL::BIGINT AS seq FROM catalog_rows SEMI JOIN index_directories USING (index_id)
    UNION ALL SELECT 'directories', index_id, '', NULL, NULL, seq FROM accepted WHERE op = 'open'
    UNION ALL SELECT 'metadata', index_id, path, NULL, hex(content), seq FROM accepted WHERE op = 'write')
SELECT * EXCLUDE (seq) FROM entered e
WHERE NOT EXISTS (
    SELECT 1 FROM catalog_calls c WHERE c.index_id = e.index_id AND (e.seq IS NULL OR c.seq > e.seq)
        AND (c.op = 'drop' OR c.op = 'purge' AND e.table_name = 'metadata'))
QUALIFY row_number() OVER (PARTITION BY table_name, index_id, path ORDER BY seq DESC NULLS LAST) = 1"""

CATALOG_DATABASE_ROUND_TRIP = f"WITH {_CATALOG_ROWS} SELECT * FROM catalog_rows SEMI JOIN index_directories USING (index_id)"

CATALOG_DATABASE_APPLY = f"""
SELECT table_name, index_id, path,
    CASE WHEN first.table_name IS NULL THEN 'inserted' WHEN last.table_name IS NULL THEN 'deleted'
        WHEN first.content_hex <> last.content_hex THEN 'updated' ELSE 'unchanged' END AS change,
    last.content_hex
FROM ({CATALOG_DATABASE_ROUND_TRIP}) first FULL JOIN ({CATALOG_APPLY}) last USING (table_name, index_id, path)"""

CATALOG_JDBC = (
    "SELECT DISTINCT index_id, path, hex(content) AS content_hex FROM index_metadata"
)

CATALOG_DATABASE_LOOKUP = """
SELECT DISTINCT request_id, op, index_id, path, content IS NOT NULL AS found,
    if(op = 'read', hex(content), NULL) AS content_hex
FROM read_requests
    LEFT JOIN (SELECT * FROM index_metadata SEMI JOIN index_directories USING (index_id)) USING (index_id, path)
WHERE op = 'read' OR op = 'exists' AND path IN ('meta.json', '.managed.json')"""
