"""DuckDB reference queries for the jobs in ``files``."""

from lexlake.jobs.inputs_sql import STORED_FILES

_WRITABLE = """writable AS (
    SELECT * FROM stored s
    WHERE NOT list_has_any(string_split(path, '/'), ['', '.', '..'])
        AND NOT EXISTS (SELECT 1 FROM stored WHERE index_id = s.index_id AND starts_with(s.path, path || '/')))"""

_RANGES = """ranges AS (
    SELECT DISTINCT * FROM read_requests
    WHERE op = 'range' AND index_id IS NOT NULL AND path IS NOT NULL
        AND 0 <= range_start AND range_start < range_end)"""

_MANIFESTS = """
manifests AS (
    SELECT DISTINCT index_id, try(json(decode(content))) -> '$.segments' AS listed FROM index_metadata
    WHERE path = 'meta.json'),
readable AS (
    SELECT index_id, listed -> '$[*]' AS segments FROM manifests
    WHERE json_type(listed) = 'ARRAY'
        AND len(list_filter(segments, lambda s: json_type(s, '$.segment_id') IS DISTINCT FROM 'VARCHAR')) = 0),
needed AS (
    SELECT DISTINCT index_id,
        (segment ->> '$.segment_id') || unnest(['.terms', '.postings', '.positions', '.store']) AS path
    FROM (SELECT index_id, unnest(segments) AS segment FROM readable))"""


def _range_read_sql(objects_table: str) -> str:
    return f"""
    SELECT DISTINCT request_id,
        CASE WHEN content IS NULL THEN 'not_found'
            WHEN 0 <= range_start AND range_start <= range_end AND range_end <= octet_length(content) THEN 'ok'
            ELSE 'bad_range' END AS status,
        CASE WHEN status = 'ok' THEN substr(hex(content), 2 * range_start + 1, 2 * (range_end - range_start)) END
            AS bytes_hex
    FROM read_requests r LEFT JOIN {objects_table} ON is_file AND object_key = 'idx-' || r.index_id || '/' || r.path
    WHERE op = 'range'"""


def _segment_total_sql(json_field: str) -> str:
    return f"""CASE WHEN segments IS NOT NULL THEN try_cast(coalesce(list_sum(list_transform(segments, lambda s:
        if(json_type(s, '$.{json_field}') LIKE '%BIGINT', try_cast(s ->> '$.{json_field}' AS BIGINT), 0))), 0) AS BIGINT) END"""


FILE_INVENTORY = f"WITH {STORED_FILES} SELECT index_id, path, n_bytes FROM stored"

PATH_EXISTS = """
SELECT DISTINCT request_id, if(path IN ('meta.json', '.managed.json'), 'catalog', 'store') AS route,
    if(route = 'catalog',
        EXISTS (SELECT 1 FROM index_metadata WHERE index_id = r.index_id AND path = r.path),
        EXISTS (SELECT 1 FROM store_objects WHERE is_file AND object_key = 'idx-' || r.index_id || '/' || r.path)
    ) AS found
FROM read_requests r WHERE op = 'exists'"""

RANGE_READ = _range_read_sql("store_objects")

FILE_RANGE_READ = f"WITH {STORED_FILES}, {_WRITABLE} {_range_read_sql('writable')}"

FILE_STORE_ROUND_TRIP = f"""
WITH {STORED_FILES}, {_WRITABLE}
SELECT index_id, path, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM writable"""

RANGE_READ_MERGE = f"""
WITH {_RANGES},
openings AS (
    SELECT DISTINCT index_id, path, range_start FROM ranges r
    WHERE NOT EXISTS (
        SELECT 1 FROM ranges
        WHERE index_id = r.index_id AND path = r.path AND range_start < r.range_start AND range_end >= r.range_start))
SELECT index_id, path, o.range_start AS span_start, max(range_end) AS span_end, count(*) AS n_requests,
    sum(range_end - r.range_start)::BIGINT AS requested_bytes
FROM ranges r ASOF JOIN openings o USING (index_id, path, range_start) GROUP BY ALL"""

HOT_BLOCKS = f"""
WITH {STORED_FILES}, {_RANGES},
touches AS (
    SELECT index_id, path, range_start, range_end,
        unnest(generate_series(range_start // 1024, (range_end - 1) // 1024)) AS block_no
    FROM ranges JOIN stored USING (index_id, path) WHERE range_end <= n_bytes)
SELECT index_id, row_number() OVER (PARTITION BY index_id ORDER BY count(*) DESC, path, block_no)::INT AS rank,
    path, block_no, count(*) AS n_reads,
    sum(least(range_end, 1024 * block_no + 1024) - greatest(range_start, 1024 * block_no))::BIGINT AS bytes_read
FROM touches GROUP BY index_id, path, block_no QUALIFY rank <= 10"""

MANIFEST_SUMMARY = f"""
WITH {_MANIFESTS}
SELECT index_id,
    CASE WHEN manifests.index_id IS NULL THEN 'missing' WHEN segments IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    len(segments) AS n_segments, {_segment_total_sql("max_doc")} AS max_docs,
    {_segment_total_sql("deleted_docs")} AS deleted_docs,
    deleted_docs / nullif(max_docs, 0) AS deleted_share
FROM index_directories LEFT JOIN manifests USING (index_id) LEFT JOIN readable USING (index_id)"""

MISSING_SEGMENT_FILES = f"""
WITH {STORED_FILES}, {_MANIFESTS}
SELECT DISTINCT index_id, path, if(object_key IS NULL, 'not_stored', 'marked_deleted') AS problem
FROM needed JOIN index_directories USING (index_id) LEFT JOIN stored USING (index_id, path)
    LEFT JOIN index_files USING (index_id, path)
WHERE object_key IS NULL OR deleted"""

MANAGED_FILES_AUDIT = f"""
WITH {STORED_FILES}, {_MANIFESTS},
lists AS (
    SELECT DISTINCT index_id, try(json(decode(content))) AS paths
    FROM index_metadata SEMI JOIN index_directories USING (index_id)
    WHERE path = '.managed.json' AND json_type(paths) = 'ARRAY'
        AND len(list_filter(json_extract(paths, '$[*]'), lambda item: json_type(item) <> 'VARCHAR')) = 0),
managed AS (SELECT index_id, unnest(paths ->> '$[*]') AS path FROM lists),
real AS (SELECT index_id, path FROM stored UNION SELECT index_id, path FROM needed),
problems AS (
    SELECT *, 'unmanaged' AS problem FROM (FROM real EXCEPT FROM managed)
    UNION ALL SELECT *, 'stale_entry' FROM (FROM managed EXCEPT FROM real))
SELECT * FROM problems SEMI JOIN lists USING (index_id)
WHERE regexp_matches(path, '[.](terms|postings|positions|store)$')"""

STORAGE_RECONCILIATION = f"""
WITH {STORED_FILES}
SELECT DISTINCT index_id, path,
    CASE WHEN d.index_id IS NULL THEN 'unregistered' WHEN object_key IS NULL AND NOT deleted THEN 'missing'
        WHEN deleted IS NULL THEN 'untracked' WHEN object_key IS NOT NULL AND deleted THEN 'lingering' END AS problem,
    n_bytes
FROM stored FULL JOIN index_files USING (index_id, path) LEFT JOIN index_directories d USING (index_id)
WHERE problem IS NOT NULL"""

FILE_CATALOG_SYNC = f"""
WITH {STORED_FILES},
merged AS (
    SELECT DISTINCT index_id, path, deleted,
        CASE WHEN deleted IS NULL THEN 'inserted' WHEN object_key IS NULL AND NOT deleted THEN 'marked'
            ELSE 'untouched' END AS outcome
    FROM stored FULL JOIN index_files USING (index_id, path))
SELECT * REPLACE (if(outcome = 'untouched', deleted, outcome = 'marked') AS deleted)
FROM merged SEMI JOIN index_directories USING (index_id)"""

STORAGE_GARBAGE_COLLECTION = f"""
WITH {STORED_FILES}, {_MANIFESTS}, aged AS (SELECT * FROM stored WHERE modified_at < TIMESTAMP '2025-03-22')
SELECT index_id, path, 'index_gone' AS reason, n_bytes FROM aged ANTI JOIN index_directories USING (index_id)
UNION ALL
SELECT index_id, path, 'unreferenced', n_bytes
FROM aged JOIN index_directories USING (index_id) JOIN readable USING (index_id) ANTI JOIN needed USING (index_id, path)
WHERE regexp_matches(path, '[.](terms|postings|positions|store)$')"""

INDEX_USAGE = f"""
WITH {STORED_FILES},
usage AS (
    SELECT index_id,
        (SELECT count(*) FROM stored WHERE index_id = d.index_id) AS n_files,
        (SELECT coalesce(sum(n_bytes), 0)::BIGINT FROM stored WHERE index_id = d.index_id) AS stored_bytes,
        (SELECT coalesce(sum(n_bytes), 0)::BIGINT
         FROM stored SEMI JOIN (SELECT * FROM index_files WHERE deleted) USING (index_id, path)
         WHERE index_id = d.index_id) AS deleted_bytes,
        (SELECT coalesce(sum(octet_length(content)), 0)::BIGINT FROM (SELECT DISTINCT * FROM index_metadata)
         WHERE index_id = d.index_id) AS metadata_bytes,
        (SELECT count(DISTINCT request_id) FROM read_requests WHERE index_id = d.index_id) AS n_reads,
        (SELECT count(DISTINCT query_id) FROM search_requests WHERE index_id = d.index_id) AS n_searches
    FROM index_directories d)
SELECT *, coalesce(stored_bytes / nullif(sum(stored_bytes) OVER (), 0), 0) AS storage_share FROM usage"""

INDEX_BACKUP = f"""
WITH {STORED_FILES},
entries AS (
    SELECT index_id, 'store' AS source, path, content
    FROM stored ANTI JOIN (SELECT * FROM index_files WHERE deleted) USING (index_id, path)
    UNION SELECT index_id, 'catalog', path, content FROM index_metadata)
SELECT index_id, source, path, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM entries SEMI JOIN index_directories USING (index_id)"""

LIVE_PATH_STATUS = f"""
WITH {STORED_FILES}, {_WRITABLE},
asked AS (
    SELECT DISTINCT index_id, path, if(path IN ('meta.json', '.managed.json'), 'catalog', 'store') AS route
    FROM read_requests WHERE index_id IS NOT NULL AND path IS NOT NULL),
answered AS (
    SELECT *, if(route = 'catalog',
        (SELECT max(octet_length(content)) FROM index_metadata WHERE index_id = a.index_id AND path = a.path),
        (SELECT octet_length(content) FROM writable WHERE object_key = 'idx-' || a.index_id || '/' || a.path)
    ) AS n_bytes
    FROM asked a)
SELECT index_id, path, route, n_bytes IS NOT NULL AS found, n_bytes FROM answered"""

READ_CACHE_SIZING = f"""
WITH {STORED_FILES}, {_RANGES},
touched AS (
    SELECT object_key, n_bytes, requested_at, unnest(range(range_start // 1024, (range_end + 1023) // 1024)) AS block
    FROM ranges JOIN stored USING (index_id, path) WHERE range_end <= n_bytes),
reads AS (
    SELECT ttl_seconds, object_key, block, least(n_bytes - 1024 * block, 1024) AS size, requested_at,
        requested_at + to_seconds(ttl_seconds) AS held_until, count(*) AS n
    FROM touched, (VALUES (3600), (86400), (604800)) AS ttls(ttl_seconds) GROUP BY ALL),
judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM reads WHERE ttl_seconds = r.ttl_seconds AND object_key = r.object_key AND block = r.block
            AND requested_at < r.requested_at AND r.requested_at < held_until) AS missed
    FROM reads r),
held AS (
    SELECT ttl_seconds, moment AS requested_at, sum(size) AS held_bytes FROM (
        SELECT DISTINCT ttl_seconds, moment, object_key, block, size
        FROM reads JOIN (SELECT DISTINCT requested_at AS moment FROM reads)
            ON requested_at <= moment AND moment < held_until)
    GROUP BY ALL)
SELECT ttl_seconds, requested_at::DATE AS day, sum(n)::BIGINT AS block_reads, count(*) FILTER (missed) AS misses,
    sum(if(missed, size, 0))::BIGINT AS bytes_fetched, max(held_bytes)::BIGINT AS peak_bytes
FROM judged JOIN held USING (ttl_seconds, requested_at) GROUP BY ALL"""

LIVE_FILE_INVENTORY = f"""
WITH {STORED_FILES}, {_WRITABLE} SELECT index_id, path, octet_length(content) AS n_bytes FROM writable"""

INDEX_RESTORE = f"""
WITH {STORED_FILES},
cleared AS (SELECT * FROM catalog_calls SEMI JOIN index_directories USING (index_id) WHERE op IN ('purge', 'drop')),
backed_up AS (
    SELECT index_id, 'store' AS source, path, content FROM stored
    UNION SELECT index_id, 'catalog', path, content FROM index_metadata),
entered AS (
    SELECT *, NULL::BIGINT AS seq FROM backed_up
    UNION ALL SELECT index_id, 'catalog', path, content, seq FROM catalog_calls c
    WHERE op = 'write' AND path IS NOT NULL AND content IS NOT NULL AND coalesce(
        (SELECT arg_max(op, seq) = 'open' FROM catalog_calls
         WHERE index_id = c.index_id AND seq < c.seq AND op IN ('open', 'drop')), true)),
live AS (
    SELECT index_id, source, path, content AS live_content FROM entered e
    WHERE NOT EXISTS (
        SELECT 1 FROM cleared c WHERE c.index_id = e.index_id AND (e.seq IS NULL OR c.seq > e.seq)
            AND (c.op = 'drop' OR e.source = 'catalog'))
    QUALIFY row_number() OVER (PARTITION BY index_id, source, path ORDER BY seq DESC NULLS LAST) = 1)
SELECT index_id, source, path,
    CASE WHEN live_content IS NULL THEN 'recreated' WHEN content IS NULL THEN 'removed'
        WHEN content <> live_content THEN 'overwritten' ELSE 'kept' END AS action,
    sha256(content) AS sha256
FROM backed_up FULL JOIN live USING (index_id, source, path) WHERE index_id IN (SELECT index_id FROM cleared)"""
