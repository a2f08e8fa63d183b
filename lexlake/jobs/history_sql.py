"""DuckDB reference queries for the jobs in ``history``."""

from lexlake.jobs.inputs_sql import CHANGES, current, snapshot

SNAPSHOT_DIFF = f"""
WITH {CHANGES}
SELECT index_id, doc_id,
    CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.seq AS old_seq, n.seq AS new_seq
FROM {snapshot("2025-03-15")} o FULL JOIN {snapshot("2025-03-22")} n USING (index_id, doc_id)
WHERE o.seq IS NULL OR n.seq IS NULL OR o.title IS DISTINCT FROM n.title OR o.body IS DISTINCT FROM n.body"""

DOCUMENT_HISTORY = f"""
WITH {CHANGES}
SELECT c.index_id, c.doc_id, c.seq, c.committed_at AS visible_from, min(later.committed_at) AS visible_to
FROM changes c LEFT JOIN changes later ON later.index_id = c.index_id AND later.doc_id = c.doc_id AND later.seq > c.seq
WHERE c.op = 'add' AND c.committed_at IS NOT NULL
GROUP BY ALL HAVING visible_to IS NULL OR visible_to > visible_from"""

INDEX_GROWTH = f"""
WITH {CHANGES},
days AS (
    SELECT index_id,
        unnest(generate_series(min(committed_at)::DATE, max(committed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM changes GROUP BY index_id),
seen AS (SELECT index_id, day, doc_id, seq, op FROM days JOIN changes USING (index_id) WHERE committed_at::DATE <= day),
present AS {current("seen", "index_id, day, doc_id")},
moves AS (
    SELECT index_id, day, today.seq IS NOT NULL AS is_there, yesterday.seq IS NOT NULL AS was_there
    FROM present today
        FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM present) yesterday USING (index_id, day, doc_id))
SELECT index_id, day, count(*) FILTER (is_there) AS n_docs, count(*) FILTER (NOT was_there) AS n_new,
    count(*) FILTER (NOT is_there) AS n_gone
FROM days LEFT JOIN moves USING (index_id, day) GROUP BY index_id, day"""

PUBLISH_DELAY = f"""
WITH {CHANGES},
delays AS (
    SELECT index_id, if(committed_at < sent_at, 0, epoch_us(committed_at) - epoch_us(sent_at)) / 1e6 AS delay
    FROM changes)
SELECT index_id, count(delay) AS n_published, count(*) - count(delay) AS n_unpublished,
    quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds
FROM delays GROUP BY index_id"""

READER_STALENESS = """
WITH compared AS (
    SELECT DISTINCT query_id, requested_at, commit_id, committed_at,
        coalesce(committed_at <= reader_loaded_at, false) AS seen,
        NOT seen AND committed_at <= requested_at AS missed
    FROM search_requests LEFT JOIN commit_log USING (index_id))
SELECT query_id, last(commit_id ORDER BY committed_at, commit_id) FILTER (seen) AS seen_commit_id,
    count(*) FILTER (missed) AS missed_commits,
    coalesce(max(epoch_us(requested_at) - epoch_us(committed_at)) FILTER (missed), 0) / 1e6 AS stale_seconds
FROM compared GROUP BY query_id"""

WRITER_OVERLAP_AUDIT = """
WITH periods AS (SELECT DISTINCT * FROM commit_log WHERE committed_at > started_at)
SELECT index_id, a.commit_id, b.commit_id AS other_commit_id,
    (epoch_us(least(a.committed_at, b.committed_at)) - epoch_us(greatest(a.started_at, b.started_at))) / 1e6
        AS overlap_seconds
FROM periods a JOIN periods b USING (index_id)
WHERE a.commit_id < b.commit_id AND a.writer_id <> b.writer_id AND overlap_seconds > 0"""
