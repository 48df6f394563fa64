"""DuckDB reference queries over the input datasets, used to verify the commit log jobs in tests."""

_HEADS = """
heads AS (
    SELECT * FROM ref_moves
    QUALIFY move_id = max(move_id) OVER (PARTITION BY table_name, ref_name)
        AND snapshot_id IS NOT NULL)"""

_LINEAGES = f"""RECURSIVE {_HEADS},
lineages(table_name, ref_name, snapshot_id, parent_id, age) AS (
    SELECT h.table_name, ref_name, snapshot_id, parent_id, 0
    FROM heads h JOIN table_commits USING (snapshot_id)
    UNION ALL
    SELECT l.table_name, ref_name, c.snapshot_id, c.parent_id, age + 1
    FROM lineages l JOIN table_commits c ON c.snapshot_id = l.parent_id),
published AS (SELECT * FROM lineages WHERE ref_name = 'main')"""

_PUBLISHED_FILES = f"""{_LINEAGES},
entries AS (SELECT * FROM published JOIN commit_files USING (snapshot_id)),
added AS (
    SELECT *, NOT bool_or(status = 'deleted') OVER (PARTITION BY table_name, file_path) AS is_live
    FROM entries QUALIFY status = 'added'),
live AS (SELECT * FROM added WHERE is_live)"""

COMMIT_REPORT_SQL = """
WITH commits AS (
    SELECT snapshot_id, table_name, committed_at, operation, summary['writer'] AS writer,
           count(*) FILTER (status = 'added') AS added_files,
           count(*) FILTER (status = 'deleted') AS deleted_files,
           coalesce(sum(record_count) FILTER (status = 'added'), 0)::BIGINT AS added_records,
           coalesce(sum(record_count) FILTER (status = 'deleted'), 0)::BIGINT AS deleted_records
    FROM table_commits LEFT JOIN commit_files USING (snapshot_id) GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC)::INT AS recency
FROM commits
"""

BRANCH_HEADS_SQL = f"""
WITH {_HEADS}
SELECT h.table_name, h.ref_name, h.snapshot_id, h.moved_at, committed_at, operation,
       (h.snapshot_id = m.snapshot_id) IS TRUE AS same_as_main
FROM heads h LEFT JOIN table_commits c ON c.snapshot_id = h.snapshot_id
             LEFT JOIN heads m ON m.table_name = h.table_name AND m.ref_name = 'main'
"""

STAGED_STATUS_SQL = """
WITH staged AS (
    SELECT table_name, summary['wap.id'] AS audit_id, count(*) AS n_staged,
           last(snapshot_id ORDER BY committed_at, snapshot_id) AS snapshot_id,
           max(committed_at) AS staged_at
    FROM table_commits WHERE audit_id IS NOT NULL GROUP BY ALL)
SELECT *, (
    SELECT min(moved_at) FROM ref_moves m JOIN table_commits c USING (snapshot_id)
    WHERE m.table_name = s.table_name AND ref_name = 'main'
      AND s.audit_id IN (summary['wap.id'], summary['published-wap-id'])) AS published_at
FROM staged s
"""

TABLE_HISTORY_SQL = f"""
WITH {_LINEAGES},
ancestors AS (
    SELECT table_name, snapshot_id FROM heads WHERE ref_name = 'main'
    UNION SELECT table_name, parent_id FROM published)
SELECT move_id, m.table_name, moved_at AS made_current_at, m.snapshot_id, parent_id,
       a.snapshot_id IS NOT NULL AS is_current_ancestor
FROM ref_moves m LEFT JOIN table_commits c ON c.snapshot_id = m.snapshot_id
LEFT JOIN ancestors a ON a.table_name = m.table_name AND a.snapshot_id = m.snapshot_id
WHERE ref_name = 'main' AND m.snapshot_id IS NOT NULL
"""

DAILY_VERSIONS_SQL = """
WITH midnights AS (
    SELECT TIMESTAMPTZ '2022-03-01 00:00:00+00' + to_hours(24 * unnest(range(32))) AS as_of)
SELECT table_name, as_of, snapshot_id, moved_at AS made_current_at
FROM ref_moves JOIN midnights ON moved_at <= as_of WHERE ref_name = 'main'
QUALIFY move_id = max(move_id) OVER (PARTITION BY table_name, as_of) AND snapshot_id IS NOT NULL
"""

BRANCH_DIVERGENCE_SQL = f"""
WITH {_LINEAGES},
mains AS (SELECT table_name, count(*) AS n_commits FROM published GROUP BY table_name)
SELECT b.table_name, b.ref_name, arg_min(p.snapshot_id, p.age) AS base_id,
       count(*) - count(p.age) AS ahead, max(n_commits) - count(p.age) AS behind,
       behind = 0 AS can_fast_forward
FROM lineages b JOIN mains USING (table_name) LEFT JOIN published p ON p.snapshot_id = b.snapshot_id
WHERE b.ref_name <> 'main' GROUP BY b.table_name, b.ref_name
"""

LIVE_FILES_SQL = f"""
WITH {_PUBLISHED_FILES}
SELECT table_name, snapshot_id AS added_in, file_path, partition_value, record_count, file_bytes,
       min_time, max_time
FROM live
"""

PARTITION_REPORT_SQL = f"""
WITH {_PUBLISHED_FILES}
SELECT table_name, partition_value, count(*) AS n_files, sum(record_count)::BIGINT AS n_records,
       sum(file_bytes)::BIGINT AS n_bytes, min(min_time) AS min_time, max(max_time) AS max_time,
       n_records / nullif(sum(n_records) OVER (PARTITION BY table_name), 0) AS record_share
FROM live GROUP BY table_name, partition_value
"""

LOAD_REPORT_SQL = f"""
WITH {_PUBLISHED_FILES}
SELECT a.table_name, snapshot_id, operation, age, count(*) AS added_files,
       count(*) FILTER (is_live) AS live_files,
       (sum(record_count) FILTER (is_live))::BIGINT AS live_records
FROM added a JOIN table_commits USING (snapshot_id) GROUP BY ALL HAVING live_files > 0
"""

COMPACTION_PLAN_SQL = f"""
WITH {_PUBLISHED_FILES}
SELECT table_name, partition_value, count(*) AS small_files, sum(file_bytes)::BIGINT AS small_bytes,
       greatest(ceil(small_bytes / 52428800), 1)::BIGINT AS files_after
FROM live WHERE file_bytes < 52428800
GROUP BY table_name, partition_value HAVING files_after < small_files
"""

EXPIRY_PLAN_SQL = f"""
WITH RECURSIVE {_HEADS},
commits AS (
    SELECT *, committed_at >= TIMESTAMPTZ '2022-03-25 00:00:00+00'
              OR snapshot_id IN (SELECT snapshot_id FROM heads) AS is_kept
    FROM table_commits),
lineages(table_name, kept_id, snapshot_id, parent_id) AS (
    SELECT table_name, snapshot_id, snapshot_id, parent_id FROM commits WHERE is_kept
    UNION ALL
    SELECT l.table_name, kept_id, c.snapshot_id, c.parent_id
    FROM lineages l JOIN table_commits c ON c.snapshot_id = l.parent_id),
used AS (
    SELECT DISTINCT table_name, file_path, true AS is_used
    FROM lineages JOIN commit_files USING (snapshot_id) GROUP BY table_name, kept_id, file_path
    HAVING bool_or(status = 'added') AND NOT bool_or(status = 'deleted')),
paths AS (
    SELECT table_name, file_path, max(file_bytes) AS file_bytes
    FROM table_commits JOIN commit_files USING (snapshot_id) WHERE status = 'added' GROUP BY ALL),
versions AS (
    SELECT table_name, count(*) FILTER (is_kept) AS kept_versions,
           count(*) FILTER (NOT is_kept) AS expired_versions
    FROM commits GROUP BY table_name)
SELECT table_name, kept_versions, expired_versions, count(is_used) AS kept_files,
       count(file_path) - count(is_used) AS freed_files,
       coalesce(sum(file_bytes) FILTER (is_used IS NULL), 0)::BIGINT AS freed_bytes
FROM versions LEFT JOIN paths USING (table_name) LEFT JOIN used USING (table_name, file_path)
GROUP BY ALL
"""

FILE_SKIPPING_SQL = f"""
WITH {_PUBLISHED_FILES},
files AS (
    SELECT table_name, file_bytes, min_time::DATE AS first_day, max_time::DATE AS last_day,
           (first_day <= last_day) IS TRUE AS is_bounded
    FROM live),
days AS (
    SELECT table_name, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS d
    FROM files WHERE is_bounded GROUP BY table_name),
reads AS (
    SELECT table_name, d, count(*) AS n_files, count(*) FILTER (NOT is_bounded) AS unbounded_files,
           sum(file_bytes * (NOT is_bounded OR d BETWEEN first_day AND last_day)::INT)
           / nullif(sum(file_bytes), 0) AS read_share
    FROM files LEFT JOIN days USING (table_name) GROUP BY ALL)
SELECT table_name, n_files, unbounded_files, nullif(count(d), 0) AS n_days,
       avg(read_share) AS read_share
FROM reads GROUP BY ALL
"""

ORPHAN_FILES_SQL = """
WITH tables AS (SELECT DISTINCT table_name AS name FROM table_commits),
orphans AS (
    SELECT file_path, file_bytes, modified_at, (
        SELECT first(name ORDER BY length(name) DESC, name) FROM tables
        WHERE starts_with(file_path, 'lake/' || replace(name, '.', '/') || '/')) AS table_name
    FROM storage_files
    WHERE file_path NOT IN (SELECT file_path FROM commit_files WHERE status = 'added'))
SELECT *, (table_name NOTNULL AND modified_at < TIMESTAMPTZ '2022-03-25 00:00:00+00') IS TRUE
          AS removable
FROM orphans
"""

RECOVERY_POINTS_SQL = f"""
WITH {_LINEAGES},
entries AS (SELECT * FROM published JOIN commit_files USING (snapshot_id)),
damaged AS (
    SELECT e.*, (
        SELECT coalesce(max(age), -1) FROM entries d
        WHERE d.status = 'deleted' AND d.table_name = e.table_name AND d.file_path = e.file_path
    ) AS deleted_at
    FROM entries e LEFT JOIN storage_files s ON s.file_path = e.file_path
    WHERE status = 'added' AND (entry_id IS NULL OR s.file_bytes <> e.file_bytes)),
states AS (
    SELECT p.table_name, p.snapshot_id, p.age, count(d.age) AS n_files,
           coalesce(sum(record_count), 0)::BIGINT AS n_records
    FROM published p LEFT JOIN damaged d
      ON d.table_name = p.table_name AND p.age <= d.age AND p.age > deleted_at
    GROUP BY ALL)
SELECT table_name, arg_min(snapshot_id, age) AS head_id, arg_min(n_files, age) AS damaged_files,
       arg_min(n_records, age) AS damaged_records,
       arg_min(snapshot_id, age) FILTER (n_files = 0) AS restore_id,
       min(age) FILTER (n_files = 0) AS steps_back
FROM states GROUP BY table_name
"""
