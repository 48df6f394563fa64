"""Equivalent DuckDB SQL over the input datasets, used to test the log jobs' results."""

_IS_ERROR = "regexp_full_match(level, '[eE][rR][rR][oO][rR]')"

FITTING_LOGS_SQL = """
SELECT * FROM app_logs
WHERE level IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
  AND len(call_stack) IS NOT DISTINCT FROM list_count(call_stack)
"""

ERROR_SIGNATURES_SQL = f"""
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS signature, call_stack[1] AS top_frame,
       count(*) AS n_logs, min(event_time) AS first_seen, max(event_time) AS last_seen,
       max(coalesce(len(call_stack), 0))::INT AS max_depth
FROM app_logs WHERE {_IS_ERROR} AND message IS NOT NULL GROUP BY ALL
"""

ERROR_BURSTS_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_logs,
           count(*) FILTER ({_IS_ERROR}) AS n_errors
    FROM app_logs WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(sum(n_errors) OVER w, 0)::BIGINT AS prior_errors,
       n_errors >= 5 AND 2 * n_errors > prior_errors AS is_burst
FROM hours
WINDOW w AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""
