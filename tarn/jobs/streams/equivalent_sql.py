"""Equivalent DuckDB SQL over the input datasets, used to test the streaming jobs' results."""

from tarn.jobs.clicks.equivalent_sql import (
    CLICK_TIME,
    DECODED_MESSAGES,
    NUMBERED_SESSIONS,
)

TIMED_MESSAGES = f"""{DECODED_MESSAGES},
timed AS (SELECT *, {CLICK_TIME} AS t FROM valid WHERE t IS NOT NULL)"""

INGESTED_CLICKS_SQL = (
    f"WITH {DECODED_MESSAGES} SELECT * EXCLUDE (msg_offset) FROM valid"
)

TOTALS_BY_RUN_SQL = f"""
WITH {DECODED_MESSAGES},
landed AS (
    SELECT *, unnest(CASE WHEN received_at < TIMESTAMPTZ '2022-03-21 00:00:00+00'
                          THEN [1, 2, 3] ELSE [2, 3] END) AS run
    FROM decoded WHERE reason IS NULL)
SELECT run, event, count(*) AS n_clicks, sum(on_site_seconds)::BIGINT AS seconds_sum
FROM landed GROUP BY ALL
"""

CLICKS_BY_STAGE_SQL = f"""
WITH {DECODED_MESSAGES},
stages AS (
    SELECT unnest(['main_before', 'branch', 'main_after']) AS stage, site_id FROM click_history
    UNION ALL SELECT unnest(['branch', 'main_after']), site_id FROM valid)
SELECT stage, site_id, count(*) AS n_clicks FROM stages GROUP BY ALL
"""

TOTALS_AFTER_UPKEEP_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT site_id, event, count(*) AS n_clicks, sum(on_site_seconds)::BIGINT AS seconds_sum
FROM valid GROUP BY ALL
"""

LOCATED_TRIPS_SQL = """
SELECT trip_id, file_month, tpep_pickup_datetime, total_amount,
       borough AS pickup_borough, zone_name AS pickup_zone
FROM taxi_trips LEFT JOIN taxi_zones ON pulocationid = locationid
"""

FIRST_ARRIVALS_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT * EXCLUDE (msg_offset) FROM valid
QUALIFY row_number() OVER (PARTITION BY timestamp, event, user_id ORDER BY msg_offset) = 1
"""

SITE_WINDOWS_SQL = f"""
WITH {TIMED_MESSAGES},
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, t) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM timed)
SELECT opens AS window_start, opens + INTERVAL 1 HOUR AS window_end, site_id,
       count(*) AS n_clicks, count(*) FILTER (event = 'purchase') AS n_purchases
FROM windows GROUP BY ALL
"""

STREAMED_SESSIONS_SQL = f"""
WITH {TIMED_MESSAGES}, {NUMBERED_SESSIONS}
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_clicks
FROM numbered GROUP BY user_id, session_number
"""

USER_PROFILES_SQL = f"""
WITH {TIMED_MESSAGES}
SELECT user_id, count(*) AS n_clicks, count(*) FILTER (event = 'purchase') AS n_purchases,
       min(t) AS first_seen, max(t) AS last_seen,
       last(event ORDER BY t, msg_offset) AS last_event,
       last(url ORDER BY t, msg_offset) AS last_url
FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
"""

PURCHASE_ATTRIBUTION_SQL = f"""
WITH {TIMED_MESSAGES},
purchases AS (SELECT * FROM timed WHERE event = 'purchase'),
item_views AS (SELECT * FROM timed WHERE event = 'view_item')
SELECT p.msg_offset AS purchase_offset, p.user_id, p.t AS purchase_time,
       v.msg_offset AS view_offset, epoch(p.t - v.t)::BIGINT AS seconds_since_view
FROM purchases p LEFT JOIN item_views v
  ON v.user_id = p.user_id AND v.site_id = p.site_id AND v.url = p.url
 AND v.t BETWEEN p.t - INTERVAL 1800 SECOND AND p.t
QUALIFY row_number() OVER (PARTITION BY p.msg_offset ORDER BY v.t DESC, v.msg_offset DESC) = 1
"""
