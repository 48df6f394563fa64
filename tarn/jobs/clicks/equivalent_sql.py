"""DuckDB reference queries over the input datasets, used to verify the click jobs in tests."""

_CLICK_COLUMNS = (
    "timestamp, event, user_id, site_id, url, on_site_seconds, viewed_percent"
)

CLICK_TIME = r"""
CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND timestamp > '0001'
     THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"""

TIMED_CLICKS = f"""
timed AS (SELECT *, {CLICK_TIME} AS t FROM click_history WHERE t IS NOT NULL)"""

DECODED_MESSAGES = f"""
documents AS (
    SELECT *, try(decode(msg_value)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
    FROM click_messages),
members AS (
    SELECT *, string_split('{_CLICK_COLUMNS}', ', ') AS names,
           [json_type(doc, name) FOR name IN names] AS kinds,
           [json_extract_string(doc, name) FOR name IN names] AS texts,
           [CASE WHEN kinds[i] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR kinds[i] = 'VARCHAR' AND regexp_full_match(texts[i], '-?[0-9]+')
                 THEN try_cast(trunc(try_cast(texts[i] AS DOUBLE)) AS INT) END
            FOR i IN [6, 7]] AS numbers
    FROM documents),
decoded AS (
    SELECT msg_offset, received_at, msg_value,
           texts[1] AS timestamp, texts[2] AS event, texts[3] AS user_id, texts[4] AS site_id,
           texts[5] AS url, numbers[1] AS on_site_seconds, numbers[2] AS viewed_percent,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN doc IS NULL THEN 'not_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN NOT list_has_all(names, json_keys(doc)) THEN 'unknown_key'
                WHEN list_has_any(kinds, ['OBJECT', 'ARRAY'])
                  OR list_count(texts[6:7]) > list_count(numbers) THEN 'bad_value' END AS reason
    FROM members),
valid AS (SELECT {_CLICK_COLUMNS}, msg_offset FROM decoded WHERE reason IS NULL)"""

# Assigns a per-user session number to each row of ``timed``.
NUMBERED_SESSIONS = """
pauses AS (
    SELECT *, epoch(t - lag(t) OVER (PARTITION BY user_id ORDER BY t)) AS pause
    FROM timed WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY t)::INT AS session_number
    FROM pauses)"""

MESSAGE_REJECTS_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT msg_offset, received_at, reason, octet_length(msg_value)::INT AS n_bytes
FROM decoded WHERE reason IS NOT NULL
"""

ARRIVAL_LATENESS_SQL = f"""
WITH {DECODED_MESSAGES},
delays AS (
    SELECT *, epoch(date_trunc('second', received_at)) - epoch({CLICK_TIME}) AS waited,
           CASE WHEN reason IS NULL THEN waited::BIGINT END AS delay
    FROM decoded)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
       count(reason) AS n_invalid, count(*) - count(reason) - count(delay) AS n_untimed,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay BETWEEN 0 AND 60) AS n_prompt,
       count(*) FILTER (delay > 60) AS n_late, max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL
"""

BACKFILLED_CLICKS_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT * FROM click_history
UNION ALL
SELECT {_CLICK_COLUMNS} FROM valid v
WHERE NOT EXISTS (
    SELECT 1 FROM click_history h
    WHERE h.timestamp IS NOT DISTINCT FROM v.timestamp AND h.event IS NOT DISTINCT FROM v.event
      AND h.user_id IS NOT DISTINCT FROM v.user_id)
QUALIFY row_number() OVER (PARTITION BY timestamp, event, user_id ORDER BY msg_offset) = 1
"""

DISTINCT_CLICKS_SQL = """
SELECT *, count(*) OVER (PARTITION BY timestamp, event, user_id) AS n_copies
FROM click_history
QUALIFY row_number() OVER (
    PARTITION BY timestamp, event, user_id
    ORDER BY site_id NULLS FIRST, url NULLS FIRST, on_site_seconds NULLS FIRST,
             viewed_percent NULLS FIRST) = 1
"""

CLEANUP_DIFFERENCE_SQL = f"""
WITH sides AS (
    SELECT *, true AS on_main FROM click_history
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN viewed_percent BETWEEN 0 AND 100 THEN viewed_percent END AS viewed_percent), false
    FROM click_history WHERE user_id <> '')
SELECT {_CLICK_COLUMNS},
       count(*) FILTER (on_main) AS n_main, count(*) FILTER (NOT on_main) AS n_branch
FROM sides GROUP BY ALL HAVING n_main <> n_branch
"""

SITE_ENGAGEMENT_SQL = f"""
SELECT site_id, ({CLICK_TIME})::DATE AS click_day, count(*) AS n_clicks,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (event = 'purchase') AS n_buyers,
       avg(on_site_seconds) FILTER (on_site_seconds BETWEEN 0 AND 100) AS avg_seconds,
       avg(viewed_percent) FILTER (viewed_percent BETWEEN 0 AND 100) AS avg_viewed_percent
FROM click_history GROUP BY ALL
"""

TOP_ITEMS_SQL = """
WITH items AS (
    SELECT site_id, regexp_extract(url, '^/item/([0-9]+)', 1) AS item,
           count(*) FILTER (event = 'view_item') AS n_views,
           count(DISTINCT user_id) FILTER (event = 'view_item') AS n_viewers,
           count(*) FILTER (event = 'purchase') AS n_purchases
    FROM click_history WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY n_views DESC, item)::INT AS "position",
       item, n_views, n_viewers, n_purchases
FROM items WHERE item <> '' AND n_views > 0 QUALIFY "position" <= 10
"""

RETENTION_COHORTS_SQL = f"""
WITH {TIMED_CLICKS},
weeks AS (
    SELECT user_id, date_trunc('week', t)::DATE AS week,
           date_trunc('week', min(t) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM timed WHERE user_id IS NOT NULL),
cohorts AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
           count(DISTINCT user_id) AS n_users
    FROM weeks GROUP BY ALL)
SELECT *, n_users / first(n_users) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS retention
FROM cohorts
"""

SESSIONS_SQL = f"""
WITH {TIMED_CLICKS}, {NUMBERED_SESSIONS}
SELECT user_id, session_number, min(t) AS session_start, max(t) AS session_end,
       count(*) AS n_clicks, count(*) FILTER (event = 'purchase') AS n_purchases,
       count(DISTINCT site_id) AS n_sites, first(url ORDER BY t, url NULLS LAST) AS entry_url
FROM numbered GROUP BY ALL
"""

FUNNEL_SQL = f"""
WITH {TIMED_CLICKS},
viewed AS (
    SELECT user_id, site_id, min(t) AS t1 FROM timed
    WHERE event = 'view_item' AND user_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL),
added AS (
    SELECT user_id, site_id, min(t) AS t2 FROM timed JOIN viewed USING (user_id, site_id)
    WHERE event = 'add_to_cart' AND t >= t1 GROUP BY ALL),
bought AS (
    SELECT user_id, site_id, min(t) AS t3 FROM timed JOIN added USING (user_id, site_id)
    WHERE event = 'purchase' AND t >= t2 GROUP BY ALL)
SELECT site_id, count(t1) AS n_viewed, count(t2) AS n_added, count(t3) AS n_purchased,
       count(t3) / count(t1) AS "conversion"
FROM viewed LEFT JOIN added USING (user_id, site_id) LEFT JOIN bought USING (user_id, site_id)
GROUP BY site_id
"""

ABANDONED_CARTS_SQL = f"""
WITH {TIMED_CLICKS}
SELECT user_id, site_id, url, min(t) AS first_added, max(t) AS last_added,
       count(DISTINCT t) AS n_adds
FROM timed a
WHERE event = 'add_to_cart' AND user_id IS NOT NULL AND site_id IS NOT NULL AND url IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM timed c
    WHERE c.user_id = a.user_id AND c.site_id = a.site_id AND c.url = a.url AND c.t >= a.t
      AND c.event IN ('remove_from_cart', 'purchase'))
GROUP BY ALL
"""

EVENT_TRANSITIONS_SQL = f"""
WITH {TIMED_CLICKS},
steps AS (
    SELECT event AS from_event, lead(event) OVER w AS to_event, epoch(lead(t) OVER w - t) AS gap
    FROM (SELECT DISTINCT user_id, event, t FROM timed)
    WHERE user_id IS NOT NULL AND event IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY t, event))
SELECT from_event, to_event, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS "share",
       avg(gap) AS avg_gap_seconds
FROM steps WHERE gap <= 1800 GROUP BY from_event, to_event
"""
