"""DuckDB reference queries that compute the expected output of the account jobs for tests."""

MIGRATED_EVENTS_SQL = """
SELECT event_id, userid::BIGINT AS userid, username AS login, api_version,
       CASE WHEN starts_with(api_version, '1.') THEN NULL ELSE command END AS command
FROM user_events
"""

USAGE_ROLLUP_SQL = """
WITH calls AS (
    SELECT DISTINCT * FROM user_events WHERE event_id IS NOT NULL
    UNION ALL SELECT * FROM user_events WHERE event_id IS NULL)
SELECT CASE grouping(api_version, command) WHEN 0 THEN 'command' WHEN 1 THEN 'version'
            ELSE 'all' END AS "scope",
       api_version, command, count(*) AS n_calls, count(DISTINCT userid) AS n_accounts
FROM calls GROUP BY ROLLUP (api_version, command)
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
logins AS (SELECT DISTINCT userid, username FROM user_events WHERE userid IS NOT NULL),
anchored AS (
    SELECT userid, min(userid) OVER (PARTITION BY username) AS anchor
    FROM logins WHERE username <> ''),
links(a, b) AS (SELECT userid, anchor FROM anchored UNION SELECT anchor, userid FROM anchored),
reached(origin, userid) AS (
    SELECT userid, userid FROM logins WHERE userid NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT origin, b FROM reached JOIN links ON userid = a)
SELECT userid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY userid
"""
