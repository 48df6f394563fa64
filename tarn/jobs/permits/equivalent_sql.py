"""Equivalent DuckDB SQL over the input datasets, used to test the permit jobs' results."""

from tarn.sources.schemas import PERMIT

_PERMIT_COLUMNS = ", ".join(PERMIT.names)
_EXPECTED = "['Bronx', 'Brooklyn', 'Queens', 'Staten Island']"

FEED_RECORDS = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc, json_extract(doc, '$[*]') AS items
    FROM permit_feed),
objects AS (
    SELECT document_id, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM documents
    WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))),
records AS (
    SELECT * EXCLUDE (item), {", ".join(f"item ->> '{name}' AS {name}" for name in PERMIT.names)}
    FROM objects)"""

_AUDITED_DELETE = f"""{FEED_RECORDS},
loaded AS (SELECT borough, count(*) AS permit_cnt FROM records GROUP BY borough),
changed AS (SELECT * FROM loaded WHERE borough IS DISTINCT FROM 'Manhattan'),
verdict AS (
    SELECT list(borough ORDER BY borough) IS NOT DISTINCT FROM {_EXPECTED} AS passed FROM changed),
published AS (
    SELECT * FROM changed WHERE (FROM verdict)
    UNION ALL SELECT * FROM loaded WHERE NOT (FROM verdict))"""

_PARSE_TIME_TEMPLATE = r"""
CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d') AND {0} > '0001'
     THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%S.%g') END"""

_TYPED_PERMITS = f"""
typed AS (
    SELECT *, {_PARSE_TIME_TEMPLATE.format("startdatetime")} AS start_time,
           {_PARSE_TIME_TEMPLATE.format("enddatetime")} AS end_time,
           {_PARSE_TIME_TEMPLATE.format("enteredon")} AS entered
    FROM film_permits)"""

LOADED_PERMITS_SQL = f"WITH {FEED_RECORDS} SELECT {_PERMIT_COLUMNS} FROM records"

UPSERTED_ARCHIVE_SQL = f"""
WITH {FEED_RECORDS}
SELECT * FROM film_permits ANTI JOIN records USING (eventid)
UNION ALL
SELECT {_PERMIT_COLUMNS} FROM records WHERE eventid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY eventid ORDER BY fetched_at DESC, document_id DESC, place DESC) = 1
"""

CHANGE_HISTORY_SQL = f"""
WITH {FEED_RECORDS},
changes AS (
    SELECT *, [{_PERMIT_COLUMNS}] AS state FROM records WHERE eventid IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY eventid ORDER BY fetched_at, document_id, place))
SELECT {_PERMIT_COLUMNS}, (row_number() OVER w)::INT AS revision,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY eventid ORDER BY fetched_at, document_id, place)
"""

STAGED_PUBLISH_SQL = f"""
WITH {_AUDITED_DELETE}
SELECT *, (FROM verdict) AS audit_passed FROM (
    SELECT 'main_before' AS stage, * FROM loaded
    UNION ALL SELECT 'staged', * FROM changed
    UNION ALL SELECT 'main_after', * FROM published)
"""

BRANCH_PUBLISH_SQL = f"""
WITH {_AUDITED_DELETE}
SELECT *, (FROM verdict) AS audit_passed FROM (
    SELECT 'written' AS phase, 'main' AS ref_name, * FROM loaded
    UNION ALL SELECT unnest(['written', 'finished']), 'etl_job_42', * FROM changed
    UNION ALL SELECT 'finished', 'main', * FROM published)
"""

BRANCH_DISCARD_SQL = """
SELECT stage, borough, count(*) AS permit_cnt
FROM (SELECT unnest(['branch', 'main_before', 'main_after']) AS stage, borough FROM film_permits)
WHERE stage <> 'branch' OR borough IS NULL GROUP BY ALL
"""

BOROUGH_AUDIT_SQL = f"""
WITH present AS (
    SELECT category, borough, count(*) AS permit_cnt FROM film_permits
    WHERE borough IS DISTINCT FROM 'Manhattan' GROUP BY ALL),
findings AS (
    SELECT category, borough,
           CASE WHEN borough IN {_EXPECTED} THEN 'ok' ELSE 'unexpected' END AS status, permit_cnt
    FROM present
    UNION ALL
    SELECT *, 'missing', 0 FROM (
        SELECT category, unnest({_EXPECTED}) FROM present
        EXCEPT SELECT category, borough FROM present))
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY category) AS passed FROM findings
"""

PERMIT_FIELDS_SQL = """
SELECT * FROM film_permits
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(* EXCLUDE (eventid))))
"""

STREET_SEARCH_SQL = """
SELECT eventid, borough, parkingheld FROM film_permits
WHERE parkingheld LIKE '%AVENUE between _% LANE and %'
"""

TYPED_TIMES_SQL = f"""
WITH {_TYPED_PERMITS}
SELECT eventid, start_time, end_time, date_trunc('hour', start_time) AS start_hour,
       epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
       strftime(entered, '%Y-%m-%d %H:%M:%S') AS entered_text, epoch_ms(entered) AS entered_ms,
       [trim(code, ' ') FOR code IN string_split(zipcode_s, ',') IF trim(code, ' ') <> '']
           AS zipcodes
FROM typed
"""

PICKUP_ACTIVITY_SQL = f"""
WITH {_TYPED_PERMITS},
periods AS (
    SELECT DISTINCT eventid, borough, start_time, end_time FROM typed
    WHERE eventid IS NOT NULL AND borough IS NOT NULL AND end_time > start_time),
pickups AS (
    SELECT borough, tpep_pickup_datetime AT TIME ZONE 'UTC' AS t
    FROM taxi_trips JOIN taxi_zones ON pulocationid = locationid)
SELECT p.*, count(t) AS n_pickups
FROM periods p LEFT JOIN pickups k ON k.borough = p.borough AND t >= start_time AND t < end_time
GROUP BY ALL
"""

BOROUGH_COUNTS_SQL = (
    "SELECT borough, count(*) AS permit_cnt FROM film_permits GROUP BY borough"
)
