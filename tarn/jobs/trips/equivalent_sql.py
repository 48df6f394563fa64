"""DuckDB reference queries that compute the trip jobs' expected test results from their inputs."""

from tarn.sources.schemas import DOUBLE, TRIP
from tarn.sources.trips import METER_COLUMNS

_PICKUP_DAY = "(tpep_pickup_datetime AT TIME ZONE 'UTC')::DATE"

_CLEANING_STEPS = """
backfilled AS (
    SELECT trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           fare_amount AS fare, trip_distance AS distance,
           (fare_amount / nullif(trip_distance, 0))::FLOAT AS ratio
    FROM taxi_trips),
shortened AS (SELECT * FROM backfilled WHERE (ratio > 4 OR distance > 2) IS NOT TRUE),
cleaned AS (SELECT * FROM shortened WHERE ratio IS NOT NULL)"""

SHORT_TRIPS_SQL = f"""
WITH {_CLEANING_STEPS} SELECT * RENAME (ratio AS fare_per_distance_unit) FROM cleaned
"""

ROLLBACK_HISTORY_SQL = f"""
WITH {_CLEANING_STEPS},
contents AS (
    SELECT 1 AS "version", trip_id, fare, NULL AS ratio FROM backfilled
    UNION ALL SELECT 2, trip_id, fare, ratio FROM backfilled
    UNION ALL SELECT 3, trip_id, fare, ratio FROM shortened
    UNION ALL SELECT 4, trip_id, fare, ratio FROM cleaned),
history(entry, "version") AS (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 1))
SELECT entry, "version", nullif("version" - 1, 0) AS parent_version,
       "version" = 1 AS is_current_ancestor, count(trip_id) AS n_trips,
       count(ratio) AS n_with_ratio, sum(fare) FILTER (isfinite(fare)) AS fare_sum
FROM history LEFT JOIN contents USING ("version") GROUP BY ALL
"""

CORRECTED_TRIPS_SQL = """
WITH latest AS (
    SELECT * FROM trip_corrections WHERE kind IN ('update', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT trip_id, file_month, coalesce(c.fare_amount, t.fare_amount) AS fare_amount,
       coalesce(c.tip_amount, t.tip_amount) AS tip_amount,
       coalesce(c.total_amount, t.total_amount) AS total_amount, kind IS NOT NULL AS corrected
FROM taxi_trips t LEFT JOIN latest c USING (trip_id) WHERE kind IS DISTINCT FROM 'delete'
"""

REPEATED_TRIPS_SQL = f"""
SELECT trip_id, file_month, first(trip_id) OVER w AS kept_trip_id,
       first(file_month) OVER w AS kept_file_month
FROM taxi_trips WINDOW w AS (PARTITION BY {", ".join(METER_COLUMNS)} ORDER BY trip_id)
QUALIFY trip_id <> kept_trip_id
"""

DAYS_BY_VERSION_SQL = f"""
WITH months AS (SELECT DISTINCT file_month AS as_of_month FROM taxi_trips)
SELECT as_of_month, {_PICKUP_DAY} AS pickup_day, count(*) AS n_trips,
       count(*) FILTER (file_month = as_of_month) AS n_added
FROM taxi_trips JOIN months ON file_month <= as_of_month GROUP BY ALL
"""

DAILY_SUMMARY_SQL = f"""
SELECT {_PICKUP_DAY} AS pickup_day, vendorid, count(*) AS n_trips,
       round(sum(total_amount) FILTER (isfinite(total_amount)), 2) AS revenue,
       max(file_month) AS last_file_month
FROM taxi_trips GROUP BY ALL
"""

DELIVERY_AUDIT_SQL = f"""
WITH faults AS (
    SELECT file_month, (tpep_dropoff_datetime >= tpep_pickup_datetime) IS NOT TRUE AS bad_time,
           (isfinite(fare_amount) AND fare_amount >= 0) IS NOT TRUE AS bad_fare,
           (strftime({_PICKUP_DAY}, '%Y-%m') <> file_month) IS TRUE AS wrong_month
    FROM taxi_trips),
audits AS (
    SELECT file_month, count(*) AS n_trips, count(*) FILTER (bad_time) AS n_bad_time,
           count(*) FILTER (bad_fare) AS n_bad_fare, count(*) FILTER (wrong_month) AS n_wrong_month,
           count(*) FILTER (bad_time OR bad_fare OR wrong_month) AS n_faulty,
           20 * n_faulty <= n_trips AS published
    FROM faults GROUP BY file_month)
SELECT *, sum(n_trips * published::INT) OVER (ORDER BY file_month)::BIGINT AS main_trips FROM audits
"""

PICKUP_RANGE_SQL = """
SELECT trip_id, tpep_pickup_datetime, vendorid, fare_amount,
       CASE WHEN file_month < '2022-01' THEN 'none'
            WHEN file_month <= '2022-02' THEN 'day' ELSE 'hour' END AS layout
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2022-01-24 19:00:00-05'
  AND tpep_pickup_datetime < TIMESTAMPTZ '2022-03-05 00:00:00+00'
"""

RETAINED_DAYS_SQL = f"""
SELECT {_PICKUP_DAY} AS pickup_day, count(*) AS n_before,
       CASE WHEN pickup_day < DATE '2022-01-01' THEN 0 ELSE count(*) END AS n_after
FROM taxi_trips GROUP BY pickup_day
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {position} AS "position", '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
           count({field.name}) AS n_filled,
           count(*) FILTER (isnan({field.name if field.dataType == DOUBLE else 0})) AS n_nan
    FROM taxi_trips""" for position, field in enumerate(TRIP, start=1))

NEWEST_TRIPS_SQL = """
SELECT row_number() OVER (ORDER BY tpep_pickup_datetime DESC NULLS LAST, trip_id)::INT
           AS "position",
       trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance
FROM taxi_trips QUALIFY "position" <= 100
"""

DELIVERY_DRIFT_SQL = """
WITH measured AS (
    SELECT file_month AS "month", unnest(['fare_amount', 'tip_amount', 'trip_distance']) AS measure,
           unnest([fare_amount, tip_amount, trip_distance]) AS x
    FROM taxi_trips),
pairs AS (
    SELECT "month" AS file_month, measure,
           lag("month") OVER (PARTITION BY measure ORDER BY "month") AS previous_month
    FROM (SELECT DISTINCT "month", measure FROM measured) QUALIFY previous_month IS NOT NULL),
shares AS (
    SELECT p.*, count(*) FILTER ("month" = file_month) OVER whole AS n_values,
           count(*) FILTER ("month" = previous_month) OVER whole AS n_previous,
           count(*) FILTER ("month" = file_month) OVER so_far / nullif(n_values, 0)
           - count(*) FILTER ("month" = previous_month) OVER so_far / nullif(n_previous, 0) AS gap
    FROM pairs p LEFT JOIN measured m
      ON m.measure = p.measure AND "month" IN (file_month, previous_month) AND isfinite(x)
    WINDOW whole AS (PARTITION BY file_month, p.measure),
           so_far AS (PARTITION BY file_month, p.measure ORDER BY x))
SELECT * EXCLUDE (gap), max(abs(gap)) AS distance FROM shares GROUP BY ALL
"""

BOROUGH_FLOWS_SQL = """
WITH located AS (
    SELECT a.borough AS from_borough, b.borough AS to_borough, fare_amount,
           isfinite(fare_amount) AND fare_amount > 0 AS paid,
           (isfinite(tip_amount) AND tip_amount > 0) IS TRUE AS tipped
    FROM taxi_trips LEFT JOIN taxi_zones a ON pulocationid = a.locationid
                    LEFT JOIN taxi_zones b ON dolocationid = b.locationid)
SELECT from_borough, to_borough, count(*) AS n_trips,
       median(fare_amount) FILTER (paid) AS median_fare,
       avg(tipped::INT) FILTER (paid) AS tipped_share
FROM located GROUP BY ALL
"""

FARE_AND_TIP_HISTOGRAMS_SQL = """
WITH fares AS (
    SELECT fare_amount AS fare, tip_amount AS tip FROM taxi_trips
    WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND isfinite(fare_amount)),
trimmed AS (
    SELECT * FROM fares
    QUALIFY fare > 0 AND abs(fare - avg(fare) OVER ()) < 3 * stddev_pop(fare) OVER ()),
tips AS (SELECT tip FROM trimmed WHERE isfinite(tip)),
amounts AS (
    SELECT 'fare_all' AS histogram, 10 AS bins, fare AS x FROM fares
    UNION ALL SELECT 'fare_trimmed', 10, fare FROM trimmed
    UNION ALL SELECT 'tip_all', 22, tip FROM tips
    UNION ALL SELECT 'tip_filtered', 50, tip FROM tips
              WHERE tip > 0 AND tip < 3 * (SELECT stddev_pop(tip) FROM tips)),
grid AS (
    SELECT histogram, bins, min(x) AS lo, max(x) AS hi, unnest(range(bins))::INT AS bin
    FROM amounts GROUP BY histogram, bins)
SELECT g.histogram, bin, lo + (hi - lo) * bin / g.bins AS bin_lo,
       lo + (hi - lo) * (bin + 1) / g.bins AS bin_hi, count(x) AS n
FROM grid g LEFT JOIN amounts a ON a.histogram = g.histogram
 AND bin = CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * g.bins), g.bins - 1) END
GROUP BY ALL
"""

FARE_ZSCORES_SQL = """
WITH fares AS (
    SELECT trip_id, fare_amount, CASE WHEN isfinite(fare_amount) THEN fare_amount END AS x
    FROM taxi_trips)
SELECT trip_id, fare_amount, (x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0) AS zscore,
       (abs(zscore) < 3 AND x > 0) IS TRUE AS kept
FROM fares
"""

ZONE_OUTLIERS_SQL = """
SELECT trip_id, pulocationid, fare_amount, avg(fare_amount) OVER w AS zone_mean,
       stddev_pop(fare_amount) OVER w AS zone_stddev,
       (fare_amount - zone_mean) / nullif(zone_stddev, 0) AS zscore
FROM taxi_trips WHERE isfinite(fare_amount) AND pulocationid IS NOT NULL
WINDOW w AS (PARTITION BY pulocationid) QUALIFY abs(round(zscore, 6)) >= 3
"""

REPEATED_TRIM_SQL = """
WITH RECURSIVE remaining(round_number, fare, n_before) AS (
    SELECT 1, fare_amount, NULL::BIGINT FROM taxi_trips WHERE isfinite(fare_amount)
    UNION ALL
    SELECT round_number + 1, fare, count(*) OVER () FROM remaining
    QUALIFY n_before IS DISTINCT FROM count(*) OVER ()
        AND (abs(fare - avg(fare) OVER ()) < 3 * stddev_pop(fare) OVER ()
             OR min(fare) OVER () = max(fare) OVER ()))
SELECT round_number, count(*) AS n_values, avg(fare) AS mean_fare, stddev_pop(fare) AS stddev_fare,
       count(*) - lead(count(*)) OVER (ORDER BY round_number) AS n_removed
FROM remaining GROUP BY round_number QUALIFY n_removed IS NOT NULL
"""

FARE_HISTOGRAM_SQL = f"""
SELECT * EXCLUDE (histogram) FROM ({FARE_AND_TIP_HISTOGRAMS_SQL}) WHERE histogram = 'fare_all'
"""

ORDINARY_TIPS_SQL = """
SELECT trip_id, tip_amount FROM taxi_trips WHERE isfinite(tip_amount)
QUALIFY tip_amount > 0 AND tip_amount < 3 * stddev_pop(tip_amount) OVER ()
"""

CORRECTION_FEED_SQL = f"""
WITH merged AS ({CORRECTED_TRIPS_SQL})
SELECT t.* REPLACE (
        m.fare_amount AS fare_amount, m.tip_amount AS tip_amount, m.total_amount AS total_amount),
       corrected, 1::BIGINT AS change
FROM taxi_trips t JOIN merged m USING (trip_id) WHERE corrected
UNION ALL
SELECT *, false, -1 FROM taxi_trips
WHERE trip_id NOT IN (SELECT trip_id FROM merged WHERE NOT corrected)
"""
