"""DuckDB reference SQL for ``ridelake.queries.quality``."""

from ridelake.queries.stations_sql import is_number
from ridelake.queries.trips_sql import (
    IS_KNOWN_RIDER,
    HAS_BOTH_STATIONS,
    TYPE_TRIPS,
    digits,
    parse_integer_sql,
    parse_timestamp_sql,
    typed_trips_sql,
    z_score,
)

VALIDATE_STAGING = f"""
WITH cells AS (
    UNPIVOT raw_trips ON COLUMNS(* EXCLUDE (file_name)) INTO NAME column_name VALUE cell
), checked AS (
    SELECT *,
           CASE WHEN column_name LIKE '%station%' AND cell = 'NULL' THEN NULL
                WHEN suffix(column_name, '_id') OR column_name = 'trip_duration'
                THEN if({parse_integer_sql("cell")} IS NULL, 'not_integer', NULL)
                WHEN suffix(column_name, '_time')
                THEN if({parse_timestamp_sql("cell")} IS NULL, 'not_time', NULL)
                WHEN right(column_name, 4) IN ('_lat', '_lon')
                THEN if({is_number("cell")}, NULL, 'not_number')
                WHEN suffix(column_name, '_name') AND length(cell) > 100 THEN 'too_long'
                WHEN column_name = 'user_type' AND length(cell) > 20 THEN 'too_long'
           END AS problem
    FROM cells
)
SELECT file_name, column_name, problem, count(*) AS no_rows, min(cell) AS example
FROM checked
WHERE problem IS NOT NULL
GROUP BY ALL
"""

FILE_QUALITY_PROFILE = f"""
SELECT file_name,
       count(*) AS no_rows,
       count(*) - count(DISTINCT whole_row) AS no_repeats,
       count(*) FILTER (NOT {HAS_BOTH_STATIONS}) AS no_unlocated,
       count(*) - count(started) AS no_bad_start,
       count(*) - count({digits("birth_year")}) AS no_bad_birth,
       count(started) FILTER (contains(start_time, '/')) AS no_month_first,
       min(started) AS first_start,
       max(started) AS last_start,
       count(*) FILTER (
           regexp_matches(file_name, '^[0-9]{{6}}') AND strftime(started, '%Y%m') < file_name[:6]
       ) AS no_late
FROM (SELECT *, raw_trips AS whole_row, {parse_timestamp_sql("start_time")} AS started FROM raw_trips)
GROUP BY file_name
"""

CLEANING_FUNNEL = f"""
WITH counted AS (
    SELECT *, if(located AND {IS_KNOWN_RIDER}, trip_duration_sec, NULL) AS counted_sec
    FROM ({typed_trips_sql("raw_trips", f"file_name, {HAS_BOTH_STATIONS} AS located", condition="true")})
), outcomes AS (
    SELECT file_name,
           CASE WHEN NOT located THEN 'unlocated'
                WHEN NOT ({IS_KNOWN_RIDER}) THEN 'unknown_rider'
                WHEN {z_score("counted_sec")} > 2.9 THEN 'too_long'
                WHEN trip_duration_sec < 180 THEN 'too_short'
                WHEN coalesce(year(start_time) - birth_year > 80, true) THEN 'bad_age'
                ELSE 'kept'
           END AS outcome
    FROM counted
)
SELECT file_name, outcome, count(*) AS no_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM outcomes
GROUP BY file_name, outcome
"""

CLOCK_MISMATCHES = f"""
SELECT bike_id, start_time, end_time, trip_duration_sec,
       date_diff('second', start_time, end_time) - trip_duration_sec AS drift_sec,
       if(abs(drift_sec) BETWEEN 3540 AND 3660, 'hour_shift', 'other') AS kind
FROM ({TYPE_TRIPS})
WHERE abs(drift_sec) > 60
"""
