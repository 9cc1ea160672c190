"""DuckDB reference SQL for ``ridelake.queries.fleet``."""

from ridelake.queries.reports_sql import with_model_ctes
from ridelake.queries.trips_sql import TYPE_TRIPS

LEGS = f"""
SELECT * FROM (
    SELECT DISTINCT bike_id, start_time, end_time, start_station_id, end_station_id
    FROM ({TYPE_TRIPS})
)
WHERE COLUMNS(*) IS NOT NULL
"""

_FORWARD_LEGS = f"SELECT * FROM ({LEGS}) WHERE end_time > start_time"
_ALONG_BIKE = "PARTITION BY bike_id ORDER BY start_time, end_time, start_station_id, end_station_id"

BIKE_RELOCATIONS = f"""
SELECT bike_id,
       lag(end_station_id) OVER ({_ALONG_BIKE}) AS from_station,
       start_station_id AS to_station,
       lag(end_time) OVER ({_ALONG_BIKE}) AS left_at,
       start_time AS seen_at,
       date_diff('second', left_at, seen_at) AS gap_sec
FROM ({LEGS})
QUALIFY from_station != to_station
"""

OVERLAPPING_BIKE_TRIPS = f"""
SELECT *,
       max(end_time) OVER ({_ALONG_BIKE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS busy_until,
       date_diff('second', start_time, least(end_time, busy_until)) AS overlap_sec
FROM ({_FORWARD_LEGS})
QUALIFY start_time < busy_until
"""

CHAINED_JOURNEYS = f"""
WITH linked AS (
    SELECT *,
           start_station_id = lag(end_station_id) OVER ({_ALONG_BIKE})
           AND date_diff('second', lag(end_time) OVER ({_ALONG_BIKE}), start_time) BETWEEN 0 AND 180
               AS continues
    FROM ({_FORWARD_LEGS})
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({_ALONG_BIKE}) AS journey_no FROM linked
)
SELECT bike_id,
       min(leg.start_time) AS start_time,
       max(leg.end_time) AS end_time,
       arg_min(start_station_id, leg.start_time) AS start_station_id,
       arg_max(end_station_id, leg.start_time) AS end_station_id,
       count(*) AS no_legs,
       sum(date_diff('second', leg.start_time, leg.end_time))::BIGINT AS ride_sec
FROM numbered leg
GROUP BY bike_id, journey_no
HAVING no_legs > 1
"""

BIKE_UTILISATION = f"""
WITH spread AS (
    SELECT *,
           unnest(range(date_trunc('month', start_time), end_time, INTERVAL 1 MONTH)) AS month_start
    FROM ({TYPE_TRIPS})
    WHERE bike_id IS NOT NULL AND end_time > start_time
), steps AS (
    SELECT bike_id, month_start, greatest(start_time, month_start) AS moment, 1 AS step FROM spread
    UNION ALL
    SELECT bike_id, month_start, least(end_time, month_start + INTERVAL 1 MONTH), -1 FROM spread
), stretches AS (
    SELECT bike_id, month_start,
           sum(sum(step)) OVER onwards AS under_way,
           date_diff('second', moment, lead(moment) OVER onwards) AS seconds
    FROM steps
    GROUP BY bike_id, month_start, moment
    WINDOW onwards AS (PARTITION BY bike_id, month_start ORDER BY moment)
)
SELECT bike_id,
       strftime(month_start, '%Y%m') AS period,
       sum(seconds)::BIGINT AS busy_sec,
       busy_sec / date_diff('second', month_start, month_start + INTERVAL 1 MONTH) AS utilisation
FROM stretches
WHERE under_way > 0
GROUP BY bike_id, month_start
"""

BIKE_ODOMETER = with_model_ctes("""
SELECT bike_id, period,
       count(*) AS no_trips,
       sum(distance_miles)::DOUBLE AS miles,
       (sum(sum(distance_miles)) OVER (PARTITION BY bike_id ORDER BY period))::DOUBLE
           AS odometer_miles
FROM measured
WHERE bike_id IS NOT NULL
GROUP BY bike_id, period
""")
