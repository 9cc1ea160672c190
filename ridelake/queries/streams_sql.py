"""DuckDB batch SQL equivalents of the final output tables of ``ridelake.queries.streams``."""

from ridelake.queries.ingest_sql import CONSOLIDATE_TRIP_FILES
from ridelake.queries.reports_sql import BIKE_MILEAGE
from ridelake.queries.stations_sql import STATION_CATALOG, typed_endpoints
from ridelake.queries.trips_sql import TRIP_COLUMNS_SQL, TYPE_TRIPS, typed_trips_sql

STREAM_TRIP_FILES = f"""
SELECT {TRIP_COLUMNS_SQL}, strftime(start_time, '%Y%m') AS period, file_name
FROM ({typed_trips_sql(f"({CONSOLIDATE_TRIP_FILES})", "file_name")})
"""

STREAM_DEDUPLICATE_TRIPS = f"SELECT DISTINCT * FROM ({TYPE_TRIPS})"

STREAM_STATION_CATALOG = f"""
SELECT * FROM ({STATION_CATALOG}) JOIN (
    SELECT station_id, count(*) AS no_endpoints,
           min(started) AS first_seen, max(started) AS last_seen
    FROM ({typed_endpoints("raw_trips")})
    GROUP BY station_id
) USING (station_id)
"""

STREAM_STATION_HOURLY_FLOW = f"""
WITH trips AS ({TYPE_TRIPS}), events AS (
    SELECT start_station_id AS station_id, start_time AS moment, 'departure' AS kind FROM trips
    UNION ALL
    SELECT end_station_id, end_time, 'arrival' FROM trips
)
SELECT station_id,
       date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (kind = 'departure') AS departures,
       count(*) FILTER (kind = 'arrival') AS arrivals
FROM events
WHERE station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
"""

STREAM_BIKE_POSITIONS = f"""
SELECT bike_id,
       last(end_station_id ORDER BY end_time, end_station_id) AS station_id,
       max(end_time) AS last_seen,
       min(end_time) AS first_seen,
       count(*) AS no_trips
FROM ({TYPE_TRIPS})
WHERE bike_id IS NOT NULL AND end_time IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY bike_id
"""

STREAM_BIKE_MILEAGE = BIKE_MILEAGE
