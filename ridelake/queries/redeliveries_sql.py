"""DuckDB reference SQL for ``ridelake.queries.redeliveries``. Each query is a full rebuild."""

from ridelake.queries.reports_sql import REPORTS, TRIPS_BY_MONTH, with_model_ctes
from ridelake.queries.stations_sql import (
    STATION_CATALOG,
    STATION_DISTANCES,
    station_catalog,
    distances,
)
from ridelake.queries.trips_sql import TRIP_COLUMNS_SQL, typed_trips_sql

_ALL_DELIVERED_ROWS = "(FROM raw_trips UNION ALL BY NAME FROM trip_redeliveries)"

REPLACE_REDELIVERED_FILES = f"""
SELECT * FROM {_ALL_DELIVERED_ROWS}
QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY file_name)
"""

MERGE_TRIP_CORRECTIONS = f"""
SELECT *,
       CASE count(delivered_at) OVER versions
            WHEN 0 THEN 'kept'
            WHEN count(*) OVER versions THEN 'inserted'
            ELSE 'replaced'
       END AS outcome
FROM ({typed_trips_sql(_ALL_DELIVERED_ROWS, "delivered_at")})
WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
WINDOW versions AS (PARTITION BY bike_id, start_time)
QUALIFY row_number() OVER (versions ORDER BY delivered_at DESC NULLS LAST, {TRIP_COLUMNS_SQL}) = 1
"""

UPSERT_STATION_CATALOG = f"""
SELECT later.*,
       CASE WHEN earlier.station_id IS NULL THEN 'new'
            WHEN later IS DISTINCT FROM earlier THEN 'changed'
            ELSE 'same'
       END AS outcome
FROM ({station_catalog(_ALL_DELIVERED_ROWS)}) later
LEFT JOIN ({STATION_CATALOG}) earlier ON earlier.station_id = later.station_id
"""

REFRESH_STATION_DISTANCES = f"""
WITH moved AS MATERIALIZED (
    SELECT station_id
    FROM ({station_catalog(_ALL_DELIVERED_ROWS)})
    ANTI JOIN ({STATION_CATALOG}) USING (station_id, station_lat, station_lon)
)
SELECT * FROM (
    SELECT from_station,
           to_station,
           CASE WHEN earlier.distance_miles IS NULL THEN 'insert'
                WHEN later.distance_miles IS NULL THEN 'delete'
                WHEN from_station IN (FROM moved) OR to_station IN (FROM moved) THEN 'update'
           END AS outcome,
           earlier.distance_miles AS old_miles,
           later.distance_miles AS new_miles
    FROM ({STATION_DISTANCES}) earlier
    FULL JOIN ({distances(_ALL_DELIVERED_ROWS)}) later USING (from_station, to_station)
)
WHERE outcome IS NOT NULL
"""

REFRESH_MONTHLY_REPORT = f"""
SELECT period, real_period, user_type, gender,
       coalesce(max(no_trips) FILTER (NOT restated), 0) AS old_trips,
       coalesce(max(no_trips) FILTER (restated), 0) AS new_trips
FROM (
    SELECT *, false AS restated FROM ({TRIPS_BY_MONTH})
    UNION ALL
    SELECT *, true FROM ({with_model_ctes(REPORTS["trips_by_month"], f"({REPLACE_REDELIVERED_FILES})")})
)
GROUP BY ALL
"""
