"""DuckDB reference SQL for the queries in ``ridelake.queries.network`` that have exact results."""

from ridelake.queries.reports_sql import with_model_ctes
from ridelake.queries.stations_sql import (
    STATION_DISTANCES,
    inlier_stations,
    is_number,
    distance_miles,
)
from ridelake.queries.traffic_sql import ROUTE_TRAVEL_TIMES
from ridelake.queries.trips_sql import typed_trips_sql

NEAREST_STATIONS = f"""
SELECT from_station AS station_id,
       (rank() OVER (PARTITION BY from_station ORDER BY distance_miles, to_station))::INTEGER
           AS neighbour_no,
       to_station AS neighbour_id,
       distance_miles
FROM ({STATION_DISTANCES})
QUALIFY neighbour_no <= 5
"""

STATION_SITES = with_model_ctes("""
WITH RECURSIVE chained(station_id, other_id) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT station_id, to_station
    FROM chained JOIN distances ON from_station = other_id AND distance_miles <= 0.05
), members AS (
    SELECT station_id,
           min(other_id) AS site_id,
           (SELECT count(*) FROM trips WHERE start_station_id = station_id) AS departures
    FROM chained GROUP BY station_id
)
SELECT station_id, site_id,
       count(*) OVER (PARTITION BY site_id) AS no_stations,
       (sum(departures) OVER (PARTITION BY site_id))::BIGINT AS site_departures
FROM members
""")

FASTEST_PATHS_FROM_HUB = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ({ROUTE_TRAVEL_TIMES}) WHERE start_station_id != end_station_id
), hub AS MATERIALIZED (
    SELECT start_station_id AS hub_id FROM links GROUP BY hub_id
    ORDER BY sum(no_trips) DESC, hub_id LIMIT 1
), best(station_id, total_sec, no_legs) USING KEY (station_id) AS (
    SELECT hub_id, 0::BIGINT, 0 FROM hub
    UNION ALL
    SELECT end_station_id, best.total_sec + median_sec AS seconds, best.no_legs + 1 AS legs
    FROM best
    JOIN links ON start_station_id = best.station_id
    LEFT JOIN recurring.best known ON known.station_id = end_station_id
    WHERE known.station_id IS NULL OR (seconds, legs) < (known.total_sec, known.no_legs)
    QUALIFY row_number() OVER (PARTITION BY end_station_id ORDER BY seconds, legs) = 1
)
SELECT station_id, (FROM hub) AS hub_id, total_sec, no_legs
FROM (SELECT DISTINCT unnest([start_station_id, end_station_id]) AS station_id FROM links)
LEFT JOIN best USING (station_id)
"""


def _parse_coordinate(side: str, axis: str) -> str:
    column = f"{side}_station_{axis}"
    return f"if({is_number(column)}, try_cast({column} AS DECIMAL(8, 4)), NULL) AS {side}_{axis}"


def _nearest(side: str) -> str:
    distance_expr = distance_miles(
        f"{side}_lat", f"{side}_lon", "station_lat", "station_lon"
    )
    return f"""(
        SELECT station_id FROM stations
        WHERE abs({side}_lat) <= 90 AND abs({side}_lon) <= 180 AND {distance_expr} <= 0.05
        ORDER BY {distance_expr}, station_id LIMIT 1
    ) AS {side}_nearest"""


def _source(side: str) -> str:
    return f"""CASE WHEN {side}_station_id IS NOT NULL THEN 'stated'
                    WHEN {side}_nearest IS NOT NULL THEN 'position'
                    ELSE 'unknown' END AS {side}_source"""


_PARSED_COORDINATES = ", ".join(
    _parse_coordinate(side, axis)
    for side in ("start", "end")
    for axis in ("lat", "lon")
)

RECOVER_TRIP_STATIONS = f"""
WITH stations AS MATERIALIZED ({inlier_stations("raw_trips")})
SELECT trip_duration_sec, start_time, end_time,
       coalesce(start_station_id, start_nearest) AS start_station_id,
       coalesce(end_station_id, end_nearest) AS end_station_id,
       bike_id, user_type, birth_year, gender, {_source("start")}, {_source("end")}
FROM (
    SELECT *, {_nearest("start")}, {_nearest("end")}
    FROM ({typed_trips_sql("raw_trips", _PARSED_COORDINATES, condition="true")})
)
"""
