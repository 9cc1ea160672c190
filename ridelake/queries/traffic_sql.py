"""DuckDB SQL equivalents of the queries in ``ridelake.queries.traffic``."""

from ridelake.queries.fleet_sql import LEGS
from ridelake.queries.reports_sql import (
    IN_OPERATING_YEARS,
    OPERATING_YEAR_START,
    REAL_PERIOD,
    REPORTS,
    with_model_ctes,
)
from ridelake.queries.stations_sql import STATION_COLUMNS, STATION_CATALOG
from ridelake.queries.trips_sql import TRIP_COLUMNS_SQL

HAS_ROUTE = "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"

STATION_NET_FLOW = with_model_ctes(f"""
SELECT period, {STATION_COLUMNS},
       coalesce(leaving, 0) AS departures,
       coalesce(arriving, 0) AS arrivals,
       arrivals - departures AS net_arrivals
FROM (
    FROM ({REPORTS["departures_by_station"]}) starts(period, station_id, leaving)
    FULL JOIN ({REPORTS["arrivals_by_station"]}) ends(period, station_id, arriving)
    USING (period, station_id)
)
LEFT JOIN stations USING (station_id)
WHERE station_id IS NOT NULL
""")

BUSIEST_STATIONS = with_model_ctes(f"""
WITH yearly AS (
    SELECT {REAL_PERIOD} AS real_period, {OPERATING_YEAR_START} AS opened, start_station_id AS station_id,
           count(*) AS no_trips
    FROM trips WHERE {IN_OPERATING_YEARS} AND start_station_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY opened ORDER BY no_trips DESC, station_id))::INTEGER AS place,
           no_trips / sum(no_trips) OVER (PARTITION BY opened) AS share
    FROM yearly
)
SELECT now.real_period, now.place AS station_rank, now.station_id, named.station_name,
       now.no_trips, now.share, earlier.place AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier ON earlier.station_id = now.station_id AND earlier.opened = now.opened - 1
LEFT JOIN ({STATION_CATALOG}) named ON named.station_id = now.station_id
WHERE now.place <= 10
""")

STATION_DAILY_IMBALANCE = f"""
WITH legs AS ({LEGS}), events AS (
    SELECT start_station_id AS station_id, start_time AS moment, -1 AS step FROM legs
    UNION ALL
    SELECT end_station_id, end_time, 1 FROM legs
), balances AS (
    SELECT *, sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
    FROM events
)
SELECT station_id,
       moment::DATE AS ride_date,
       count(*) FILTER (step < 0) AS departures,
       count(*) FILTER (step > 0) AS arrivals,
       greatest(0, -min(balance))::BIGINT AS bikes_needed,
       greatest(0, max(balance))::BIGINT AS docks_needed
FROM balances
GROUP BY ALL
"""

TRIPS_WITH_DISTANCE = with_model_ctes(f"""
SELECT {TRIP_COLUMNS_SQL}, period, age, distance_miles, distance_miles::DOUBLE * 3600 / trip_duration_sec AS mph
FROM measured
""")

TOP_ROUTES = with_model_ctes(f"""
SELECT real_period, user_type,
       (rank() OVER (
           PARTITION BY real_period, user_type
           ORDER BY count(*) DESC, start_station_id, end_station_id
       ))::INTEGER AS route_rank,
       start_station_id, end_station_id, count(*) AS no_trips
FROM (SELECT *, {REAL_PERIOD} AS real_period FROM trips WHERE {IN_OPERATING_YEARS} AND {HAS_ROUTE})
GROUP BY real_period, user_type, start_station_id, end_station_id
QUALIFY route_rank <= 10
""")

ROUTE_TRAVEL_TIMES = with_model_ctes(f"""
SELECT start_station_id, end_station_id, no_trips,
       seconds[(no_trips + 1) // 2] AS median_sec,
       seconds[(9 * no_trips + 9) // 10] AS p90_sec,
       distance_miles
FROM (
    SELECT start_station_id, end_station_id, count(*) AS no_trips,
           list_sort(list(trip_duration_sec)) AS seconds
    FROM trips WHERE {HAS_ROUTE} AND trip_duration_sec IS NOT NULL GROUP BY ALL
)
LEFT JOIN distances ON from_station = start_station_id AND to_station = end_station_id
""")
