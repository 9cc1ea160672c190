"""DuckDB SQL equivalents of the queries in ``ridelake.queries.steps``."""

from ridelake.queries.reports_sql import (
    DEPARTURES_BY_STATION,
    GENDER,
    REAL_PERIOD,
    SEASON,
    TRIPS_BY_MONTH,
)
from ridelake.queries.stations_sql import (
    STATION_COLUMNS,
    STATION_CATALOG,
    is_number,
    distance_miles,
    text_endpoints,
)
from ridelake.queries.trips_sql import (
    ENRICH_TRIPS,
    IN_STATION_REPORT_PERIOD,
    IS_KNOWN_RIDER,
    HAS_BOTH_STATIONS,
    TRIP_COLUMNS_SQL,
    TYPE_TRIPS,
    digits,
    parse_timestamp_sql,
    z_score,
)
from ridelake.schemas import COORDINATE_COLUMNS

_HAS_ID_AND_POSITION = "'NULL' NOT IN (station_id, station_lat, station_lon)"
_PARSED_COORDINATES = ", ".join(
    f"if({is_number(name)}, try_cast({name} AS DECIMAL(8, 4)), NULL) AS {name}"
    for name in COORDINATE_COLUMNS
)

DROP_UNLOCATED_TRIPS = f"SELECT * FROM raw_trips WHERE {HAS_BOTH_STATIONS}"

PARSE_MIXED_TIMESTAMP = f"""
SELECT file_name, start_time, {parse_timestamp_sql("start_time")} AS read_as FROM raw_trips
"""

DIGITS_OR_NULL = f"""
SELECT birth_year, count(*) AS no_rows, {digits("birth_year")} AS read_as
FROM raw_trips GROUP BY ALL
"""

ADD_TRIP_ID = f"SELECT {TRIP_COLUMNS_SQL}, id FROM ({ENRICH_TRIPS})"

ADD_PERIOD = f"SELECT {TRIP_COLUMNS_SQL}, period, yr, mnt FROM ({ENRICH_TRIPS})"

ADD_AGE = f"SELECT {TRIP_COLUMNS_SQL}, age FROM ({ENRICH_TRIPS})"

STARTED_WITHIN = f"SELECT * FROM ({TYPE_TRIPS}) WHERE {IN_STATION_REPORT_PERIOD}"

DROP_UNKNOWN_RIDERS = f"SELECT * FROM ({TYPE_TRIPS}) WHERE {IS_KNOWN_RIDER}"

DROP_DURATION_OUTLIERS = f"""
SELECT * FROM ({DROP_UNKNOWN_RIDERS}) QUALIFY ({z_score("trip_duration_sec")} > 2.9) IS NOT TRUE
"""

DROP_SHORT_TRIPS = (
    f"SELECT * FROM ({TYPE_TRIPS}) WHERE (trip_duration_sec < 180) IS NOT TRUE"
)

DROP_IMPLAUSIBLE_AGES = f"SELECT * FROM ({ADD_AGE}) WHERE age <= 80"

COLUMN_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count({name}) AS no_values,
           sum({name})::DECIMAL(38, 0) AS total,
           sum({name}::BIGINT * {name})::DECIMAL(38, 0) AS total_squares,
           avg({name}) AS mean,
           stddev_samp({name}) AS stddev
    FROM ({TYPE_TRIPS})
    """ for name in ("trip_duration_sec", "birth_year"))

DUPLICATE_KEYS = f"""
SELECT bike_id, start_time, count(*) AS no_rows FROM ({TYPE_TRIPS}) GROUP BY ALL HAVING no_rows > 1
"""

OPERATING_YEAR = f"""
SELECT {REAL_PERIOD} AS real_period, count(*) AS no_rows FROM ({TYPE_TRIPS}) GROUP BY ALL
"""

GENDER_LABEL = f"""
SELECT gender, count(*) AS no_rows, {GENDER} AS label FROM ({TYPE_TRIPS}) GROUP BY ALL
"""

SEASON_LABEL = (
    f"SELECT {SEASON} AS season, count(*) AS no_rows FROM ({TYPE_TRIPS}) GROUP BY ALL"
)

VALID_ENDPOINTS = f"""
SELECT {STATION_COLUMNS} FROM ({text_endpoints("raw_trips", ["start"])}) WHERE {_HAS_ID_AND_POSITION}
"""

ALL_ENDPOINTS = f"""
SELECT {STATION_COLUMNS} FROM ({text_endpoints("raw_trips")}) WHERE {_HAS_ID_AND_POSITION}
"""

DISTINCT_ENDPOINTS = f"SELECT DISTINCT * FROM ({ALL_ENDPOINTS})"

STATION_ZSCORES = f"""
SELECT *,
       {z_score("station_lat")} AS z_score_lat,
       {z_score("station_lon")} AS z_score_lon,
       (abs(z_score_lat) <= 1.5 AND abs(z_score_lon) <= 1.5) IS TRUE AS is_inlier
FROM ({STATION_CATALOG})
"""

GREAT_CIRCLE_MILES = f"""
SELECT *, {distance_miles(*COORDINATE_COLUMNS)} AS distance_miles FROM (SELECT {_PARSED_COORDINATES} FROM raw_trips)
"""

SORT_BY_KEYS = f"""
SELECT *, rank() OVER (ORDER BY period, user_type, gender) AS position FROM ({TRIPS_BY_MONTH})
"""

RANK_BY_MEASURE = f"""
SELECT *, rank() OVER (ORDER BY no_trips DESC, period, start_station_id) AS position
FROM ({DEPARTURES_BY_STATION})
"""
