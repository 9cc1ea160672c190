"""DuckDB SQL equivalents of the queries in ``ridelake.queries.stations``."""

from collections.abc import Sequence

from ridelake.queries.trips_sql import (
    CLEAN_TRIPS,
    parse_integer_sql,
    parse_timestamp_sql,
    z_score,
)

STATION_COLUMNS = "station_id, station_name, station_lat, station_lon"


def is_number(column: str) -> str:
    """Return a SQL predicate that matches decimal strings with an absolute value below 1000."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(regexp_full_match({column}, '{pattern}') AND abs(try_cast({column} AS DOUBLE)) < 1000)"


def text_endpoints(source: str, sides: Sequence[str] = ("start", "end")) -> str:
    """Return SQL that unpivots staged rows into unparsed endpoints with the trip's start time."""
    side_queries = [
        f"""SELECT {side}_station_id AS station_id, {side}_station_name AS station_name,
                   {side}_station_lat AS station_lat, {side}_station_lon AS station_lon, start_time
            FROM {source}""" for side in sides
    ]
    return " UNION ALL ".join(side_queries)


def typed_endpoints(source: str, coordinate_type: str = "DECIMAL(8, 4)") -> str:
    """Return SQL for the valid, typed endpoints, with the trip's start time as ``started``."""
    return f"""
    SELECT {parse_integer_sql("station_id")} AS station_id,
           station_name,
           try_cast(station_lat AS {coordinate_type}) AS station_lat,
           try_cast(station_lon AS {coordinate_type}) AS station_lon,
           {parse_timestamp_sql("start_time")} AS started
    FROM (
        SELECT * FROM ({text_endpoints(source)})
        WHERE {parse_integer_sql("station_id")} IS NOT NULL
          AND {is_number("station_lat")} AND {is_number("station_lon")}
    )
    """


def station_catalog(source: str) -> str:
    """Return SQL that builds the station catalog from staged rows."""
    return f"""
    SELECT station_id,
           max(station_name) AS station_name,
           max(station_lat) AS station_lat,
           min(station_lon) AS station_lon
    FROM ({typed_endpoints(source)})
    GROUP BY station_id
    """


def inlier_stations(source: str) -> str:
    """Return SQL that builds the inlier station table from staged rows."""
    return f"""
    SELECT *, {z_score("station_lat")} AS z_score_lat, {z_score("station_lon")} AS z_score_lon
    FROM ({station_catalog(source)})
    QUALIFY abs(z_score_lat) <= 1.5 AND abs(z_score_lon) <= 1.5
    """


def distance_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance in miles between two points given in degrees."""
    phi1, lam1, phi2, lam2 = (
        f"radians({degrees})" for degrees in (lat1, lon1, lat2, lon2)
    )
    cosine = (
        f"sin({phi1}) * sin({phi2}) + cos({phi1}) * cos({phi2}) * cos({lam1} - {lam2})"
    )
    angle = f"acos(if(abs({cosine}) > 1, sign({cosine}), {cosine}))"
    return (
        f"if({phi1} = {phi2} AND {lam1} = {lam2}, 0, {angle} * 3963.0)::DECIMAL(15, 5)"
    )


def distances(source: str) -> str:
    """Return SQL that builds the pairwise station distance table from staged rows."""
    return f"""
    WITH points(id, lat, lon) AS MATERIALIZED (
        SELECT station_id, station_lat, station_lon FROM ({inlier_stations(source)})
    )
    SELECT here.id AS from_station,
           there.id AS to_station,
           {distance_miles("here.lat", "here.lon", "there.lat", "there.lon")} AS distance_miles
    FROM points here JOIN points there ON here.id != there.id
    """


STATION_VARIANTS = f"SELECT DISTINCT {STATION_COLUMNS} FROM ({typed_endpoints('raw_trips', 'DECIMAL(15, 12)')})"

DUPLICATE_STATION_AUDIT = f"""
SELECT station_id,
       count(*) AS no_variants,
       (row_number() OVER (ORDER BY count(*) DESC, station_id))::INTEGER AS position
FROM ({STATION_VARIANTS})
GROUP BY station_id
HAVING no_variants > 1
"""

LOOKUP_STATIONS = f"""
SELECT * FROM ({STATION_VARIANTS}) WHERE station_id IN (521, 2003, 540, 519, 504, 517)
"""

STATION_CATALOG = station_catalog("raw_trips")

INLIER_STATIONS = inlier_stations("raw_trips")

STATION_DISTANCES = distances("raw_trips")

REJECTED_STATIONS = f"""
WITH touched AS (
    SELECT station_id, count(*) AS no_trips
    FROM (
        SELECT unnest(list_distinct([start_station_id, end_station_id])) AS station_id
        FROM ({CLEAN_TRIPS})
    )
    GROUP BY station_id
)
SELECT {STATION_COLUMNS},
       if(station_lat IS NULL, 'no_location', 'outlier') AS reason,
       coalesce(no_trips, 0) AS no_trips
FROM ({STATION_CATALOG}) FULL JOIN touched USING (station_id)
WHERE station_id NOT IN (SELECT station_id FROM ({INLIER_STATIONS}))
"""

STATION_HISTORY = f"""
WITH usual AS (
    SELECT {STATION_COLUMNS}, strftime(started, '%Y%m') AS period
    FROM ({typed_endpoints("raw_trips")})
    WHERE started IS NOT NULL
    GROUP BY {STATION_COLUMNS}, period
    QUALIFY row_number() OVER (
        PARTITION BY station_id, period
        ORDER BY count(*) DESC, station_name DESC NULLS LAST, station_lat DESC, station_lon
    ) = 1
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_id ORDER BY period)
           - row_number() OVER (PARTITION BY {STATION_COLUMNS} ORDER BY period) AS run
    FROM usual
)
SELECT {STATION_COLUMNS},
       (row_number() OVER (PARTITION BY station_id ORDER BY min(period)))::INTEGER AS version_no,
       min(period) AS first_period,
       max(period) AS last_period,
       max(period) = max(max(period)) OVER (PARTITION BY station_id) AS is_latest
FROM runs
GROUP BY {STATION_COLUMNS}, run
"""
