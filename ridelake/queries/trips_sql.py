"""DuckDB SQL equivalents of ``ridelake.queries.trips``, plus shared SQL fragments."""

TRIP_COLUMNS_SQL = """trip_duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id,
          user_type, birth_year, gender"""

HAS_BOTH_STATIONS = "coalesce('NULL' NOT IN (start_station_id, end_station_id), false)"
IS_KNOWN_RIDER = "user_type IS NOT NULL AND gender IS DISTINCT FROM 0"
IN_STATION_REPORT_PERIOD = (
    "start_time >= TIMESTAMP '2019-06-01' AND start_time <= TIMESTAMP '2020-05-31'"
)


def parse_integer_sql(column: str) -> str:
    """Return SQL that parses a signed, optionally space-padded integer."""
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), try_cast({column} AS INTEGER), NULL)"


def digits(column: str) -> str:
    """Return SQL that parses a digits-only string as an integer."""
    return f"if(regexp_full_match({column}, '[0-9]+'), try_cast({column} AS INTEGER), NULL)"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses an ISO or US-format timestamp, truncated to whole seconds."""
    date_pattern = "([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
    time_pattern = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?"
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M",
        "%m/%d/%Y %H:%M:%S",
        "%m/%d/%Y %H:%M",
    ]
    return f"""if(regexp_full_match({column}, '{date_pattern} {time_pattern}')
                  AND NOT regexp_matches({column}, '^0000|/0000'),
                  try_strptime(split_part({column}, '.', 1), {formats}), NULL)"""


def z_score(column: str) -> str:
    """Return SQL for a column's z-score over all rows of the query."""
    return (
        f"({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0)"
    )


def typed_trips_sql(
    source: str, extra_columns: str = "", condition: str = HAS_BOTH_STATIONS
) -> str:
    """Return SQL that casts staged rows to typed trips and also selects ``extra_columns``."""
    return f"""
    SELECT {parse_integer_sql("trip_duration")} AS trip_duration_sec,
           {parse_timestamp_sql("start_time")} AS start_time,
           {parse_timestamp_sql("stop_time")} AS end_time,
           {parse_integer_sql("start_station_id")} AS start_station_id,
           {parse_integer_sql("end_station_id")} AS end_station_id,
           {parse_integer_sql("bike_id")} AS bike_id,
           user_type,
           {digits("birth_year")} AS birth_year,
           {digits("gender")} AS gender,
           {extra_columns}
    FROM (SELECT * FROM {source} WHERE {condition})
    """


def enriched_trips_sql(source: str) -> str:
    """Return SQL that builds the enriched trips from staged rows."""
    return f"""
    SELECT *,
           row_number() OVER (ORDER BY start_time, {TRIP_COLUMNS_SQL}) AS id,
           strftime(start_time, '%Y%m') AS period,
           strftime(start_time, '%Y') AS yr,
           (year(start_time) - birth_year)::INTEGER AS age,
           strftime(start_time, '%m') AS mnt
    FROM ({typed_trips_sql(source)})
    """


def cleaned(source: str) -> str:
    """Return SQL that builds the cleaned trips from staged rows."""
    return f"""
    SELECT * FROM ({enriched_trips_sql(source)})
    WHERE {IS_KNOWN_RIDER}
    QUALIFY ({z_score("trip_duration_sec")} > 2.9 OR trip_duration_sec < 180) IS NOT TRUE
        AND age <= 80
    """


TYPE_TRIPS = typed_trips_sql("raw_trips")

ENRICH_TRIPS = enriched_trips_sql("raw_trips")

CLEAN_TRIPS = cleaned("raw_trips")

DEDUPLICATE_TRIPS = f"""
SELECT {TRIP_COLUMNS_SQL}, count(*) AS no_copies, min(file_name) AS first_file
FROM ({typed_trips_sql("raw_trips", "file_name")})
GROUP BY ALL
"""

DURATION_OUTLIERS = f"""
SELECT id, start_time, trip_duration_sec, {z_score("trip_duration_sec")} AS z_score
FROM ({ENRICH_TRIPS})
WHERE {IS_KNOWN_RIDER}
QUALIFY z_score > 2.9
"""

CONVERGED_DURATION_CUTOFF = f"""
WITH RECURSIVE remaining(round_no, seconds) AS (
    SELECT 1, trip_duration_sec FROM ({TYPE_TRIPS})
    WHERE {IS_KNOWN_RIDER} AND trip_duration_sec IS NOT NULL
    UNION ALL
    SELECT round_no + 1, seconds
    FROM (SELECT *, {z_score("seconds")} > 2.9 AS extreme FROM remaining)
    QUALIFY bool_or(extreme) OVER () AND NOT extreme
)
SELECT round_no,
       count(*) AS no_trips,
       avg(seconds) AS mean_sec,
       stddev_samp(seconds) AS stddev_sec,
       mean_sec + 2.9 * stddev_sec AS cutoff_sec,
       coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_no), 0) AS no_removed
FROM remaining
GROUP BY round_no
"""

WRITE_TIME_PARTITIONED = f"SELECT {TRIP_COLUMNS_SQL}, period FROM ({CLEAN_TRIPS}) WHERE {IN_STATION_REPORT_PERIOD}"
