"""DuckDB SQL equivalents of the queries in ``ridelake.queries.reports``."""

from ridelake.queries.stations_sql import distances, inlier_stations
from ridelake.queries.trips_sql import IN_STATION_REPORT_PERIOD, cleaned

OPERATING_YEAR_START = "year(start_time - INTERVAL 5 MONTH)"
IN_OPERATING_YEARS = f"{OPERATING_YEAR_START} BETWEEN 2013 AND 2019"
REAL_PERIOD = f"""
if({IN_OPERATING_YEARS},
   printf('%s yr Jun %d - May %d',
          ['1st', '2nd', '3th', '4th', '5th', '6th', '7th'][{OPERATING_YEAR_START} - 2012],
          {OPERATING_YEAR_START}, {OPERATING_YEAR_START} + 1),
   NULL)
"""
SEASON = "['Winter', 'Spring', 'Summer', 'Autumn'][month(start_time) % 12 // 3 + 1]"
GENDER = "['Male', 'Female'][gender]"


def with_model_ctes(query: str, source: str = "raw_trips") -> str:
    """Wrap a query with the ``stations``, ``distances``, ``trips`` and ``measured`` CTEs."""
    return f"""
    WITH staged AS (SELECT * FROM {source}),
    stations AS MATERIALIZED ({inlier_stations("staged")}),
    distances AS MATERIALIZED ({distances("staged")}),
    trips AS MATERIALIZED ({cleaned("staged")}),
    measured AS (
        SELECT trips.*, distance_miles
        FROM trips
        JOIN distances ON (from_station, to_station) = (start_station_id, end_station_id)
    )
    SELECT * FROM ({query})
    """


def build_report_queries(
    operating_year_expr: str, station_report_filter: str, mileage_cutoff: str
) -> dict[str, str]:
    """Build the report queries over the model CTEs, keyed by report name.

    ``operating_year_expr`` must evaluate to NULL for trips outside the operating years.
    """
    station_report_template = f"""
        SELECT period, {{}}_station_id, count(*) AS no_trips
        FROM trips WHERE {station_report_filter} GROUP BY ALL
    """
    return {
        "trips_by_month": f"""
            SELECT period, {operating_year_expr} AS real_period, user_type, {GENDER} AS gender,
                   count(*) AS no_trips
            FROM trips WHERE real_period IS NOT NULL GROUP BY ALL
        """,
        "trips_by_season_hour": f"""
            SELECT {SEASON} AS season, hour(start_time)::INTEGER AS hour, count(*) AS no_trips
            FROM trips GROUP BY ALL
        """,
        "departures_by_station": station_report_template.format("start"),
        "arrivals_by_station": station_report_template.format("end"),
        "duration_by_age": """
            SELECT age, avg(trip_duration_sec // 60) AS avg FROM trips GROUP BY ALL
        """,
        "bike_mileage": f"""
            SELECT bike_id,
                   sum(distance_miles)::DOUBLE / count(*) AS avg_miles,
                   sum(distance_miles)::DECIMAL(25, 5) AS total_aprox_miles,
                   count(*) AS no_trips
            FROM measured WHERE start_time > TIMESTAMP '{mileage_cutoff}' GROUP BY ALL
        """,
    }


def union_reports(report_queries: dict[str, str]) -> str:
    """Return SQL that unions the six reports, tagging each row with its report name."""
    tagged_queries = [
        f"SELECT '{name}' AS report, * FROM ({query})"
        for name, query in report_queries.items()
    ]
    return f"""
    SELECT report, period, real_period, user_type, gender, season, hour, start_station_id,
           end_station_id, age, bike_id, no_trips, avg, avg_miles, total_aprox_miles
    FROM ({" UNION ALL BY NAME ".join(tagged_queries)})
    """


REPORTS = build_report_queries(REAL_PERIOD, IN_STATION_REPORT_PERIOD, "2019-12-31")

ALL_REPORTS = union_reports(REPORTS)

BUILD_TRIP_MODEL = with_model_ctes("""
SELECT 'inlier_stations' AS table_name, count(*) AS no_rows,
       count(DISTINCT station_id) AS no_stations
FROM stations
UNION ALL
SELECT 'station_distances', count(*) // 2, count(DISTINCT station_id)
FROM (SELECT unnest([from_station, to_station]) AS station_id FROM distances)
UNION ALL
SELECT 'clean_trips', count(*) // 2, count(DISTINCT station_id)
FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id FROM trips)
""")

TRIPS_BY_MONTH = with_model_ctes(REPORTS["trips_by_month"])

TRIPS_BY_SEASON_HOUR = with_model_ctes(REPORTS["trips_by_season_hour"])

DEPARTURES_BY_STATION = with_model_ctes(REPORTS["departures_by_station"])

ARRIVALS_BY_STATION = with_model_ctes(REPORTS["arrivals_by_station"])

DURATION_BY_AGE = with_model_ctes(REPORTS["duration_by_age"])

BIKE_MILEAGE = with_model_ctes(REPORTS["bike_mileage"])

EXPORT_REPORTS = with_model_ctes(ALL_REPORTS)

PEAK_HOURS = f"""
SELECT *,
       (rank() OVER (ORDER BY season, no_trips DESC, hour))::INTEGER AS position,
       (rank() OVER (PARTITION BY season ORDER BY no_trips DESC, hour))::INTEGER AS rank_in_season
FROM ({TRIPS_BY_SEASON_HOUR})
"""

RANK_BIKES_BY_MILEAGE = f"""
SELECT * EXCLUDE (avg_miles), rank() OVER (ORDER BY total_aprox_miles DESC, bike_id) AS position
FROM ({BIKE_MILEAGE})
"""

REPORT_RECONCILIATION = with_model_ctes(f"""
SELECT {SEASON} AS season,
       count(*) AS cleaned,
       count(*) FILTER (NOT {IN_OPERATING_YEARS}) AS outside_years,
       count(*) AS by_season_hour,
       count(*) FILTER ({IN_OPERATING_YEARS}) AS by_month,
       count(*) FILTER ({IN_STATION_REPORT_PERIOD}) AS departures,
       count(*) FILTER ({IN_STATION_REPORT_PERIOD}) AS arrivals
FROM trips
GROUP BY ALL
""")
