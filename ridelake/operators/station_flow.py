"""Departure and arrival metrics per station."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.labels import (
    REPORTED_YEARS,
    OperatingYears,
    operating_year_start,
)
from ridelake.functions.wall_clock import hour_start
from ridelake.operators.fleet import select_complete_trips
from ridelake.operators.reports import (
    STATION_REPORTS_FROM,
    STATION_REPORTS_UNTIL,
    in_operating_years,
)
from ridelake.operators.trips import started_within
from ridelake.schemas import STATION_COLUMNS

_DEPARTURES = "count_if(leaves) AS departures"
_ARRIVALS = "count_if(NOT leaves) AS arrivals"


def dock_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events: ``station_id``, ``moment``, ``leaves``.

    Events with a null station or timestamp are dropped.
    """
    events = """
        inline(array(
            struct(start_station_id AS station_id, start_time AS moment, true AS leaves),
            struct(end_station_id AS station_id, end_time AS moment, false AS leaves)))
    """
    return trips.selectExpr(events).filter(
        "station_id IS NOT NULL AND moment IS NOT NULL"
    )


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour. Also supports streaming input."""
    return (
        dock_events(trips)
        .groupBy("station_id", hour_start("moment").alias("hour_start"))
        .agg(expr(_DEPARTURES), expr(_ARRIVALS))
    )


def station_net_flow(
    trips: DataFrame,
    stations: DataFrame,
    lo: datetime = STATION_REPORTS_FROM,
    hi: datetime = STATION_REPORTS_UNTIL,
) -> DataFrame:
    """Count monthly departures, arrivals and net arrivals per station, with map coordinates."""
    endpoints = """
        inline(array(struct(start_station_id AS station_id, true AS leaves),
                     struct(end_station_id AS station_id, false AS leaves)))
    """
    return (
        started_within(trips, lo, hi)
        .selectExpr("period", endpoints)
        .filter("station_id IS NOT NULL")
        .groupBy("period", "station_id")
        .agg(expr(_DEPARTURES), expr(_ARRIVALS))
        .join(stations, "station_id", "left")
        .selectExpr(
            "period",
            *STATION_COLUMNS,
            "departures",
            "arrivals",
            "arrivals - departures AS net_arrivals",
        )
    )


def busiest_stations(
    trips: DataFrame,
    catalog: DataFrame,
    n: int = 10,
    years: OperatingYears = REPORTED_YEARS,
) -> DataFrame:
    """Return the top ``n`` stations by departures per operating year, with their prior-year rank.

    The window functions run after aggregation, over one row per station and year.
    """
    rank_window = "OVER (PARTITION BY opened ORDER BY no_trips DESC, station_id)"
    prior_year_window = """
        OVER (PARTITION BY station_id ORDER BY opened RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
    """
    return (
        in_operating_years(trips, years)
        .filter("start_station_id IS NOT NULL")
        .withColumn("opened", operating_year_start("start_time", years))
        .groupBy("real_period", "opened", expr("start_station_id AS station_id"))
        .agg(expr("count(*) AS no_trips"))
        .selectExpr(
            "*",
            f"row_number() {rank_window} AS station_rank",
            "no_trips / sum(no_trips) OVER (PARTITION BY opened) AS share",
        )
        .selectExpr("*", f"max(station_rank) {prior_year_window} AS previous_rank")
        .filter(f"station_rank <= {n}")
        .join(catalog, "station_id", "left")
        .selectExpr(
            "real_period",
            "station_rank",
            "station_id",
            "station_name",
            "no_trips",
            "share",
            "previous_rank",
        )
    )


def station_daily_imbalance(raw: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to serve that day's trips.

    Events are pre-aggregated per second, so each window partition has at most 86,400 rows.
    """
    running_window = "OVER (PARTITION BY station_id, ride_date ORDER BY moment)"
    return (
        dock_events(select_complete_trips(raw).distinct())
        .groupBy("station_id", "moment")
        .agg(expr(_DEPARTURES), expr(_ARRIVALS))
        .selectExpr("*", "date(moment) AS ride_date")
        .selectExpr("*", f"sum(arrivals - departures) {running_window} AS balance")
        .groupBy("station_id", "ride_date")
        .agg(
            expr("sum(departures) AS departures"),
            expr("sum(arrivals) AS arrivals"),
            expr("greatest(-min(balance), 0) AS bikes_needed"),
            expr("greatest(max(balance), 0) AS docks_needed"),
        )
    )
