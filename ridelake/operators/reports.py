"""The six dashboard reports built from cleaned trips, plus their rankings and reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.labels import (
    REPORTED_YEARS,
    OperatingYears,
    gender_label,
    is_in_operating_years,
    operating_year_label,
    season_label,
)
from ridelake.functions.wall_clock import month_start, year_month
from ridelake.operators.checks import require_empty
from ridelake.operators.ordering import rank_by_measure
from ridelake.operators.stacking import union_by_name
from ridelake.operators.trips import started_within
from ridelake.runtime.scratch import checkpoint_dataframe

# The published date bounds are timestamps, not whole days: the station reports end at 00:00 on
# 31 May 2020, and the mileage report includes nearly all of 31 December 2019.
STATION_REPORTS_FROM = datetime(2019, 6, 1)
STATION_REPORTS_UNTIL = datetime(2020, 5, 31)
MILEAGE_AFTER = datetime(2019, 12, 31)

_NO_TRIPS = "count(*) AS no_trips"


def in_operating_years(
    rows: DataFrame, years: OperatingYears, moment: str = "start_time"
) -> DataFrame:
    """Filter to the operating years on column ``moment`` and add the year label ``real_period``."""
    in_range = rows.filter(is_in_operating_years(moment, years))
    return in_range.withColumn("real_period", operating_year_label(moment, years))


def trips_by_month(
    trips: DataFrame, years: OperatingYears = REPORTED_YEARS
) -> DataFrame:
    """Count trips by month, user type and gender label within the operating years."""
    return (
        trips.withColumns(
            {"month": month_start("start_time"), "gender": gender_label("gender")}
        )
        .groupBy("month", "user_type", "gender")
        .agg(expr(_NO_TRIPS))
        .transform(in_operating_years, years, "month")
        .withColumn("period", year_month("month"))
        .selectExpr("period", "real_period", "user_type", "gender", "no_trips")
    )


def trips_by_season_hour(trips: DataFrame) -> DataFrame:
    """Count trips by start season and hour, across all dates."""
    keys = {
        "season": season_label("month(start_time)"),
        "hour": expr("hour(start_time)"),
    }
    return trips.withColumns(keys).groupBy(*keys).agg(expr(_NO_TRIPS))


def departures_by_station(
    trips: DataFrame,
    lo: datetime = STATION_REPORTS_FROM,
    hi: datetime = STATION_REPORTS_UNTIL,
) -> DataFrame:
    """Count trips starting between ``lo`` and ``hi`` by month and start station."""
    in_range = started_within(trips, lo, hi)
    return in_range.groupBy("period", "start_station_id").agg(expr(_NO_TRIPS))


def arrivals_by_station(
    trips: DataFrame,
    lo: datetime = STATION_REPORTS_FROM,
    hi: datetime = STATION_REPORTS_UNTIL,
) -> DataFrame:
    """Count trips by month and end station, dated by start time so totals match the departures."""
    in_range = started_within(trips, lo, hi)
    return in_range.groupBy("period", "end_station_id").agg(expr(_NO_TRIPS))


def duration_by_age(trips: DataFrame) -> DataFrame:
    """Compute mean trip duration by age, truncating each trip to whole minutes first."""
    return trips.groupBy("age").agg(expr("avg(trip_duration_sec div 60) AS avg"))


def bike_mileage(
    trips_with_distance: DataFrame, start_after: datetime = MILEAGE_AFTER
) -> DataFrame:
    """Aggregate mileage and trip count per bike for trips starting after ``start_after``."""
    return (
        started_within(trips_with_distance, start_after, include_lo=False)
        .groupBy("bike_id")
        .agg(expr("sum(distance_miles) AS total_aprox_miles"), expr(_NO_TRIPS))
        .selectExpr(
            "bike_id",
            "double(total_aprox_miles) / no_trips AS avg_miles",
            "total_aprox_miles",
            "no_trips",
        )
    )


def peak_hours(season_hours: DataFrame) -> DataFrame:
    """Rank the ``trips_by_season_hour`` output (at most 96 rows) overall and within each season."""
    rank_order = "no_trips DESC, hour"
    return season_hours.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY season, {rank_order}) AS position",
        f"row_number() OVER (PARTITION BY season ORDER BY {rank_order}) AS rank_in_season",
    )


def rank_bikes_by_mileage(mileage: DataFrame) -> DataFrame:
    """Rank all bikes in the ``bike_mileage`` output by total miles, descending."""
    return rank_by_measure(mileage.drop("avg_miles"), "total_aprox_miles", ["bike_id"])


def reconcile_reports(
    trips: DataFrame,
    by_season_hour: DataFrame,
    by_month: DataFrame,
    departures: DataFrame,
    arrivals: DataFrame,
    years: OperatingYears = REPORTED_YEARS,
) -> DataFrame:
    """Total the trips and the four count reports by season, raising if they do not reconcile."""
    out_of_range = (
        (~is_in_operating_years("start_time", years))
        .cast("bigint")
        .alias("outside_years")
    )
    period_dfs = [
        trips.select("period", expr("1L AS cleaned"), out_of_range),
        by_month.selectExpr("period", "no_trips AS by_month"),
        departures.selectExpr("period", "no_trips AS departures"),
        arrivals.selectExpr("period", "no_trips AS arrivals"),
    ]
    season = season_label("int(right(period, 2))")
    season_dfs = [df.withColumn("season", season) for df in period_dfs]
    season_dfs.append(by_season_hour.selectExpr("season", "no_trips AS by_season_hour"))
    measures = (
        "cleaned",
        "outside_years",
        "by_season_hour",
        "by_month",
        "departures",
        "arrivals",
    )
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    totals = checkpoint_dataframe(
        union_by_name(season_dfs).groupBy("season").agg(*sums)
    )
    counts_match = "cleaned = by_season_hour AND cleaned = by_month + outside_years"
    require_empty(
        totals.filter(f"NOT ({counts_match} AND departures = arrivals)"),
        "The reports disagree",
    )
    return totals
