"""Per-bike history: relocations, overlapping trips, chained journeys, utilisation and mileage.

A leg is a distinct, non-null combination of bike, times and stations in the typed trips. Cleaning
rules are not applied to legs, because a trip moves the bike regardless of its rider or duration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridelake.functions.wall_clock import SECONDS_PER_DAY, year_month, seconds_between
from ridelake.operators.timelines import MIN_HEAVY_ROWS, Timelines, find_heavy_keys
from ridelake.operators.trips import type_trips
from ridelake.schemas import ROUTE_COLUMNS

LEG_ORDER = ("start_time", "end_time", *ROUTE_COLUMNS)
LEG_COLUMNS = ("bike_id", *LEG_ORDER)

# Riders dock and immediately take the same bike again to reset the free-ride time limit.
MAX_PAUSE_SEC = 180

_FORWARD = "end_time > start_time"


def select_complete_trips(
    raw: DataFrame, columns: tuple[str, ...] = LEG_COLUMNS
) -> DataFrame:
    """Select ``columns`` from the typed trips and drop rows with nulls. Duplicates are kept."""
    return type_trips(raw, filtered_on=columns).selectExpr(*columns).dropna()


def bike_relocations(raw: DataFrame, min_heavy_rows: int = MIN_HEAVY_ROWS) -> DataFrame:
    """Find relocations, where a leg starts at a station other than where the previous one ended."""

    def find_relocations(legs: DataFrame) -> DataFrame:
        return (
            legs.filter("start_station_id != previous.end_station_id")
            .selectExpr(
                "bike_id",
                "previous.end_station_id AS from_station",
                "start_station_id AS to_station",
                "previous.end_time AS left_at",
                "start_time AS seen_at",
            )
            .withColumn("gap_sec", seconds_between("left_at", "seen_at"))
        )

    timelines = _build_bike_timelines(raw, select_complete_trips(raw), min_heavy_rows)
    return timelines.with_previous("previous").summarise(find_relocations)


def overlapping_bike_trips(
    raw: DataFrame, min_heavy_rows: int = MIN_HEAVY_ROWS
) -> DataFrame:
    """Find legs that start while an earlier leg of the same bike is still in progress."""

    def find_overlaps(legs: DataFrame) -> DataFrame:
        overlap_sec = seconds_between("start_time", "least(end_time, busy_until)")
        return legs.filter("start_time < busy_until").withColumn(
            "overlap_sec", overlap_sec
        )

    timelines = _build_bike_timelines(
        raw, select_complete_trips(raw).filter(_FORWARD), min_heavy_rows
    )
    return timelines.with_earlier_max("end_time", "busy_until").summarise(find_overlaps)


def chained_journeys(
    raw: DataFrame,
    max_pause_sec: int = MAX_PAUSE_SEC,
    min_heavy_rows: int = MIN_HEAVY_ROWS,
) -> DataFrame:
    """Sessionize each bike's legs into journeys of two or more legs.

    A leg continues a journey if it starts where the previous leg ended, within ``max_pause_sec``.
    """
    is_continuation = f"""
        coalesce(start_station_id = previous.end_station_id
                 AND bigint(start_time - previous.end_time) BETWEEN 0 AND {max_pause_sec}, false)
    """

    def aggregate_journeys(legs: DataFrame) -> DataFrame:
        return (
            legs.filter(is_continuation)
            .groupBy("bike_id", "first_leg")
            .agg(
                expr("max(end_time) AS end_time"),
                expr("max_by(end_station_id, end_time) AS end_station_id"),
                expr("count(*) + 1 AS no_legs"),
                F.sum(seconds_between("start_time", "end_time")).alias("later_sec"),
            )
            .withColumn(
                "first_sec",
                seconds_between("first_leg.start_time", "first_leg.end_time"),
            )
            .selectExpr(
                "bike_id",
                "first_leg.start_time",
                "end_time",
                "first_leg.start_station_id",
                "end_station_id",
                "no_legs",
                "first_sec + later_sec AS ride_sec",
            )
        )

    # A continuation's journey key is the latest preceding leg that is not itself a continuation.
    first_leg_expr = f"if({is_continuation}, NULL, struct({', '.join(LEG_ORDER)}))"
    return (
        _build_bike_timelines(
            raw, select_complete_trips(raw).filter(_FORWARD), min_heavy_rows
        )
        .with_previous("previous")
        .with_earlier_max(first_leg_expr, "first_leg")
        .summarise(aggregate_journeys)
    )


def bike_utilisation(raw: DataFrame, min_heavy_rows: int = MIN_HEAVY_ROWS) -> DataFrame:
    """Compute each bike's seconds in use per month, and their fraction of the month.

    Time covered by overlapping trips of the same bike is counted only once.
    """
    last_second = "end_time - INTERVAL 1 SECOND"
    max_month_offset = f"(year({last_second}) - year(since)) * 12 + month({last_second}) - month(since)"
    busy_sec_in_month = seconds_between(
        "greatest(since, CAST(month AS timestamp_ntz))",
        "least(end_time, CAST(add_months(month, 1) AS timestamp_ntz))",
    )

    def aggregate_monthly_usage(trips: DataFrame) -> DataFrame:
        return (
            trips.selectExpr(
                "bike_id", "greatest(start_time, busy_until) AS since", "end_time"
            )
            .filter("end_time > since")
            .selectExpr("*", f"explode(sequence(0, {max_month_offset})) AS months_on")
            .selectExpr(
                "*", "add_months(trunc(date(since), 'month'), months_on) AS month"
            )
            .groupBy("bike_id", "month")
            .agg(F.sum(busy_sec_in_month).alias("busy_sec"))
            .withColumn("period", year_month("month"))
            .selectExpr(
                "bike_id",
                "period",
                "busy_sec",
                f"busy_sec / (day(last_day(month)) * {SECONDS_PER_DAY}) AS utilisation",
            )
        )

    intervals = select_complete_trips(
        raw, ("bike_id", "start_time", "end_time")
    ).filter(_FORWARD)
    timelines = _build_bike_timelines(raw, intervals, min_heavy_rows)
    return timelines.with_earlier_max("end_time", "busy_until").summarise(
        aggregate_monthly_usage
    )


def bike_odometer(trips_with_distance: DataFrame) -> DataFrame:
    """Compute each bike's monthly mileage and running total from trips that have a distance."""
    running_window = "OVER (PARTITION BY bike_id ORDER BY period)"
    return (
        trips_with_distance.filter("bike_id IS NOT NULL")
        .groupBy("bike_id", "period")
        .agg(expr("count(*) AS no_trips"), expr("sum(distance_miles) AS exact_miles"))
        .selectExpr(
            "bike_id",
            "period",
            "no_trips",
            "double(exact_miles) AS miles",
            f"double(sum(exact_miles) {running_window}) AS odometer_miles",
        )
    )


def _build_bike_timelines(
    raw: DataFrame, trips: DataFrame, min_heavy_rows: int
) -> Timelines:
    """Build deduplicated per-bike timelines of ``trips``. Skew detection parses only bike ids."""
    heavy_keys = find_heavy_keys(type_trips(raw), "bike_id", min_heavy_rows)
    order_columns = [name for name in trips.columns if name != "bike_id"]
    return Timelines.of(trips, "bike_id", order_columns, heavy_keys, distinct=True)
