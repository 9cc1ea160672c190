"""Ridership metrics over time and by rider segment, computed from cleaned trips."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.labels import (
    REPORTED_YEARS,
    OperatingYears,
    gender_label,
    operating_year_start,
    season_label,
)
from ridelake.functions.wall_clock import month_start, year_month
from ridelake.operators.reports import in_operating_years
from ridelake.runtime.scratch import checkpoint_dataframe

_DAYS_PER_WEEK = 7

# Distinct bikes are tracked as one 64-bit bitmap per block of consecutive ids. Bitmaps merge
# exactly, in parallel across blocks, and need up to 64 times fewer rows than the raw ids.
_BIKE_BLOCK = "shiftright(bike_id, 6) AS bike_block"
_BIKE_BITMAP = "bit_or(shiftleft(1L, bike_id & 63)) AS bikes"
_BIKES_IN_BLOCK = "coalesce(bit_count(bit_or(bikes)), 0) AS no_bikes"


def ridership_growth(
    trips: DataFrame, years: OperatingYears = REPORTED_YEARS
) -> DataFrame:
    """Count monthly trips per user type, with year-over-year growth and year-to-date totals."""
    prior_year_window = """
        OVER (PARTITION BY user_type ORDER BY year(month) * 12 + month(month)
              RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)
    """
    return (
        trips.groupBy(month_start("start_time").alias("month"), "user_type")
        .agg(expr("count(*) AS no_trips"))
        .transform(in_operating_years, years, "month")
        .withColumns(
            {
                "period": year_month("month"),
                "opened": operating_year_start("month", years),
            }
        )
        .selectExpr("*", f"max(no_trips) {prior_year_window} AS trips_year_before")
        .selectExpr(
            "period",
            "user_type",
            "no_trips",
            "trips_year_before",
            "(no_trips - trips_year_before) / trips_year_before AS growth",
            "sum(no_trips) OVER (PARTITION BY user_type, opened ORDER BY period) AS year_to_date",
        )
    )


def rider_mix_totals(
    trips: DataFrame, years: OperatingYears = REPORTED_YEARS
) -> DataFrame:
    """Build a cube of trips, distinct bikes and mean minutes by year, season, user type and gender.

    ``totalled`` is the grouping id: one bit per rolled-up dimension, from 8 for year down to 1 for
    gender. Trips are pre-aggregated before being expanded into the 16 grouping sets.
    """
    dimensions = ["real_period", "season", "user_type", "gender"]
    grouping_sets = [
        [*dims, "bike_block"] for n in range(5) for dims in combinations(dimensions, n)
    ]
    labels = {
        "season": season_label("month(start_time)"),
        "gender": gender_label("gender"),
    }
    return (
        in_operating_years(trips, years)
        .withColumns(labels)
        .groupBy(*dimensions, expr(_BIKE_BLOCK))
        .agg(
            expr("count(*) AS no_trips"),
            expr("count(trip_duration_sec) AS no_timed"),
            expr("sum(trip_duration_sec div 60) AS minutes"),
            expr(_BIKE_BITMAP),
        )
        .groupingSets(grouping_sets, "bike_block", *dimensions)
        .agg(
            expr("int(grouping_id()) AS totalled"),
            expr(_BIKES_IN_BLOCK),
            *_sum_columns("no_trips", "no_timed", "minutes"),
        )
        .groupBy("totalled", *dimensions)
        .agg(
            *_sum_columns("no_trips", "no_bikes"),
            expr("try_divide(sum(minutes), sum(no_timed)) AS avg_minutes"),
        )
    )


def daily_ridership(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily trip counts with a rolling 7-day mean and distinct bike count."""
    rolling_totals = checkpoint_dataframe(
        trips.groupBy(expr("date(start_time) AS ride_date"), expr(_BIKE_BLOCK))
        .agg(expr("count(*) AS no_trips"), expr(_BIKE_BITMAP))
        .selectExpr("*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS days_on")
        .groupBy(expr("date_add(ride_date, days_on) AS ride_date"), "bike_block")
        .agg(
            expr("sum(if(days_on = 0, no_trips, 0)) AS no_trips"),
            expr("sum(no_trips) AS trips_7d"),
            expr(_BIKES_IN_BLOCK),
        )
        .groupBy("ride_date")
        .agg(*_sum_columns("no_trips", "trips_7d", "no_bikes"))
    )
    date_spine = (
        rolling_totals.filter("no_trips > 0")
        .selectExpr("min(ride_date) AS first_day", "max(ride_date) AS last_day")
        .selectExpr(
            "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS day_no"
        )
        .selectExpr("date_add(first_day, day_no) AS ride_date", "day_no")
    )
    return date_spine.join(rolling_totals, "ride_date", "left").selectExpr(
        "ride_date",
        "coalesce(no_trips, 0) AS no_trips",
        f"coalesce(trips_7d, 0) / least(day_no + 1, {_DAYS_PER_WEEK}) AS avg_trips_7d",
        "coalesce(no_bikes, 0) AS bikes_7d",
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Uses a sweep line: a trip emits +1 at its start and at every midnight it spans, and -1 at its
    end. Each day's running total is therefore independent, with at most one net delta per second.
    """
    midnights_spanned = "datediff(date(end_time), date(start_time))"
    delta_events = f"""
        inline(array(
            struct(start_time AS moment, 1 AS no_days, 1 AS step),
            struct(CAST(date_add(date(start_time), 1) AS timestamp_ntz) AS moment,
                   {midnights_spanned} AS no_days, 1 AS step),
            struct(end_time AS moment, 1 AS no_days, -1 AS step)))
    """
    return (
        trips.filter("end_time > start_time")
        .selectExpr(delta_events)
        .filter("no_days > 0")
        .groupBy("moment", "no_days")
        .agg(expr("sum(step) AS step"))
        .selectExpr("*", "explode(sequence(0, no_days - 1)) AS days_on")
        .selectExpr("moment + make_dt_interval(days_on) AS moment", "step")
        .selectExpr("*", "date(moment) AS ride_date")
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY ride_date ORDER BY moment) AS under_way"
        )
        .filter("under_way > 0")
        .groupBy("ride_date")
        .agg(
            expr("max(under_way) AS peak_rides"),
            expr("min_by(moment, struct(-under_way, moment)) AS peak_at"),
        )
    )


def speed_by_age_gender(trips_with_distance: DataFrame) -> DataFrame:
    """Compute mean miles and mph (total miles / total hours) by age, gender label and user type."""
    return (
        trips_with_distance.filter("trip_duration_sec IS NOT NULL")
        .withColumn("gender", gender_label("gender"))
        .groupBy("age", "gender", "user_type")
        .agg(
            expr("count(*) AS no_trips"),
            expr("double(sum(distance_miles)) / count(*) AS avg_miles"),
            expr(
                "try_divide(double(sum(distance_miles)) * 3600, sum(trip_duration_sec)) AS mph"
            ),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in columns]
