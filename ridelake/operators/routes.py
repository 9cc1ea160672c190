"""Aggregate cleaned trips by route: an ordered (start, end) station pair, including round trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.labels import REPORTED_YEARS, OperatingYears
from ridelake.operators.ordering import top_per_group
from ridelake.operators.reports import in_operating_years
from ridelake.operators.trips import drop_null_station_ids
from ridelake.schemas import ROUTE_COLUMNS


def route_counts(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Count trips as ``no_trips``, grouped by ``group_cols`` and route."""
    return (
        drop_null_station_ids(trips)
        .groupBy(*group_cols, *ROUTE_COLUMNS)
        .agg(expr("count(*) AS no_trips"))
    )


def top_routes(
    trips: DataFrame, n: int = 10, years: OperatingYears = REPORTED_YEARS
) -> DataFrame:
    """Return the top ``n`` routes by trip count for each operating year and user type."""
    group_cols = ["real_period", "user_type"]
    counts = route_counts(in_operating_years(trips, years), *group_cols)
    ranked = top_per_group(
        counts, group_cols, ["no_trips desc", *ROUTE_COLUMNS], n, "route_rank"
    )
    return ranked.selectExpr(*group_cols, "route_rank", *ROUTE_COLUMNS, "no_trips")


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the trip count and exact, non-interpolated median and p90 duration per route.

    Trips without a duration are excluded. The rest are pre-aggregated into a histogram, so even
    the busiest route has only one row per distinct duration.
    """
    partition_clause = f"PARTITION BY {', '.join(ROUTE_COLUMNS)}"
    return (
        route_counts(trips.filter("trip_duration_sec IS NOT NULL"), "trip_duration_sec")
        .selectExpr(
            "*",
            f"sum(no_trips) OVER ({partition_clause} ORDER BY trip_duration_sec) AS so_far",
            f"sum(no_trips) OVER ({partition_clause}) AS total",
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            expr("sum(no_trips) AS no_trips"),
            expr("min(if(so_far * 2 >= total, trip_duration_sec, NULL)) AS median_sec"),
            expr(
                "min(if(so_far * 10 >= total * 9, trip_duration_sec, NULL)) AS p90_sec"
            ),
        )
    )
