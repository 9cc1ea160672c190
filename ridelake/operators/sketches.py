"""Approximate aggregations using mergeable sketches, whose size does not grow with trip count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ridelake.operators.trips import add_period, drop_null_station_ids
from ridelake.schemas import TableSpec

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers take a few kilobytes and give a standard error under 1%.
HLL_BITS = 14

# A frequent-items sketch tracking this many routes has a count error under 1/4,000 of all trips.
TRACKED_ROUTES = 12_000
HEAVY_ROUTE_MIN_SHARE = 0.001
_COUNT_ERROR_SHARE = 0.00025
_MERGE_TASKS = 256

FLEET_SUMMARIES = TableSpec(
    "fleet_summaries", "period string, no_trips bigint, bikes binary, routes binary"
)

# Both station ids packed into one bigint; null if either id is null.
_PACKED_ROUTE = (
    "shiftleft(bigint(start_station_id), 32) | (end_station_id & 4294967295)"
)


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of typed trips by month and user type."""
    quantiles = f"approx_percentile(trip_duration_sec, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        add_period(
            trips.filter("start_time IS NOT NULL AND trip_duration_sec IS NOT NULL")
        )
        .groupBy("period", "user_type")
        .agg(expr("count(*) AS no_trips"), expr(f"{quantiles} AS seconds"))
        .selectExpr(
            "*",
            "seconds[0] AS p50_sec",
            "seconds[1] AS p90_sec",
            "seconds[2] AS p99_sec",
        )
        .drop("seconds")
    )


def monthly_fleet_summaries(trips: DataFrame) -> DataFrame:
    """Compute monthly trip counts and HyperLogLog sketches of distinct bikes and routes."""
    return trips.groupBy("period").agg(
        expr("count(*) AS no_trips"),
        expr(f"hll_sketch_agg(bike_id, {HLL_BITS}) AS bikes"),
        expr(f"hll_sketch_agg({_PACKED_ROUTE}, {HLL_BITS}) AS routes"),
    )


def approx_active_fleet(summaries: DataFrame) -> DataFrame:
    """Roll up trip counts and estimated distinct bikes and routes by month, year and overall."""
    return (
        summaries.selectExpr(
            "*", "explode(array(period, left(period, 4), 'all')) AS span"
        )
        .groupBy("span")
        .agg(
            expr("sum(no_trips) AS no_trips"),
            expr("hll_sketch_estimate(hll_union_agg(bikes)) AS approx_bikes"),
            expr("hll_sketch_estimate(hll_union_agg(routes)) AS approx_routes"),
        )
    )


def approx_heavy_routes(trips: DataFrame) -> DataFrame:
    """Find heavy hitters: every route with at least 0.1% of trips, and none with under 0.05%.

    Each task builds a local sketch and only the sketches are shuffled. They are merged in two
    stages, so the final task receives a bounded number of them regardless of the task count.
    """
    merged_sketch = f"approx_top_k_combine(sketch, {TRACKED_ROUTES})"
    return (
        drop_null_station_ids(trips)
        .selectExpr(
            f"{_PACKED_ROUTE} AS route",
            f"spark_partition_id() % {_MERGE_TASKS} AS merger",
        )
        .groupBy("merger")
        .agg(
            expr("count(*) AS no_trips"),
            expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES}) AS sketch"),
        )
        # Group by a constant: a global aggregate would fail combining sketches on empty input.
        .groupBy(lit("all"))
        .agg(expr("sum(no_trips) AS total_trips"), expr(f"{merged_sketch} AS sketch"))
        .selectExpr(
            "total_trips", f"inline(approx_top_k_estimate(sketch, {TRACKED_ROUTES}))"
        )
        .filter(f"count >= total_trips * {HEAVY_ROUTE_MIN_SHARE - _COUNT_ERROR_SHARE}D")
        .selectExpr(
            "int(shiftright(item, 32)) AS start_station_id",
            "int(shiftright(shiftleft(item, 32), 32)) AS end_station_id",
            "count AS approx_trips",
            "total_trips",
        )
    )
