"""Plan monthly bike transfers from stations with a surplus to stations with a deficit.

The same algorithm is used at every scale. An initial feasible plan is improved iteratively: each
pass partitions it into strips (tiles) with a bounded number of transfers. Any subset of transfers
is itself a balanced transportation problem, so each strip is re-solved independently. The solutions
also yield a dual price per station, from which Spark derives a lower bound on the month's cost. A
month has converged once its cost is within the allowed optimality gap of that bound.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from ridelake.functions.geo import EARTH_RADIUS_MILES, cartesian_miles
from ridelake.network.transport import UNITS_PER_MILE, plan_transfers
from ridelake.operators.distances import PAIR_KEY, add_route_distance
from ridelake.operators.stacking import union_by_name
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import (
    checkpoint_dataframe,
    scratch_folder,
    materialize_to_parquet,
)
from ridelake.runtime.session import get_shuffle_partitions
from ridelake.runtime.shipping import ship_library

MAX_EXCESS = 0.09
TILE_TRANSFERS = 256

# For months that have not converged, the tile size doubles every few passes, up to a maximum.
_PASSES_PER_DOUBLING = 4
_MAX_TILE_TRANSFERS = 2048
_MAX_PASSES = 60
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))

_SOLVED = """period string, tile bigint, from_station int, to_station int, no_bikes bigint,
    from_price bigint"""


def monthly_surplus(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per month and station, omitting zero balances."""
    endpoints_expr = """
        inline(array(struct(start_station_id AS station_id, -1 AS change),
                     struct(end_station_id AS station_id, 1 AS change)))
    """
    grouped_changes = trips.selectExpr("period", endpoints_expr).groupBy(
        "period", "station_id"
    )
    return grouped_changes.agg(expr("sum(change) AS surplus")).where("surplus != 0")


def plan_rebalancing(
    trips: DataFrame,
    stations: DataFrame,
    max_excess: float = MAX_EXCESS,
    tile_transfers: int = TILE_TRANSFERS,
) -> DataFrame:
    """Return transfers that rebalance the stored stations each month with near-minimal bike-miles.

    Each month's bike-miles are guaranteed to exceed the optimum by at most the fraction
    ``max_excess``. Raises ``RuntimeError`` if that bound cannot be proven for every month.
    """
    coordinates = struct(
        *(
            axis.alias(name)
            for name, axis in cartesian_miles("station_lat", "station_lon").items()
        ),
        expr("double(station_lat) AS north"),
        expr("double(station_lon) AS east"),
    )
    locations = broadcast_if_small(
        checkpoint_dataframe(stations.select("station_id", coordinates.alias("spot")))
    )
    balances = monthly_surplus(add_route_distance(trips, stations)).join(
        locations, "station_id"
    )
    transfers = _with_coordinates(_build_initial_plan(balances), locations)
    lower_bounds = defaultdict(float)
    converged_plans = []
    with scratch_folder(trips.sparkSession) as scratch_dir:
        for pass_no in range(_MAX_PASSES):
            size = min(
                _MAX_TILE_TRANSFERS, tile_transfers << pass_no // _PASSES_PER_DOUBLING
            )
            solved = _solve_tiles(
                _partition_into_strips(transfers, pass_no * _GOLDEN_ANGLE, size)
            )
            priced = materialize_to_parquet(
                _with_dual_prices(
                    materialize_to_parquet(solved, scratch_dir), locations
                ),
                scratch_dir,
            )
            pending_periods = []
            for period, cost, lower_bound in _compute_costs_and_lower_bounds(
                priced
            ).collect():
                lower_bounds[period] = max(lower_bounds[period], lower_bound)
                pending_periods += (
                    [period] if cost > (1 + max_excess) * lower_bounds[period] else []
                )
            converged_plans.append(priced.where(~col("period").isin(pending_periods)))
            if not pending_periods:
                plan = checkpoint_dataframe(
                    union_by_name(converged_plans).selectExpr(
                        "period", *PAIR_KEY, "no_bikes"
                    )
                )
                return add_route_distance(plan, stations, ends=PAIR_KEY)
            transfers = priced.where(col("period").isin(pending_periods))
    raise RuntimeError(
        f"No plan within {max_excess:.0%} of the least was proven for {pending_periods}"
    )


def _build_initial_plan(balances: DataFrame) -> DataFrame:
    """Build a feasible plan by matching surpluses to deficits in west-to-east order."""
    partition_clause = "PARTITION BY period, surplus > 0"
    running_total = (
        f"sum(surplus) OVER ({partition_clause} ORDER BY spot.east, station_id)"
    )
    over_clause = "OVER (PARTITION BY period ORDER BY first_bike, station_id)"
    return (
        balances.selectExpr(
            "*",
            f"abs({running_total} - surplus) AS first_bike",
            f"abs(sum(surplus) OVER ({partition_clause})) AS all_bikes",
        )
        .selectExpr(
            "period",
            f"last(if(surplus > 0, station_id, NULL), true) {over_clause} AS from_station",
            f"last(if(surplus < 0, station_id, NULL), true) {over_clause} AS to_station",
            f"coalesce(lead(first_bike) {over_clause}, all_bikes) - first_bike AS no_bikes",
            "0L AS from_price",
            "0L AS to_price",
        )
        .where("no_bikes > 0")
    )


def _partition_into_strips(transfers: DataFrame, angle: float, size: int) -> DataFrame:
    """Return station balances per ``tile``, a strip of at most ``size`` transfers.

    Transfers are ordered by their projection onto the direction ``angle``.
    """
    projection = " + ".join(
        f"{coefficient}D * (from_spot.{axis} + to_spot.{axis})"
        for coefficient, axis in [(math.cos(angle), "north"), (math.sin(angle), "east")]
    )
    endpoints_expr = """
        inline(array(struct(from_station AS station_id, no_bikes AS change,
                            from_price AS price, from_spot AS spot),
                     struct(to_station AS station_id, -no_bikes AS change,
                            to_price AS price, to_spot AS spot)))
    """
    return (
        transfers.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY period ORDER BY {projection}, {', '.join(PAIR_KEY)}) place",
            "count(*) OVER (PARTITION BY period) AS places",
        )
        .selectExpr(
            "period",
            f"(place - 1) * ceil(places / {size}) div places AS tile",
            endpoints_expr,
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows into one task.
        .repartition(get_shuffle_partitions(transfers.sparkSession), "period", "tile")
        .groupBy("period", "tile", "station_id", "price", "spot.x", "spot.y", "spot.z")
        .agg(expr("sum(change) AS surplus"))
    )


def _solve_tiles(balances: DataFrame) -> DataFrame:
    def solve_tile(key, tile_pdf):
        return plan_transfers(tile_pdf, EARTH_RADIUS_MILES).assign(
            period=key[0], tile=key[1]
        )

    ship_library(balances.sparkSession)
    return balances.groupBy("period", "tile").applyInPandas(solve_tile, _SOLVED)


def _with_dual_prices(solved: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate transfers across tiles and add a dual price for each sender and receiver.

    A sender gets its minimum price across tiles. A receiver gets the minimum of price plus distance
    over all senders, which ensures dual feasibility: no pair's price difference exceeds its cost.
    Receivers are joined to one array of senders per tile.
    """
    transfers = _with_coordinates(solved, locations)
    sender_prices = solved.groupBy("period", "from_station").agg(
        expr("min(from_price) AS from_price")
    )
    senders_by_tile = transfers.groupBy("period", "tile").agg(
        expr("collect_set(struct(from_spot, from_price)) AS senders")
    )
    price_expr = (
        f"sender.from_price + {_distance_cost_sql('sender.from_spot', 'to_spot')}"
    )
    receiver_prices = (
        transfers.selectExpr("period", "to_station", "to_spot")
        .distinct()
        .join(senders_by_tile, "period")
        .groupBy("period", "to_station")
        .agg(
            expr(
                f"min(array_min(transform(senders, sender -> {price_expr}))) AS to_price"
            )
        )
    )
    return (
        transfers.groupBy("period", *PAIR_KEY, "from_spot", "to_spot")
        .agg(expr("sum(no_bikes) AS no_bikes"))
        .join(sender_prices, ["period", "from_station"])
        .join(receiver_prices, ["period", "to_station"])
    )


def _compute_costs_and_lower_bounds(priced: DataFrame) -> DataFrame:
    """Return each month's plan cost and the dual lower bound on its optimal cost."""
    return priced.groupBy("period").agg(
        expr(f"sum(double(no_bikes) * {_distance_cost_sql('from_spot', 'to_spot')})"),
        expr("sum(double(no_bikes) * (to_price - from_price))"),
    )


def _with_coordinates(transfers: DataFrame, locations: DataFrame) -> DataFrame:
    for side in ("from", "to"):
        transfers = transfers.join(
            locations.toDF(f"{side}_station", f"{side}_spot"), f"{side}_station"
        )
    return transfers


def _distance_cost_sql(from_col: str, to_col: str) -> str:
    """Return SQL for the great-circle distance between two locations, in dual price units."""
    chord = (
        "sqrt("
        + " + ".join(f"pow({from_col}.{a} - {to_col}.{a}, 2)" for a in "xyz")
        + ")"
    )
    diameter = 2 * EARTH_RADIUS_MILES
    return f"bigint(rint({diameter * UNITS_PER_MILE}D * asin(least({chord} / {diameter}D, 1))))"
