"""Distances between stations in miles: the stored distance table and per-trip distances."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from ridelake.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from ridelake.operators.ordering import number_rows
from ridelake.operators.skew import lookup_join
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import ROUTE_COLUMNS

PAIR_KEY = ("from_station", "to_station")

PAIRS_PER_TASK = 500_000


def station_distances(
    stations: DataFrame,
    radius: float = EARTH_RADIUS_MILES,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Build the distance table for every ordered pair of distinct stored stations, sorted by id.

    The table is quadratic in the number of stations. Only jobs that publish it should build it;
    other jobs can get the same distances from ``add_route_distance``.
    """
    return _cross_join_stations(stations, stations, pairs_per_task).select(
        *PAIR_KEY, _distance_miles(radius)
    )


def distance_changes(
    distances: DataFrame, old_stations: DataFrame, new_stations: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that sync a distance table with ``new_stations``.

    Only pairs involving an added, moved or removed station are computed.
    """
    position = "struct(station_lat, station_lon)"
    changed_ids = checkpoint_dataframe(
        old_stations.selectExpr("station_id", f"{position} AS before")
        .join(
            new_stations.selectExpr("station_id", f"{position} AS after"),
            "station_id",
            "full",
        )
        .filter("NOT before <=> after")
        .selectExpr("station_id")
    )
    changed_ids = broadcast_if_small(changed_ids)
    stale = distances.withColumnRenamed("distance_miles", "old_miles")
    for key_col in PAIR_KEY:
        change_flags = changed_ids.selectExpr(
            f"station_id AS {key_col}", f"true AS {key_col}_altered"
        )
        stale = stale.join(change_flags, key_col, "left")
    stale = stale.filter("from_station_altered OR to_station_altered")

    outbound_pairs = _cross_join_stations(
        new_stations.join(changed_ids, "station_id", "semi"), new_stations
    )
    both_directions = """
        inline(array(struct(from_station, to_station),
                     struct(to_station AS from_station, from_station AS to_station)))
    """
    recomputed = outbound_pairs.select(
        expr(both_directions), _distance_miles()
    ).dropDuplicates(list(PAIR_KEY))
    return stale.join(recomputed, list(PAIR_KEY), "full").selectExpr(
        *PAIR_KEY,
        """CASE WHEN old_miles IS NULL THEN 'insert'
                WHEN distance_miles IS NULL THEN 'delete'
                ELSE 'update' END AS outcome""",
        "old_miles",
        "distance_miles AS new_miles",
    )


def apply_distance_changes(distances: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``distance_changes`` to a distance table."""
    upserts = changes.filter("outcome != 'delete'").selectExpr(
        *PAIR_KEY, "new_miles AS distance_miles"
    )
    return distances.join(changes, list(PAIR_KEY), "left_anti").unionByName(upserts)


def add_route_distance(
    df: DataFrame,
    stations: DataFrame,
    ends: Sequence[str] = ROUTE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Add ``distance_miles`` between the two station columns in ``ends``, as in the distance table.

    Joins both endpoints to the stored stations, which stay small long after the table of pairs has
    grown too large to broadcast. Round trips and rows with an unknown station have no distance:
    they are dropped, or kept with a null when ``how="left"``.
    """
    from_col, to_col = ends
    positions = broadcast_if_small(
        stations.selectExpr("station_id", "station_lat", "station_lon")
    )
    with_coords = df.join(
        positions.toDF(from_col, "from_lat", "from_lon"), from_col, how
    ).join(positions.toDF(to_col, "to_lat", "to_lon"), to_col, how)
    is_one_way = expr(f"{from_col} != {to_col}")
    if how == "inner":
        with_distance = with_coords.filter(is_one_way).withColumn(
            "distance_miles", _distance_miles()
        )
    else:
        with_distance = with_coords.withColumn(
            "distance_miles", when(is_one_way, _distance_miles())
        )
    return with_distance.selectExpr(*df.columns, "distance_miles")


def trips_with_distance(trips: DataFrame, distances: DataFrame) -> DataFrame:
    """Inner join trips to the stored distance table by route, adding ``distance_miles``.

    If the table is too large to broadcast, skewed routes are salted by bike and start time.
    """
    route_distances = distances.withColumnsRenamed(dict(zip(PAIR_KEY, ROUTE_COLUMNS)))
    joined = lookup_join(
        trips, route_distances, ROUTE_COLUMNS, spread_by=["bike_id", "start_time"]
    )
    return joined.selectExpr(*trips.columns, "distance_miles")


def add_speed(trips: DataFrame) -> DataFrame:
    """Add ``mph``, the straight-line speed of trips that have a distance."""
    return trips.selectExpr(
        "*", "try_divide(double(distance_miles) * 3600, trip_duration_sec) AS mph"
    )


def _cross_join_stations(
    origins: DataFrame, destinations: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Partition origins into consecutive ranges and join each to a replica of the destinations.

    Only stations are shuffled. Pairs are generated in the task that writes them, already in order.
    """
    num_origins = origins.count()
    num_destinations = num_origins if destinations is origins else destinations.count()
    stripe_size = max(1, pairs_per_task // max(1, num_destinations))
    num_stripes = max(1, math.ceil(num_origins / stripe_size))

    def partition_by_stripe(
        stations: DataFrame, prefix: str, stripe_expr: str
    ) -> DataFrame:
        return stations.selectExpr(
            f"station_id AS {prefix}_station",
            f"station_lat AS {prefix}_lat",
            f"station_lon AS {prefix}_lon",
            f"{stripe_expr} AS stripe",
        ).repartitionById(num_stripes, "stripe")

    numbered = number_rows(origins, ["station_id"], "place")
    partitioned_origins = partition_by_stripe(
        numbered, "from", f"int((place - 1) div {stripe_size})"
    )
    replicated_destinations = partition_by_stripe(
        destinations, "to", f"explode(sequence(0, {num_stripes - 1}))"
    )
    return (
        partitioned_origins.hint("shuffle_hash")
        .join(replicated_destinations, "stripe")
        .filter("from_station != to_station")
        .sortWithinPartitions(*PAIR_KEY)
    )


def _distance_miles(radius: float = EARTH_RADIUS_MILES) -> Column:
    miles = great_circle_miles("from_lat", "from_lon", "to_lat", "to_lon", radius)
    return miles.alias("distance_miles")
