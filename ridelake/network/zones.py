"""Community detection for service zones: groups of stations that contain most of their own trips.

The Louvain method (Blondel et al., 2008) increases modularity by moving single nodes between zones,
then contracting each zone to a node and repeating. Here each sweep uses joins and aggregations: all
nodes compute their best zone in parallel, and a random fraction of them moves. Concurrent moves can
conflict, so a sweep that fails to improve modularity is discarded and retried at half the fraction.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from ridelake.network.components import connected_components
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import (
    checkpoint_dataframe,
    scratch_folder,
    materialize_to_parquet,
)

# Stop sweeping once the total expected modularity gain falls below this threshold.
_MIN_MODULARITY_GAIN = 0.004
_INITIAL_MOVE_FRACTION = 0.85

# A singleton node may only join a zone of higher volume (ties broken by hash), or two singletons
# would just swap zones.
_CAN_JOIN_ZONE = """own_volume > degree OR volume > degree
    OR (volume = degree AND xxhash64(choice) >= xxhash64(zone))"""


def station_communities(routes: DataFrame) -> DataFrame:
    """Cluster stations into high-modularity zones, treating ``route_counts`` rows as undirected.

    Returns each station's ``no_trips`` to and from other stations and its ``zone_id``, the minimum
    station id in the zone. Every zone is a connected subgraph.
    """
    both_directions = """
        inline(array(struct(start_station_id AS node, end_station_id AS neighbour),
                     struct(end_station_id AS node, start_station_id AS neighbour)))
    """
    edges = routes.filter("start_station_id != end_station_id").selectExpr(
        both_directions, "no_trips"
    )
    with scratch_folder(routes.sparkSession) as working:
        graph = _Graph(edges, working)
        intra_zone_edges = graph.labelled(graph.best_zoning().nodes).selectExpr(
            "node", "if(zone = neighbour_zone, neighbour, node) AS neighbour"
        )
        zones = graph.degrees.join(connected_components(intra_zone_edges), "node")
        return checkpoint_dataframe(zones.toDF("station_id", "no_trips", "zone_id"))


class _ZoneAssignment(NamedTuple):
    """Each node's current ``zone`` and preferred zone (``wish``), with the overall modularity.

    ``promise`` is the estimated modularity gain from moving every node to its preferred zone.
    """

    nodes: DataFrame
    modularity: float
    promise: float


class _Graph:
    """An undirected graph, each edge stored in both directions as ``node, neighbour, weight``."""

    def __init__(self, edges: DataFrame, working: Location) -> None:
        self.working = working
        grouped_edges = edges.toDF("node", "neighbour", "weight").groupBy(
            "node", "neighbour"
        )
        self.edges = materialize_to_parquet(
            grouped_edges.agg(expr("sum(weight) AS weight")), working
        )
        degrees = self.edges.groupBy("node").agg(expr("sum(weight) AS degree"))
        self.degrees = materialize_to_parquet(degrees, working)
        [(self.weight,)] = self.degrees.selectExpr("coalesce(sum(degree), 1)").collect()

    def best_zoning(self) -> _ZoneAssignment:
        """Run local moves, merge zones by recursing on the contracted graph, then refine."""
        singletons = self._assessed(self.degrees.withColumn("zone", col("node")))
        moved = self._swept(singletons)
        if moved.modularity < singletons.modularity + _MIN_MODULARITY_GAIN:
            return moved
        zone_edges = self.labelled(moved.nodes).selectExpr(
            "zone", "neighbour_zone", "weight"
        )
        merged = _Graph(zone_edges, self.working).best_zoning()
        if merged.modularity < moved.modularity + _MIN_MODULARITY_GAIN:
            return moved
        parents = merged.nodes.selectExpr("node AS zone", "zone AS parent")
        reassigned = moved.nodes.join(parents, "zone").selectExpr(
            "node", "degree", "parent AS zone"
        )
        return self._swept(self._assessed(reassigned))

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """Return the edges labelled with the zones of both endpoints."""
        zones = nodes.selectExpr("node", "zone")
        return self.edges.join(zones, "node").join(
            zones.toDF("neighbour", "neighbour_zone"), "neighbour"
        )

    def _swept(self, best: _ZoneAssignment) -> _ZoneAssignment:
        move_fraction = _INITIAL_MOVE_FRACTION
        for sweep in itertools.count():
            if move_fraction * best.promise < _MIN_MODULARITY_GAIN:
                return best
            should_move = (
                f"pmod(xxhash64({sweep}, node), 1000000) < {1000000 * move_fraction}"
            )
            zone_expr = f"if({should_move}, wish, zone) AS zone"
            candidate = self._assessed(
                best.nodes.selectExpr("node", "degree", zone_expr)
            )
            if candidate.modularity > best.modularity + _MIN_MODULARITY_GAIN / 100:
                best = candidate
                move_fraction = min(_INITIAL_MOVE_FRACTION, 1.5 * move_fraction)
            else:
                move_fraction /= 2

    def _assessed(self, nodes: DataFrame) -> _ZoneAssignment:
        """Score each node's current and adjacent zones, pick the best, and compute modularity.

        Edge weights per node and zone, and zone volumes, are partially aggregated before shuffling.
        """
        volumes = nodes.groupBy("zone").agg(expr("sum(degree) AS own_volume"))
        neighbour_zones = nodes.selectExpr("node AS neighbour", "zone AS choice")
        self_loops = neighbour_zones.selectExpr(
            "*", "neighbour AS node", "0L AS weight"
        )
        degree_share = f"degree / {self.weight}"
        best_moves = (
            self.edges.join(neighbour_zones, "neighbour")
            .unionByName(self_loops)
            .groupBy("node", "choice")
            .agg(
                expr("sum(weight) AS weight"),
                expr("sum(if(node = neighbour, 0, weight)) AS pull"),
            )
            .join(volumes.toDF("choice", "volume"), "choice")
            .join(nodes.join(volumes, "zone"), "node")
            .filter(_CAN_JOIN_ZONE)
            .selectExpr(
                "*",
                f"pull - {degree_share} * (volume - if(choice = zone, degree, 0)) worth",
            )
            .groupBy("node", "degree", "zone")
            .agg(
                expr("max_by(choice, struct(worth, choice = zone, choice)) AS wish"),
                expr("max(worth) - sum(if(choice = zone, worth, 0)) AS gain"),
                expr(
                    f"sum(if(choice = zone, weight - {degree_share} * volume, 0)) AS excess"
                ),
            )
        )
        observation = Observation()
        terms = {"modularity": "excess", "promise": "2 * gain"}
        metrics = [
            expr(f"coalesce(sum({term}), 0) / {self.weight} AS {name}")
            for name, term in terms.items()
        ]
        return _ZoneAssignment(
            materialize_to_parquet(
                best_moves.observe(observation, *metrics), self.working
            ),
            **observation.get,
        )
