"""Iterative algorithms on the route graph: PageRank and single-source shortest paths.

Each iteration joins the per-station state to the edges and aggregates by destination. Every station
has a self-loop, flagged ``stays``, which keeps it in the result and carries its previous value.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ridelake.operators.stacking import union_by_name
from ridelake.runtime.scratch import checkpoint_dataframe

DAMPING_FACTOR = 0.85
RELATIVE_ERROR = 0.00005

_STEPS_PER_CHECKPOINT = 6


def station_flow_rank(
    routes: DataFrame,
    damping: float = DAMPING_FACTOR,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Compute each station's PageRank ``score`` from ``route_counts`` rows. Scores sum to 1.

    With probability ``damping`` a bike follows one of its station's outgoing trips; otherwise, or
    if there is none, it teleports to a random station. Up to scale, the scores therefore solve
    ``score = teleport + damping * inflow`` for one ``teleport`` term shared by all stations. A
    score's relative error is at most the relative spread of the terms implied by the current scores.

    Over-relaxation converges much faster when traffic is bidirectional, as it nearly always is. If
    it falls behind the rate plain iteration guarantees, as on one-way cycles, it is switched off.
    """
    share_expr = (
        "no_trips / sum(no_trips) OVER (PARTITION BY start_station_id) AS share"
    )
    edges = _add_self_loops(
        checkpoint_dataframe(routes.selectExpr("*", share_expr)), "0D AS share"
    )
    scores = edges.filter("stays").selectExpr(
        "station_id", "1D AS score", "1D AS previous"
    )
    teleport, relaxation, prev_spread = (
        1 - damping,
        2 / (1 + math.sqrt(1 - damping**2)),
        math.inf,
    )

    def update_scores(messages: DataFrame) -> DataFrame:
        inflow = f"{damping}D * sum(share * score)"
        prev_score = "sum(if(stays, previous, 0))"
        return messages.groupBy(expr("end_station_id AS station_id")).agg(
            expr(
                f"{prev_score} + {relaxation!r}D * ({teleport!r}D + {inflow} - {prev_score}) AS score"
            ),
            expr("sum(if(stays, score, 0)) AS previous"),
            expr(f"sum(if(stays, score, 0)) - {inflow} AS implied_jump"),
        )

    while True:
        scores = _run_iterations(scores, edges, update_scores)
        [(min_teleport, max_teleport, teleport, total)] = scores.selectExpr(
            "min(implied_jump)",
            "max(implied_jump)",
            "avg(implied_jump)",
            "sum(previous)",
        ).collect()
        if (
            total is None
            or (spread := max_teleport - min_teleport) <= relative_error * min_teleport
        ):
            return scores.selectExpr(
                "station_id", f"previous / {total or 1!r}D AS score"
            )
        if spread > prev_spread * damping**_STEPS_PER_CHECKPOINT:
            relaxation = 1.0
        teleport, prev_spread = abs(teleport), spread


def fastest_paths_from_hub(travel_times: DataFrame) -> DataFrame:
    """Compute the shortest path from the busiest start station to every other station.

    Takes ``route_travel_times`` rows and weights each route by its median duration. Returns
    ``hub_id``, the minimum ``total_sec`` and the fewest ``no_legs`` at that cost. The last two are
    null for unreachable stations.
    """
    routes = checkpoint_dataframe(
        travel_times.filter("start_station_id != end_station_id")
    )
    departures = routes.groupBy("start_station_id").agg(
        expr("sum(no_trips) AS no_trips")
    )
    busiest = departures.orderBy(desc("no_trips"), "start_station_id").first()
    hub_expr = f"int({busiest.start_station_id if busiest else 'NULL'})"
    edges = _add_self_loops(routes, "0 AS median_sec")
    stations = edges.filter("stays").selectExpr("station_id", f"{hub_expr} AS hub_id")

    def relax_edges(messages: DataFrame) -> DataFrame:
        path = "struct(total_sec + median_sec AS total_sec, no_legs + int(NOT stays) AS no_legs)"
        return (
            messages.filter("stays OR improved")
            .groupBy(expr("end_station_id AS station_id"))
            .agg(expr(f"min(struct({path} AS path, NOT stays AS improved)) AS best"))
            .selectExpr("station_id", "best.path.*", "best.improved")
        )

    reached = stations.filter("station_id = hub_id").selectExpr(
        "station_id", "0L AS total_sec", "0 AS no_legs", "true AS improved"
    )
    while True:
        reached = _run_iterations(reached, edges, relax_edges)
        if reached.filter("improved").isEmpty():
            return stations.join(reached.drop("improved"), "station_id", "left")


def _add_self_loops(routes: DataFrame, *self_loop_exprs: str) -> DataFrame:
    """Add a self-loop for each station and rename ``start_station_id`` to ``station_id``."""
    endpoints = routes.selectExpr(
        "explode(array(start_station_id, end_station_id)) AS station_id"
    )
    self_loops = endpoints.distinct().selectExpr(
        "station_id", "station_id AS end_station_id", "true AS stays", *self_loop_exprs
    )
    edges = routes.withColumnRenamed("start_station_id", "station_id")
    return union_by_name(
        [edges.selectExpr("*", "false AS stays"), checkpoint_dataframe(self_loops)]
    )


def _run_iterations(
    state: DataFrame, edges: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run several iterations in one job so they reuse one shuffle of the edges, then checkpoint."""
    for _ in range(_STEPS_PER_CHECKPOINT):
        state = update_fn(edges.join(state.hint("shuffle_hash"), "station_id"))
    return checkpoint_dataframe(state)
