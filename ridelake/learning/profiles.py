"""Cluster stations by their hourly departure profiles.

Uses k-means weighted by trip count, with k-means++ initialization (Arthur and Vassilvitskii, 2007).
A single run can converge to a poor local optimum, so multiple restarts are batched into each Spark
job. Only cluster centres and their summary statistics are collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.literals import array_literal
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import TableSpec

CLUSTER_CENTRES = TableSpec("cluster_centres", "cluster_no int, centre array<double>")

HOURS = 24

# Convergence tolerance: stop when an iteration reduces the best cost by less than this fraction.
_MIN_IMPROVEMENT = 0.005

Centres = list[list[float]]


class ClusteringResult(NamedTuple):
    """Each station's ``cluster_no`` and ``squared_distance``, and each cluster's ``centre``."""

    stations: DataFrame
    centres: DataFrame


class _KMeansState(NamedTuple):
    """One iteration's total cost, assignment centres (``around``) and updated centres (``means``)."""

    cost: float
    around: Centres
    means: Centres


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each start station's ``no_trips`` and ``profile``, the share of its trips per hour."""
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(HOURS)
    )
    return (
        trips.filter("start_station_id IS NOT NULL")
        .groupBy(
            expr("start_station_id AS station_id"), expr("hour(start_time) AS hour")
        )
        .count()
        .groupBy("station_id")
        .agg(expr("sum(count) AS no_trips"), expr(f"array({shares}) AS profile"))
    )


def cluster_station_profiles(
    trips: DataFrame, k: int = 4, num_restarts: int = 24, seed: int = 0
) -> ClusteringResult:
    """Group start stations into ``k`` non-empty clusters, or one per distinct profile if fewer."""
    profiles = checkpoint_dataframe(hourly_profiles(trips))
    centres_by_restart = _init_centres(profiles, k, num_restarts, seed)
    best = _KMeansState(math.inf, [], [])
    while states := _run_lloyd_step(profiles, centres_by_restart):
        previous_best, best = best, min(best, *states)
        if best.cost >= (1 - _MIN_IMPROVEMENT) * previous_best.cost:
            break
        centres_by_restart = [state.means for state in states]

    means = array_literal(best.means, "array<double>")
    distance = _squared_distance(f"{means}[cluster_no]")
    stations = _nearest(profiles, [best.around]).selectExpr(
        "station_id", "no_trips", "cluster_no", f"{distance} AS squared_distance"
    )
    centres = trips.sparkSession.sql(
        f"SELECT posexplode({means}) AS (cluster_no, centre)"
    )
    return ClusteringResult(stations, centres)


def _init_centres(
    profiles: DataFrame, k: int, num_restarts: int, seed: int
) -> list[Centres]:
    """Sample the initial centres for each restart with k-means++.

    A station's weight is its trip count times its squared distance to the nearest chosen centre.
    Taking the minimum of exponential variates divided by their weights gives a weighted sample
    without computing the total weight.
    """
    centres_by_restart: list[Centres] = [[] for _ in range(num_restarts)]
    for centre_index in range(k):
        random_bits = f"shiftrightunsigned(xxhash64({seed}, {centre_index}, start_no, station_id), 11)"
        sampling_key = (
            f"-ln(({random_bits} + 1) / {2**53}) / no_trips / coalesce(distance, 1)"
        )
        sampled = (
            _nearest(profiles, centres_by_restart)
            .filter("NOT distance <=> 0")
            .groupBy("start_no")
            .agg(expr(f"min_by(profile, {sampling_key})"))
        )
        for restart_index, profile in sampled.collect():
            centres_by_restart[restart_index].append(profile)
    return centres_by_restart


def _run_lloyd_step(
    profiles: DataFrame, centres_by_restart: list[Centres]
) -> list[_KMeansState]:
    """Run one iteration of Lloyd's algorithm per restart, dropping any with an empty cluster."""
    means = ", ".join(
        f"sum(no_trips * profile[{hour}]) / sum(no_trips)" for hour in range(HOURS)
    )
    cluster_stats = (
        _nearest(profiles, centres_by_restart)
        .groupBy("start_no", "cluster_no")
        .agg(
            expr("sum(no_trips) AS weight"),
            expr("sum(no_trips * distance) AS cost"),
            expr(f"array({means}) AS mean"),
        )
        .collect()
    )
    states = []
    for restart_index, centres in enumerate(centres_by_restart):
        clusters = sorted(row for row in cluster_stats if row.start_no == restart_index)
        if clusters and len(clusters) == len(centres):
            # Moving a centre to the cluster mean reduces the cost by weight times squared shift.
            squared_shifts = np.square(
                np.subtract([row.mean for row in clusters], centres)
            ).sum(axis=1)
            cost = sum(
                row.cost - row.weight * squared_shift
                for row, squared_shift in zip(clusters, squared_shifts)
            )
            states.append(
                _KMeansState(max(cost, 0), centres, [row.mean for row in clusters])
            )
    return states


def _nearest(profiles: DataFrame, centres_by_restart: list[Centres]) -> DataFrame:
    """Return the nearest ``cluster_no`` and its squared ``distance`` per station and restart."""
    all_centres = array_literal(centres_by_restart, "array<array<double>>")
    distances = f"transform(centres, centre -> {_squared_distance('centre')})"
    return (
        profiles.selectExpr("*", f"posexplode({all_centres}) AS (start_no, centres)")
        .selectExpr("*", f"{distances} AS distances")
        .selectExpr(
            *profiles.columns,
            "start_no",
            "array_min(distances) AS distance",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        )
    )


def _squared_distance(centre: str) -> str:
    squared_diffs = (
        f"zip_with(profile, {centre}, (own, other) -> (own - other) * (own - other))"
    )
    return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
