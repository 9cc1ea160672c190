"""Compare graph jobs with brute-force results on sample data, edge cases and small adversarial graphs."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ridelake.network import proximity, rebalancing, recovery, transport, walks, zones
from ridelake.network.components import connected_components
from ridelake.operators.distances import station_distances
from ridelake.queries import network
from ridelake.queries.stations_sql import STATION_DISTANCES
from ridelake.queries.traffic_sql import TRIPS_WITH_DISTANCE
from ridelake.queries.trips_sql import CLEAN_TRIPS
from ridelake.schemas import ROUTE_COLUMNS
from tests import brute_force
from tests.support import (
    run_sql_to_pandas,
    staged,
    make_staged_row,
    make_stations_df,
    to_pandas,
    values,
)

ROUTES_DDL = "start_station_id int, end_station_id int, no_trips bigint"


def build_trip_matrix(trips: pd.DataFrame) -> pd.DataFrame:
    routes = trips[list(ROUTE_COLUMNS)].dropna().astype(int)
    ids = np.unique(routes)
    counts = pd.crosstab(*(routes[column] for column in ROUTE_COLUMNS))
    return counts.reindex(index=ids, columns=ids, fill_value=0)


def assert_near_optimal_zones(result: pd.DataFrame, trips: pd.DataFrame) -> None:
    counts = build_trip_matrix(
        trips[trips["start_station_id"] != trips["end_station_id"]]
    )
    weights = (counts + counts.T).to_numpy()
    result = result.sort_values("station_id")
    ids = list(result["station_id"])
    zone_ids = result["zone_id"].to_numpy()
    assert ids == list(counts.index)
    assert list(result["no_trips"]) == list(weights.sum(axis=1))
    intra_zone_edges = np.argwhere(
        (weights + np.eye(len(ids)) > 0) & (zone_ids[:, None] == zone_ids)
    )
    assert brute_force.components(
        [(ids[a], ids[b]) for a, b in intra_zone_edges]
    ) == dict(zip(ids, zone_ids))
    best_known_modularity = brute_force.annealed_modularity(weights)
    assert brute_force.modularity(weights, zone_ids) > best_known_modularity - 0.02


def test_nearest_stations_handles_dense_clusters_grids_and_antimeridian(spark):
    rng = random.Random(3)
    positions = [(40.7, -74.0)] * 9
    positions += [(40.7 + n / 1e4, -74 + m / 1e4) for n in range(5) for m in range(5)]
    positions += [(rng.gauss(40.7, 0.05), rng.gauss(-74, 0.05)) for _ in range(40)]
    positions += [
        (0, 179.999),
        (0, -179.999),
        (89.9999, 0),
        (89.9999, 180),
        (-33, 151),
        (400, 700),
    ]
    stations = make_stations_df(spark, positions)
    pairs = to_pandas(station_distances(stations)).sort_values(
        ["distance_miles", "to_station"]
    )
    pairs.insert(1, "place", pairs.groupby("from_station").cumcount() + 1)
    expected = sorted(pairs[pairs["place"] <= 5].itertuples(index=False, name=None))
    assert values(proximity.nearest_stations(stations)) == expected


def test_nearest_stations_returns_all_neighbours_when_fewer_than_k(spark):
    stations = make_stations_df(spark, [(40.75, -74), (40.76, -74), (-40, 100)])
    neighbours = values(
        proximity.nearest_stations(stations),
        "station_id",
        "neighbour_no",
        "neighbour_id",
    )
    assert neighbours == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]


def test_site_grouping_is_transitive(spark):
    chain = [(40.7 + 0.0007 * step, -74) for step in (3, 0, 1, 2, 2)]
    stations = make_stations_df(spark, [(40.7029, -74), *chain])
    trips = spark.createDataFrame(
        [(3,), (3,), (6,), (99,), (None,)], "start_station_id int"
    )
    chain_rows = [(station_id, 2, 5, 3) for station_id in range(2, 7)]
    assert values(proximity.group_stations_into_sites(stations, trips)) == [
        (1, 1, 1, 0),
        *chain_rows,
    ]


def test_connected_components_on_long_path_star_and_isolated_node(spark):
    nodes = random.Random(5).sample(range(-500, 500), 261)
    edges = list(zip(nodes[:199], nodes[1:200])) + [
        (nodes[200], leaf) for leaf in nodes[201:260]
    ]
    edges += [(dst, src) for src, dst in edges] + [(nodes[260], nodes[260])]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert values(components_df, "node", "component") == sorted(
        brute_force.components(edges).items()
    )


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    counts = build_trip_matrix(run_sql_to_pandas(CLEAN_TRIPS, data_dir))
    expected = dict(
        zip(counts.index, brute_force.stationary_distribution(counts.to_numpy()))
    )
    scores = dict(values(network.station_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "routes",
    [
        [(0, 1, 5), (1, 0, 1), (2, 0, 1), (2, 3, 9), (4, 4, 1), (5, 4, 1), (6, 5, 1)],
        [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 0, 1), (4, 0, 1), (5, 0, 1), (6, 5, 1)],
    ],
    ids=["dead end and trap", "one-way loop"],
)
def test_flow_rank_converges_on_slow_mixing_graphs(spark, routes):
    counts = np.zeros((7, 7))
    for start, end, trip_count in routes:
        counts[start, end] = trip_count
    scores = dict(
        values(walks.station_flow_rank(spark.createDataFrame(routes, ROUTES_DDL)))
    )
    expected = dict(enumerate(brute_force.stationary_distribution(counts)))
    assert scores == pytest.approx(expected, rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)


def test_fastest_paths_have_no_hop_limit_and_prefer_fewer_hops(spark):
    chain = [(station_id, station_id + 1, 1, 10) for station_id in range(1, 16)]
    extra_edges = [(1, 3, 1, 20), (1, 16, 1, 151), (99, 1, 3, 10), (5, 5, 1000, 10)]
    routes = spark.createDataFrame(chain + extra_edges, f"{ROUTES_DDL}, median_sec int")
    chain_paths = [
        (n, 1, 10 * (n - 1), n - 1 if n < 3 else n - 2) for n in range(1, 17)
    ]
    assert values(walks.fastest_paths_from_hub(routes)) == [
        *chain_paths,
        (99, 1, None, None),
    ]


def test_zones_are_connected_with_near_optimal_modularity(spark, data_dir):
    result = to_pandas(network.station_communities(spark, data_dir))
    assert_near_optimal_zones(result, run_sql_to_pandas(CLEAN_TRIPS, data_dir))


@pytest.mark.parametrize(
    "rides",
    [
        [(1, 2)],
        [(0, leaf) for leaf in range(1, 30)],
        [(n, (n + 1) % 40) for n in range(40)],
        [(a, b) for a in range(6) for b in range(6, 12)],
    ],
    ids=["pair", "star", "ring", "two sides"],
)
def test_zones_converge_where_synchronous_updates_would_oscillate(spark, rides):
    result = zones.station_communities(
        spark.createDataFrame([(*r, 1) for r in rides], ROUTES_DDL)
    )
    assert_near_optimal_zones(
        to_pandas(result), pd.DataFrame(rides, columns=ROUTE_COLUMNS)
    )


def test_rebalancing_balances_each_month_at_near_minimum_cost(spark, data_dir):
    miles = run_sql_to_pandas(STATION_DISTANCES, data_dir).set_index(
        ["from_station", "to_station"]
    )
    miles = miles["distance_miles"].astype(float).unstack()
    transfers = to_pandas(network.rebalancing_plan(spark, data_dir))
    assert not transfers.duplicated(["period", "from_station", "to_station"]).any()
    for period, trips in run_sql_to_pandas(TRIPS_WITH_DISTANCE, data_dir).groupby(
        "period"
    ):
        departures, arrivals = (Counter(trips[column]) for column in ROUTE_COLUMNS)
        surplus, deficit = arrivals - departures, departures - arrivals
        sent, received, cost = Counter(), Counter(), 0
        for row in transfers[transfers["period"] == period].itertuples():
            assert row.no_bikes > 0
            assert (
                float(row.distance_miles) == miles.at[row.from_station, row.to_station]
            )
            sent[row.from_station] += row.no_bikes
            received[row.to_station] += row.no_bikes
            cost += row.no_bikes * float(row.distance_miles)
        assert (sent, received) == (surplus, deficit)
        amounts = [
            np.array(list(counts.values()), dtype=int) for counts in (surplus, deficit)
        ]
        costs = miles.loc[list(surplus), list(deficit)].to_numpy()
        min_cost = brute_force.min_transport_cost(*amounts, costs)
        fits_in_one_tile = len(surplus) + len(deficit) <= rebalancing.TILE_TRANSFERS
        assert cost == pytest.approx(min_cost, rel=1e-4 if fits_in_one_tile else 0.1)


@pytest.mark.parametrize("max_excess", [0.09, 0.01])
def test_tiled_rebalancing_is_complete_and_within_optimality_gap(spark, max_excess):
    rng = random.Random(4)
    positions = [(rng.gauss(40.7, 0.02), rng.gauss(-74, 0.02)) for _ in range(150)]
    stations = make_stations_df(spark, positions)
    rides = [
        (f"20200{n % 2 + 1}", *rng.choices(range(1, 151), k=2)) for n in range(4000)
    ]
    trips = spark.createDataFrame(
        rides, "period string, start_station_id int, end_station_id int"
    )
    untiled = to_pandas(
        rebalancing.plan_rebalancing(trips, stations, tile_transfers=150)
    )
    tiled = to_pandas(
        rebalancing.plan_rebalancing(trips, stations, max_excess, tile_transfers=40)
    )
    assert (tiled["no_bikes"] > 0).all()
    assert not tiled.duplicated(["period", "from_station", "to_station"]).any()
    for column in ("from_station", "to_station"):
        bike_totals = [
            dict(plan.groupby(["period", column])["no_bikes"].sum())
            for plan in (untiled, tiled)
        ]
        assert bike_totals[0] == bike_totals[1]
    min_cost, tiled_cost = (
        (plan["no_bikes"] * plan["distance_miles"].astype(float))
        .groupby(plan["period"])
        .sum()
        for plan in (untiled, tiled)
    )
    assert (tiled_cost <= (1 + max_excess) * min_cost).all()


def test_rebalancing_raises_when_a_month_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(rebalancing, "_MAX_PASSES", 1)
    stations = make_stations_df(
        spark, [(40.7, -74), (40.8, -73.99), (40.8, -74), (40.7, -73.99)]
    )
    rides = [("202001", 3, 1), ("202001", 4, 2)]
    trips = spark.createDataFrame(
        rides, "period string, start_station_id int, end_station_id int"
    )
    with pytest.raises(RuntimeError, match="202001"):
        rebalancing.plan_rebalancing(trips, stations, tile_transfers=1)


def test_missing_station_id_is_recovered_from_coordinates(spark):
    stations = make_stations_df(spark, [(40.7014, -74), (40.7, -74), (40.7, -74)])
    endpoints = [
        ("9", "40.7", "-74"),
        ("NULL", "40.70034", "-74"),
        ("D-12", "40.7007", "-74"),
        (None, "40.6992", "-74"),
        (None, "40.7", "286"),
        (None, "40,7", "-74"),
    ]
    columns = ("end_station_id", "end_station_lat", "end_station_lon")
    rows = [
        make_staged_row(bike_id=n, **dict(zip(columns, endpoint)))
        for n, endpoint in enumerate(endpoints)
    ]
    recovered_df = recovery.recover_trip_stations(staged(spark, rows), stations)
    assert [
        row[1:]
        for row in values(recovered_df, "bike_id", "end_station_id", "end_source")
    ] == [
        (9, "stated"),
        (2, "position"),
        (1, "position"),
        *[(None, "unknown")] * 3,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_transfers_are_optimal_with_ties_and_colocated_stations(seed):
    rng = np.random.default_rng(seed)
    surplus = rng.integers(-6, 7, size=30)
    surplus[0] -= surplus.sum()
    points = rng.integers(4, size=(30, 3)).astype(float)
    balances = pd.DataFrame(points, columns=["x", "y", "z"]).assign(
        station_id=range(30), surplus=surplus, price=0
    )
    plan = transport.plan_transfers(balances, radius=1e6)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    bike_totals = [
        np.bincount(plan[column], plan["no_bikes"], 30)
        for column in ("from_station", "to_station")
    ]
    assert (bike_totals[0] == surplus.clip(0)).all() and (
        bike_totals[1] == (-surplus).clip(0)
    ).all()
    min_cost = brute_force.min_transport_cost(
        surplus[surplus > 0],
        -surplus[surplus < 0],
        distances[np.ix_(surplus > 0, surplus < 0)],
    )
    cost = plan["no_bikes"] @ distances[plan["from_station"], plan["to_station"]]
    assert cost == pytest.approx(min_cost, rel=1e-4)
