"""Unit tests for the station tables."""

import itertools
from decimal import Decimal

import pytest

from ridelake.operators import distances, stations
from ridelake.operators.trips import type_trips
from ridelake.queries.stations import preview_station_tables
from ridelake.queries.stations_sql import INLIER_STATIONS, STATION_DISTANCES
from tests.support import (
    collect_in_order,
    run_sql,
    staged,
    make_staged_row,
    make_station_fields,
    make_stations_df,
    values,
)

CITY_COORDINATES = [(40.70, -74.00), (40.72, -73.99), (40.74, -73.98), (40.76, -73.97)]


def make_station_observation(station_id, name, lat, lon, **overrides):
    start_fields = {
        **make_station_fields("start", station_id, lat, lon),
        "start_station_name": name,
    }
    return make_staged_row(**start_fields, end_station_id="NULL", **overrides)


def test_start_and_end_stations_are_validated_independently(spark):
    rows = [
        make_staged_row(end_station_id="NULL"),
        make_staged_row(
            **make_station_fields("start", 3, "43,61"), **make_station_fields("end", 4)
        ),
        make_staged_row(
            **make_station_fields("start", "5.0", 40, -74),
            **make_station_fields("end", 6, 4075),
        ),
    ]
    assert values(stations.station_catalog(staged(spark, rows)), "station_id") == [1, 4]


def test_variants_are_deduplicated_by_parsed_value(spark):
    rows = [
        make_station_observation("7", "A", "43.5", "-47"),
        make_station_observation("007", "A", "43.500", "-47.0"),
        make_station_observation("7", "A ", "43.5", "-47"),
        make_station_observation("7", None, "43.5", "-47"),
        make_station_observation("8", "B", "43.5", "-47"),
        make_station_observation("8", "B", "43.500000000001", "-47"),
        make_station_observation("9", "C", "43.5", "-47"),
    ]
    variants_df = stations.station_variants(staged(spark, rows))
    assert values(stations.duplicate_station_audit(variants_df)) == [
        (7, 3, 1),
        (8, 2, 2),
    ]
    assert values(
        stations.lookup_stations(variants_df, [9, 9, 10]), "station_name"
    ) == ["C"]


def test_catalog_selects_name_and_coordinates_independently(spark):
    rows = [
        make_station_observation("7", "B", "40.1", "-73.99445"),
        make_station_observation("007", "A", "40.75095", "-73.1"),
    ]
    expected = [(7, "B", Decimal("40.7510"), Decimal("-73.9945"))]
    assert values(stations.station_catalog(staged(spark, rows))) == expected


def test_coordinates_are_rounded_once(spark):
    rows = [make_station_observation("7", "A", "40.00004999999999", "-74")]
    assert values(stations.station_catalog(staged(spark, rows)), "station_lat") == [
        Decimal(40)
    ]


@pytest.mark.parametrize(
    "positions, kept",
    [
        pytest.param([*CITY_COORDINATES, (0, 0)], [1, 2, 3, 4], id="test dock"),
        pytest.param(
            [*CITY_COORDINATES, (0, 0), (45.5, -73.5)],
            [1, 2, 3, 4, 6],
            id="one hides another",
        ),
        pytest.param(
            [(40.7, -74.1)] * 3 + [(40.8, -73.7)],
            [1, 2, 3, 4],
            id="exactly at the limit",
        ),
        pytest.param([(40.7, -74), (40.8, -74)], [], id="no deviation"),
        pytest.param([(40.7, -74)], [], id="alone"),
    ],
)
def test_inlier_stations_filters_by_z_score(spark, positions, kept):
    assert (
        values(
            stations.inlier_stations(make_stations_df(spark, positions)), "station_id"
        )
        == kept
    )


def test_z_scores_use_sample_standard_deviation(spark):
    outliers_df = stations.station_zscores(
        make_stations_df(spark, [*CITY_COORDINATES, (0, 0)])
    ).filter("NOT is_inlier")
    assert values(outliers_df, "z_score_lat", "z_score_lon") == [
        pytest.approx((-1.7889, 1.7889), abs=1e-4)
    ]


@pytest.mark.parametrize("pairs_per_task", [1, 10, 1000])
def test_distance_table_is_complete_sorted_and_symmetric(spark, pairs_per_task):
    distances_df = distances.station_distances(
        make_stations_df(spark, [*CITY_COORDINATES, CITY_COORDINATES[0]]),
        pairs_per_task,
    )
    rows = collect_in_order(distances_df)
    assert [row[:2] for row in rows] == list(itertools.permutations(range(1, 6), 2))
    assert rows == sorted((to_id, from_id, miles) for from_id, to_id, miles in rows)
    assert (1, 5, 0) in rows


def test_computed_route_distances_match_distance_table(spark):
    stations_df = make_stations_df(spark, CITY_COORDINATES)
    station_pairs = itertools.product([1, 2, 3, 99, None], repeat=2)
    trips = spark.createDataFrame(
        station_pairs, "start_station_id int, end_station_id int"
    )
    inner_join_rows = values(distances.add_route_distance(trips, stations_df))
    assert len(inner_join_rows) == 6
    distances_df = distances.station_distances(stations_df)
    assert values(distances.trips_with_distance(trips, distances_df)) == inner_join_rows
    left_join_rows = values(
        distances.add_route_distance(trips, stations_df, how="left")
    )
    assert len(left_join_rows) == 25
    assert [trip for trip in left_join_rows if trip[2] is not None] == inner_join_rows


def test_distances_come_from_lookup_table_with_either_join_strategy(spark, either_join):
    distances_km_df = distances.station_distances(
        make_stations_df(spark, [(0, 0), (0, 1)]), 6378.0
    )
    trips = type_trips(
        staged(spark, [make_staged_row(bike_id=bike_id) for bike_id in range(30)])
    )
    with_distance_df = distances.trips_with_distance(trips, distances_km_df)
    assert values(with_distance_df, "string(distance_miles)") == ["111.31710"] * 30


def test_preview_returns_at_most_100_rows_per_table(spark, data_dir):
    preview_rows = preview_station_tables(spark, data_dir).toArrow().to_pylist()
    sql_by_table = {
        "inlier_stations": INLIER_STATIONS,
        "station_distances": STATION_DISTANCES,
    }
    for name, sql in sql_by_table.items():
        table = run_sql(f"SELECT COLUMNS('^[^z]') FROM ({sql})", data_dir)
        table_preview = [row for row in preview_rows if row["table_name"] == name]
        rows = [
            tuple(row[column] for column in table.column_names) for row in table_preview
        ]
        assert len(rows) == len(set(rows)) == min(100, table.num_rows)
        assert set(rows) <= {tuple(row.values()) for row in table.to_pylist()}


def test_history_ignores_inactive_months_and_treats_reverted_name_as_new_version(spark):
    names_by_month = {
        1: ["A", "A", "typo"],
        4: ["A"],
        5: ["B", None],
        6: [None],
        7: [None],
        8: ["A"],
    }
    rows = [
        make_station_observation(
            "7", name, "40", "-74", start_time=f"2019-{month}-1 9:00"
        )
        for month, names in names_by_month.items()
        for name in names
    ]
    history_df = stations.station_history(staged(spark, rows))
    columns = ("version_no", "station_name", "first_period", "last_period", "is_latest")
    assert values(history_df, *columns) == [
        (1, "A", "201901", "201904", False),
        (2, "B", "201905", "201905", False),
        (3, None, "201906", "201907", False),
        (4, "A", "201908", "201908", True),
    ]
