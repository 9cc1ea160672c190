"""Tests for per-bike trip sequence operators, with and without splitting skewed bike keys."""

from datetime import datetime, timedelta

import pytest

from ridelake.operators import fleet
from ridelake.queries import fleet_sql
from ridelake.sources.inputs import read_raw_trips
from tests.support import (
    assert_same_table,
    get_physical_plan,
    make_trip,
    run_sql,
    staged,
    values,
)


def test_detects_relocation_between_consecutive_legs(spark):
    legs = [
        ("2020-01-31 23:00", 1, 2),
        ("2020-02-01 08:00", 2, 3),
        ("2020-02-01 09:10", 4, 1),
    ]
    rows = [make_trip(1, start, 600, *route) for start, *route in legs * 2] + [
        make_trip(2, "2020-02-01", 60)
    ]
    relocations_df = fleet.bike_relocations(staged(spark, rows))
    assert values(
        relocations_df, "bike_id", "from_station", "to_station", "gap_sec"
    ) == [(1, 3, 4, 3600)]


def test_detects_overlaps_with_non_adjacent_legs(spark):
    legs = [("08:00", 3600), ("08:10", 60), ("08:55", 600), ("09:05", 60)]
    raw_df = staged(
        spark, [make_trip(1, f"2020-01-01 {start}", seconds) for start, seconds in legs]
    )
    assert values(fleet.overlapping_bike_trips(raw_df), "overlap_sec") == [60, 300]


def test_utilisation_merges_overlaps_and_splits_across_months(spark):
    rows = [
        make_trip(1, "2020-01-31 23:00", 29 * 86_400 + 3600),
        make_trip(1, "2020-02-10", 600),
    ]
    assert values(fleet.bike_utilisation(staged(spark, rows))) == [
        (1, "202001", 3600, 1 / (31 * 24)),
        (1, "202002", 29 * 86_400, 1.0),
    ]


@pytest.mark.parametrize("min_heavy_rows", [0, 1000], ids=["sliced", "whole"])
def test_chained_journeys_have_no_length_limit(spark, many_partitions, min_heavy_rows):
    start_times = [
        datetime(2020, 1, 1) + timedelta(seconds=780 * i + i // 100) for i in range(102)
    ]
    rows = [make_trip(1, start, 600, i, i + 1) for i, start in enumerate(start_times)]
    journeys_df = fleet.chained_journeys(
        staged(spark, rows), min_heavy_rows=min_heavy_rows
    )
    actual = values(
        journeys_df, "start_station_id", "end_station_id", "no_legs", "ride_sec"
    )
    assert actual == [(0, 100, 100, 60_000), (100, 102, 2, 1200)]


@pytest.mark.parametrize(
    "name",
    [
        "bike_relocations",
        "overlapping_bike_trips",
        "chained_journeys",
        "bike_utilisation",
    ],
)
def test_splitting_skewed_keys_preserves_results(spark, odd, many_partitions, name):
    result_df = getattr(fleet, name)(read_raw_trips(spark, odd), min_heavy_rows=0)
    assert "slice_no" in get_physical_plan(result_df)
    assert_same_table(
        result_df.toArrow(), run_sql(getattr(fleet_sql, name.upper()), odd)
    )
