"""Tests for incremental loads: out-of-order batches, idempotency and failure recovery."""

import itertools

import pytest

from ridelake.operators.distances import station_distances
from ridelake.operators.stations import build_inlier_stations
from ridelake.plans import refresh
from ridelake.plans.corrections import CorrectedTrips
from ridelake.plans.staging import IncrementalStaging
from ridelake.runtime.location import Location
from ridelake.schemas import STATION_DISTANCES
from ridelake.sources.csv_folder import CsvFolder
from tests.support import (
    HEADER,
    csv_line,
    make_redeliveries_df,
    make_trip,
    staged,
    make_staged_row,
    make_station_fields,
    values,
    write_lines,
)


def test_interrupted_load_retries_without_data_loss_or_duplicates(
    spark, tmp_path, warehouse, stop_before
):
    def add_input_file(bike_id: int) -> CsvFolder:
        lines = [HEADER, csv_line(make_staged_row(bike_id=bike_id)), "cut,off"]
        write_lines(tmp_path / "input" / f"{bike_id}.csv", lines)
        return CsvFolder.listed(Location(spark, str(tmp_path / "input")))

    staging = IncrementalStaging(warehouse)
    staging.append_new_files(add_input_file(1))
    initial_files = set(staging.read().inputFiles())
    with stop_before("loaded_files"):
        staging.append_new_files(add_input_file(2))
    assert values(staging.read(), "bike_id") == ["1"]
    staging.append_new_files(add_input_file(3))
    staging.append_new_files(add_input_file(3))
    assert values(staging.read(), "bike_id", "load_no") == [
        ("1", 1),
        ("2", 2),
        ("3", 2),
    ]
    assert values(staging.rejected_records(), "file_name") == [
        "1.csv",
        "2.csv",
        "3.csv",
    ]
    assert initial_files < set(staging.read().inputFiles())


def test_keeps_latest_delivery_per_file(spark, warehouse, stop_before):
    def make_rows(file_name: str, *bike_ids: int) -> list[dict]:
        return [
            make_staged_row(file_name=file_name, bike_id=bike_id)
            for bike_id in bike_ids
        ]

    staging = IncrementalStaging(warehouse)
    staging.load_rows(staged(spark, make_rows("a", 1, 2) + make_rows("A", 3)))
    newer_df = make_redeliveries_df(spark, make_rows("a", 4, 4), "2020-12-01")
    older_df = make_redeliveries_df(
        spark, make_rows("a", 5) + make_rows("b", 6), "2020-11-01"
    )
    with stop_before("loaded_files"):
        staging.replace_redelivered_files(newer_df)
    assert values(staging.read(), "int(bike_id)") == [1, 2, 3]
    for batch_df in (newer_df, older_df, newer_df):
        staging.replace_redelivered_files(batch_df)
    assert values(staging.read(), "int(bike_id)") == [3, 4, 4, 6]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_corrections_merge_in_any_order(spark, warehouse, stop_before, order):
    def make_rows(*bike_durations: tuple) -> list[dict]:
        return [
            make_staged_row(bike_id=bike_id, trip_duration=seconds)
            for bike_id, seconds in bike_durations
        ]

    batches = [
        make_redeliveries_df(
            spark, make_rows((2, 300), (3, 300), (None, 2)), "2020-11-01"
        ),
        make_redeliveries_df(
            spark, make_rows((2, None), (3, 500), (3, None), (3, 400)), "2020-12-01"
        ),
    ]
    trips = CorrectedTrips(warehouse)
    trips.load(staged(spark, make_rows((1, 200), (1, 100), (2, 100), (None, 1))))
    with stop_before("corrected_trips"):
        trips.merge(batches[0])
    assert values(trips.read(), "trip_duration_sec") == [100, 100]
    for index in order:
        trips.merge(batches[index])
    merged = values(trips.read(), "bike_id", "trip_duration_sec", "outcome")
    assert merged == [(1, 100, "kept"), (2, None, "replaced"), (3, 400, "inserted")]
    assert values(trips.unidentified(), "trip_duration_sec") == [1, 2]


@pytest.mark.parametrize("stop_at", ["station_distances", "inlier_stations"])
def test_incremental_distance_refresh_matches_full_rebuild(
    spark, warehouse, stop_before, stop_at
):
    old_rows = [
        make_trip(1, "2020-01-01", 600, *route)
        for route in itertools.pairwise([1, 2, 3, 6, 7, 8])
    ]
    new_rows = [
        make_staged_row(
            **make_station_fields("start", 9, 40.76, -73.995),
            **make_station_fields("end", 2, 40.7601, -74),
        ),
        make_staged_row(
            **make_station_fields("start", 1, name="Zebra"),
            **make_station_fields("end", 8, 45, -73.99),
        ),
    ]
    refresh.store_catalog(staged(spark, old_rows), warehouse)
    refresh.store_catalog_distances(warehouse)
    upserted_df = refresh.upsert_catalog(staged(spark, new_rows), warehouse).filter(
        "outcome != 'same'"
    )
    assert dict(values(upserted_df, "station_id", "outcome")) == {
        1: "changed",
        2: "changed",
        8: "changed",
        9: "new",
    }
    with stop_before(stop_at):
        refresh.refresh_distances(warehouse)
    changes_df = refresh.refresh_distances(warehouse)
    assert all(
        {2, 8, 9} & set(pair)
        for pair in values(changes_df, "from_station", "to_station")
    )
    rebuilt_df = station_distances(
        build_inlier_stations(staged(spark, old_rows + new_rows))
    )
    assert values(warehouse.table(STATION_DISTANCES).read()) == values(rebuilt_df)


def test_restated_report_drops_stale_groups(spark, warehouse):
    refresh.store_monthly_report(
        staged(spark, [make_staged_row(), make_staged_row(gender=None)]), warehouse
    )
    diff_df = refresh.restate_monthly_report(
        staged(spark, [make_staged_row(gender=None)] * 2), warehouse
    )
    assert values(diff_df, "gender", "old_trips", "new_trips") == [
        ("Male", 1, 0),
        (None, 1, 2),
    ]
    assert (warehouse.exports / "trips_by_month.csv").read_text().splitlines()[1:] == [
        "202001,7th yr Jun 2019 - May 2020,Subscriber,,2"
    ]
