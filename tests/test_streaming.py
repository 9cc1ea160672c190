"""Tests for streaming jobs under late data, restarts and mid-batch failures."""

import os
from datetime import datetime

import pytest

from ridelake.queries.streams_sql import STREAM_TRIP_FILES
from ridelake.runtime.location import Location
from ridelake.schemas import TableSpec
from ridelake.sources import feeds
from ridelake.sources.archive import restore_files
from ridelake.sources.csv_folder import watch_csv_folder
from ridelake.sources.feeds import watch_feed
from ridelake.sources.inputs import read_input
from ridelake.streaming import summaries
from ridelake.streaming.backfill import backfill_files
from ridelake.streaming.trips import TripIngestionStream, TripDeduplicationStream
from tests.support import (
    HEADER,
    assert_same_table,
    csv_line,
    make_trip,
    run_sql,
    staged,
    make_staged_row,
    make_station_fields,
    values,
    write_lines,
)

RECENT_TRIP = make_trip(1, "2020-03-01 08:50", 600, 1, 7)
LATE_TRIP = make_trip(1, "2014-03-09 02:30", 600, 1, 3)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to the feed directory and returns a stream over it."""

    def append_rows(*rows):
        staged(spark, rows).write.parquet(str(tmp_path / "feed"), mode="append")
        return watch_feed(Location(spark, str(tmp_path / "feed")))

    return append_rows


def test_deduplicates_trips_across_restarts(warehouse, feed):
    TripDeduplicationStream(warehouse).catch_up(
        feed(LATE_TRIP, RECENT_TRIP, RECENT_TRIP)
    )
    null_start_trip = {**RECENT_TRIP, "start_time": None}
    TripDeduplicationStream(warehouse).catch_up(
        feed({**LATE_TRIP, "start_time": "3/9/2014 2:30"}, null_start_trip)
    )
    assert values(TripDeduplicationStream(warehouse).read(), "year(start_time)") == [
        2014,
        2020,
        None,
    ]


@pytest.mark.parametrize("tasks, no_batches", [(1, 4), (2, 2)])
def test_backlog_batch_size_scales_with_shuffle_partitions(
    spark, tmp_path, warehouse, configure, monkeypatch, tasks, no_batches
):
    feed_dir = tmp_path / "feed"
    for bike_id in "2345":
        staged_df = staged(spark, [LATE_TRIP, {**RECENT_TRIP, "bike_id": bike_id}])
        staged_df.coalesce(1).write.parquet(str(feed_dir), mode="append")
    max_file_bytes = max(file.stat().st_size for file in feed_dir.glob("part-*"))
    monkeypatch.setattr(feeds, "FEED_BYTES_PER_TASK", max_file_bytes)
    configure({"spark.sql.shuffle.partitions": tasks})
    job = TripDeduplicationStream(warehouse)
    job.catch_up(watch_feed(Location(spark, str(feed_dir))))
    assert len(warehouse.append_table(job.spec).batch_numbers()) == no_batches
    assert values(job.read(), "bike_id") == [1, 2, 3, 4, 5]


def test_job_with_missing_checkpoint_does_not_overwrite_table(warehouse, feed):
    stream = feed(RECENT_TRIP)
    TripDeduplicationStream(warehouse).catch_up(stream)
    (warehouse.folder / "progress").move_to(warehouse.folder / "mislaid")
    with pytest.raises(FileNotFoundError, match="progress"):
        TripDeduplicationStream(warehouse).catch_up(stream)


def test_late_trip_does_not_overwrite_latest_bike_position(warehouse, feed):
    job = summaries.BikePositionsStream(warehouse)
    job.catch_up(feed(RECENT_TRIP, make_trip(1, "2020-03-01 08:50", 600, 1, 2)))
    assert values(job.read(), "station_id", "no_trips") == [(7, 2)]
    job.catch_up(feed(LATE_TRIP))
    assert values(job.read()) == [
        (1, 7, datetime(2020, 3, 1, 9), datetime(2014, 3, 9, 2, 40), 3)
    ]


def test_bike_position_uses_latest_second_and_breaks_ties_by_max_station_id(
    warehouse, feed
):
    min_id, max_id = -(2**31), 2**31 - 1
    # The extreme timestamps and IDs are synthetic. The second arrival in each pair ranks as latest.
    pairs = [
        [("0001-01-01 00:00:00", max_id), ("0001-01-01 00:00:01", min_id)],
        [("1969-12-31 23:59:59", max_id), ("1970-01-01 00:00:00", min_id)],
        [("2014-03-09 02:30:00", 2), ("2014-03-09 03:00:00", 1)],
        [("2020-03-01 09:00:00.9", -2), ("2020-03-01 09:00:00.1", -1)],
        [("9999-12-31 23:59:59", max_id - 1), ("9999-12-31 23:59:59", max_id)],
    ]
    pairs_in_both_orders = pairs + [pair[::-1] for pair in pairs]
    job = summaries.BikePositionsStream(warehouse)
    for arrivals in zip(*pairs_in_both_orders):
        rows = [
            make_staged_row(
                bike_id=bike_id, stop_time=stop_time, end_station_id=station_id
            )
            for bike_id, (stop_time, station_id) in enumerate(arrivals)
        ]
        job.catch_up(feed(*rows))
    expected_station_ids = [station_id for _, (_, station_id) in pairs * 2]
    assert values(job.read(), "bike_id", "station_id") == list(
        enumerate(expected_station_ids)
    )


@pytest.mark.parametrize("moment", ["stop_before", "stop_after"])
@pytest.mark.parametrize(
    "job_type, total",
    [
        (summaries.HourlyFlowStream, "sum(departures)"),
        (TripDeduplicationStream, "count(*)"),
    ],
)
def test_batch_is_applied_exactly_once_after_failure_before_or_after_write(
    request, warehouse, feed, moment, job_type, total
):
    job_type(warehouse).catch_up(feed(RECENT_TRIP))
    stream = feed(LATE_TRIP, {**RECENT_TRIP, "bike_id": "2"})
    with request.getfixturevalue(moment)(job_type.spec.name):
        job_type(warehouse).catch_up(stream)
    job_type(warehouse).catch_up(stream)
    assert values(job_type(warehouse).read(), total) == [3]


def make_round_trip(
    year: int, station_name: str | None, lat: float = 40.5, lon: float = -74.5
) -> dict:
    """Build a trip that starts and ends at station 1, with the given name and coordinates."""
    station_fields = make_station_fields("start", 1, lat, lon) | make_station_fields(
        "end", 1, lat, lon
    )
    name_fields = {"start_station_name": station_name, "end_station_name": station_name}
    return make_trip(1, f"{year}-03-01", 600, **(station_fields | name_fields))


def test_station_catalog_aggregates_across_name_changes(warehouse, feed):
    job_type = summaries.StationCatalogStream
    columns = [
        "station_name",
        "double(station_lat)",
        "double(station_lon)",
        "no_endpoints",
    ]
    columns += ["year(first_seen)", "year(last_seen)"]
    job_type(warehouse).catch_up(feed(make_round_trip(2014, None, lat=41)))
    assert values(job_type(warehouse).read(), *columns) == [
        (None, 41, -74.5, 2, 2014, 2014)
    ]
    job_type(warehouse).catch_up(
        feed(make_round_trip(2020, "Quay"), make_round_trip(2015, None))
    )
    job_type(warehouse).catch_up(feed(make_round_trip(2016, "Dock", lon=-75)))
    assert values(job_type(warehouse).read(), *columns) == [
        ("Quay", 41, -75, 8, 2014, 2020)
    ]


@pytest.mark.parametrize("moment", ["stop_before", "stop_after"])
@pytest.mark.parametrize("table", ["live_station_names", "live_station_catalog"])
def test_station_catalog_applies_batch_exactly_once_after_failure_at_either_write(
    request, warehouse, feed, moment, table
):
    job_type = summaries.StationCatalogStream
    job_type(warehouse).catch_up(feed(make_round_trip(2014, "Dock")))
    stream = feed(make_round_trip(2015, "Dock"), make_round_trip(2016, "Quay"))
    with request.getfixturevalue(moment)(table):
        job_type(warehouse).catch_up(stream)
    job_type(warehouse).catch_up(stream)
    assert values(job_type(warehouse).read(), "station_name", "no_endpoints") == [
        ("Quay", 6)
    ]


def test_upsert_with_compaction_returns_only_upserted_rows(spark, warehouse):
    table = warehouse.keyed_table(TableSpec("ids", "id bigint"), ["id"])
    table.upsert(spark.range(3), 0)
    assert values(table.upsert(spark.range(2, 4), 16)) == [2, 3]
    assert values(table.read()) == [0, 1, 2, 3]


def test_mileage_stream_filters_outliers_using_stored_statistics(
    spark, warehouse, feed
):
    job = summaries.BikeMileageStream(warehouse)
    job.prepare(
        staged(
            spark,
            [make_trip(1, "2019-01-01", seconds, 1, 7) for seconds in (500, 600, 700)],
        )
    )
    job.catch_up(
        feed(
            RECENT_TRIP,
            make_trip(2, "2020-03-01", 890, 7, 1),
            make_trip(3, "2020-03-01", 891, 1, 7),
        )
    )
    assert values(job.read(), "bike_id", "no_trips") == [(1, 1), (2, 1)]


def test_csv_stream_ingests_each_file_once_regardless_of_age(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "in put"
    job = TripIngestionStream(warehouse)
    write_lines(
        input_dir / "new+1 (a).csv", ["", HEADER, csv_line(RECENT_TRIP), "cut,off"]
    )
    write_lines(input_dir / "sub" / "ignored.csv", [HEADER, csv_line(RECENT_TRIP)])
    stream = watch_csv_folder(Location(spark, str(input_dir)))
    query = job.start(stream, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    write_lines(input_dir / "old.csv", [HEADER, csv_line(LATE_TRIP)])
    os.utime(input_dir / "old.csv", (10**9, 10**9))
    job.catch_up(stream)
    assert values(job.read(), "file_name", "period") == [
        ("new+1 (a).csv", "202003"),
        ("old.csv", "201403"),
    ]
    assert values(job.rejected.read()) == [("new+1 (a).csv", 2, "cut,off")]


def test_csv_stream_does_not_treat_tab_only_line_as_blank(spark, tmp_path, warehouse):
    input_dir = tmp_path / "input"
    job = TripIngestionStream(warehouse)
    write_lines(
        input_dir / "a.csv", ["\t", csv_line(RECENT_TRIP), csv_line(RECENT_TRIP), "\t"]
    )
    job.catch_up(watch_csv_folder(Location(spark, str(input_dir))))
    assert (job.read().count(), values(job.rejected.read())) == (
        2,
        [("a.csv", 1, "\t")],
    )


def test_backfill_of_split_files_skips_only_the_header(
    spark, odd, warehouse, many_partitions
):
    input_dfs = [
        read_input(spark, odd, name) for name in ("trip_files", "trip_file_lines")
    ]
    files = restore_files(*input_dfs, max_whole_lines=40)
    assert max(len(file.pieces) for file in files) > 1
    result_df = backfill_files(
        TripIngestionStream(warehouse), files, warehouse.folder / "input", instalments=2
    )
    assert_same_table(result_df.toArrow(), run_sql(STREAM_TRIP_FILES, odd))
