"""Test the stored data model's file layout and rebuild behaviour."""

import itertools
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelake.plans.model import TripModel, build_model
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import get_checkpoint_dir
from ridelake.schemas import CLEAN_TRIPS
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse
from tests.support import values


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("model")
    build_model(read_raw_trips(spark, odd), Warehouse(spark, str(warehouse_dir)))
    return warehouse_dir


def read_in_file_order(table_dir: Path, *columns: str) -> list[tuple]:
    tables = [
        pq.ParquetFile(file).read(list(columns))
        for file in sorted(table_dir.rglob("*.parquet"))
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.mark.parametrize(
    "table, order",
    [
        ("clean_trips", ["start_time"]),
        ("station_distances", ["from_station", "to_station"]),
    ],
)
def test_rows_are_sorted_across_files(built, table, order):
    rows = read_in_file_order(min((built / table).glob("version-*")), *order)
    assert len(rows) > 100
    assert all(previous <= current for previous, current in itertools.pairwise(rows))


def test_rebuild_is_idempotent_and_cleans_up_temp_tables(spark, odd, built):
    warehouse = Warehouse(spark, str(built))
    original = TripModel.read(warehouse)
    build_model(read_raw_trips(spark, odd).repartition(5), warehouse)
    rebuilt = TripModel.read(warehouse)
    assert not set(original.trips.inputFiles()) & set(rebuilt.trips.inputFiles())
    for table in ("stations", "distances", "trips"):
        assert values(getattr(original, table)) == values(getattr(rebuilt, table))
    assert Location(spark, get_checkpoint_dir(spark)).glob("_working-*") == []


def test_rebuild_keeps_one_copy_of_trips_and_drop_deletes_it(spark, odd, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    warehouse = Warehouse(spark, str(tmp_path))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    for _ in range(2):
        build_model(read_raw_trips(spark, odd), warehouse)
    for file in set(checkpoint_dir.rglob("part-*")) - existing_files:
        # Spark may clean up a stations checkpoint at any time.
        with suppress(FileNotFoundError):
            assert b"Subscriber" not in file.read_bytes()
    assert len(list(tmp_path.glob("clean_trips/version-*"))) == 1
    warehouse.table(CLEAN_TRIPS).drop()
    assert list(tmp_path.glob("clean_trips/**/*.parquet")) == []
