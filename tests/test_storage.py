"""Tests for warehouse tables, CSV exports, and temporary and checkpoint directories."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from ridelake.errors import DataQualityError
from ridelake.operators.checks import require_unique_stations, require_unique_trip_ids
from ridelake.runtime.location import Location, OwnedFolder
from ridelake.runtime.scratch import get_checkpoint_dir, temporary_folder
from ridelake.schemas import TableSpec
from ridelake.sources.exports import export_csv, export_csv_parts, read_export
from ridelake.sources.tables import AppendTable, KeyedTable, Warehouse
from tests.support import values

DOCKS_SPEC = TableSpec("docks", "station_id int, label string")


@pytest.fixture
def docks(spark):
    return lambda *rows: spark.createDataFrame(rows, DOCKS_SPEC.columns)


def test_replace_overwrites_table_without_affecting_existing_readers(warehouse, docks):
    previous_df = warehouse.table(DOCKS_SPEC).replace(docks((1, "a"), (2, "b")))
    warehouse.table(DOCKS_SPEC).replace(
        docks((3, "c")).selectExpr("label", "0 AS extra", "station_id")
    )
    assert values(warehouse.table(DOCKS_SPEC).read()) == [(3, "c")]
    assert values(previous_df) == [(1, "a"), (2, "b")]


def test_failed_write_or_check_leaves_table_unchanged(warehouse, docks):
    table = warehouse.table(DOCKS_SPEC)
    table.replace(docks((1, "a")))
    with pytest.raises(DataQualityError, match="repeated"):
        table.replace(docks((2, "b"), (2, "c")), check=require_unique_stations)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(docks((3, "d")).filter("raise_error('lost executor') IS NULL"))
    assert values(table.read()) == [(1, "a")]
    assert values(table.replace(docks((4, "e")))) == [(4, "e")]


def test_drop_deletes_only_files_written_by_current_run(warehouse, docks, tmp_path):
    warehouse.table(DOCKS_SPEC).drop()
    previous_warehouse = Warehouse(warehouse.spark, warehouse.folder.uri)
    previous_df = previous_warehouse.table(DOCKS_SPEC).replace(docks((1, "a")))
    previous_files = set(tmp_path.rglob("*.parquet"))
    warehouse.table(DOCKS_SPEC).replace(docks((2, "b")))
    table = warehouse.table(DOCKS_SPEC)
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert set(tmp_path.rglob("*.parquet")) == previous_files
    assert values(table.replace(previous_df)) == [(1, "a")]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(Location(spark, str(tmp_path)))


def test_insert_casts_columns_by_position(spark, warehouse):
    table = warehouse.append_table(DOCKS_SPEC)
    assert values(table.read()) == []
    table.insert_typed(
        spark.createDataFrame([("007", 12)], "label string, station_id int")
    )
    table.insert_typed(spark.createDataFrame([(8, "x")], "a bigint, b string"))
    assert values(table.read()) == [(7, "12"), (8, "x")]


def test_upsert_handles_replayed_batches_and_compaction(warehouse, docks):
    table = KeyedTable(warehouse.folder, DOCKS_SPEC, ["station_id"], compact_every=3)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 3, 4, 5, 6, 7]:
        updates = {
            batch_id: "new",
            batch_id // 2: f"after {batch_id}",
            None: str(batch_id),
        }
        table.upsert(docks(*updates.items()), batch_id)
        expected |= updates
        rows = values(table.read())
        assert (dict(rows), len(rows)) == (expected, len(expected))
    assert {file.split("/")[-3][-1] for file in table.read().inputFiles()} == {"6", "7"}
    assert AppendTable(warehouse.folder, DOCKS_SPEC).batch_numbers() == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize("ids", [[1, 70_000, 70_000], [1, None]])
def test_rejects_duplicate_and_null_trip_ids(spark, ids):
    require_unique_trip_ids(spark.range(-40_000, 40_000))
    with pytest.raises(DataQualityError):
        require_unique_trip_ids(
            spark.createDataFrame([(value,) for value in ids], "id bigint")
        )


def test_export_writes_single_sorted_file_that_round_trips(spark, tmp_path, docks):
    labels = [
        ' a, "b" ',
        "NULL",
        "",
        None,
        "back\\slash\\",
        "two\r\nlines\n",
        "#",
        "🚲",
    ]
    folder = Location(spark, str(tmp_path))
    rows = list(enumerate(labels))
    export_csv(docks((99, "from an earlier run")), folder, "docks", ["station_id"])
    export = export_csv(
        docks(*rows).repartition(3), folder, "docks", ["station_id desc"]
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["docks.csv"]
    with open(tmp_path / "docks.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["station_id", "label"]
    assert records == [
        [str(station_id), label or ""] for station_id, label in reversed(rows)
    ]
    assert values(read_export(export, DOCKS_SPEC.columns)) == rows


def test_multi_partition_export_has_one_header_and_no_stale_rows(
    spark, tmp_path, many_partitions
):
    folder = Location(spark, str(tmp_path))
    for num_rows in (3000, 5, 0):
        export = export_csv(spark.range(num_rows).repartition(4), folder, "ids", ["id"])
        assert export.read_text().split() == ["id", *map(str, range(num_rows))]
        assert [path.name for path in tmp_path.glob("[!.]*")] == ["ids.csv"]


def test_each_multipart_export_writes_to_new_directory(
    spark, tmp_path, many_partitions
):
    folder = Location(spark, str(tmp_path))
    large_export, small_export = (
        export_csv_parts(spark.range(n), folder, "ids", ["id"]) for n in (3000, 5)
    )
    assert len(large_export.glob("part-*")) > 1
    assert values(read_export(large_export, "id bigint")) == list(range(3000))
    assert values(read_export(small_export, "id bigint")) == list(range(5))


def test_temporary_folder_is_deleted_on_error(spark, tmp_path):
    with pytest.raises(KeyError), temporary_folder(
        Location(spark, str(tmp_path))
    ) as temp_dir:
        (temp_dir / "note").write_text("unfinished")
        raise KeyError
    assert list(tmp_path.iterdir()) == []


class FakeSparkContext:
    """SparkContext stub that starts with no checkpoint directory set."""

    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, folder: str) -> None:
        self.folder = folder


def make_fake_session(master: str, conf: dict[str, str]):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_checkpoint_dir_uses_configured_path(master):
    session = make_fake_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_local_session_reuses_temp_checkpoint_dir_by_default():
    session = make_fake_session("local[*]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert Path(get_checkpoint_dir(session)).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))
