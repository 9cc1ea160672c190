"""Tests for ingesting folders of CSV files on disk. The malformed records are synthetic."""

import csv
import gzip

import pytest

from ridelake.errors import DataQualityError
from ridelake.operators.quality import header_drift
from ridelake.plans import ingest
from ridelake.queries import ingest_sql
from ridelake.runtime.location import Location
from ridelake.schemas import FILE_COLUMNS, STAGING
from ridelake.sources import archive
from ridelake.sources.consolidated import read_consolidated, write_consolidated
from ridelake.sources.csv_folder import (
    CsvFolder,
    read_file_headers,
    ragged_records,
    read_csv_folder,
)
from ridelake.sources.inputs import read_input
from tests.plan_guard import set_job_name, recorded_plans
from tests.support import (
    HEADER,
    assert_same_table,
    csv_line,
    run_sql,
    staged,
    make_staged_row,
    values,
    write_lines,
)

VALID_LINE = csv_line(make_staged_row())


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a factory that writes a ``{path: lines}`` mapping to disk and returns a CsvFolder."""

    def make_folder(files: dict[str, list[str]], ending: str = "\n") -> CsvFolder:
        for path, lines in files.items():
            write_lines(tmp_path / "in [put]" / path, lines, ending)
        return CsvFolder.listed(Location(spark, str(tmp_path / "in [put]")))

    return make_folder


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_unions_files_by_position_and_skips_first_line(folder_of, ending):
    quoted_line = csv_line(make_staged_row(bike_id=7), quoting=csv.QUOTE_ALL)
    files = {
        "a b+c%20.csv": ["", " ", "Any,Header", quoted_line, "", quoted_line],
        "no header.dat": [VALID_LINE, VALID_LINE],
        "month=1/old.csv": [HEADER, VALID_LINE],
        "z.piece-000001": [HEADER, VALID_LINE],
        "_SUCCESS": [],
    }
    records = read_csv_folder(folder_of(files, ending))
    expected = [("a b+c%20.csv", "7", "1")] * 2 + [("no header.dat", "100", "1")]
    expected += [("z.piece-000001", "100", "1")]
    assert values(records.accepted, "file_name", "bike_id", "gender") == expected
    assert values(records.rejected) == []


def test_tab_only_line_is_not_blank_and_every_line_has_a_status(folder_of):
    folder = folder_of(
        {
            "a.csv": ["\t", VALID_LINE, VALID_LINE],
            "b.csv": [" ", HEADER, "\t", "", VALID_LINE],
        }
    )
    records = read_csv_folder(folder)
    assert values(records.accepted, "file_name") == ["a.csv", "a.csv", "b.csv"]
    assert values(records.rejected) == [("b.csv", 1, "\t")]
    status_counts = dict(values(records.lines.groupBy("status").count()))
    assert status_counts == {"accepted": 3, "rejected": 1, "header": 2, "blank": 2}
    assert dict(values(read_file_headers(folder)))["a.csv"] == ["\t"]


@pytest.mark.parametrize(
    "name", ["_b.csv", ".b.csv", "b.csv._COPYING_", "b.csv.ridelake-piece-000001"]
)
def test_unreadable_file_raises_error_with_file_name(folder_of, name):
    with pytest.raises(DataQualityError, match="b.csv"):
        folder_of({"a.csv": [HEADER, VALID_LINE], name: [HEADER, VALID_LINE]})


def test_each_ingest_step_scans_text_files_once(folder_of, warehouse):
    folder = folder_of({f"{i}.csv": [HEADER, VALID_LINE, "cut,off"] for i in range(20)})
    tables = warehouse.table(STAGING), warehouse.table(ingest.REJECTED_LINES)
    with recorded_plans(warehouse.spark) as plans:
        set_job_name(warehouse.spark, "headers")
        ingest.list_headers(folder, warehouse)
        set_job_name(warehouse.spark, "consolidate")
        consolidated = ingest.consolidate(folder, warehouse)
        set_job_name(warehouse.spark, "stage")
        ingest.load_staging(consolidated, *tables)
    assert [
        "".join(job_plans).count("FileScan text") for job_plans in plans.values()
    ] == [1, 1, 1]


def test_files_with_schema_drift_are_staged_using_their_own_headers(
    folder_of, warehouse
):
    row = make_staged_row()
    swapped_columns = [*FILE_COLUMNS[:-2], "gender", "birth_year"]
    files = {
        "headerless": ["", VALID_LINE],
        "narrow": ["Bike ID,began,Gender,gender", "7,noon,2,3", "7,noon"],
        "renamed": [HEADER.replace("gender", "sex"), VALID_LINE],
        "swapped": [",".join(swapped_columns), csv_line(row, swapped_columns)],
    }
    staged_df = ingest.stage_drifted_files(folder_of(files), warehouse)
    default_values = ("600", row["start_time"], "100", "1985", "1")
    columns = ("trip_duration", "start_time", "bike_id", "birth_year", "gender")
    assert values(staged_df, "file_name", "layout", *columns) == [
        ("headerless", "headerless", *default_values),
        ("narrow", "realigned", None, "noon", "7", None, "2"),
        ("renamed", "usual", *default_values),
        ("swapped", "realigned", *default_values),
    ]
    assert values(warehouse.table(ingest.REJECTED_REALIGNED).read()) == [
        ("narrow", 2, "7,noon")
    ]


def test_reads_gzip_compressed_files(spark, tmp_path):
    (tmp_path / "trips.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}\n".encode())
    )
    records = read_csv_folder(CsvFolder.listed(Location(spark, str(tmp_path))))
    assert values(records.accepted, "file_name") == ["trips.csv.gz"]


def test_text_round_trips_through_consolidation_and_staging(folder_of, warehouse):
    names = ["NULL", "\\N", 'q "r", s', " padded ", "end\\", "Žofín", "x" * 5000, None]
    rows = [
        make_staged_row(trip_duration="#1", end_station_name=name, file_name="a,b.csv")
        for name in names
    ]
    folder = folder_of({"a,b.csv": [HEADER, *map(csv_line, rows), "cut,off"]})
    quarantine = warehouse.table(ingest.REJECTED_LINES)
    loaded_df = ingest.load_staging(
        ingest.consolidate(folder, warehouse), warehouse.table(STAGING), quarantine
    )
    assert values(loaded_df) == values(staged(warehouse.spark, rows))
    rejected_df = warehouse.table(ingest.REJECTED_RECORDS).read()
    assert values(rejected_df) == [("a,b.csv", 2, "cut,off", "")]


def test_consolidate_overwrites_unless_appending(folder_of, warehouse):
    folder = folder_of({"a.csv": [HEADER, VALID_LINE, VALID_LINE, "cut,off"]})
    counts = []
    for append_as in (None, None, "May", "June", None):
        consolidated = ingest.consolidate(folder, warehouse, append_as)
        rejected_df = warehouse.table(ingest.REJECTED_RECORDS).read()
        counts.append(
            (read_consolidated(consolidated).accepted.count(), rejected_df.count())
        )
    assert counts == [(2, 1), (2, 1), (4, 2), (6, 3), (2, 1)]


@pytest.mark.parametrize("stop", ["stop_before", "stop_after"])
def test_retrying_interrupted_append_is_idempotent(folder_of, warehouse, request, stop):
    folder = folder_of({"a.csv": [HEADER, VALID_LINE, VALID_LINE, "cut,off"]})
    before = ingest.consolidate(folder, warehouse)
    with request.getfixturevalue(stop)("consolidated"):
        ingest.consolidate(folder, warehouse, append_as="2020/05")
    assert read_consolidated(before).accepted.count() == 2
    after = ingest.consolidate(folder, warehouse, append_as="2020/05")
    assert read_consolidated(after).accepted.count() == 4
    assert warehouse.table(ingest.REJECTED_RECORDS).read().count() == 2


def test_row_with_line_break_raises_or_is_quarantined(spark, warehouse):
    df = staged(
        spark,
        [make_staged_row(end_station_name=name) for name in ("a", "b\nc", "d\re")],
    )
    target = warehouse.folder / "unloaded"
    quarantine = warehouse.table(STAGING)
    with pytest.raises(Exception, match="A row has a line break"):
        write_consolidated(df, target)
    records = read_consolidated(write_consolidated(df, target, quarantine=quarantine))
    assert values(records.lines, "end_station_name") == ["a"]
    assert values(quarantine.read(), "end_station_name") == ["b\nc", "d\re"]


def test_staging_keeps_first_line_and_quarantines_malformed_lines(
    spark, tmp_path, warehouse
):
    write_lines(
        tmp_path / "all.csv",
        [
            f"{VALID_LINE},a.csv",
            " ",
            f"{VALID_LINE},",
            VALID_LINE,
            f'{VALID_LINE},"b,c',
        ],
    )
    source = [Location(spark, str(tmp_path / "all.csv"))]
    quarantine = warehouse.table(ingest.REJECTED_LINES)
    loaded_df = ingest.load_staging(source, warehouse.table(STAGING), quarantine)
    assert values(loaded_df, "file_name") == ["a.csv", "b,c", None]
    assert values(quarantine.read()) == [(15, VALID_LINE)]
    assert values(read_consolidated(source, header=True).accepted, "file_name") == [
        "b,c",
        None,
    ]


def test_headers_and_line_numbers_are_correct_across_input_splits(folder_of, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    lines = ["", "short,header", *[VALID_LINE, "", "cut,off", f"{VALID_LINE},"] * 12]
    folder = folder_of({"a.csv": lines, "b.csv": lines[1:], "blank.csv": [" "]})
    assert values(ragged_records(folder), "file_name", "line_no", "no_fields") == [
        (name, line_no, line.count(",") + 1)
        for name, first_line_no in [("a.csv", 3), ("b.csv", 2)]
        for line_no, line in enumerate(lines[2:], start=first_line_no)
        if line not in (VALID_LINE, "")
    ]
    assert read_csv_folder(folder).accepted.count() == 24
    headers = values(read_file_headers(folder))
    assert headers == [("a.csv", ["short", "header"]), ("b.csv", ["short", "header"])]


def test_finds_header_after_blank_input_splits(folder_of, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    folder = folder_of({"a.csv": [" " * 50] * 40 + ["late,header", *[VALID_LINE] * 9]})
    assert values(read_file_headers(folder)) == [("a.csv", ["late", "header"])]
    records = read_csv_folder(folder)
    assert (records.accepted.count(), records.rejected.count()) == (9, 0)


def test_strict_mode_fails_after_quarantining(folder_of, warehouse):
    ingest.quarantine_ragged_records(
        folder_of({"a.csv": [HEADER, VALID_LINE]}), warehouse, strict=True
    )
    with pytest.raises(DataQualityError, match="b.csv"):
        ingest.quarantine_ragged_records(
            folder_of({"b.csv": [HEADER, "x"]}), warehouse, strict=True
        )
    assert values(warehouse.table(ingest.RAGGED_RECORDS).read()) == [
        ("b.csv", 2, 1, "x")
    ]


def test_headers_are_exported_and_drift_check_ignores_formatting(folder_of, warehouse):
    headers = {
        "a": "bike_id,user_type",
        "b": '"Bike Id","UserType "',
        "c": "bike_id",
        "d": '"x,y",,z',
    }
    headers_df = ingest.list_headers(
        folder_of({name: [line] for name, line in headers.items()}), warehouse
    )
    assert (warehouse.exports / "headers.csv").read_text().splitlines() == [
        "bike_id,user_type,a",
        "Bike Id,UserType ,b",
        "bike_id,c",
        '"x,y",,z,d',
    ]
    assert values(header_drift(headers_df)) == [
        ("c", 2, "usertype", None),
        ("d", 1, "bikeid", "x,y"),
        ("d", 2, "usertype", ""),
        ("d", 3, None, "z"),
    ]


def test_invalid_row_is_quarantined_once_with_all_validation_errors(spark, warehouse):
    rows = [
        make_staged_row(
            bike_id=None, end_station_id="NULL", end_station_lat="NULL", gender="U"
        ),
        make_staged_row(
            bike_id="NULL", user_type="x" * 21, start_station_name="🚲" * 100
        ),
    ]
    validated_df = ingest.validate_staging(staged(spark, rows), warehouse)
    problems = values(validated_df, "status", "problems.column_name")
    assert problems == [("passed", []), ("quarantined", ["bike_id", "user_type"])]


def test_files_restored_in_chunks_match_reference_sql(spark, odd, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 30})
    tables = [
        read_input(spark, odd, name) for name in ("trip_files", "trip_file_lines")
    ]
    files = archive.restore_files(*tables, max_whole_lines=40)
    assert max(len(file.pieces) for file in files) > 2
    folder = CsvFolder.listed(
        archive.deliver_files(files, Location(spark, str(tmp_path)))
    )
    for result_df, sql in [
        (read_csv_folder(folder).accepted, ingest_sql.CONSOLIDATE_TRIP_FILES),
        (ragged_records(folder), ingest_sql.REJECT_RAGGED_RECORDS),
        (read_file_headers(folder), ingest_sql.HEADER_AUDIT),
    ]:
        assert_same_table(result_df.toArrow(), run_sql(sql, odd))


@pytest.mark.parametrize("path", ["../outside.csv", "/outside.csv"])
def test_rejects_path_traversal_in_archived_files(spark, tmp_path, path):
    unsafe_file = archive.RestoredFile(path, arrived_at=None, pieces=())
    with pytest.raises(ValueError, match="not a plain relative path"):
        archive.deliver_files([unsafe_file], Location(spark, str(tmp_path / "input")))
