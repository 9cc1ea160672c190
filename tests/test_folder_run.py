"""End-to-end tests of the pipeline and CLI on a small input folder."""

import pytest

from ridelake.cli import main
from ridelake.plans.folder_run import FolderRun, describe_outputs
from ridelake.plans.model import TripModel
from ridelake.runtime.location import Location
from ridelake.schemas import STAGED_COLUMNS, STAGING
from ridelake.sources.tables import Warehouse
from tests.support import (
    HEADER,
    csv_line,
    make_trip,
    make_station_fields,
    values,
    write_lines,
)

NORTH = make_station_fields("end", 2, 40.76, -74)
EAST = make_station_fields("end", 3, 40.75, -73.99)
SAMPLE_TRIPS = [
    make_trip(1, "2020-01-15 08:00", 600, **NORTH),
    make_trip(1, "2020-01-16 08:30", 660, **EAST),
    make_trip(2, "2020-01-16 17:00", 720, gender=2, **EAST),
    make_trip(2, "2020-01-17 17:00", 60, **EAST),
]
EXPECTED_EXPORTS = {
    "headers.csv": f"{HEADER},202001.csv\n",
    "trips_by_month.csv": (
        "period,real_period,user_type,gender,no_trips\n"
        "202001,7th yr Jun 2019 - May 2020,Subscriber,Female,1\n"
        "202001,7th yr Jun 2019 - May 2020,Subscriber,Male,2\n"
    ),
    "trips_by_season_hour.csv": "season,hour,no_trips\nWinter,8,2\nWinter,17,1\n",
    "departures_by_station.csv": "period,start_station_id,no_trips\n202001,1,3\n",
    "arrivals_by_station.csv": "period,end_station_id,no_trips\n202001,3,2\n202001,2,1\n",
    "duration_by_age.csv": "age,avg\n35,11.0\n",
    "bike_mileage.csv": (
        "bike_id,avg_miles,total_aprox_miles,no_trips\n1,0.60783,1.21566,2\n2,0.52399,0.52399,1\n"
    ),
}


@pytest.fixture
def folder(spark, tmp_path):
    write_lines(
        tmp_path / "input" / "202001.csv", [HEADER, *map(csv_line, SAMPLE_TRIPS)]
    )
    return tmp_path / "input"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_exported_files(output_dir) -> dict[str, str]:
    return {file.name: file.read_text() for file in output_dir.glob("exports/[!.]*")}


def make_folder_run(spark, input_dir, output_dir) -> FolderRun:
    return FolderRun(Location(spark, str(input_dir)), Warehouse(spark, str(output_dir)))


def test_run_exports_six_reports_and_rerun_overwrites_them(spark, folder, output):
    assert main(["run", str(folder), str(output), "--min-seconds", "0"]) == 0
    assert "202001,1,4" in read_exported_files(output)["departures_by_station.csv"]
    assert main(["run", str(folder), str(output)]) == 0
    assert read_exported_files(output) == EXPECTED_EXPORTS
    assert not Warehouse(spark, str(output)).table(STAGING).exists()
    assert not list(output.glob("staging/*/*.parquet"))


@pytest.mark.parametrize("table", ["rejected_lines", "clean_trips", "bike_mileage"])
def test_interrupted_run_resumes_without_input_folder(
    spark, folder, output, stop_before, table
):
    with stop_before(table):
        make_folder_run(spark, folder, output).finish()
    folder.rename(folder.with_name("gone"))
    run = make_folder_run(spark, folder, output)
    published = run.finish()
    assert read_exported_files(output) == EXPECTED_EXPORTS
    assert [marker.parts[-3] for marker in output.glob("*/version-*2/_SUCCESS")] == [
        table
    ]
    summary_df = describe_outputs(TripModel.read(run.warehouse), published)
    assert values(summary_df.filter("no_trips IS NULL"), "output_name", "no_rows") == [
        ("clean_trips", 3),
        ("duration_by_age", 1),
        ("inlier_stations", 3),
        ("station_distances", 6),
    ]


def test_interrupted_run_of_different_folder_is_not_resumed(
    spark, folder, output, stop_before
):
    other_folder = folder.with_name("other")
    write_lines(other_folder / "202001.csv", [HEADER, csv_line(SAMPLE_TRIPS[0])])
    with stop_before("staging"):
        make_folder_run(spark, other_folder, output).finish()
    make_folder_run(spark, folder, output).finish()
    assert read_exported_files(output) == EXPECTED_EXPORTS


def test_append_then_rebuild_matches_full_run(folder, output, capsys):
    assert main(["rebuild", str(output)]) == 1
    assert main(["check", str(folder), str(output), "--strict"]) == 0
    for message in ("Load 1 took 1 new files", "Load 2 took 0 new files"):
        assert main(["append", str(folder), str(output)]) == 0
        assert message in capsys.readouterr().out
    assert main(["rebuild", str(output)]) == 0
    assert read_exported_files(output) == EXPECTED_EXPORTS


def test_date_options_populate_reports_for_later_year(spark, tmp_path, output, capsys):
    lines = [
        csv_line(row, STAGED_COLUMNS).replace("2020", "2021") for row in SAMPLE_TRIPS
    ]
    write_lines(tmp_path / "2021.csv", [*lines, "cut,off"])
    run_args = ["run", str(tmp_path / "2021.csv"), str(output), "--consolidated"]
    assert main([*run_args, "--strict"]) == 1
    assert main(run_args) == 0
    assert "trips_by_month.csv is empty" in capsys.readouterr().err
    date_args = "--stations-from 2021-01-01 --stations-until 2021-01-16 --mileage-after 2021-01-16T12"
    year_args = "--edition 2021 --first-year 2021 --start-month 1 --years 1"
    assert main([*run_args, *year_args.split(), *date_args.split()]) == 0
    rows = {
        name: text.splitlines()[1:]
        for name, text in read_exported_files(output).items()
    }
    assert rows["trips_by_month.csv"] == rows["departures_by_station.csv"] == []
    assert (
        "202101,1st yr Jan 2021 - Dec 2021,Subscriber,Male,2"
        in rows["trips_by_month.2021.csv"]
    )
    assert rows["departures_by_station.2021.csv"] == ["202101,1,1"]
    assert rows["bike_mileage.2021.csv"] == ["2,0.52399,0.52399,1"]
    assert (tmp_path / "2021.csv").read_text().splitlines() == [*lines, "cut,off"]
    assert not Warehouse(spark, str(output)).table(STAGING).exists()


def test_commands_exit_with_error_message_on_invalid_input(folder, output, capsys):
    write_lines(folder / "broken.csv", [HEADER, "cut,off"])
    for command in ("run", "check"):
        assert main([command, str(folder), str(output), "--strict"]) == 1
        assert "broken.csv" in capsys.readouterr().err
    assert list(read_exported_files(output)) == ["headers.csv"]
    (folder / "empty").mkdir()
    for name, expected_error in [
        ("missing", "no folder"),
        ("broken.csv", "no folder"),
        ("empty", "no files"),
    ]:
        assert main(["run", str(folder / name), str(output)]) == 1
        assert expected_error in capsys.readouterr().err


def test_queries_can_be_listed_and_run(spark, sample, capsys):
    assert main(["list"]) == 0
    assert "peak_hours" in capsys.readouterr().out
    assert main(["query", "peak_hours", sample]) == 0
    assert "Autumn" in capsys.readouterr().out
