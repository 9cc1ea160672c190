"""Small synthetic input tables with edge cases and deliberately malformed data for tests."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridelake.schemas import (
    COORDINATE_COLUMNS,
    FILE_COLUMNS,
    ROUTE_COLUMNS,
    STAGED_COLUMNS,
)
from tests.support import (
    HEADER,
    STAGED_SCHEMA,
    csv_line,
    make_trip,
    make_station_fields,
)

_MISSING = [None, "", "NULL", " NULL", "\\N"]
_INTEGERS = [
    *_MISSING,
    "007",
    " 12 ",
    "+3",
    "-4",
    "7.0",
    "1e2",
    "D-12",
    "\t5",
    "99999999999",
    "٣",
]
_TIMES = [
    *_MISSING,
    "2020-03-08 02:30:00",
    "2019-11-03 01:30:00.9999",
    "2019-06-01 00:00:00",
    "2020-05-31 00:00:00",
    "2020-05-31 00:00:01",
    "12/31/2019 0:00",
    "2020-1-2 3:04",
    "2/30/2020 10:00",
    "2020-01-01 24:00:00",
    "2020-01-01 10:00:60",
    "2020-01-01T10:00:00",
    "2020-01-01 10:00:00Z",
    " 2020-01-01 10:00:00",
    "2020-01-01",
    "1/27/20 10:00",
    "0000-00-00 00:00:00",
]
_TEXTS = [
    *_MISSING,
    ' a, "b" ',
    '"',
    "back\\slash\\",
    "#1",
    "Žofín",
    "Ｚ",
    "🚲",
    "x" * 2500,
]
EDGE_CASE_VALUES = {
    **dict.fromkeys([*ROUTE_COLUMNS, "bike_id"], _INTEGERS),
    **dict.fromkeys(["start_time", "stop_time"], _TIMES),
    **dict.fromkeys(["start_station_name", "end_station_name", "user_type"], _TEXTS),
    **dict.fromkeys(
        COORDINATE_COLUMNS, [*_MISSING, "40,7", "4075", "NaN", "Infinity", "1d"]
    ),
    "trip_duration": [*_INTEGERS, "179", "180", "90000", "400000"],
    "birth_year": [*_INTEGERS, "1939", "1940", "2031"],
    "gender": [*_MISSING, "0", "00", "3", "U", " 1"],
    "file_name": ["", "2020", "a=b/c.csv", "202003-TRIPS.csv ", "999999.csv"],
}

_PATHS = [
    "201907-trips.csv",
    "east+west (1) [copy].CSV",
    "100% of {it}*.csv",
    "_underscored.csv",
    ".hidden",
    "at 12:30.csv",
    "not packed.gz",
    "Žofín.csv",
    "x.piece-000001",
    "archive/201907-trips.csv",
    "year=2019/old.csv",
]

_SCHEMAS = {
    "raw_trips": STAGED_SCHEMA,
    "trip_redeliveries": STAGED_SCHEMA.append(
        pa.field("delivered_at", pa.timestamp("us"))
    ),
    "trip_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_path": pa.string(),
            "arrived_at": pa.timestamp("us"),
        }
    ),
    "trip_file_lines": pa.schema(
        {"line_id": pa.int64(), "file_id": pa.int64(), "line_text": pa.string()}
    ),
    "consolidated_lines": pa.schema({"line_id": pa.int64(), "line_text": pa.string()}),
}


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> Path:
    """Write all five input tables as Parquet; omitted tables are written empty."""
    for table_name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return output_dir


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> Path:
    """Write input tables that cover every edge-case value."""
    rng = random.Random(seed)
    raw_rows = [
        *generate_edge_case_rows(rng),
        make_trip(4, "2020-02-03 10:00", 900, end_station_name="two\nlines"),
    ]
    files, lines = _generate_archive(rng)
    consolidated = _add_malformed_lines(
        rng, [csv_line(row, STAGED_COLUMNS) for row in generate_edge_case_rows(rng)]
    )
    return write_tables(
        output_dir,
        raw_trips=raw_rows,
        trip_redeliveries=_generate_redeliveries(rng, raw_rows),
        trip_files=files,
        trip_file_lines=lines,
        consolidated_lines=[
            {"line_id": n, "line_text": text} for n, text in enumerate(consolidated)
        ],
    )


def generate_edge_case_rows(rng: random.Random) -> list[dict]:
    """Generate staged rows with chained, overlapping, duplicate and month-long trips, plus all edge-case values."""
    rows = []
    for bike_id in range(1, 9):
        current_time = datetime(2018, 3, 1)
        current_station = 1
        for _ in range(150 if bike_id == 1 else 45):
            current_time += timedelta(
                seconds=rng.choice([-400, 0, 180, 181, 86_400, 7_000_000 // bike_id])
            )
            seconds = rng.choice([0, 60, 240, 600, 601, 1800, 3600])
            origin = rng.choice([current_station, current_station, rng.randint(1, 14)])
            current_station = rng.randint(1, 14)
            rider = {
                "user_type": rng.choice(["Subscriber", "Subscriber", "Customer"]),
                "birth_year": rng.randint(1960, 1965),
                "gender": rng.randint(1, 2),
            }
            file_name = f"{current_time:%Y%m}-trips.csv"
            rows.append(
                make_trip(
                    bike_id,
                    current_time,
                    seconds,
                    origin,
                    current_station,
                    file_name=file_name,
                    **rider,
                )
            )
            current_time += timedelta(
                seconds=seconds, days=rng.choice([0, 0, 8 * bike_id - 8])
            )
    for column, edge_values in EDGE_CASE_VALUES.items():
        for value in edge_values:
            recent_trip = make_trip(
                2, datetime(2020, 2, 1) + timedelta(hours=len(rows)), 700, 6, 7
            )
            rows += [
                {**rng.choice(rows), column: value},
                {**recent_trip, column: value},
            ]
    edge_case_stations = [
        make_station_fields("end", 20, "0", "0.0"),
        make_station_fields("end", 21, "40.75", "-74.00"),
        make_station_fields("end", 22, " 4.07505e1 ", "-074.00005"),
        make_station_fields("end", 23, "+40.7511", "-74."),
        make_station_fields("end", 24, "NULL", "NULL"),
    ]
    rows += [
        make_trip(3, "2020-02-02 10:00", 900, **station)
        for station in edge_case_stations
    ]
    return rows + rng.choices(rows, k=40) + [rows[200]] * 250


def _generate_redeliveries(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = []
    staged_file = raw_rows[200]["file_name"]
    for day, file_name in [(1, staged_file), (2, staged_file), (2, ""), (3, "new")]:
        delivery = {"file_name": file_name, "delivered_at": datetime(2020, 11, day)}
        updated_rows = [
            {**row, "gender": rng.choice("12")} for row in rng.sample(raw_rows, 120)
        ]
        new_rows = [
            make_trip(9, "2020-09-01 10:00", 300 + day, 30, 2),
            make_trip(
                9,
                "2020-09-02 10:00",
                300,
                **make_station_fields("start", 3, "40.79", "-74.00"),
            ),
            make_trip(
                9,
                "2020-09-03 10:00",
                300,
                **make_station_fields("start", 4, "80.1", "-74.00"),
            ),
            make_trip(9, "2020-09-04 10:00", 300, start_station_name="🛴"),
        ]
        rows += [{**row, **delivery} for row in updated_rows + new_rows]
    return rng.sample(rows, len(rows))


def _generate_archive(rng: random.Random) -> tuple[list[dict], list[dict]]:
    rows, lines_by_path = generate_edge_case_rows(rng), {}
    headers = [
        HEADER,
        HEADER.upper().replace("_", " "),
        '"a,b",,"c""d',
        f"{HEADER},extra",
    ]
    for i, path in enumerate(_PATHS):
        quoting = csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        records = [csv_line(row, quoting=quoting) for row in rows[i :: len(_PATHS)]]
        lines_by_path[path] = (
            ["", "  "][: i % 3] + [headers[i % 4]] + _add_malformed_lines(rng, records)
        )
    lines_by_path |= {
        "no header.csv": [csv_line(rows[0])] * 3,
        "tab first.csv": ["\t", csv_line(rows[1]), "\t", csv_line(rows[2])],
        "reversed.csv": [
            ",".join(FILE_COLUMNS[::-1]),
            csv_line(rows[3], FILE_COLUMNS[::-1]),
        ],
        "narrow.csv": ["Bike_ID,began,GENDER,gender", "1,2,3,4", "1,2,3"],
        "header only.csv": [HEADER],
        "blank.csv": ["", " "],
        "empty.csv": [],
    }
    files = [
        {
            "file_id": i - 3,
            "file_path": path,
            "arrived_at": datetime(2019, 1 + i % 8, 1),
        }
        for i, path in enumerate(lines_by_path)
    ]
    lines = [
        {
            "line_id": line_index * 1000 + file["file_id"],
            "file_id": file["file_id"],
            "line_text": text,
        }
        for file in files
        for line_index, text in enumerate(lines_by_path[file["file_path"]])
    ]
    orphan_lines = [
        {"line_id": -n, "file_id": 99, "line_text": csv_line(rows[0])} for n in (50, 51)
    ]
    return files, rng.sample(lines, len(lines)) + orphan_lines


def _add_malformed_lines(rng: random.Random, lines: list[str]) -> list[str]:
    valid_line = lines[0]
    truncated = [valid_line[:40], valid_line[:40], valid_line[:-1]]
    malformed = [
        "",
        "   ",
        *truncated,
        valid_line + ",",
        valid_line + valid_line,
        '"x"y' + valid_line,
    ]
    return rng.sample(lines + malformed, len(lines) + len(malformed))
