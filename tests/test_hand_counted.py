"""Tests twelve queries against hand-computed results for thirteen synthetic staged rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from ridelake.queries import all_queries
from tests.odd_tables import write_tables
from tests.support import make_trip, make_station_fields, values

JANUARY = "202001-trips.csv"
FEBRUARY = "202002-trips.csv"
SIXTH = "6th yr Jun 2018 - May 2019"
SEVENTH = "7th yr Jun 2019 - May 2020"
# Distances in miles from station 1 to station 2 (north) and station 6 (east).
NORTH, EAST = 0.69167, 0.52399
NULL_COORDINATES = {
    **make_station_fields("start", 24, "NULL", "NULL"),
    **make_station_fields("end", 24, "NULL", "NULL"),
}
DURATION_OFF_BY_HOUR = {"start_time": "2/1/2020 17:00", "stop_time": "2/1/2020 18:20"}
CUSTOMER = {"user_type": "Customer", "gender": 2, "birth_year": 1990}

VALID_TRIPS = [
    *[make_trip(1, "2020-01-15 08:00", 600, 1, 2)] * 3,
    make_trip(
        1, "2020-02-01 17:00", 1200, 2, 1, file_name=FEBRUARY, **DURATION_OFF_BY_HOUR
    ),
    make_trip(2, "2020-01-20 17:00", 900, 1, 6, file_name=FEBRUARY, **CUSTOMER),
    make_trip(2, "2019-05-10 09:00", 600, 2, 1, stop_time="2019-05-10 09:12:00"),
    make_trip(
        3, "2020-01-21 09:00", 600, 1, **make_station_fields("end", 20, "0", "0")
    ),
    make_trip(3, "2020-01-22 09:00", 600, **NULL_COORDINATES),
]
FILTERED_OUT_TRIPS = [
    make_trip(3, "2020-01-23 09:00", 60, 7, 7),
    make_trip(3, "2020-01-24 09:00", 600, 1, 2, gender=0),
    make_trip(3, "2020-01-25 09:00", 600, 1, 2, birth_year="\\N"),
    make_trip(3, "2020-01-26 09:00", 1_000_000, 1, 2),
    make_trip(3, "2020-01-27 09:00", 600, 1, start_time="soon", end_station_id="NULL"),
]


def at(month: int, day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2019 if month == 5 else 2020, month, day, hour, minute)


def make_station_tuple(station_id: int, lat: str, lon: str) -> tuple:
    return station_id, f"Station {station_id}", Decimal(lat), Decimal(lon)


ONE = make_station_tuple(1, "40.75", "-74")
TWO = make_station_tuple(2, "40.76", "-74")
SIX = make_station_tuple(6, "40.75", "-73.99")
UNKNOWN_STATION = (None, None, None)

EXPECTED = {
    "bike_odometer": [
        (1, "202001", 3, 3 * NORTH, 3 * NORTH),
        (1, "202002", 1, NORTH, 4 * NORTH),
        (2, "201905", 1, NORTH, NORTH),
        (2, "202001", 1, EAST, NORTH + EAST),
    ],
    "busiest_stations": [
        (SIXTH, 1, 2, "Station 2", 1, 1.0, None),
        (SEVENTH, 1, 1, "Station 1", 5, 5 / 7, None),
        (SEVENTH, 2, 2, "Station 2", 1, 1 / 7, 1),
        (SEVENTH, 3, 24, None, 1, 1 / 7, None),
    ],
    "cleaning_funnel": [
        (JANUARY, "bad_age", 1, 1 / 11),
        (JANUARY, "kept", 6, 6 / 11),
        (JANUARY, "too_long", 1, 1 / 11),
        (JANUARY, "too_short", 1, 1 / 11),
        (JANUARY, "unknown_rider", 1, 1 / 11),
        (JANUARY, "unlocated", 1, 1 / 11),
        (FEBRUARY, "kept", 2, 1.0),
    ],
    "clock_mismatches": [
        (1, at(2, 1, 17), at(2, 1, 18, 20), 1200, 3600, "hour_shift"),
        (2, at(5, 10, 9), at(5, 10, 9, 12), 600, 120, "other"),
    ],
    "file_quality_profile": [
        (JANUARY, 11, 2, 1, 1, 1, 0, at(5, 10, 9), at(1, 26, 9), 1),
        (FEBRUARY, 2, 0, 0, 0, 0, 1, at(1, 20, 17), at(2, 1, 17), 1),
    ],
    "peak_hours": [
        ("Spring", 9, 1, 1, 1),
        ("Winter", 8, 3, 2, 1),
        ("Winter", 9, 2, 3, 2),
        ("Winter", 17, 2, 4, 3),
    ],
    "rank_bikes_by_mileage": [
        (1, Decimal("2.76668"), 4, 1),
        (2, Decimal("0.52399"), 1, 2),
    ],
    "rejected_stations": [
        (*make_station_tuple(20, "0", "0"), "outlier", 1),
        (24, *UNKNOWN_STATION, "no_location", 1),
    ],
    "speed_by_age_gender": [
        (30, "Female", "Customer", 1, EAST, EAST * 60 / 15),
        (34, "Male", "Subscriber", 1, NORTH, NORTH * 60 / 10),
        (35, "Male", "Subscriber", 4, NORTH, 4 * NORTH * 60 / 50),
    ],
    "station_net_flow": [
        ("202001", *ONE, 5, 0, -5),
        ("202001", *TWO, 0, 3, 3),
        ("202001", *SIX, 0, 1, 1),
        ("202001", 20, *UNKNOWN_STATION, 0, 1, 1),
        ("202001", 24, *UNKNOWN_STATION, 1, 1, 0),
        ("202002", *ONE, 0, 1, 1),
        ("202002", *TWO, 1, 0, -1),
    ],
    "stream_station_catalog": [
        (*ONE, 11, at(5, 10, 9), at(2, 1, 17)),
        (*TWO, 8, at(5, 10, 9), at(2, 1, 17)),
        (*SIX, 1, at(1, 20, 17), at(1, 20, 17)),
        (*make_station_tuple(7, "40.76", "-73.99"), 2, at(1, 23, 9), at(1, 23, 9)),
        (*make_station_tuple(20, "0", "0"), 1, at(1, 21, 9), at(1, 21, 9)),
    ],
    "top_routes": [
        (SIXTH, "Subscriber", 1, 2, 1, 1),
        (SEVENTH, "Customer", 1, 1, 6, 1),
        (SEVENTH, "Subscriber", 1, 1, 2, 3),
        (SEVENTH, "Subscriber", 2, 1, 20, 1),
        (SEVENTH, "Subscriber", 3, 2, 1, 1),
        (SEVENTH, "Subscriber", 4, 24, 24, 1),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("counted"),
            raw_trips=VALID_TRIPS + FILTERED_OUT_TRIPS,
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, tables, name):
    expected_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
    assert values(all_queries()[name](spark, tables)) == expected_rows
