"""Unit tests for column expressions. The malformed input strings are synthetic."""

import csv
import itertools
import re
from datetime import datetime
from decimal import Decimal

import pytest

from ridelake.functions import csv_fields, geo, labels, parsing, wall_clock
from tests.support import collect_in_order


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a ``value`` column as ``{input: result}``."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return dict(
            zip(inputs, collect_in_order(df.select(expression.alias("result"))))
        )

    return evaluate_expression


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_cast_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    "read, pattern",
    [(parsing.read_integer, " *[+-]?[0-9]+ *"), (parsing.digits_or_null, "[0-9]+")],
)
def test_parses_only_well_formed_integers(evaluate, either_cast_mode, read, pattern):
    expected = {
        t: int(t) if re.fullmatch(pattern, t) else None
        for t in generate_all_strings("07 +-.eL\t\x7f", 4)
    }
    expected |= {
        "2147483647": 2147483647,
        "2147483648": None,
        "NULL": None,
        "": None,
        None: None,
    }
    assert evaluate(read("value"), list(expected)) == expected


def test_parses_us_and_iso_timestamp_formats(evaluate, either_cast_mode):
    expected = {
        "1/1/2015 0:01": datetime(2015, 1, 1, 0, 1),
        "09/01/2014 00:00:25": datetime(2014, 9, 1, 0, 0, 25),
        "12/31/2014 23:59:59.999": datetime(2014, 12, 31, 23, 59, 59),
        "2019-01-01 00:01:47.9010": datetime(2019, 1, 1, 0, 1, 47),
        "2016-2-29 7:05": datetime(2016, 2, 29, 7, 5),
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
    }
    assert evaluate(parsing.parse_mixed_timestamp("value"), list(expected)) == expected


def test_invalid_and_incomplete_timestamps_parse_to_null(evaluate, either_cast_mode):
    invalid_dates = [
        "2019-02-29",
        "13/1/2019",
        "1/27/20",
        "0000-01-01",
        "2019/01/01",
        "1-1-2019",
        " 2019-01-01",
    ]
    invalid_times = [
        "",
        " 24:00",
        " 10:60",
        " 10:5",
        " 10:00.5",
        " 10:00:00Z",
        "T10:00",
        " 10:00\n",
        " 10:00 ",
    ]
    inputs = [
        "",
        None,
        *(f"{d} 10:00" for d in invalid_dates),
        *(f"2019-01-01{t}" for t in invalid_times),
    ]
    assert set(evaluate(parsing.parse_mixed_timestamp("value"), inputs).values()) == {
        None
    }


def test_coordinates_round_half_away_from_zero(evaluate, either_cast_mode):
    valid_cases = {
        "40.75095": "40.7510",
        "-73.99445": "-73.9945",
        " +4.07e1 ": "40.7",
        "-0999.": "-999",
    }
    invalid_inputs = [
        "1000",
        "43,61",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        ".",
        "NULL",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate(parsing.parse_coordinate("value", "decimal(8,4)"), list(expected))
        == expected
    )


def test_split_fields_matches_csv_module_on_all_short_lines(evaluate):
    expected = {
        line: next(csv.reader([line]))
        for line in generate_all_strings('",a', 8) + [' "a,b",\\", é ']
    }
    assert evaluate(csv_fields.split_fields("value"), list(expected)) == expected


def test_join_fields_uses_minimal_quoting(evaluate):
    fields = (" a ", "", 'b"c', "d,e", "f\ng")
    joined = evaluate(csv_fields.join_fields("value"), [fields], "array<string>")
    assert joined[fields] == ' a ,,"b""c","d,e","f\ng"'


def test_wall_clock_ignores_daylight_saving(evaluate):
    dst_gap_ts = datetime(2019, 3, 10, 2, 30, 15)

    def evaluate_in_dst_gap(expression):
        return evaluate(expression, [dst_gap_ts], "timestamp_ntz")[dst_gap_ts]

    assert evaluate_in_dst_gap(wall_clock.hour_start("value")) == datetime(
        2019, 3, 10, 2
    )
    assert evaluate_in_dst_gap(wall_clock.year_month("value")) == "201903"
    one_hour_later = "TIMESTAMP_NTZ '2019-03-10 03:30:15'"
    assert (
        evaluate_in_dst_gap(wall_clock.seconds_between("value", one_hour_later)) == 3600
    )


def test_operating_years_run_from_june_to_may(evaluate):
    expected = {
        datetime(2013, 5, 31, 23, 59, 59): None,
        datetime(2013, 6, 1): "1st yr Jun 2013 - May 2014",
        datetime(2016, 5, 31): "3th yr Jun 2015 - May 2016",
        datetime(2020, 5, 31, 23, 59, 59): "7th yr Jun 2019 - May 2020",
        datetime(2020, 6, 1): None,
    }
    assert (
        evaluate(labels.operating_year_label("value"), list(expected), "timestamp_ntz")
        == expected
    )
    in_range = evaluate(
        labels.is_in_operating_years("value"), list(expected), "timestamp_ntz"
    )
    assert in_range == {ts: label is not None for ts, label in expected.items()}


def test_operating_years_support_calendar_years(evaluate):
    years = labels.OperatingYears(
        2019, start_month=1, count=3, suffixes=("st", "nd", "rd")
    )
    label = labels.operating_year_label("value", years)
    expected = {
        datetime(2021, 12, 31): "3rd yr Jan 2021 - Dec 2021",
        datetime(2022, 1, 1): None,
    }
    assert evaluate(label, list(expected), "timestamp_ntz") == expected


def test_season_and_gender_labels(evaluate):
    seasons = {
        2: "Winter",
        3: "Spring",
        8: "Summer",
        11: "Autumn",
        12: "Winter",
        None: None,
    }
    assert evaluate(labels.season_label("value"), list(seasons), "int") == seasons
    genders = {0: None, 1: "Male", 2: "Female", 3: None, None: None}
    assert evaluate(labels.gender_label("value"), list(genders), "int") == genders


def test_great_circle_miles(evaluate):
    expected = {
        (40.75, -74.0, 40.76, -74.0): Decimal("0.69167"),
        (40.75, -73.99, 40.75, -74.0): Decimal("0.52399"),
        (0.0, 0.0, 0.0, 180.0): Decimal("12450.13169"),
        (40.75, None, 40.76, -74.0): None,
    }
    expected |= {(40.7 + step / 1e4, -74.0) * 2: Decimal(0) for step in range(200)}
    miles = geo.great_circle_miles(*(f"value[{index}]" for index in range(4)))
    assert evaluate(miles, list(expected), "array<double>") == expected
