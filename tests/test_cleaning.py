"""Tests for trip type casting, ID assignment and cleaning."""

import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from ridelake.operators import cleaning
from ridelake.operators.cutoff import converged_duration_cutoff
from ridelake.operators.statistics import Moments
from ridelake.operators.trips import add_trip_id, deduplicate_trips, type_trips
from ridelake.queries.trips import preview_trips
from ridelake.queries.trips_sql import TYPE_TRIPS
from tests.support import collect_in_order, run_sql, staged, make_staged_row, values


def make_trips_with_durations(*durations):
    return [make_staged_row(trip_duration=duration) for duration in durations]


def test_casting_drops_only_trips_with_missing_station_id(spark):
    rows = [
        make_staged_row(bike_id=1, end_station_id="NULL"),
        make_staged_row(bike_id=2, start_station_id=None),
        make_staged_row(bike_id=3, start_station_lat="NULL"),
        make_staged_row(bike_id=4, start_station_id="D-12"),
    ]
    typed_df = type_trips(staged(spark, rows))
    assert values(typed_df, "bike_id", "start_station_id") == [(3, 1), (4, None)]


@pytest.mark.parametrize(
    "column", ["trip_duration", "stop_time", "end_station_id", "bike_id"]
)
def test_strict_casting_error_reports_unparseable_value(spark, column):
    with pytest.raises(PySparkException, match=f"Unreadable {column}: abc"):
        type_trips(
            staged(spark, [make_staged_row(**{column: "abc"})]), strict=True
        ).collect()


def test_strict_casting_accepts_nulls_and_ignores_dropped_rows(spark):
    rows = [
        make_staged_row(bike_id=None, birth_year="\\N"),
        make_staged_row(end_station_id="NULL", bike_id="x"),
    ]
    typed_df = type_trips(staged(spark, rows), strict=True)
    assert values(typed_df, "bike_id", "birth_year") == [(None, None)]


def test_trip_ids_follow_start_time_regardless_of_partitioning(spark, many_partitions):
    start_times = ["2020-01-02 10:00", "1/1/2020 10:00", None]
    rows = [
        make_staged_row(start_time=start, bike_id=bike)
        for start in start_times
        for bike in [None, 2, 1] * 20
    ]
    expected = [
        (day, bike) for day in (1, 2, None) for bike in (1, 2, None) for _ in range(20)
    ]
    for num_partitions in (1, 8):
        with_ids_df = add_trip_id(
            type_trips(staged(spark, rows).repartition(num_partitions))
        )
        actual = values(with_ids_df, "id", "day(start_time)", "bike_id")
        assert actual == [
            (trip_id, *trip) for trip_id, trip in enumerate(expected, start=1)
        ]


def test_deduplicates_across_formats_and_files(spark):
    rows = [
        make_staged_row(file_name="b.csv"),
        make_staged_row(
            file_name="a.csv",
            start_time="1/15/2020 8:00",
            bike_id="0100",
            end_station_name="?",
        ),
        make_staged_row(file_name="c.csv", user_type="subscriber"),
    ]
    actual = values(deduplicate_trips(staged(spark, rows)), "no_copies", "first_file")
    assert actual == [(1, "c.csv"), (2, "a.csv")]


@pytest.mark.parametrize(
    "column, dropped, kept",
    [
        ("user_type", [None], ["NULL", "Customer"]),
        ("gender", ["0", "00"], [None, "3", "U"]),
        ("trip_duration", ["179", "-5"], ["180", None]),
        ("birth_year", ["1939", None, "1985.0"], ["1940", "2021"]),
        ("start_time", [None, "2020-13-01 10:00"], ["1999-01-01 10:00"]),
    ],
)
def test_cleaning_rules_at_boundary_values(spark, column, dropped, kept):
    rows = [
        make_staged_row(bike_id=bike, **{column: value})
        for bike, value in enumerate(kept + dropped)
    ]
    assert values(cleaning.clean_trips(staged(spark, rows)), "bike_id") == list(
        range(len(kept))
    )


@pytest.mark.parametrize(
    "seconds, z_scores",
    [
        ([600] * 10 + [100_000], [3.0151]),
        ([600] * 9 + [100_000], []),
        ([100_000] * 10 + [600], []),
        ([600] * 3, []),
        ([600, None], []),
    ],
)
def test_flags_only_upper_tail_outliers(spark, seconds, z_scores):
    outliers_df = cleaning.duration_outliers(
        type_trips(staged(spark, make_trips_with_durations(*seconds)))
    )
    assert values(outliers_df, "z_score") == pytest.approx(z_scores, abs=1e-4)


@pytest.mark.parametrize("with_id", [False, True])
@pytest.mark.parametrize(
    "eleventh, longest", [({"birth_year": 1900}, 600), ({"gender": 0}, 100_000)]
)
def test_outlier_statistics_include_over_age_riders_but_exclude_unknown_gender(
    spark, with_id, eleventh, longest
):
    raw_df = staged(
        spark,
        [*make_trips_with_durations(*[600] * 9, 100_000), make_staged_row(**eleventh)],
    )
    assert (
        max(values(cleaning.clean_trips(raw_df, with_id), "trip_duration_sec"))
        == longest
    )


def test_applies_custom_cleaning_rules(spark):
    raw_df = staged(
        spark,
        [
            *make_trips_with_durations(59, 60, 61, 5000),
            make_staged_row(birth_year=1930),
        ],
    )
    rules = cleaning.CleaningRules(max_z_score=1.5, min_seconds=60, max_age=90)
    assert values(cleaning.clean_trips(raw_df, rules=rules), "trip_duration_sec") == [
        60,
        61,
        600,
    ]


def test_z_score_bounds_are_exact():
    rng = random.Random(1)
    for _ in range(500):
        sample = [Fraction(rng.randint(-6, 6)) for _ in range(rng.randint(2, 5))]
        bounds = Moments(
            len(sample), int(sum(sample)), int(sum(x * x for x in sample))
        ).band(1.5)
        mean, variance = statistics.mean(sample), statistics.variance(sample)
        inliers = [
            x for x in range(-30, 31) if (x - mean) ** 2 <= Fraction(9, 4) * variance
        ]
        assert bounds == ((inliers[0], inliers[-1]) if variance else None)


@pytest.mark.parametrize("tail_size", [1, 3, 1000])
def test_duration_cutoff_converges_regardless_of_tail_size(spark, tail_size):
    durations = [*range(300, 340), 1000, 1001, 10_000, 100_000, 100_000, 10_000_000]
    trips_df = type_trips(staged(spark, make_trips_with_durations(*durations)))
    iterations_df = converged_duration_cutoff(trips_df, tail_size=tail_size)
    expected = [(1, 46, 1), (2, 45, 2), (3, 43, 1), (4, 42, 2), (5, 40, 0)]
    assert values(iterations_df, "round_no", "no_trips", "no_removed") == expected


def test_preview_returns_100_typed_trips(spark, data_dir):
    preview_counts = Counter(collect_in_order(preview_trips(spark, data_dir)))
    typed_counts = Counter(
        tuple(row.values()) for row in run_sql(TYPE_TRIPS, data_dir).to_pylist()
    )
    assert preview_counts.total() == 100
    assert preview_counts <= typed_counts


def test_moments_are_exact_for_decimals_and_reject_floating_point(spark):
    lat_expr = "CAST(40.75 + id * 0.01 AS decimal(15,12)) AS lat"
    df = spark.range(3).selectExpr("id", lat_expr, "id / 3 AS third")
    lat_moments, id_moments = Moments.of(df, "lat", "id")
    assert (lat_moments.total, lat_moments.mean, lat_moments.stddev) == (
        Fraction("122.28"),
        40.76,
        0.01,
    )
    assert (id_moments, id_moments.band(1), lat_moments.band(24)) == (
        Moments(3, 3, 5),
        (0, 2),
        (41, 41),
    )
    with pytest.raises(TypeError, match="double"):
        Moments.of(df, "third")
