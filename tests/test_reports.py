"""Test the reports and the ridership and traffic analyses on small, hand-checkable datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ridelake.errors import DataQualityError
from ridelake.functions.labels import OperatingYears
from ridelake.operators import reports, ridership, routes, station_flow
from ridelake.operators.cleaning import CleaningRules, clean_trips
from ridelake.operators.distances import add_route_distance
from tests.support import make_trip, staged, make_stations_df, values


@pytest.fixture
def cleaned(spark):
    """Return a function that cleans the given trips without dropping duration outliers."""
    return lambda *rows: clean_trips(
        staged(spark, rows), rules=CleaningRules(max_z_score=100)
    )


def test_station_reports_cut_off_at_start_of_last_day(cleaned):
    start_times = [
        "2019-05-31 23:59:59",
        "2019-06-01",
        "2019-06-30 23:55",
        "2020-05-31",
        "2020-05-31 00:00:01",
    ]
    trips = cleaned(*(make_trip(1, start, 600) for start in start_times))
    assert values(reports.departures_by_station(trips)) == [
        ("201906", 1, 2),
        ("202005", 1, 1),
    ]
    assert values(reports.arrivals_by_station(trips)) == [
        ("201906", 2, 2),
        ("202005", 2, 1),
    ]


def test_unmapped_gender_codes_are_grouped_as_null(cleaned):
    trips = cleaned(
        *(make_trip(1, "2016-05-01", 600, gender=code) for code in (1, 2, 3, None))
    )
    counts = values(reports.trips_by_month(trips), "gender", "no_trips")
    assert counts == [("Female", 1), ("Male", 1), (None, 2)]


def test_monthly_report_supports_additional_operating_years(cleaned):
    trips = cleaned(make_trip(1, "2020-06-01", 600))
    assert values(reports.trips_by_month(trips)) == []
    extended_df = reports.trips_by_month(
        trips, OperatingYears(2013, start_month=6, count=8)
    )
    assert values(extended_df, "real_period") == ["8th yr Jun 2020 - May 2021"]


def test_minutes_are_truncated_before_averaging(cleaned):
    trips = cleaned(make_trip(1, "2020-01-01", 239), make_trip(1, "2020-01-01", 299))
    assert values(reports.duration_by_age(trips)) == [(35, 3.5)]


def test_mileage_counts_only_trips_after_cutoff_with_distance(spark, cleaned):
    trips = cleaned(
        make_trip(1, "2019-12-31 00:00:00", 600, 1, 2),
        make_trip(1, "2019-12-31 00:00:01", 600, 1, 2),
        make_trip(1, "2020-02-01", 600, 1, 1),
        make_trip(1, "2020-02-01", 600, 1, 9),
    )
    with_distance_df = add_route_distance(
        trips, make_stations_df(spark, [(40.75, -74), (40.76, -74)])
    )
    assert values(reports.bike_mileage(with_distance_df)) == [
        (1, 0.69167, Decimal("0.69167"), 1)
    ]


def test_reconciliation_fails_when_report_is_missing_rows(cleaned):
    trips = cleaned(
        make_trip(1, "2020-01-01", 600, 1, 2), make_trip(1, "2020-01-01", 600, 1, 3)
    )
    valid_reports = [
        reports.trips_by_season_hour,
        reports.trips_by_month,
        reports.departures_by_station,
    ]
    incomplete_df = reports.arrivals_by_station(trips).filter("end_station_id = 2")
    with pytest.raises(DataQualityError, match="disagree"):
        reports.reconcile_reports(
            trips, *(report(trips) for report in valid_reports), incomplete_df
        )


def test_growth_compares_with_same_month_of_previous_year(cleaned):
    months = ["2018-05", "2018-06", "2019-05", "2019-05", "2019-07"]
    growth_df = ridership.ridership_growth(
        cleaned(*(make_trip(1, f"{month}-01", 600) for month in months))
    )
    assert values(growth_df, "period", "growth", "year_to_date") == [
        ("201805", None, 1),
        ("201806", None, 1),
        ("201905", 1.0, 3),
        ("201907", None, 1),
    ]


def test_rolling_and_total_bike_counts_are_distinct_counts(cleaned):
    bike_ids = [-2147483648, -1, 0, 63, 64, 2147483647, None]
    rows = [make_trip(bike_id, "2020-01-01", 600) for bike_id in bike_ids]
    trips = cleaned(
        *rows,
        make_trip(63, "2020-01-02", 600, gender=2),
        make_trip(5, "2020-01-10", 600),
    )
    daily_df = ridership.daily_ridership(trips)
    assert [row[1] for row in values(daily_df, "ride_date", "bikes_7d")] == [6] * 7 + [
        1,
        0,
        1,
    ]
    assert values(daily_df)[1] == (date(2020, 1, 2), 1, 4.0, 6)
    grand_total_df = ridership.rider_mix_totals(trips).filter("totalled = 15")
    assert values(grand_total_df, "no_trips", "no_bikes") == [(9, 7)]


def test_peak_concurrency_includes_rides_spanning_midnight(cleaned):
    trips = cleaned(
        make_trip(1, "2020-01-01 12:00", 60 * 3600),
        make_trip(2, "2020-01-03 08:00", 600),
        make_trip(3, "2020-01-03 08:10", 600),
    )
    assert values(ridership.peak_concurrent_rides(trips)) == [
        (date(2020, 1, 1), 1, datetime(2020, 1, 1, 12)),
        (date(2020, 1, 2), 1, datetime(2020, 1, 2)),
        (date(2020, 1, 3), 2, datetime(2020, 1, 3, 8)),
    ]


def test_travel_time_percentiles_are_not_interpolated(cleaned):
    trips = cleaned(
        *(make_trip(1, "2020-01-01", 200 + 10 * step) for step in range(10))
    )
    assert values(routes.route_travel_times(trips)) == [(1, 2, 10, 240, 280)]


def test_same_second_events_are_netted_before_computing_balance(spark):
    rows = [make_trip(1, "2020-01-01 08:00", 600, 1, 2)] * 2 + [
        make_trip(2, "2020-01-01 08:10", 600, 2, 1)
    ]
    imbalance_df = station_flow.station_daily_imbalance(staged(spark, rows))
    assert values(imbalance_df, "station_id", "bikes_needed", "docks_needed") == [
        (1, 1, 0),
        (2, 0, 0),
    ]
