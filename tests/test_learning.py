"""Test that the models beat their baselines on holdout trips without data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.learning import demand, destinations, durations, profiles, user_types
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.distances import add_route_distance
from ridelake.operators.model_views import measured_trips, build_stations_and_trips
from ridelake.operators.trips import enrich_trips, type_trips
from ridelake.queries import learning
from ridelake.queries.reports_sql import with_model_ctes
from ridelake.queries.trips_sql import CLEAN_TRIPS, ENRICH_TRIPS
from ridelake.schemas import ROUTE_COLUMNS, TableSpec
from ridelake.sources.inputs import read_raw_trips
from tests import brute_force
from tests.support import make_trip, run_sql_to_pandas, staged, to_pandas, values

HOLDOUT_START = pd.Timestamp("2019-06-01")


def corrupt_holdout(trips, **replacements: str):
    is_holdout = "start_time >= TIMESTAMP_NTZ '2019-06-01'"
    return trips.withColumns(
        {
            name: F.expr(f"if({is_holdout}, {expr}, {name})")
            for name, expr in replacements.items()
        }
    )


def collect_predictions_and_metrics(
    predictions, warehouse
) -> tuple[pd.DataFrame, tuple[float, float]]:
    rows = to_pandas(predictions.publish(warehouse, "predictions"))
    quality_spec = TableSpec("predictions_quality", "model double, baseline double")
    return rows, values(warehouse.table(quality_spec).read())[0]


@pytest.fixture(scope="module")
def raw(spark, sample):
    return read_raw_trips(spark, sample)


@pytest.fixture(scope="module")
def cleaned(raw):
    return clean_trips(raw, with_id=True)


def test_duration_model_beats_median_baseline(raw, sample, warehouse):
    trips = run_sql_to_pandas(
        with_model_ctes("FROM measured WHERE trip_duration_sec IS NOT NULL"), sample
    )
    is_train = trips["start_time"] < HOLDOUT_START
    measured_df = measured_trips(raw, with_id=True)
    rows, metrics = collect_predictions_and_metrics(
        durations.predict_trip_duration(measured_df), warehouse
    )
    assert sorted(rows["id"]) == sorted(trips["id"][~is_train])
    mae = (rows["predicted_sec"] - rows["trip_duration_sec"]).abs().mean(skipna=False)
    baseline_mae = (
        (trips["trip_duration_sec"][is_train].median() - rows["trip_duration_sec"])
        .abs()
        .mean()
    )
    assert mae <= 0.5 * baseline_mae
    assert metrics == pytest.approx((mae, baseline_mae), rel=0.01)

    corrupted_df = corrupt_holdout(
        measured_df, trip_duration_sec="trip_duration_sec * 3"
    )
    leakage_check = durations.predict_trip_duration(corrupted_df)
    assert values(leakage_check.rows, "predicted_sec") == pytest.approx(
        sorted(rows["predicted_sec"])
    )


@pytest.mark.parametrize("no_training_trips", [0, 1, 2])
def test_duration_model_handles_empty_or_tiny_training_set(spark, no_training_trips):
    train_rows = [
        make_trip(1, "2018-01-01", 300 + 200 * n, 1, 7 + n)
        for n in range(no_training_trips)
    ]
    raw = staged(
        spark,
        [
            *train_rows,
            make_trip(1, "2020-01-01", 900, 3, 9),
            make_trip(1, "2020-01-01", 900, 1, 7),
        ],
    )
    predictions = durations.predict_trip_duration(measured_trips(raw, with_id=True))
    predicted = values(predictions.rows, "predicted_sec")
    assert len(predicted) == (2 if no_training_trips else 0)
    assert all(200 < seconds < 600 for seconds in predicted)


def test_user_type_model_meets_auc_threshold(raw, sample, warehouse):
    trips = run_sql_to_pandas(ENRICH_TRIPS, sample)
    enriched_df = enrich_trips(type_trips(raw))
    is_train = trips["user_type"].isin(["Customer", "Subscriber"]) & (
        trips["start_time"] < HOLDOUT_START
    )
    rows, metrics = collect_predictions_and_metrics(
        user_types.impute_user_type(enriched_df), warehouse
    )
    assert sorted(rows["id"]) == sorted(trips["id"][~is_train])
    assert rows["p_customer"].between(0, 1).all()
    labelled = rows[rows["user_type"].isin(["Customer", "Subscriber"])]
    ranks = labelled["p_customer"].rank()[labelled["user_type"] == "Customer"]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks))
    assert auc >= 0.8
    assert metrics == pytest.approx((auc, 0.5))

    leakage_check = user_types.impute_user_type(
        corrupt_holdout(enriched_df, user_type="'Customer'")
    )
    assert values(leakage_check.rows, "p_customer") == pytest.approx(
        sorted(rows["p_customer"])
    )


def test_single_class_training_set_yields_no_predictions(spark):
    raw = staged(
        spark,
        [
            make_trip(1, "2018-01-01", 300),
            make_trip(1, "2020-01-01", 300, user_type="Customer"),
        ],
    )
    assert values(user_types.impute_user_type(enrich_trips(type_trips(raw))).rows) == []


def test_forecast_beats_last_years_average(cleaned, sample, warehouse):
    trips = run_sql_to_pandas(CLEAN_TRIPS, sample)
    monthly_counts = trips.groupby(["start_station_id", "period"]).size()
    last_year_starts = trips["start_station_id"][
        trips["period"].between("201806", "201905")
    ]
    months = pd.period_range("2019-06", periods=12, freq="M").strftime("%Y%m")
    rows, metrics = collect_predictions_and_metrics(
        demand.forecast_station_departures(cleaned), warehouse
    )
    assert sorted(
        rows.drop(columns="forecast_trips").itertuples(index=False, name=None)
    ) == [
        (station_id, month, monthly_counts.get((station_id, month), 0), trip_count / 12)
        for station_id, trip_count in last_year_starts.value_counts()
        .sort_index()
        .items()
        for month in months
    ]
    assert rows["forecast_trips"].between(0, len(trips)).all()
    errors = [
        ((rows[c] - rows["actual_trips"]) ** 2).sum()
        for c in ("forecast_trips", "baseline_trips")
    ]
    assert (
        errors[0]
        < (0.8 if (trips["start_time"] < HOLDOUT_START).sum() >= 10_000 else 1)
        * errors[1]
    )
    assert metrics == pytest.approx(errors)

    leakage_check = demand.forecast_station_departures(
        corrupt_holdout(cleaned, start_station_id="1")
    )
    assert values(leakage_check.rows, "forecast_trips") == pytest.approx(
        sorted(rows["forecast_trips"])
    )


def test_forecast_is_robust_to_duplicate_training_rows(cleaned):
    july_df = cleaned.where("period = '201507' AND start_station_id IS NOT NULL")
    single_trip_df = july_df.orderBy("id").limit(1)
    duplicates_df = single_trip_df.withColumn(
        "copy", F.expr("explode(sequence(1, 50000))")
    ).drop("copy")
    forecasts = [
        demand.forecast_station_departures(df)
        for df in (cleaned, cleaned.union(duplicates_df))
    ]
    original_error, error_with_duplicates = (
        values(f.quality(f.rows), "model") for f in forecasts
    )
    assert error_with_duplicates == pytest.approx(original_error, rel=0.1)


def test_forecast_captures_trend_seasonality_and_station_closure(spark):
    months = [(year, month) for year in range(2016, 2020) for month in range(1, 13)][
        5:41
    ]
    trips = [
        (station_id, datetime(year, month, 1))
        for index, (year, month) in enumerate(months)
        for station_id in ([1, 2] if index < 33 else [1])
        for _ in range((10 + 5 * (index // 12)) * (3 if month == 7 else 1))
    ]
    trips_df = spark.createDataFrame(
        trips, "start_station_id int, start_time timestamp_ntz"
    )
    rows = to_pandas(demand.forecast_station_departures(trips_df).rows)
    forecast = rows.set_index(["station_id", "period"])["forecast_trips"]
    assert forecast[1, "201907"] == pytest.approx(75, rel=0.15)
    assert forecast[1, "201911"] == pytest.approx(25, rel=0.15)
    assert forecast[2].max() < 0.1


def test_destination_model_beats_popularity_baseline(cleaned, sample, warehouse):
    trips = run_sql_to_pandas(CLEAN_TRIPS, sample).dropna(subset=list(ROUTE_COLUMNS))
    is_train = trips["start_time"] < HOLDOUT_START
    arrivals = trips[is_train].groupby("end_station_id").size()
    rows, metrics = collect_predictions_and_metrics(
        destinations.predict_destinations(cleaned), warehouse
    )
    assert sorted(rows["id"]) == sorted(trips["id"][~is_train])
    assert {len(set(suggestions)) for suggestions in rows["suggestions"]} == {5}
    assert set(np.concatenate(rows["suggestions"])) <= set(arrivals.index)
    hit_rate = np.mean(
        [row.end_station_id in row.suggestions for row in rows.itertuples()]
    )
    baseline_hit_rate = rows["end_station_id"].isin(arrivals.nlargest(5).index).mean()
    assert hit_rate >= 1.15 * baseline_hit_rate
    assert metrics == pytest.approx((hit_rate, baseline_hit_rate))

    with_destination_df = cleaned.where("end_station_id IS NOT NULL")
    leakage_check = destinations.predict_destinations(
        corrupt_holdout(with_destination_df, end_station_id="1")
    )
    assert values(leakage_check.rows, "suggestions") == sorted(
        map(list, rows["suggestions"])
    )


def test_unseen_station_falls_back_to_known_destinations(spark):
    train_rows = [
        make_trip(1, "2018-01-01", 300, *route) for route in [(1, 2), (1, 3), (4, 3)]
    ]
    trips = clean_trips(
        staged(spark, [*train_rows, make_trip(1, "2020-01-01", 300, 9, 1)]),
        with_id=True,
    )
    assert values(destinations.predict_destinations(trips).rows) == [(4, 1, [3, 2])]


def test_clustering_cost_is_near_optimal(spark, data_dir):
    trips = run_sql_to_pandas(CLEAN_TRIPS, data_dir)
    counts = pd.crosstab(trips["start_station_id"], trips["start_time"].dt.hour)
    weights = counts.sum(axis=1).to_numpy()
    points = counts.to_numpy() / weights[:, None]
    rows = to_pandas(learning.cluster_station_profiles(spark, data_dir)).sort_values(
        "station_id"
    )
    assert list(zip(rows["station_id"], rows["no_trips"])) == list(
        zip(counts.index, weights)
    )
    for cluster_no in range(4):
        in_cluster = (rows["cluster_no"] == cluster_no).to_numpy()
        squared_diffs = np.square(
            points[in_cluster] - np.average(points[in_cluster], 0, weights[in_cluster])
        )
        assert list(rows["squared_distance"][in_cluster]) == pytest.approx(
            squared_diffs.sum(axis=1)
        )
    min_cost = brute_force.min_clustering_cost(points, weights, 4)
    assert weights @ rows["squared_distance"] <= 1.1 * min_cost


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    station_hours = [(1, 8), (2, 8), (2, 8), (3, 17)]
    trips = spark.createDataFrame(
        [
            (station_id, datetime(2020, 1, 1, hour))
            for station_id, hour in station_hours
        ],
        "start_station_id int, start_time timestamp_ntz",
    )
    clusters = profiles.cluster_station_profiles(trips)
    assignments = dict(values(clusters.stations, "station_id", "cluster_no"))
    peak_hours = {
        cluster_no: centroid.index(1.0)
        for cluster_no, centroid in values(clusters.centres)
    }
    assert {
        station_id: peak_hours[cluster_no]
        for station_id, cluster_no in assignments.items()
    } == dict(station_hours)
    assert sorted(peak_hours) == [0, 1]


def test_anomalies_are_scored_relative_to_route_and_user_type(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        route, typical_sec = rng.choice(
            [((1, 2), 300), ((2, 13), 2400), ((13, 13), 1200), ((7, 8), 900)]
        )
        user_type, duration_factor = rng.choice([("Subscriber", 1), ("Customer", 1.5)])
        seconds = round(typical_sec * duration_factor * rng.uniform(0.9, 1.1))
        start = datetime(2019, 1, 1) + timedelta(hours=i)
        rows.append(make_trip(1, start, seconds, *route, user_type=user_type))
    anomalies = [
        make_trip(2, "2019-03-01", 2401, 1, 2),
        make_trip(2, "2019-03-02", 301, 2, 13),
    ]
    stations, trips = build_stations_and_trips(
        staged(spark, rows + anomalies), with_id=True
    )
    scored_df = durations.score_trip_anomalies(
        add_route_distance(trips, stations, how="left")
    )
    assert scored_df.count() == 602
    flagged = values(
        scored_df.where("is_unusual"), "trip_duration_sec", "score > 0", "expected_sec"
    )
    assert flagged == [
        (301, False, pytest.approx(2400, rel=0.2)),
        (2401, True, pytest.approx(300, rel=0.2)),
    ]


def test_every_trip_with_duration_gets_finite_anomaly_score(spark, data_dir):
    trips = run_sql_to_pandas(CLEAN_TRIPS, data_dir).dropna(subset="trip_duration_sec")
    rows = to_pandas(learning.score_unusual_trips(spark, data_dir))
    assert sorted(rows["id"]) == sorted(trips["id"])
    assert np.isfinite(rows[["expected_sec", "score"]]).all(axis=None)
    assert rows["is_unusual"].mean() < 0.02
