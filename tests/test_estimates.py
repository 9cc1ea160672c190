"""Tests that sketches and samples stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from ridelake.operators import sketches
from ridelake.operators.sampling import stratified_sample
from ridelake.queries import estimates
from ridelake.queries.trips_sql import CLEAN_TRIPS, ENRICH_TRIPS
from ridelake.schemas import ROUTE_COLUMNS
from tests.support import run_sql_to_pandas, to_pandas, values


def assert_heavy_routes(result: pd.DataFrame, trips: pd.DataFrame) -> None:
    counts = trips.groupby(list(ROUTE_COLUMNS)).size()
    total = counts.sum()
    approx_counts = result.set_index(list(ROUTE_COLUMNS))["approx_trips"]
    assert set(result["total_trips"]) == {total}
    assert approx_counts.index.is_unique
    assert set(counts[counts >= 0.001 * total].index) <= set(approx_counts.index)
    assert (counts[approx_counts.index] >= 0.0005 * total).all()
    assert ((counts[approx_counts.index] - approx_counts).abs() <= 0.0005 * total).all()


def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    trips = run_sql_to_pandas(ENRICH_TRIPS, data_dir).dropna(
        subset=["period", "trip_duration_sec"]
    )
    groups = trips.fillna({"user_type": "none"}).groupby(["period", "user_type"])
    result = to_pandas(estimates.approx_duration_quantiles(spark, data_dir)).fillna(
        "none"
    )
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        durations = groups.get_group((row.period, row.user_type))["trip_duration_sec"]
        assert row.no_trips == len(durations)
        for q, estimate in [
            (0.5, row.p50_sec),
            (0.9, row.p90_sec),
            (0.99, row.p99_sec),
        ]:
            ranks = np.flatnonzero(np.sort(durations) == estimate) + 1
            assert (
                np.abs(ranks - q * len(durations)).min() <= 0.001 * len(durations) + 1
            )


def test_active_fleet_estimates_distinct_counts_per_span(spark, data_dir):
    trips = run_sql_to_pandas(CLEAN_TRIPS, data_dir)
    spans = {
        "all": trips,
        **dict(list(trips.groupby("yr"))),
        **dict(list(trips.groupby("period"))),
    }
    result = to_pandas(estimates.approx_active_fleet(spark, data_dir))
    assert sorted(result["span"]) == sorted(spans)
    for row in result.itertuples():
        span_trips = spans[row.span]
        route_count = span_trips.groupby(list(ROUTE_COLUMNS)).ngroups
        assert row.no_trips == len(span_trips)
        assert row.approx_bikes == pytest.approx(
            span_trips["bike_id"].nunique(), rel=0.05, abs=2
        )
        assert row.approx_routes == pytest.approx(route_count, rel=0.05, abs=2)


def test_active_fleet_is_zero_for_null_bikes_and_routes(spark):
    trips_df = spark.createDataFrame(
        [("202001", None, 1, None)],
        "period string, bike_id int, start_station_id int, end_station_id int",
    )
    result_df = sketches.approx_active_fleet(sketches.monthly_fleet_summaries(trips_df))
    assert values(result_df) == [
        ("2020", 1, 0, 0),
        ("202001", 1, 0, 0),
        ("all", 1, 0, 0),
    ]


def test_heavy_routes(spark, data_dir):
    result = to_pandas(estimates.approx_heavy_routes(spark, data_dir))
    assert_heavy_routes(result, run_sql_to_pandas(CLEAN_TRIPS, data_dir))


def test_heavy_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(400_000, numPartitions=5).selectExpr(
        "int(if(id % 4 = 0, -floor(sqrt(id / 4)), id)) AS start_station_id",
        "-7 AS end_station_id",
    )
    assert_heavy_routes(
        to_pandas(sketches.approx_heavy_routes(trips_df)), to_pandas(trips_df)
    )


def test_sample_covers_every_stratum_and_matches_source_rows(spark, data_dir):
    trips = run_sql_to_pandas(CLEAN_TRIPS, data_dir).set_index("id")
    sample = to_pandas(estimates.sample_trips_by_month(spark, data_dir)).set_index("id")
    strata, sample_strata = (
        pdf.groupby(["period", "user_type"]) for pdf in (trips, sample)
    )
    assert sample.index.is_unique
    assert dict(sample_strata.size()) == {
        key: math.ceil(n / 100) for key, n in strata.size().items()
    }
    assert dict(sample_strata["weight"].sum()) == pytest.approx(dict(strata.size()))
    columns = sample.columns.drop("weight")
    pd.testing.assert_frame_equal(
        sample[columns], trips.loc[sample.index, columns], check_dtype=False
    )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(60_001).selectExpr("id", "if(id % 3 = 0, NULL, 'most') AS kind")
    sampled_ids = values(stratified_sample(df, ["kind"], seed=1), "id")
    assert len(sampled_ids) == 201 + 400
    assert np.histogram(sampled_ids, bins=6)[0] == pytest.approx([100] * 6, abs=30)
    assert sampled_ids == values(
        stratified_sample(df.repartition(9), ["kind"], seed=1), "id"
    )
    assert (
        len(
            set(sampled_ids)
            & set(values(stratified_sample(df, ["kind"], seed=2), "id"))
        )
        < 30
    )
