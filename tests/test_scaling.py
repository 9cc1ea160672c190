"""Test query plan properties that matter only at scale: pruning, pushdown and skew handling."""

import re
from collections import Counter
from datetime import datetime

import pytest

from ridelake.learning.durations import score_trip_anomalies
from ridelake.network.components import connected_components
from ridelake.operators import ordering, reports, routes, tuning
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.numbering import number_rows_single_sort
from ridelake.operators.quality import file_quality_profile
from ridelake.operators.skew import SALT_COLUMN, lookup_join
from ridelake.operators.timelines import find_heavy_keys
from ridelake.operators.trips import started_within
from ridelake.plans.model import write_time_partitioned
from ridelake.queries.stations import lookup_stations
from ridelake.queries.trips import MONTHLY_TRIPS
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse
from tests.plan_guard import set_job_name, recorded_plans
from tests.support import collect_in_order, get_physical_plan, make_trip, staged, values


def largest_task_share(df) -> float:
    partition_sizes = Counter(collect_in_order(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_report_prunes_columns_parses_once_and_shuffles_once(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_physical_plan(
        reports.departures_by_station(clean_trips(read_raw_trips(spark, sample)))
    )
    assert not re.search("station_name|station_lat|stop_time|bike_id", plan)
    assert "Not(EqualTo(start_station_id,NULL))" in plan
    assert plan.count("substring_index") == 1
    assert plan.count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    plan = get_physical_plan(
        routes.top_routes(clean_trips(read_raw_trips(spark, sample)))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_duplicate_rows_are_distributed_across_slices(spark, many_partitions):
    df = spark.range(21_000, numPartitions=21).selectExpr(
        "if(id % 10 = 0, id, 5) AS value"
    )
    sizes = values(
        ordering.split_into_sorted_slices(df, ["value"]).groupBy("slice_no").count(),
        "count",
    )
    assert max(sizes) < 1.5 * 21_000 / 7


def test_nulls_sort_as_the_greatest_value(spark, many_partitions):
    df = spark.createDataFrame([(2,), (None,), (1,), (3,)], "value int")
    assert collect_in_order(ordering.sort_by_keys(df, ["value"])) == [1, 2, 3, None]
    ranked_df = ordering.rank_by_measure(df, "value", [])
    assert collect_in_order(ranked_df) == [(None, 1), (3, 2), (2, 3), (1, 4)]


def test_key_is_heavy_when_it_exceeds_partition_size(spark, many_partitions):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 10 END AS key"
    )
    assert find_heavy_keys(df, "key", min_rows=0) == [-1]
    assert find_heavy_keys(df, "key", min_rows=300) == []


def test_broadcasts_only_below_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    fact_df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")

    def join_with_threshold(max_bytes: int):
        monkeypatch.setattr(tuning, "MAX_BROADCAST_BYTES", max_bytes)
        return fact_df.join(tuning.broadcast_if_small(lookup_df), "id")

    broadcast_df = join_with_threshold(20_000)
    shuffled_df = join_with_threshold(5_000)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert values(broadcast_df) == values(shuffled_df)


def test_date_range_filter_prunes_partitions(spark, tmp_path):
    rows = [
        make_trip(1, datetime(2020, month, day), 600)
        for day in (9, 1, 5)
        for month in (1, 2, 3)
    ]
    table = Warehouse(spark, str(tmp_path)).table(MONTHLY_TRIPS)
    write_time_partitioned(clean_trips(staged(spark, rows)), table)
    out_of_range_files = list(tmp_path.glob("*/*/period=20200[13]/*.parquet"))
    assert len(out_of_range_files) == 2
    for file in out_of_range_files:
        file.write_text("corrupted on purpose, so that reading it would fail")
    february_df = started_within(
        table.read(), datetime(2020, 2, 1), datetime(2020, 2, 9)
    )
    assert collect_in_order(february_df, "period", "day(start_time)") == [
        ("202002", day) for day in (1, 5, 9)
    ]


def test_single_sort_numbering_handles_duplicates_and_nulls_without_skew(
    spark, many_partitions, warehouse
):
    value_expr = "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 5 END AS value"
    df = spark.range(21_000, numPartitions=21).selectExpr(
        value_expr, "'\"\\\\' AS text"
    )
    sort_keys = ["text", "value"]
    numbered_df = number_rows_single_sort(
        df, sort_keys, df["value"], "number", warehouse.folder
    )
    assert collect_in_order(numbered_df, "number", "value") == list(
        enumerate(values(df, "value"), start=1)
    )
    assert largest_task_share(numbered_df) < 1.5 / 7


def test_numbering_skips_materialization_without_hot_keys(
    spark, many_partitions, warehouse
):
    df = spark.range(7000).selectExpr("nullif(id * 37 % 700, 0) AS value")
    numbered_df = number_rows_single_sort(
        df, ["value"], df["value"], "number", warehouse.folder
    )
    assert collect_in_order(numbered_df, "number", "value") == list(
        enumerate(values(df), start=1)
    )
    assert largest_task_share(numbered_df) < 1.1 / 7 and not warehouse.folder.exists()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_avoids_skew_and_matches_plain_join(spark, no_broadcasts, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    fact_df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(800).selectExpr("id % 400 key")
    joined_df = lookup_join(fact_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert values(joined_df) == values(fact_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.33


def test_connected_components_salts_every_join_on_skewed_graph(spark, no_broadcasts):
    edges_df = spark.range(1, 6000).selectExpr(
        "id AS node", "if(id < 4000, 0, id ^ 1) AS neighbour"
    )
    set_job_name(spark, "components")
    with recorded_plans(spark) as plans:
        components_df = connected_components(
            edges_df.union(edges_df.select("neighbour", "node"))
        )
    expected = [(node, 0 if node < 4000 else node & ~1) for node in range(6000)]
    assert values(components_df, "node", "component") == expected
    assert largest_task_share(components_df) < 0.5
    join_keys = re.findall(
        r"(?:SortMerge|ShuffledHash)Join \[(.*?)]", "".join(plans["components"])
    )
    assert join_keys and all(SALT_COLUMN in keys for keys in join_keys)


def test_anomaly_scoring_avoids_skew_on_hot_route(spark, no_broadcasts, configure):
    configure({"spark.sql.shuffle.partitions": 30})
    trips = spark.range(9000).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2020-01-01' AS start_time",
        "int(if(id % 3 = 0, -1, id % 700)) AS start_station_id",
        "int(300 + id % 50) AS trip_duration_sec",
        *(
            "1 AS end_station_id",
            "1.0 AS distance_miles",
            "'' AS user_type",
            "1 gender",
            "30 age",
        ),
    )
    assert largest_task_share(score_trip_anomalies(trips)) < 0.15


def test_station_lookup_filters_ids_before_shuffle(spark, sample):
    plan = get_physical_plan(lookup_stations(spark, sample))
    assert "IN (521," in plan[plan.rindex("Exchange") :]


def test_file_profile_shuffles_text_columns_only_for_duplicate_rows(spark, sample):
    set_job_name(spark, "profile")
    with recorded_plans(spark) as plans:
        file_quality_profile(read_raw_trips(spark, sample)).collect()
    wide_shuffle_pattern = re.compile(
        r"Exchange [^\n]*station_name(.*?)FileScan", re.DOTALL
    )
    shuffle_subplans = wide_shuffle_pattern.findall("".join(plans["profile"]))
    assert ["Join [row_hash" in subplan for subplan in shuffle_subplans] == [True]
