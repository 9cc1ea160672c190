"""Tests that a task never buffers all of its output rows or its share of an entire backlog."""

import pytest
from pyspark.sql import DataFrameWriter

from ridelake.plans import ingest
from ridelake.queries import ingest as ingest_queries
from ridelake.queries import ingest_sql, streams, streams_sql
from ridelake.runtime.location import Location
from ridelake.runtime.session import MAX_FILE_WRITERS_SETTING, unsorted_writes
from ridelake.sources.feeds import watch_feed
from ridelake.streaming import summaries
from ridelake.streaming.job import StreamJob
from tests.support import assert_same_table, run_sql, staged, make_staged_row, values


@pytest.fixture
def sorts_by(spark, monkeypatch) -> dict[str, bool]:
    """Record whether each partitioned Parquet write sorts by its partition column."""
    is_sorted_by_column = {}
    original_write = DataFrameWriter.parquet
    skip_execution_mode = (
        spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    )

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        command = writer._jwrite.saveCommand(spark._jvm.scala.Option.apply(path))
        query_execution = spark._jsparkSession.sessionState().executePlan(
            command, skip_execution_mode
        )
        physical_plan = query_execution.executedPlan().toString()
        original_write(writer, path)
        if partition_dirs := Location(spark, path).glob("*=*"):
            column = partition_dirs[0].name.partition("=")[0]
            writer_limit_reached = (
                0 < int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) <= len(partition_dirs)
            )
            is_sorted_by_column[column] = (
                f"Sort [{column}#" in physical_plan or writer_limit_reached
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return is_sorted_by_column


@pytest.fixture
def batch_plan(spark, tmp_path):
    """Return a function that runs a job on a one-row feed and returns the physical plan as text."""

    def run_and_explain(job: StreamJob) -> str:
        feed_dir = Location(spark, str(tmp_path / "feed"))
        staged(spark, [make_staged_row()]).write.parquet(feed_dir.uri)
        query = job.start(watch_feed(feed_dir))
        query.awaitTermination()
        return query._jsq.explainInternal(False)

    return run_and_explain


def test_unsorted_writes_restores_session_config_on_error(spark):
    with pytest.raises(InterruptedError), unsorted_writes(spark, 3):
        raise InterruptedError
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_unsorted_writes_preserves_existing_writer_limit(spark):
    with unsorted_writes(spark, 9):
        with unsorted_writes(spark, 2):
            assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "10"
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "10"


def test_writer_limit_stays_set_until_last_overlapping_write_ends(spark):
    first_context = unsorted_writes(spark, 3)
    first_context.__enter__()
    with unsorted_writes(spark, 3):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "4"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_bike_mileage_backfill_writes_without_sorting(spark, odd, sorts_by):
    mileage_df = streams.stream_bike_mileage(spark, odd)
    assert sorts_by == {"instalment": False}
    assert_same_table(
        mileage_df.toArrow(), run_sql(streams_sql.STREAM_BIKE_MILEAGE, odd)
    )


def test_station_catalog_backfill_writes_without_sorting(spark, odd, sorts_by):
    catalog_df = streams.stream_station_catalog(spark, odd)
    assert sorts_by == {"instalment": False}
    assert_same_table(
        catalog_df.toArrow(), run_sql(streams_sql.STREAM_STATION_CATALOG, odd)
    )


def test_station_catalog_stream_aggregates_without_sorting(warehouse, batch_plan):
    physical_plan = batch_plan(summaries.StationCatalogStream(warehouse))
    assert "HashAggregate" in physical_plan and "Sort" not in physical_plan


def test_hourly_flow_backfill_writes_without_sorting(spark, odd, sorts_by):
    flow_df = streams.stream_station_hourly_flow(spark, odd)
    assert sorts_by == {"instalment": False}
    assert_same_table(
        flow_df.toArrow(), run_sql(streams_sql.STREAM_STATION_HOURLY_FLOW, odd)
    )


def test_bike_positions_backfill_writes_without_sorting(spark, odd, sorts_by):
    positions_df = streams.stream_bike_positions(spark, odd)
    assert sorts_by == {"instalment": False}
    assert_same_table(
        positions_df.toArrow(), run_sql(streams_sql.STREAM_BIKE_POSITIONS, odd)
    )


def test_bike_positions_stream_aggregates_without_sorting(warehouse, batch_plan):
    physical_plan = batch_plan(summaries.BikePositionsStream(warehouse))
    assert "HashAggregate" in physical_plan and "Sort" not in physical_plan


def test_validation_writes_both_status_partitions_without_sorting(
    spark, warehouse, sorts_by
):
    # The unparseable bike IDs are synthetic.
    staged_df = staged(
        spark, [make_staged_row(bike_id=bike_id) for bike_id in ("1", "x", "2", "x")]
    ).coalesce(1)
    validated_df = ingest.validate_staging(staged_df, warehouse)
    assert sorts_by == {"status": False}
    assert values(validated_df.filter("status = 'passed'"), "bike_id") == ["1", "2"]
    assert values(validated_df.filter("status = 'quarantined'"), "bike_id") == [
        "x",
        "x",
    ]


def test_load_staging_writes_without_sorting(spark, odd, sorts_by):
    loaded_df = ingest_queries.load_staging(spark, odd)
    assert sorts_by == {"status": False}
    assert_same_table(loaded_df.toArrow(), run_sql(ingest_sql.LOAD_STAGING, odd))
