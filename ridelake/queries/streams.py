"""Queries that backfill a streaming job from historical data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.archive import restore_archived_files
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse
from ridelake.streaming import summaries, trips
from ridelake.streaming.backfill import backfill_files, backfill_rows
from ridelake.streaming.job import StreamJob


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files into a watched folder, appending each file's typed trips."""
    job = trips.TripIngestionStream(Warehouse.fresh(spark))
    return backfill_files(
        job, restore_archived_files(spark, data_dir), job.warehouse.folder / "input"
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream, even when duplicates arrive many micro-batches later."""
    return _run_backfill(
        trips.TripDeduplicationStream(Warehouse.fresh(spark)), data_dir
    )


def stream_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the station catalog, with endpoint counts and first/last seen times."""
    return _run_backfill(
        summaries.StationCatalogStream(Warehouse.fresh(spark)), data_dir
    )


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly departures and arrivals per station, including late data."""
    return _run_backfill(summaries.HourlyFlowStream(Warehouse.fresh(spark)), data_dir)


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the station where each bike was last docked, handling out-of-order trips."""
    return _run_backfill(
        summaries.BikePositionsStream(Warehouse.fresh(spark)), data_dir
    )


def stream_bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update bike mileage using precomputed distances and cleaning statistics."""
    job = summaries.BikeMileageStream(Warehouse.fresh(spark))
    job.prepare(read_raw_trips(spark, data_dir))
    return _run_backfill(job, data_dir)


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    raw_trips = read_raw_trips(job.warehouse.spark, data_dir)
    return backfill_rows(job, raw_trips, job.warehouse.folder / "feed")
