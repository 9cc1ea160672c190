"""Queries that type, enrich, clean and store the trips."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, cutoff, ordering, trips
from ridelake.operators.checks import require_unique_trip_ids
from ridelake.operators.reports import STATION_REPORTS_FROM, STATION_REPORTS_UNTIL
from ridelake.plans import model
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import scratch_folder, materialize_to_parquet
from ridelake.schemas import ENRICHED_TRIPS, TRIP_DDL, TYPED_TRIPS, TableSpec
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse

DURATION_OUTLIERS = TableSpec(
    "duration_outliers",
    "id bigint, start_time timestamp_ntz, trip_duration_sec int, z_score double",
    sparse=True,
)
MONTHLY_TRIPS = TableSpec(
    "monthly_trips", f"{TRIP_DDL}, period string", partition_by=("period",)
)


def type_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips that have both stations, sorted by start time."""
    typed_df = trips.type_trips(read_raw_trips(spark, data_dir))
    with scratch_folder(spark) as scratch_dir:
        sorted_df = ordering.sort_by_keys(
            materialize_to_parquet(typed_df, scratch_dir), ["start_time"]
        )
        return Warehouse.fresh(spark).table(TYPED_TRIPS).replace(sorted_df)


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary typed trips."""
    return ordering.preview(trips.type_trips(read_raw_trips(spark, data_dir)))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips with a deterministic sequential id, calendar keys and rider age."""
    typed_df = trips.type_trips(read_raw_trips(spark, data_dir))
    table = Warehouse.fresh(spark).table(ENRICHED_TRIPS)
    with scratch_folder(spark) as scratch_dir:
        return table.replace(
            trips.enrich_trips(typed_df, scratch_dir), check=require_unique_trip_ids
        )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trips, with the number of times each was loaded."""
    deduplicated_df = trips.deduplicate_trips(read_raw_trips(spark, data_dir))
    return Warehouse.fresh(spark).materialize(deduplicated_df, "deduplicated_trips")


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of the trips that cleaning removes as long-duration outliers."""
    typed_df = trips.type_trips(read_raw_trips(spark, data_dir))
    table = Warehouse.fresh(spark).table(DURATION_OUTLIERS)
    with scratch_folder(spark) as scratch_dir:
        trips_with_id_df, duration_stats = run_concurrently(
            spark,
            lambda: trips.add_trip_id(typed_df, scratch_dir),
            lambda: cleaning.duration_moments(typed_df),
        )
        return table.replace(
            cleaning.duration_outliers(trips_with_id_df, durations=duration_stats)
        )


def converged_duration_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration cutoff per iteration, reapplying the outlier rule until it converges."""
    return cutoff.converged_duration_cutoff(
        trips.type_trips(read_raw_trips(spark, data_dir))
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final trip table that all reports read."""
    return model.store_trips(read_raw_trips(spark, data_dir), Warehouse.fresh(spark))


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips partitioned by month, and read back the station reporting period."""
    cleaned_df = cleaning.clean_trips(read_raw_trips(spark, data_dir))
    partitioned_df = model.write_time_partitioned(
        cleaned_df, Warehouse.fresh(spark).table(MONTHLY_TRIPS)
    )
    return trips.started_within(
        partitioned_df, STATION_REPORTS_FROM, STATION_REPORTS_UNTIL
    )
