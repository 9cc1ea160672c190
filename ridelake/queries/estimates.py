"""Approximate queries based on sketches and weighted sampling."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import sketches
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.sampling import stratified_sample
from ridelake.operators.trips import type_trips
from ridelake.schemas import TRIP_COLUMNS
from ridelake.sources.exports import export_csv_parts
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per month and user type.

    Uses uncleaned trips so that the result can be used to evaluate the duration cutoff.
    """
    trips = type_trips(read_raw_trips(spark, data_dir), filtered_on=["start_time"])
    return sketches.approx_duration_quantiles(trips)


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate the number of active bikes and routes."""
    summaries = sketches.monthly_fleet_summaries(
        clean_trips(read_raw_trips(spark, data_dir))
    )
    table = Warehouse.fresh(spark).table(sketches.FLEET_SUMMARIES)
    return sketches.approx_active_fleet(table.replace(summaries))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: routes that account for at least 0.1% of all cleaned trips."""
    return sketches.approx_heavy_routes(clean_trips(read_raw_trips(spark, data_dir)))


def sample_trips_by_month(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Export a weighted 1% sample of the cleaned trips, stratified by month and user type."""
    trips = clean_trips(read_raw_trips(spark, data_dir), with_id=True)
    sample_df = stratified_sample(
        trips.selectExpr(*TRIP_COLUMNS, "id", "period"),
        ["period", "user_type"],
        seed=seed,
    )
    warehouse = Warehouse.fresh(spark)
    materialized_df = warehouse.materialize(sample_df, "trip_sample")
    export_csv_parts(materialized_df, warehouse.exports, "trip_sample", ["id"])
    return materialized_df
