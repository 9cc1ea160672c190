"""Queries over each bike's trip history."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import fleet
from ridelake.operators.model_views import measured_trips
from ridelake.sources.inputs import read_raw_trips


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer staff relocations from trips that do not start at the bike's previous end station."""
    return fleet.bike_relocations(read_raw_trips(spark, data_dir))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid trips that start before an earlier trip on the same bike has ended."""
    return fleet.overlapping_bike_trips(read_raw_trips(spark, data_dir))


def chained_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips into multi-leg journeys where a bike is docked and immediately reused."""
    return fleet.chained_journeys(read_raw_trips(spark, data_dir))


def bike_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month that each bike was in use."""
    return fleet.bike_utilisation(read_raw_trips(spark, data_dir))


def bike_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's cumulative mileage by month, for maintenance planning."""
    return fleet.bike_odometer(measured_trips(read_raw_trips(spark, data_dir)))
