"""Queries for ridership volume, timing and speed."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import ridership
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.model_views import measured_trips
from ridelake.operators.tuning import evaluate_once
from ridelake.sources.inputs import read_raw_trips


def ridership_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips per user type with year-over-year growth and year-to-date totals."""
    return ridership.ridership_growth(clean_trips(read_raw_trips(spark, data_dir)))


def rider_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube trip count, distinct bikes and mean minutes over the dashboard's four filter columns."""
    return ridership.rider_mix_totals(clean_trips(read_raw_trips(spark, data_dir)))


def daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trip counts with a rolling seven-day mean and active bike count."""
    return ridership.daily_ridership(clean_trips(read_raw_trips(spark, data_dir)))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, for fleet sizing."""
    trips = clean_trips(read_raw_trips(spark, data_dir))
    return ridership.peak_concurrent_rides(evaluate_once(trips, ["end_time"]))


def speed_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average distance and speed by age, gender and user type."""
    return ridership.speed_by_age_gender(
        measured_trips(read_raw_trips(spark, data_dir))
    )
