"""Data quality queries for the staged rows and the effect of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, quality
from ridelake.operators.trips import type_trips
from ridelake.plans import ingest
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail strict validation, and count them by file and column."""
    validated_df = ingest.validate_staging(
        read_raw_trips(spark, data_dir), Warehouse.fresh(spark)
    )
    return quality.summarise_problems(
        validated_df.filter(f"status = '{ingest.QUARANTINED}'")
    )


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates, missing stations, unparseable values and late rows per file."""
    return quality.file_quality_profile(read_raw_trips(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the rows dropped by each cleaning rule and the rows kept for reporting."""
    return cleaning.cleaning_funnel(read_raw_trips(spark, data_dir))


def clock_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose recorded duration is inconsistent with their timestamps."""
    time_columns = ("trip_duration_sec", "start_time", "end_time")
    return quality.clock_mismatches(
        type_trips(read_raw_trips(spark, data_dir), filtered_on=time_columns)
    )
