"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import STAGED_DDL

INPUT_TABLES = {
    "raw_trips": STAGED_DDL,
    "trip_redeliveries": f"{STAGED_DDL}, delivered_at timestamp_ntz",
    "trip_files": "file_id bigint, file_path string, arrived_at timestamp_ntz",
    "trip_file_lines": "line_id bigint, file_id bigint, line_text string",
    "consolidated_lines": "line_id bigint, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trips: one row of 16 string columns per CSV record."""
    return read_input(spark, data_dir, "raw_trips")


def read_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of files delivered after staging, each with its ``delivered_at``."""
    return read_input(spark, data_dir, "trip_redeliveries")
