"""Queries that build a table from the staged trips and then update it with redelivered files."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.deliveries import apply_redeliveries
from ridelake.plans import refresh
from ridelake.plans.corrections import CorrectedTrips
from ridelake.plans.staging import IncrementalStaging
from ridelake.sources.inputs import read_raw_trips, read_redeliveries
from ridelake.sources.tables import Warehouse


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after replacing redelivered files and appending new ones."""
    staging = IncrementalStaging(Warehouse.fresh(spark))
    staging.load_rows(read_raw_trips(spark, data_dir))
    staging.replace_redelivered_files(read_redeliveries(spark, data_dir))
    return staging.read().drop("load_no")


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving trips by bike and start time, and return the table."""
    trips = CorrectedTrips(Warehouse.fresh(spark))
    trips.load(read_raw_trips(spark, data_dir))
    trips.merge(read_redeliveries(spark, data_dir))
    return trips.read()


def upsert_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stations from redelivered trips, and return the catalog with each row's outcome."""
    warehouse = Warehouse.fresh(spark)
    refresh.store_catalog(read_raw_trips(spark, data_dir), warehouse)
    return refresh.upsert_catalog(read_redeliveries(spark, data_dir), warehouse)


def refresh_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the distance table when stations are added, move or become outliers."""
    warehouse = Warehouse.fresh(spark)
    refresh.store_catalog(read_raw_trips(spark, data_dir), warehouse)
    refresh.store_catalog_distances(warehouse)
    refresh.upsert_catalog(read_redeliveries(spark, data_dir), warehouse)
    return refresh.refresh_distances(warehouse)


def refresh_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report's trip counts before and after applying redeliveries."""
    raw_df = read_raw_trips(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    refresh.store_monthly_report(raw_df, warehouse)
    updated_df = apply_redeliveries(raw_df, read_redeliveries(spark, data_dir))
    return refresh.restate_monthly_report(updated_df, warehouse)
