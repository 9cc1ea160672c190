"""Queries that round-trip data through each storage type and return what is read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridelake.operators import stations
from ridelake.operators.stacking import union_by_name
from ridelake.operators.trips import type_trips
from ridelake.schemas import (
    INLIER_STATIONS,
    STAGED_DDL,
    STATION_CATALOG,
    STATION_COLUMNS,
    STATION_VARIANTS,
    TYPED_TRIPS,
    TableSpec,
)
from ridelake.sources import consolidated, csv_folder, exports
from ridelake.sources.archive import restore_folder
from ridelake.sources.inputs import read_raw_trips, read_redeliveries
from ridelake.sources.tables import Warehouse

MULTILINE_ROWS = TableSpec("multiline_rows", STAGED_DDL, sparse=True)


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all scanned lines, valid or not, per source file in the archived folder."""
    folder = csv_folder.CsvFolder.listed(restore_folder(spark, data_dir))
    lines = csv_folder.tag_source_file(folder.scan(folder.sizes))
    return lines.groupBy("file_name").agg(expr("count(*) AS no_lines"))


def write_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table as a consolidated CSV, quarantining rows with line breaks."""
    raw_trips = read_raw_trips(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    output_path = warehouse.folder / "consolidated"
    quarantine = warehouse.table(MULTILINE_ROWS)
    batches = consolidated.write_consolidated(
        raw_trips, output_path, quarantine=quarantine
    )
    return consolidated.read_consolidated(batches).accepted


def insert_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged trips, then all redelivered trips, to a table with a declared schema."""
    table = Warehouse.fresh(spark).append_table(TYPED_TRIPS)
    table.insert_typed(type_trips(read_raw_trips(spark, data_dir)))
    table.insert_typed(type_trips(read_redeliveries(spark, data_dir)))
    return table.read()


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distinct station endpoints as a table with the query's schema."""
    endpoints = stations.distinct_endpoints(read_raw_trips(spark, data_dir))
    return Warehouse.fresh(spark).materialize(endpoints, "station_spellings")


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and inlier tables, drop the catalog, and count rows per remaining table."""
    warehouse = Warehouse.fresh(spark)
    catalog_table = warehouse.table(STATION_CATALOG)
    inlier_table = warehouse.table(INLIER_STATIONS)
    catalog_table.replace(stations.station_catalog(read_raw_trips(spark, data_dir)))
    inlier_table.replace(stations.inlier_stations(catalog_table.read()))
    catalog_table.drop()
    return union_by_name(
        table.read().selectExpr(
            f"'{table.spec.name}' AS table_name", "count(*) AS no_rows"
        )
        for table in (catalog_table, inlier_table)
        if table.exists()
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the station variants to CSV, preserving commas, quotes and spaces in their names."""
    warehouse = Warehouse.fresh(spark)
    variants = stations.station_variants(read_raw_trips(spark, data_dir))
    stored_variants = warehouse.table(STATION_VARIANTS).replace(variants)
    export_file = exports.export_csv(
        stored_variants, warehouse.exports, STATION_VARIANTS.name, STATION_COLUMNS
    )
    return exports.read_export(export_file, STATION_VARIANTS.columns)
