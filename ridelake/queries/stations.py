"""Queries that build and audit the station tables."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import stations
from ridelake.operators.model_views import build_catalog_and_trips
from ridelake.operators.ordering import preview
from ridelake.operators.stacking import union_by_name
from ridelake.plans import model, refresh
from ridelake.schemas import INLIER_STATIONS, STATION_DISTANCES, STATION_VARIANTS
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse

# Station ids whose duplicates are reviewed manually.
STATIONS_TO_INSPECT = (521, 2003, 540, 519, 504, 517)


def station_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct combinations of name and coordinates for each station."""
    variants = stations.station_variants(read_raw_trips(spark, data_dir))
    return Warehouse.fresh(spark).table(STATION_VARIANTS).replace(variants)


def duplicate_station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station ids with multiple names or locations by descending variant count."""
    variants = stations.station_variants(read_raw_trips(spark, data_dir))
    return stations.duplicate_station_audit(variants)


def lookup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded name and location for the ids in ``STATIONS_TO_INSPECT``."""
    return stations.station_variants_for_ids(
        read_raw_trips(spark, data_dir), STATIONS_TO_INSPECT
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station catalog, with one name and approximate location per station id."""
    return refresh.store_catalog(
        read_raw_trips(spark, data_dir), Warehouse.fresh(spark)
    )


def inlier_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inlier station table: the catalog without test docks and geographic outliers."""
    return model.store_stations(read_raw_trips(spark, data_dir), Warehouse.fresh(spark))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairwise distances in miles between inlier stations."""
    inliers = stations.build_inlier_stations(read_raw_trips(spark, data_dir))
    return model.store_distances(inliers, Warehouse.fresh(spark))


def preview_station_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inlier station and distance tables and return up to 100 arbitrary rows of each."""
    warehouse = Warehouse.fresh(spark)
    inliers = model.store_stations(read_raw_trips(spark, data_dir), warehouse)
    model.store_distances(inliers, warehouse)
    return union_by_name(
        preview(warehouse.table(spec).read()).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in (INLIER_STATIONS, STATION_DISTANCES)
    )


def rejected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-inlier stations, each with its count of cleaned trips left without a distance."""
    return stations.rejected_stations(
        *build_catalog_and_trips(read_raw_trips(spark, data_dir))
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and location changes as dated versions (SCD type 2)."""
    return stations.station_history(read_raw_trips(spark, data_dir))
