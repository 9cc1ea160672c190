"""Refresh the station catalog, distances and monthly report after new deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.errors import DataQualityError
from ridelake.operators.checks import require_unique_stations
from ridelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from ridelake.operators.distances import (
    PAIR_KEY,
    apply_distance_changes,
    distance_changes,
)
from ridelake.operators.ordering import sort_by_keys
from ridelake.operators.reports import trips_by_month
from ridelake.operators.stacking import union_by_name
from ridelake.operators.stations import (
    merge_into_catalog,
    inlier_stations,
    station_catalog,
)
from ridelake.plans.model import store_distances
from ridelake.plans.reporting import TRIPS_BY_MONTH
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import INLIER_STATIONS, STATION_CATALOG, STATION_DISTANCES
from ridelake.sources.tables import Warehouse


def store_catalog(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the station catalog table from the staged rows."""
    table = warehouse.table(STATION_CATALOG)
    return table.replace(station_catalog(raw_df), check=require_unique_stations)


def upsert_catalog(delivered_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert stations from new rows into the catalog without re-reading historical trips.

    Returns the updated catalog with each station's ``outcome``.
    """
    table = warehouse.table(STATION_CATALOG)
    merged_df = checkpoint_dataframe(merge_into_catalog(table.read(), delivered_df))
    table.replace(merged_df, check=require_unique_stations)
    return merged_df


def store_catalog_distances(warehouse: Warehouse) -> DataFrame:
    """Rebuild the final station table and all pairwise distances from the stored catalog."""
    stations_df = inlier_stations(warehouse.table(STATION_CATALOG).read())
    return store_distances(
        warehouse.table(INLIER_STATIONS).replace(stations_df), warehouse
    )


def refresh_distances(warehouse: Warehouse) -> DataFrame:
    """Sync the station and distance tables with the stored catalog and return the changed pairs.

    The station table is overwritten last. It is the baseline for change detection, so retrying
    an interrupted refresh detects the same changed stations.
    """
    stations_table = warehouse.table(INLIER_STATIONS)
    distances_table = warehouse.table(STATION_DISTANCES)
    new_stations_df = inlier_stations(warehouse.table(STATION_CATALOG).read())
    num_stations = new_stations_df.count()

    def require_all_pairs(pairs_df: DataFrame) -> None:
        if (num_pairs := pairs_df.count()) != num_stations * (num_stations - 1):
            raise DataQualityError(
                f"{num_stations} stations were left with {num_pairs} pairs"
            )

    old_pairs_df = distances_table.read()
    changes_df = checkpoint_dataframe(
        distance_changes(old_pairs_df, stations_table.read(), new_stations_df)
    )
    new_pairs_df = sort_by_keys(
        apply_distance_changes(old_pairs_df, changes_df), PAIR_KEY
    )
    distances_table.replace(new_pairs_df, check=require_all_pairs)
    stations_table.replace(new_stations_df)
    return changes_df


def store_monthly_report(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the monthly report from the staged rows, then store and export it."""
    return TRIPS_BY_MONTH.publish(
        trips_by_month(clean_trips(raw_df, rules=rules)), warehouse
    ).rows


def restate_monthly_report(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the monthly report and return a comparison of ``old_trips`` and ``new_trips``.

    Every month is recomputed, because a reissued file shifts the duration threshold for all
    months, and its late-arriving rows can belong to other months.
    """
    old_df = (
        warehouse.table(TRIPS_BY_MONTH.spec)
        .read()
        .withColumnRenamed("no_trips", "old_trips")
    )
    new_df = store_monthly_report(raw_df, warehouse, rules).withColumnRenamed(
        "no_trips", "new_trips"
    )
    agg_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("old_trips", "new_trips")
    ]
    return (
        union_by_name([old_df, new_df])
        .groupBy("period", "real_period", "user_type", "gender")
        .agg(*agg_exprs)
    )
