"""The trip data model: tables of stations, pairwise station distances and cleaned trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.checks import require_unique_stations, require_unique_trip_ids
from ridelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from ridelake.operators.distances import (
    PAIR_KEY,
    station_distances,
    trips_with_distance,
)
from ridelake.operators.ordering import repartition_by_order
from ridelake.operators.stations import inlier_stations, station_catalog
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import scratch_folder, materialize_to_parquet
from ridelake.schemas import (
    CLEAN_TRIPS,
    INLIER_STATIONS,
    ROUTE_COLUMNS,
    STATION_DISTANCES,
)
from ridelake.sources.tables import Table, Warehouse

_PERIOD_SORT_ORDER = ("period", "start_time")


@dataclass(frozen=True)
class TripModel:
    """The three warehouse tables that the reports read."""

    stations: DataFrame
    distances: DataFrame
    trips: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> TripModel:
        """Read the model tables from a warehouse."""
        specs = (INLIER_STATIONS, STATION_DISTANCES, CLEAN_TRIPS)
        return cls(*(warehouse.table(spec).read() for spec in specs))

    def measured_trips(self) -> DataFrame:
        """Return the trips with a known distance, including their ``distance_miles``."""
        return trips_with_distance(self.trips, self.distances)

    def describe(self) -> DataFrame:
        """Return ``table_name``, ``no_rows`` and distinct ``no_stations`` per table.

        Empty tables are included.
        """
        return (
            _summarise_table(self.stations, INLIER_STATIONS.name, ("station_id",))
            .unionByName(
                _summarise_table(self.distances, STATION_DISTANCES.name, PAIR_KEY)
            )
            .unionByName(_summarise_table(self.trips, CLEAN_TRIPS.name, ROUTE_COLUMNS))
        )


def build_model(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> TripModel:
    """Rebuild the model tables from the staged rows, which are not modified.

    Intermediate data and earlier versions written by the same warehouse are deleted before
    returning.
    """

    def store_station_tables() -> tuple[DataFrame, DataFrame]:
        stations_df = store_stations(raw_df, warehouse)
        return stations_df, store_distances(stations_df, warehouse)

    (stations_df, distances_df), trips_df = run_concurrently(
        warehouse.spark,
        store_station_tables,
        lambda: store_trips(raw_df, warehouse, rules),
    )
    return TripModel(stations_df, distances_df, trips_df)


def store_stations(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the final station table. The intermediate catalog is deleted afterwards."""
    with scratch_folder(warehouse.spark) as scratch_dir:
        stations_df = inlier_stations(
            materialize_to_parquet(station_catalog(raw_df), scratch_dir)
        )
        return warehouse.table(INLIER_STATIONS).rebuild(
            stations_df, check=require_unique_stations
        )


def store_distances(stations_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the distance table, sorted by its two station ids."""
    return warehouse.table(STATION_DISTANCES).rebuild(station_distances(stations_df))


def store_trips(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the cleaned trips, partitioned by month, reusing the sort that assigns ids."""
    with scratch_folder(warehouse.spark) as scratch_dir:
        trips_df = clean_trips(raw_df, with_id=True, rules=rules, working=scratch_dir)
        sorted_df = trips_df.sortWithinPartitions(*_PERIOD_SORT_ORDER)
        return warehouse.table(CLEAN_TRIPS).rebuild(
            sorted_df, check=require_unique_trip_ids
        )


def write_time_partitioned(trips_df: DataFrame, table: Table) -> DataFrame:
    """Sort trips by start time and overwrite a table partitioned by ``period``.

    Tasks are range-partitioned by start time rather than assigned one month each, so a
    high-volume month is written by many tasks.
    """
    with scratch_folder(trips_df.sparkSession) as scratch_dir:
        repartitioned_df = repartition_by_order(
            materialize_to_parquet(table.conform(trips_df), scratch_dir), ["start_time"]
        )
        return table.replace(repartitioned_df.sortWithinPartitions(*_PERIOD_SORT_ORDER))


def _summarise_table(
    df: DataFrame, table_name: str, id_columns: tuple[str, ...]
) -> DataFrame:
    ids_df = df.selectExpr(f"posexplode(array({', '.join(id_columns)})) AS (side, id)")
    return ids_df.agg(
        expr(f"'{table_name}' AS table_name"),
        expr("count_if(side = 0) AS no_rows"),
        expr("count(DISTINCT id) AS no_stations"),
    )
