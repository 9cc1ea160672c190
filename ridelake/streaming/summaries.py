"""Station and bike aggregates, updated incrementally from a stream of staged rows.

Every aggregate here is a count, sum, min or max, so results are independent of batch size and
arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by

from ridelake.functions.parsing import parse_mixed_timestamp
from ridelake.functions.wall_clock import seconds_between
from ridelake.operators.cleaning import clean_trips, duration_stats
from ridelake.operators.distances import trips_with_distance
from ridelake.operators.fleet import select_complete_trips
from ridelake.operators.reports import bike_mileage
from ridelake.operators.station_flow import station_hourly_flow
from ridelake.operators.stations import (
    all_endpoints,
    catalog_aggregates,
    position_aggregates,
    parse_endpoints,
)
from ridelake.operators.statistics import MOMENTS_DDL, Moments
from ridelake.operators.trips import type_trips
from ridelake.plans.model import store_distances, store_stations
from ridelake.plans.reporting import BIKE_MILEAGE
from ridelake.runtime.concurrency import run_concurrently
from ridelake.schemas import STATION_DDL, STATION_DISTANCES, TableSpec
from ridelake.sources.tables import Warehouse
from ridelake.streaming.job import StreamingAggregation

DURATION_STATS = TableSpec("duration_stats", MOMENTS_DDL)


class StationCatalogStream(StreamingAggregation):
    """Maintain the station catalog with endpoint counts and first and last seen times.

    Taking the max of a string forces a sort-based aggregation over every endpoint a task reads.
    The stream therefore aggregates by station and name, which needs one hash entry per group in
    each task, and selects a station's name from those partial results.
    """

    spec = TableSpec(
        "live_station_catalog",
        f"{STATION_DDL}, no_endpoints bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    )
    key = ("station_id",)
    _name_key = ("station_id", "station_name")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        names_spec = TableSpec("live_station_names", self.spec.columns)
        self._names = warehouse.keyed_table(names_spec, self._name_key)

    def summarise(self, raw_df: DataFrame) -> DataFrame:
        timestamped_df = raw_df.withColumn(
            "started", parse_mixed_timestamp("start_time")
        )
        return (
            parse_endpoints(all_endpoints(timestamped_df, keep=["started"]))
            .groupBy(*self._name_key)
            .agg(
                *position_aggregates(),
                expr("count(*) AS no_endpoints"),
                expr("min(started) AS first_seen"),
                expr("max(started) AS last_seen"),
            )
        )

    def store(self, changes_df: DataFrame, batch_no: int) -> None:
        upserted_df = self._names.upsert(changes_df, batch_no)
        stations_df = (
            self._names.read()
            .join(upserted_df, "station_id", "semi")
            .groupBy("station_id")
            .agg(
                *catalog_aggregates(),
                expr("sum(no_endpoints) AS no_endpoints"),
                expr("min(first_seen) AS first_seen"),
                expr("max(last_seen) AS last_seen"),
            )
        )
        super().store(stations_df, batch_no)


class HourlyFlowStream(StreamingAggregation):
    """Count departures and arrivals per station and hour. Late trips update their original hour."""

    spec = TableSpec(
        "live_hourly_flow",
        "station_id int, hour_start timestamp_ntz, departures bigint, arrivals bigint",
    )
    key = ("station_id", "hour_start")

    def summarise(self, raw_df: DataFrame) -> DataFrame:
        return station_hourly_flow(type_trips(raw_df))


class BikePositionsStream(StreamingAggregation):
    """Track where and when each bike last docked. Late-arriving older trips do not change this."""

    spec = TableSpec(
        "live_bike_positions",
        "bike_id int, station_id int, last_seen timestamp_ntz, first_seen timestamp_ntz, "
        "no_trips bigint",
    )
    key = ("bike_id",)

    def summarise(self, raw_df: DataFrame) -> DataFrame:
        return (
            select_complete_trips(raw_df, ("bike_id", "end_time", "end_station_id"))
            .groupBy("bike_id")
            .agg(
                max_by("end_station_id", _arrival_sort_key()).alias("station_id"),
                expr("max(end_time) AS last_seen"),
                expr("min(end_time) AS first_seen"),
                expr("count(*) AS no_trips"),
            )
        )


class BikeMileageStream(StreamingAggregation):
    """Maintain bike mileage using distances and cleaning statistics precomputed by ``prepare``."""

    spec = TableSpec("live_bike_mileage", BIKE_MILEAGE.spec.columns)
    key = ("bike_id",)

    def prepare(self, history_df: DataFrame) -> None:
        """Store the stations, distances and duration statistics of historical staged rows."""
        stats_df = duration_stats(type_trips(history_df))
        run_concurrently(
            self.warehouse.spark,
            lambda: store_distances(
                store_stations(history_df, self.warehouse), self.warehouse
            ),
            lambda: self.warehouse.table(DURATION_STATS).replace(stats_df),
        )

    def summarise(self, raw_df: DataFrame) -> DataFrame:
        duration_moments = Moments.from_row(
            self.warehouse.table(DURATION_STATS).read().first()
        )
        distances_df = self.warehouse.table(STATION_DISTANCES).read()
        trips_df = clean_trips(raw_df, durations=duration_moments)
        return bike_mileage(trips_with_distance(trips_df, distances_df))


def _arrival_sort_key() -> Column:
    """Return an exact numeric key that orders typed trips by end time, then by end station.

    A numeric key allows hash aggregation per bike, whereas a struct key would make each task sort
    all its trips. Typed times are whole seconds and IDs are 32-bit; together they overflow a bigint.
    """
    epoch_seconds = seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", "end_time")
    return epoch_seconds.cast("decimal(12,0)") * 2**32 + col("end_station_id")
