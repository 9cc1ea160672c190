"""Trip model views built directly from staged rows, for queries run without a stored model."""

from pyspark.sql import DataFrame

from ridelake.operators.cleaning import clean_trips
from ridelake.operators.distances import add_route_distance
from ridelake.operators.stations import build_inlier_stations, station_catalog
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import checkpoint_dataframe


def build_catalog_and_trips(raw: DataFrame, with_id: bool = False) -> list[DataFrame]:
    """Build the station catalogue and cleaned trips. Their first passes read different columns."""
    return run_concurrently(
        raw.sparkSession,
        lambda: checkpoint_dataframe(station_catalog(raw)),
        lambda: clean_trips(raw, with_id),
    )


def build_stations_and_trips(raw: DataFrame, with_id: bool = False) -> list[DataFrame]:
    """Build the inlier stations and cleaned trips concurrently."""
    return run_concurrently(
        raw.sparkSession,
        lambda: build_inlier_stations(raw),
        lambda: clean_trips(raw, with_id),
    )


def measured_trips(raw: DataFrame, with_id: bool = False) -> DataFrame:
    """Return cleaned trips between two distinct inlier stations, with their ``distance_miles``."""
    stations, trips = build_stations_and_trips(raw, with_id)
    return add_route_distance(trips, stations)
