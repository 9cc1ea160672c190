"""Queries for station and route traffic."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import routes, station_flow
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.distances import add_speed, add_route_distance
from ridelake.operators.model_views import (
    build_catalog_and_trips,
    measured_trips,
    build_stations_and_trips,
)
from ridelake.schemas import TRIP_COLUMNS
from ridelake.sources.exports import export_csv
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the map extract of monthly net bike flow per station."""
    stations, trips = build_stations_and_trips(read_raw_trips(spark, data_dir))
    warehouse = Warehouse.fresh(spark)
    flow = warehouse.materialize(
        station_flow.station_net_flow(trips, stations), "station_net_flow"
    )
    export_csv(flow, warehouse.exports, "station_net_flow", ["period", "station_id"])
    return flow


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by departures per operating year, with their prior-year rank."""
    catalog, trips = build_catalog_and_trips(read_raw_trips(spark, data_dir))
    return station_flow.busiest_stations(trips, catalog)


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks each station needed per day to avoid rebalancing."""
    return station_flow.station_daily_imbalance(read_raw_trips(spark, data_dir))


def trips_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips with a known distance, adding miles and straight-line speed."""
    trips = add_speed(measured_trips(read_raw_trips(spark, data_dir)))
    return trips.selectExpr(*TRIP_COLUMNS, "period", "age", "distance_miles", "mph")


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten station pairs by trip count per operating year and user type."""
    return routes.top_routes(clean_trips(read_raw_trips(spark, data_dir)))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix: trip count, median and p90 duration, and miles."""
    stations, trips = build_stations_and_trips(read_raw_trips(spark, data_dir))
    return add_route_distance(routes.route_travel_times(trips), stations, how="left")
