"""Graph and spatial queries over the station network."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.network import proximity, rebalancing, recovery, walks, zones
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.model_views import build_stations_and_trips
from ridelake.operators.routes import route_counts, route_travel_times
from ridelake.operators.stations import build_inlier_stations
from ridelake.sources.inputs import read_raw_trips


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours, as rider alternatives or merge candidates."""
    return proximity.nearest_stations(
        build_inlier_stations(read_raw_trips(spark, data_dir))
    )


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located station ids into sites, to account for split and renumbered docks."""
    return proximity.group_stations_into_sites(
        *build_stations_and_trips(read_raw_trips(spark, data_dir))
    )


def recover_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed trips, imputing missing station ids from coordinates where possible."""
    raw_df = read_raw_trips(spark, data_dir)
    return recovery.recover_trip_stations(raw_df, build_inlier_stations(raw_df))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centrality as its stationary probability in a bike's random walk."""
    return walks.station_flow_rank(
        route_counts(clean_trips(read_raw_trips(spark, data_dir)))
    )


def fastest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest station to all others over observed routes."""
    travel_times = route_travel_times(clean_trips(read_raw_trips(spark, data_dir)))
    return walks.fastest_paths_from_hub(travel_times)


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service zones where most trips start and end in the same zone."""
    return zones.station_communities(
        route_counts(clean_trips(read_raw_trips(spark, data_dir)))
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the monthly bike transfers that rebalance all stations at minimum transport cost."""
    stations, trips = build_stations_and_trips(read_raw_trips(spark, data_dir))
    return rebalancing.plan_rebalancing(trips, stations)
