"""Machine learning queries over the trips. Predictions are stored with their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.learning import demand, destinations, durations, profiles, user_types
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.distances import add_route_distance
from ridelake.operators.model_views import measured_trips, build_stations_and_trips
from ridelake.operators.trips import enrich_trips, type_trips
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each held-out trip from distance, rider and time features."""
    trips = measured_trips(read_raw_trips(spark, data_dir), with_id=True)
    predictions = durations.predict_trip_duration(trips)
    return predictions.publish(Warehouse.fresh(spark), "predicted_durations")


def impute_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the rider is a customer, for unlabelled and held-out trips."""
    trips = enrich_trips(type_trips(read_raw_trips(spark, data_dir)))
    return user_types.impute_user_type(trips).publish(
        Warehouse.fresh(spark), "imputed_user_types"
    )


def forecast_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's monthly departures in the last operating year from prior years."""
    forecast = demand.forecast_station_departures(
        clean_trips(read_raw_trips(spark, data_dir))
    )
    return forecast.publish(Warehouse.fresh(spark), "forecast_departures")


def predict_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five end stations for each held-out trip."""
    trips = clean_trips(read_raw_trips(spark, data_dir), with_id=True)
    predictions = destinations.predict_destinations(trips)
    return predictions.publish(Warehouse.fresh(spark), "suggested_destinations")


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly departure profile, and store the centroids."""
    clusters = profiles.cluster_station_profiles(
        clean_trips(read_raw_trips(spark, data_dir))
    )
    Warehouse.fresh(spark).table(profiles.CLUSTER_CENTRES).replace(clusters.centres)
    return clusters.stations


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned trip's deviation from the expected duration by route, hour and rider."""
    stations, trips = build_stations_and_trips(
        read_raw_trips(spark, data_dir), with_id=True
    )
    return durations.score_trip_anomalies(
        add_route_distance(trips, stations, how="left")
    )
