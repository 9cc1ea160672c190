"""Queries that write, export, rank and reconcile the dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import reports
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.model_views import measured_trips
from ridelake.plans import reporting
from ridelake.plans.model import build_model
from ridelake.runtime.scratch import scratch_folder, materialize_to_parquet
from ridelake.schemas import ROUTE_COLUMNS
from ridelake.sources.inputs import read_raw_trips
from ridelake.sources.tables import Warehouse


def build_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three model tables used by the reports and return their row and station counts."""
    return build_model(
        read_raw_trips(spark, data_dir), Warehouse.fresh(spark)
    ).describe()


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export trip counts by month, operating year, user type and gender."""
    return _publish(
        reporting.TRIPS_BY_MONTH, reports.trips_by_month(_trips(spark, data_dir))
    )


def trips_by_season_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export trip counts by season and start hour."""
    counts = reports.trips_by_season_hour(_trips(spark, data_dir))
    return _publish(reporting.TRIPS_BY_SEASON_HOUR, counts)


def departures_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export monthly departures per station for the last operating year."""
    counts = reports.departures_by_station(_trips(spark, data_dir))
    return _publish(reporting.DEPARTURES_BY_STATION, counts)


def arrivals_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export monthly arrivals per station for the last operating year."""
    counts = reports.arrivals_by_station(_trips(spark, data_dir))
    return _publish(reporting.ARRIVALS_BY_STATION, counts)


def duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the mean trip duration by rider age, counting whole minutes per trip."""
    return _publish(
        reporting.DURATION_BY_AGE, reports.duration_by_age(_trips(spark, data_dir))
    )


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export each bike's approximate mileage and trip count since the end of 2019."""
    mileage = reports.bike_mileage(measured_trips(read_raw_trips(spark, data_dir)))
    return _publish(reporting.BIKE_MILEAGE, mileage)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six reports from one stored model and return the union of the exported rows."""
    warehouse = Warehouse.fresh(spark)
    model = build_model(read_raw_trips(spark, data_dir), warehouse)
    return reporting.union_reports(reporting.publish_reports(model, warehouse)).drop(
        "edition"
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day within each season by descending trip count."""
    return reports.peak_hours(reports.trips_by_season_hour(_trips(spark, data_dir)))


def rank_bikes_by_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bikes by miles ridden since the end of 2019."""
    mileage = reports.bike_mileage(measured_trips(read_raw_trips(spark, data_dir)))
    return reports.rank_bikes_by_mileage(mileage)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count reports' seasonal totals with the cleaned trips, failing on mismatch."""
    required_columns = ("start_time", "period", "user_type", "gender", *ROUTE_COLUMNS)
    with scratch_folder(spark) as scratch_dir:
        trips = materialize_to_parquet(
            _trips(spark, data_dir).selectExpr(*required_columns), scratch_dir
        )
        return reports.reconcile_reports(
            trips,
            reports.trips_by_season_hour(trips),
            reports.trips_by_month(trips),
            reports.departures_by_station(trips),
            reports.arrivals_by_station(trips),
        )


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_raw_trips(spark, data_dir))


def _publish(report: reporting.Report, df: DataFrame) -> DataFrame:
    return report.publish(df, Warehouse.fresh(df.sparkSession)).rows
