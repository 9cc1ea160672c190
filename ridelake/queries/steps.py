"""Individual model transformations exposed as queries, for tracing a reported metric's lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridelake.functions import geo, labels, parsing
from ridelake.operators import (
    checks,
    cleaning,
    ordering,
    reports,
    stations,
    statistics,
    trips,
)
from ridelake.operators.tuning import evaluate_once
from ridelake.plans.reporting import TRIPS_BY_MONTH
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import COORDINATE_COLUMNS
from ridelake.sources.inputs import read_raw_trips


def drop_unlocated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that have both a start and an end station."""
    return trips.drop_unlocated_trips(read_raw_trips(spark, data_dir))


def parse_mixed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw start time with its parsed timestamp."""
    parsed_start_time = parsing.parse_mixed_timestamp("start_time").alias("read_as")
    return read_raw_trips(spark, data_dir).select(
        "file_name", "start_time", parsed_start_time
    )


def digits_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw birth year with its row count and parsed value."""
    raw_trips = read_raw_trips(spark, data_dir)
    return _count_by(raw_trips, "birth_year").withColumn(
        "read_as", parsing.digits_or_null("birth_year")
    )


def add_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips with a sequential id."""
    return trips.add_trip_id(_read_typed_trips(spark, data_dir))


def add_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips with period, year and month columns."""
    return trips.add_period(_read_typed_trips(spark, data_dir))


def add_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips with the rider's age."""
    return trips.add_age(_read_typed_trips(spark, data_dir))


def started_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned typed trips that start within the station reports' date range."""
    typed_trips = _read_typed_trips(spark, data_dir, "start_time")
    return trips.started_within(
        typed_trips, reports.STATION_REPORTS_FROM, reports.STATION_REPORTS_UNTIL
    )


def drop_unknown_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass the known-rider filter."""
    return cleaning.drop_unknown_riders(_read_typed_trips(spark, data_dir))


def drop_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass the known-rider filter, then the duration outlier filter."""
    known_rider_trips = cleaning.drop_unknown_riders(_read_typed_trips(spark, data_dir))
    return cleaning.drop_duration_outliers(
        known_rider_trips, cleaning.duration_moments(known_rider_trips)
    )


def drop_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass the minimum duration filter."""
    return cleaning.drop_short_trips(_read_typed_trips(spark, data_dir))


def drop_implausible_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass the age filter, including the age column."""
    return cleaning.drop_implausible_ages(
        trips.add_age(_read_typed_trips(spark, data_dir, "start_time"))
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, sums, mean and standard deviation of typed trip durations and birth years."""
    return statistics.column_stats(
        _read_typed_trips(spark, data_dir), ["trip_duration_sec", "birth_year"]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(bike_id, start_time)`` keys that occur in more than one typed trip."""
    return checks.duplicate_keys(
        _read_typed_trips(spark, data_dir), ["bike_id", "start_time"]
    )


def operating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed trips by operating year, with a null group for trips outside those years."""
    label = labels.operating_year_label("start_time").alias("real_period")
    return _count_by(_read_typed_trips(spark, data_dir), label)


def gender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed trips by gender code and add each code's report label."""
    gender_counts = _count_by(_read_typed_trips(spark, data_dir), "gender")
    return gender_counts.withColumn("label", labels.gender_label("gender"))


def season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed trips by the season in which they start."""
    label = labels.season_label("month(start_time)").alias("season")
    return _count_by(_read_typed_trips(spark, data_dir), label)


def valid_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed start stations of staged rows that have an id and coordinates."""
    return stations.valid_endpoints(read_raw_trips(spark, data_dir), "start")


def all_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparsed start and end stations with an id and coordinates, including duplicates."""
    return stations.all_endpoints(read_raw_trips(spark, data_dir))


def distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unparsed combinations of station id, name and coordinates."""
    return stations.distinct_endpoints(read_raw_trips(spark, data_dir))


def station_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog, including outliers, with z-scores and an ``is_inlier`` flag."""
    catalog = stations.station_catalog(read_raw_trips(spark, data_dir))
    return stations.station_zscores(checkpoint_dataframe(catalog))


def great_circle_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's distance in miles, using its own coordinates, not the catalog's."""
    parsed_columns = {
        n: parsing.parse_coordinate(n, stations.CATALOG_DEGREES_TYPE)
        for n in COORDINATE_COLUMNS
    }
    coordinates = (
        read_raw_trips(spark, data_dir)
        .withColumns(parsed_columns)
        .selectExpr(*COORDINATE_COLUMNS)
    )
    miles = geo.great_circle_miles(*COORDINATE_COLUMNS)
    return evaluate_once(coordinates, COORDINATE_COLUMNS).withColumn(
        "distance_miles", miles
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report with each row's ``position`` in the exported file."""
    report = reports.trips_by_month(
        cleaning.clean_trips(read_raw_trips(spark, data_dir))
    )
    return ordering.number_rows(report, TRIPS_BY_MONTH.order, "position")


def rank_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departures report with each row's ``position`` by descending trip count."""
    report = reports.departures_by_station(
        cleaning.clean_trips(read_raw_trips(spark, data_dir))
    )
    return ordering.rank_by_measure(report, "no_trips", ["period", "start_station_id"])


def _read_typed_trips(
    spark: SparkSession, data_dir: str, *filter_columns: str
) -> DataFrame:
    return trips.type_trips(read_raw_trips(spark, data_dir), filtered_on=filter_columns)


def _count_by(df: DataFrame, key: Column | str) -> DataFrame:
    return df.groupBy(key).agg(expr("count(*) AS no_rows"))
