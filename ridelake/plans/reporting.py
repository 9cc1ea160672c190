"""Store the dashboard reports and export them as CSV."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ridelake.functions.labels import REPORTED_YEARS, OperatingYears
from ridelake.operators import reports
from ridelake.operators.stacking import union_by_name
from ridelake.plans.model import TripModel
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.location import Location
from ridelake.schemas import TableSpec
from ridelake.sources.exports import export_csv, read_export
from ridelake.sources.tables import Warehouse


@dataclass(frozen=True)
class Edition:
    """Date ranges for one set of the six reports. These settings do not affect the model.

    Attributes:
        name: Suffix for the edition's table and file names. ``default`` adds no suffix.
        years: Operating years covered by the monthly report.
        stations_from, stations_until: Inclusive start time bounds for the two station reports.
        mileage_after: Exclusive lower bound on start time for the mileage report.
    """

    name: str = "default"
    years: OperatingYears = REPORTED_YEARS
    stations_from: datetime = reports.STATION_REPORTS_FROM
    stations_until: datetime = reports.STATION_REPORTS_UNTIL
    mileage_after: datetime = reports.MILEAGE_AFTER

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w-]+", self.name):
            raise ValueError(f"{self.name!r} cannot be part of a file name")

    def own(self, spec: TableSpec) -> TableSpec:
        """Return the table spec, with its name suffixed unless this is the default edition."""
        return (
            spec
            if self.name == Edition.name
            else replace(spec, name=f"{spec.name}.{self.name}")
        )


DEFAULT_EDITION = Edition()


@dataclass(frozen=True)
class PublishedReport:
    """A report's stored rows and exported file for one edition."""

    spec: TableSpec
    edition: Edition
    rows: DataFrame
    file: Location

    def read_file(self) -> DataFrame:
        """Read back the exported CSV that the dashboards consume."""
        return read_export(self.file, self.spec.columns)


@dataclass(frozen=True)
class Report:
    """A report definition: table spec, export sort order and the function that computes it."""

    spec: TableSpec
    order: tuple[str, ...]
    compute: Callable[[TripModel, Edition], DataFrame]

    def publish(
        self, df: DataFrame, warehouse: Warehouse, edition: Edition = DEFAULT_EDITION
    ) -> PublishedReport:
        """Overwrite the report's table and exported file with ``df``."""
        table = warehouse.table(edition.own(self.spec))
        stored_df = table.replace(df)
        export_file = export_csv(
            stored_df, warehouse.exports, table.spec.name, self.order
        )
        return PublishedReport(self.spec, edition, stored_df, export_file)

    def refresh(
        self, model: TripModel, warehouse: Warehouse, edition: Edition
    ) -> PublishedReport:
        """Compute the report from a model and publish it."""
        return self.publish(self.compute(model, edition), warehouse, edition)


TRIPS_BY_MONTH = Report(
    TableSpec(
        "trips_by_month",
        "period string, real_period string, user_type string, gender string, no_trips bigint",
    ),
    ("period", "user_type", "gender"),
    lambda model, edition: reports.trips_by_month(model.trips, edition.years),
)
TRIPS_BY_SEASON_HOUR = Report(
    TableSpec("trips_by_season_hour", "season string, hour int, no_trips bigint"),
    ("season", "hour"),
    lambda model, _: reports.trips_by_season_hour(model.trips),
)
DEPARTURES_BY_STATION = Report(
    TableSpec(
        "departures_by_station", "period string, start_station_id int, no_trips bigint"
    ),
    ("no_trips desc", "period", "start_station_id"),
    lambda model, edition: reports.departures_by_station(
        model.trips, edition.stations_from, edition.stations_until
    ),
)
ARRIVALS_BY_STATION = Report(
    TableSpec(
        "arrivals_by_station", "period string, end_station_id int, no_trips bigint"
    ),
    ("no_trips desc", "period", "end_station_id"),
    lambda model, edition: reports.arrivals_by_station(
        model.trips, edition.stations_from, edition.stations_until
    ),
)
DURATION_BY_AGE = Report(
    TableSpec("duration_by_age", "age int, avg double"),
    ("age",),
    lambda model, _: reports.duration_by_age(model.trips),
)
BIKE_MILEAGE = Report(
    TableSpec(
        "bike_mileage",
        "bike_id int, avg_miles double, total_aprox_miles decimal(25,5), no_trips bigint",
    ),
    ("bike_id",),
    lambda model, edition: reports.bike_mileage(
        model.measured_trips(), edition.mileage_after
    ),
)

REPORTS = (
    TRIPS_BY_MONTH,
    TRIPS_BY_SEASON_HOUR,
    DEPARTURES_BY_STATION,
    ARRIVALS_BY_STATION,
    DURATION_BY_AGE,
    BIKE_MILEAGE,
)

_COMBINED_REPORT_COLUMNS = (
    "edition",
    "report",
    "period",
    "real_period",
    "user_type",
    "gender",
    "season",
    "hour",
    "start_station_id",
    "end_station_id",
    "age",
    "bike_id",
    "no_trips",
    "avg",
    "avg_miles",
    "total_aprox_miles",
)


def publish_reports(
    model: TripModel, warehouse: Warehouse, edition: Edition = DEFAULT_EDITION
) -> list[PublishedReport]:
    """Compute, store and export all six reports from one model."""
    jobs = [partial(report.refresh, model, warehouse, edition) for report in REPORTS]
    return run_concurrently(warehouse.spark, *jobs)


def union_reports(published_reports: Iterable[PublishedReport]) -> DataFrame:
    """Union the exports, prepending ``edition`` and ``report``. Missing columns are null."""

    def read_with_labels(report: PublishedReport) -> DataFrame:
        label_exprs = (
            f"'{report.edition.name}' AS edition",
            f"'{report.spec.name}' AS report",
        )
        return report.read_file().selectExpr(*label_exprs, "*")

    return union_by_name(map(read_with_labels, published_reports)).selectExpr(
        *_COMBINED_REPORT_COLUMNS
    )
