"""Column lists and schemas for the inputs and the trip model."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: The table's directory name in the warehouse.
        columns: The schema, as a DDL string.
        partition_by: The partition columns.
        sparse: Whether each task outputs only a few rows, as for a quarantine table. These rows
            are compacted before writing to avoid one small file per task.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sparse: bool = False


# The fields of a published trip file, by position.
FILE_COLUMNS = (
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_station_lat",
    "start_station_lon",
    "end_station_id",
    "end_station_name",
    "end_station_lat",
    "end_station_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)
STAGED_COLUMNS = (*FILE_COLUMNS, "file_name")
STAGED_DDL = ", ".join(f"{name} string" for name in STAGED_COLUMNS)

TRIP_TYPES = {
    "trip_duration_sec": "int",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "start_station_id": "int",
    "end_station_id": "int",
    "bike_id": "int",
    "user_type": "string",
    "birth_year": "int",
    "gender": "int",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
TRIP_DDL = ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())
ENRICHED_DDL = f"{TRIP_DDL}, id bigint, period string, yr string, age int, mnt string"

ROUTE_COLUMNS = ("start_station_id", "end_station_id")
COORDINATE_COLUMNS = (
    "start_station_lat",
    "start_station_lon",
    "end_station_lat",
    "end_station_lon",
)

STATION_COLUMNS = ("station_id", "station_name", "station_lat", "station_lon")
STATION_DDL = "station_id int, station_name string, station_lat decimal(8,4), station_lon decimal(8,4)"

STAGING = TableSpec("staging", STAGED_DDL)
TYPED_TRIPS = TableSpec("typed_trips", TRIP_DDL)
ENRICHED_TRIPS = TableSpec("enriched_trips", ENRICHED_DDL)
CLEAN_TRIPS = TableSpec("clean_trips", ENRICHED_DDL, partition_by=("period",))
STATION_VARIANTS = TableSpec(
    "station_variants",
    "station_id int, station_name string, station_lat decimal(15,12), station_lon decimal(15,12)",
)
STATION_CATALOG = TableSpec("station_catalog", STATION_DDL)
INLIER_STATIONS = TableSpec(
    "inlier_stations", f"{STATION_DDL}, z_score_lat double, z_score_lon double"
)
STATION_DISTANCES = TableSpec(
    "station_distances",
    "from_station int, to_station int, distance_miles decimal(15,5)",
)
