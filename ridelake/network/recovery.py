"""Impute missing or unparseable trip station ids from the trip's coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, struct, when

from ridelake.functions.parsing import parse_coordinate, read_integer
from ridelake.network.proximity import SITE_RADIUS_MILES, match_nearest_station
from ridelake.operators.skew import lookup_join
from ridelake.operators.stations import CATALOG_DEGREES_TYPE
from ridelake.operators.trips import parse_trip_columns
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import TRIP_COLUMNS

_SIDES = ("start", "end")


def recover_trip_stations(
    raw_trips: DataFrame, stations: DataFrame, radius_miles: float = SITE_RADIUS_MILES
) -> DataFrame:
    """Parse all staged rows, impute missing station ids and record their ``<side>_source``.

    A parseable id is kept regardless of the coordinates (``stated``). Otherwise the nearest stored
    station within ``radius_miles`` is used (``position``), or the id stays null (``unknown``).
    Locations are deduplicated before the lookup, so each one is matched only once.
    """
    location_cols = {f"{side}_spot": _location_if_id_missing(side) for side in _SIDES}
    trips = parse_trip_columns(
        raw_trips.withColumns(location_cols), keep=list(location_cols)
    )
    distinct_locations = (
        trips.selectExpr(f"inline(array({', '.join(location_cols)}))")
        .dropna()
        .distinct()
    )
    station_lookup = checkpoint_dataframe(
        match_nearest_station(distinct_locations, stations, radius_miles).selectExpr(
            "struct(station_lat, station_lon) AS spot", "station_id"
        )
    )
    for side, location_col in zip(_SIDES, location_cols):
        id_col = f"{side}_station_id"
        source_expr = f"nvl2({id_col}, 'stated', nvl2(nearest, 'position', 'unknown'))"
        trips = (
            lookup_join(
                trips,
                station_lookup.toDF(location_col, "nearest"),
                [location_col],
                TRIP_COLUMNS,
                "left",
            )
            .withColumns(
                {
                    f"{side}_source": expr(source_expr),
                    id_col: coalesce(id_col, "nearest"),
                }
            )
            .drop("nearest")
        )
    return trips.selectExpr(*TRIP_COLUMNS, *(f"{side}_source" for side in _SIDES))


def _location_if_id_missing(side: str) -> Column:
    """Return the side's valid coordinates if its station id cannot be parsed, otherwise null."""
    lat = parse_coordinate(f"{side}_station_lat", CATALOG_DEGREES_TYPE)
    lon = parse_coordinate(f"{side}_station_lon", CATALOG_DEGREES_TYPE)
    is_id_missing = isnull(read_integer(f"{side}_station_id"))
    location = struct(lat.alias("station_lat"), lon.alias("station_lon"))
    return when(is_id_missing & (F.abs(lat) <= 90) & (F.abs(lon) <= 180), location)
