"""The station dimension, derived from the start and end stations of staged trips.

Stations are built from all staged rows, so trip cleaning does not affect them.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ridelake.functions.parsing import (
    all_present,
    parse_mixed_timestamp,
    parse_coordinate,
    read_integer,
)
from ridelake.functions.wall_clock import month_start, year_month
from ridelake.operators.checks import duplicate_keys
from ridelake.operators.ordering import first_per_group, rank_by_measure
from ridelake.operators.statistics import Moments
from ridelake.operators.tuning import evaluate_once
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import STATION_COLUMNS

# Twelve decimal places distinguish the recorded variants; four give about ten-metre precision.
EXACT_DEGREES_TYPE = "decimal(15,12)"
CATALOG_DEGREES_TYPE = "decimal(8,4)"
_STEPS_PER_DEGREE = 10_000

# Stations more than this many standard deviations from the mean position are outside the city.
MAX_Z_SCORE = 1.5

_REQUIRED_COLUMNS = ("station_id", "station_lat", "station_lon")


def valid_endpoints(raw: DataFrame, *sides: str, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the unparsed ``start`` or ``end`` stations that have an id and coordinates.

    Both sides are read in one scan and filtered independently.
    """
    endpoint_structs = ", ".join(
        "struct("
        + ", ".join(f"{side}_{name} AS {name}" for name in STATION_COLUMNS)
        + ")"
        for side in sides
    )
    return raw.selectExpr(f"inline(array({endpoint_structs}))", *keep).filter(
        all_present(*_REQUIRED_COLUMNS)
    )


def all_endpoints(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid start and end endpoints, including duplicates."""
    return valid_endpoints(raw, "start", "end", keep=keep)


def distinct_endpoints(raw: DataFrame) -> DataFrame:
    """Deduplicate the valid, unparsed endpoints. The result is small, so parse after this step."""
    return all_endpoints(raw).distinct()


def parse_endpoints(
    endpoints: DataFrame, degrees_type: str = CATALOG_DEGREES_TYPE
) -> DataFrame:
    """Parse endpoint ids and coordinates, dropping rows where any of them fails to parse."""
    typed = endpoints.withColumns(
        {
            "station_id": read_integer("station_id"),
            "station_lat": parse_coordinate("station_lat", degrees_type),
            "station_lon": parse_coordinate("station_lon", degrees_type),
        }
    )
    return evaluate_once(typed, _REQUIRED_COLUMNS).dropna(subset=_REQUIRED_COLUMNS)


def station_variants(raw: DataFrame) -> DataFrame:
    """Return the distinct combinations of name and exact coordinates for each station id."""
    return parse_endpoints(distinct_endpoints(raw), EXACT_DEGREES_TYPE).distinct()


def station_variants_for_ids(raw: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Return ``station_variants`` for the given ids, filtering out the rest before the shuffle."""
    with_int_ids = all_endpoints(raw).withColumn(
        "station_id", read_integer("station_id")
    )
    raw_variants = lookup_stations(with_int_ids, ids).distinct()
    with_string_ids = raw_variants.withColumn("station_id", expr("string(station_id)"))
    return parse_endpoints(with_string_ids, EXACT_DEGREES_TYPE).distinct()


def duplicate_station_audit(variants: DataFrame) -> DataFrame:
    """Return the station ids with multiple variants, ranked by variant count."""
    duplicates = duplicate_keys(variants, ["station_id"])
    return rank_by_measure(duplicates, "no_rows", ["station_id"]).selectExpr(
        "station_id", "no_rows AS no_variants", "int(position) AS position"
    )


def lookup_stations(stations: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Filter any station table to the given ids."""
    return stations.filter(col("station_id").isin(list(ids)))


def catalog_aggregates() -> list[Column]:
    """Return aggregates that independently select a station's name, latitude and longitude.

    They can be reapplied to their own output, so a stored catalogue can be updated incrementally.
    """
    return [expr("max(station_name) AS station_name"), *position_aggregates()]


def position_aggregates() -> list[Column]:
    """Return the latitude and longitude expressions of ``catalog_aggregates``."""
    return [
        expr("max(station_lat) AS station_lat"),
        expr("min(station_lon) AS station_lon"),
    ]


def station_catalog(raw: DataFrame) -> DataFrame:
    """Build one row per station id, with its max name and the north-west corner of its positions."""
    return (
        parse_endpoints(distinct_endpoints(raw))
        .groupBy("station_id")
        .agg(*catalog_aggregates())
    )


def merge_into_catalog(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert staged stations into the catalogue; ``outcome`` is ``new``, ``changed`` or ``same``."""
    attributes = "struct(station_name, station_lat, station_lon)"
    existing = catalog.selectExpr(*STATION_COLUMNS, f"{attributes} AS before")
    return (
        existing.unionByName(
            parse_endpoints(distinct_endpoints(raw)), allowMissingColumns=True
        )
        .groupBy("station_id")
        .agg(*catalog_aggregates(), expr("max(before) AS before"))
        .selectExpr(
            *STATION_COLUMNS,
            f"""CASE WHEN before IS NULL THEN 'new'
                     WHEN before = {attributes} THEN 'same'
                     ELSE 'changed' END AS outcome""",
        )
    )


def station_zscores(catalog: DataFrame, max_z_score: float = MAX_Z_SCORE) -> DataFrame:
    """Add ``z_score_lat``, ``z_score_lon`` and ``is_inlier`` (both within ``max_z_score`` of 0).

    All stations, including outliers, are weighted equally. If an axis has a zero or undefined
    standard deviation, its scores are null and no station is an inlier. The catalogue is read
    twice, so pass a materialized one.
    """
    scaled = catalog.selectExpr(
        "*",
        f"int(station_lat * {_STEPS_PER_DEGREE}) AS lat_steps",
        f"int(station_lon * {_STEPS_PER_DEGREE}) AS lon_steps",
    )
    lat_stats, lon_stats = Moments.of(scaled, "lat_steps", "lon_steps")
    bounds_by_col = {
        "lat_steps": lat_stats.band(max_z_score),
        "lon_steps": lon_stats.band(max_z_score),
    }
    within_bounds = " AND ".join(
        f"{column} BETWEEN {bounds[0]} AND {bounds[1]}" if bounds else "false"
        for column, bounds in bounds_by_col.items()
    )
    scores = {
        "z_score_lat": lat_stats.z_score("lat_steps"),
        "z_score_lon": lon_stats.z_score("lon_steps"),
        "is_inlier": expr(within_bounds),
    }
    return scaled.withColumns(scores).drop(*bounds_by_col)


def inlier_stations(catalog: DataFrame, max_z_score: float = MAX_Z_SCORE) -> DataFrame:
    """Add z-scores to a materialized catalogue and drop outliers (test docks, distant stations)."""
    return station_zscores(catalog, max_z_score).filter("is_inlier").drop("is_inlier")


def build_inlier_stations(raw: DataFrame) -> DataFrame:
    """Build inlier stations from staged rows, checkpointing the catalogue so reuse is cheap."""
    return inlier_stations(checkpoint_dataframe(station_catalog(raw)))


def rejected_stations(catalog: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the stations excluded from the final table, with the reason and their trip counts."""
    trip_counts = (
        trips.selectExpr(
            "explode(array_distinct(array(start_station_id, end_station_id))) AS id"
        )
        .filter("id IS NOT NULL")
        .groupBy(expr("id AS station_id"))
        .agg(expr("count(*) AS no_trips"))
    )
    return (
        station_zscores(catalog)
        .join(trip_counts, "station_id", "full")
        .filter("is_inlier IS NOT TRUE")
        .selectExpr(
            *STATION_COLUMNS,
            "if(is_inlier IS NULL, 'no_location', 'outlier') AS reason",
            "coalesce(no_trips, 0) AS no_trips",
        )
    )


def station_history(raw: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of stations.

    A new version starts whenever a station's most frequent monthly name or position changes. The
    window functions run over one row per station and month, regardless of trip volume.
    """
    attributes = "struct(station_name, station_lat, station_lon)"
    station_window = "OVER (PARTITION BY station_id ORDER BY period)"
    return (
        _most_frequent_monthly_variant(raw)
        .selectExpr(
            "*", f"NOT lag({attributes}) {station_window} <=> {attributes} AS changed"
        )
        .selectExpr("*", f"int(count_if(changed) {station_window}) AS version_no")
        .groupBy(*STATION_COLUMNS, "version_no")
        .agg(expr("min(period) AS first_period"), expr("max(period) AS last_period"))
        .selectExpr(
            "*",
            "version_no = max(version_no) OVER (PARTITION BY station_id) AS is_latest",
        )
    )


def _most_frequent_monthly_variant(raw: DataFrame) -> DataFrame:
    with_month = (
        raw.withColumn("started", parse_mixed_timestamp("start_time"))
        .withColumn("month", month_start("started"))
        .transform(evaluate_once, ["month"])
        .filter("month IS NOT NULL")
    )
    raw_counts = (
        all_endpoints(with_month, keep=["month"])
        .groupBy(*STATION_COLUMNS, "month")
        .count()
    )
    variants = (
        parse_endpoints(raw_counts)
        .withColumn("period", year_month("month"))
        .groupBy(*STATION_COLUMNS, "period")
        .agg(expr("sum(count) AS no_endpoints"))
        .selectExpr("*", "station_name IS NULL AS unnamed")
    )
    sort_keys = [
        "no_endpoints desc",
        "unnamed",
        "station_name desc",
        "station_lat desc",
    ]
    return first_per_group(
        variants, ["station_id", "period"], [*sort_keys, "station_lon"]
    )
