"""Exact station proximity search, using a spatial grid to avoid an all-pairs comparison.

A location is a coordinate pair shared by one or more stations. Searches run between locations, so
their cost does not grow with the number of co-located station ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.geo import cartesian_miles, great_circle_miles
from ridelake.network.components import connected_components
from ridelake.operators.ordering import top_per_group
from ridelake.runtime.scratch import checkpoint_dataframe

# Stations within this distance of each other belong to the same site.
SITE_RADIUS_MILES = 0.05

_LOCATION_COLUMNS = ["station_lat", "station_lon"]
_AXES = ("x", "y", "z")
_CELL_KEY = ["cell_miles", *(f"cell_{axis}" for axis in _AXES)]

# Cell sizes are powers of two, from 1/64 mile up to a single cell covering the whole Earth.
_FINEST, _COARSEST = -6, 13
_GRID_ORIGIN = -(2 ** (_COARSEST - 1))

# Added to the search radius to include stations that tie only after distances are rounded.
_MARGIN_MILES = 0.001


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """Return each stored station's ``k`` nearest neighbours at any distance; lower ids win ties.

    For each location, the smallest enclosing cell with more than ``k`` stations bounds the distance
    to its nearest neighbours. The search covers only that radius, using cells of a similar size, so
    each location is compared with just a few others in both dense and sparse areas.
    """
    eligible_stations = top_per_group(
        stations, _LOCATION_COLUMNS, ["station_id"], k + 1, "place"
    )
    cell_sizes = ", ".join(
        f"{2.0**exponent}D" for exponent in range(_FINEST, _COARSEST + 1)
    )
    gridded = checkpoint_dataframe(
        _assign_grid_cells(
            eligible_stations, f"explode(array({cell_sizes}))", keep=["place"]
        )
    )
    candidates = _find_candidate_neighbours(_compute_search_radii(gridded, k), gridded)
    nearest = top_per_group(
        candidates,
        _LOCATION_COLUMNS,
        ["distance_miles", "neighbour_id"],
        k + 1,
        "place",
    )
    neighbours = stations.join(nearest.drop("station_id"), _LOCATION_COLUMNS).filter(
        "neighbour_id != station_id"
    )
    return top_per_group(
        neighbours, ["station_id"], ["place"], k, "neighbour_no"
    ).selectExpr("station_id", "neighbour_no", "neighbour_id", "distance_miles")


def group_stations_into_sites(
    stations: DataFrame, trips: DataFrame, radius_miles: float = SITE_RADIUS_MILES
) -> DataFrame:
    """Cluster stored stations into sites by transitively linking those within ``radius_miles``.

    Return each station with its ``site_id`` (the site's minimum station id), the site's station
    count ``no_stations``, and ``site_departures``, the number of trips that start at the site.
    """
    locations = stations.groupBy(*_LOCATION_COLUMNS).agg(
        expr("min(station_id) AS station_id")
    )
    search_radius = radius_miles + _MARGIN_MILES
    gridded = checkpoint_dataframe(
        _assign_grid_cells(locations, f"{2 * search_radius}D")
    )
    edges = (
        _find_candidate_neighbours(
            gridded.selectExpr("*", f"{search_radius}D AS reach"), gridded
        )
        .filter(f"distance_miles <= {radius_miles}")
        .selectExpr("station_id AS node", "neighbour_id AS neighbour")
    )
    departures = trips.groupBy(expr("start_station_id AS station_id")).count()
    site_members = checkpoint_dataframe(
        stations.join(
            gridded.selectExpr(*_LOCATION_COLUMNS, "station_id AS node"),
            _LOCATION_COLUMNS,
        )
        .join(connected_components(edges), "node")
        .join(departures, "station_id", "left")
        .selectExpr(
            "station_id", "component AS site_id", "coalesce(count, 0) AS departures"
        )
    )
    sites = site_members.groupBy("site_id").agg(
        expr("count(*) AS no_stations"), expr("sum(departures) AS site_departures")
    )
    return site_members.join(sites, "site_id").selectExpr("station_id", *sites.columns)


def match_nearest_station(
    locations: DataFrame, stations: DataFrame, radius_miles: float = SITE_RADIUS_MILES
) -> DataFrame:
    """Match each location to its nearest station within ``radius_miles``; lower ids win ties.

    Unmatched locations are dropped.
    """
    search_radius = radius_miles + _MARGIN_MILES
    station_locations = stations.groupBy(*_LOCATION_COLUMNS).agg(
        expr("min(station_id) AS station_id")
    )
    query_locations = locations.selectExpr("*", "int(NULL) AS station_id")
    query_points, gridded = (
        _assign_grid_cells(df, f"{2 * search_radius}D")
        for df in (query_locations, station_locations)
    )
    return (
        _find_candidate_neighbours(
            query_points.selectExpr("*", f"{search_radius}D AS reach"), gridded
        )
        .filter(f"distance_miles <= {radius_miles}")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            expr(
                "min_by(neighbour_id, struct(distance_miles, neighbour_id)) AS station_id"
            )
        )
    )


def _cell_index(coordinate: str) -> str:
    return f"floor(({coordinate} - {_GRID_ORIGIN}) / cell_miles)"


def _assign_grid_cells(
    stations: DataFrame, cell_size_expr: str, keep: list[str] | None = None
) -> DataFrame:
    """Add Cartesian coordinates and a cubic grid cell for each size ``cell_size_expr`` yields."""
    return (
        stations.selectExpr(
            "station_id",
            *_LOCATION_COLUMNS,
            *(keep or []),
            f"{cell_size_expr} AS cell_miles",
        )
        .withColumns(cartesian_miles(*_LOCATION_COLUMNS))
        .selectExpr("*", *(f"{_cell_index(axis)} AS cell_{axis}" for axis in _AXES))
    )


def _compute_search_radii(gridded: DataFrame, k: int) -> DataFrame:
    """Compute a radius (``reach``) per location covering over ``k`` stations, or all of them."""
    bounding_box_aggs = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    eligible_cells = (
        gridded.groupBy(*_CELL_KEY)
        .agg(expr("count(*) AS no_stations"), *bounding_box_aggs)
        .filter(f"no_stations > {k} OR cell_miles = {2**_COARSEST}")
    )
    max_squared_distance = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    exponent = f"least({_COARSEST}, greatest({_FINEST}, ceil(log2(reach))))"
    return (
        gridded.filter("place = 1")
        .join(eligible_cells, _CELL_KEY)
        .groupBy("station_id", *_LOCATION_COLUMNS, *_AXES)
        .agg(expr(f"sqrt(min({max_squared_distance})) + {_MARGIN_MILES} AS reach"))
        .selectExpr("*", f"pow(2, {exponent}) AS cell_miles")
    )


def _find_candidate_neighbours(
    query_points: DataFrame, gridded: DataFrame
) -> DataFrame:
    """Join each query point to the stations in cells its ``reach`` overlaps, adding distances."""
    search_cells = query_points.selectExpr(
        "station_id", *_LOCATION_COLUMNS, *_AXES, "reach", "cell_miles"
    )
    for axis in _AXES:
        cell_range = f"sequence({_cell_index(f'{axis} - reach')}, {_cell_index(f'{axis} + reach')})"
        search_cells = search_cells.selectExpr(
            "*", f"explode({cell_range}) AS cell_{axis}"
        )
    neighbours = gridded.selectExpr(
        *_CELL_KEY,
        "station_id AS neighbour_id",
        "station_lat AS lat",
        "station_lon AS lon",
    )
    return (
        search_cells.join(neighbours, _CELL_KEY)
        .withColumn(
            "distance_miles", great_circle_miles(*_LOCATION_COLUMNS, "lat", "lon")
        )
        .selectExpr("station_id", *_LOCATION_COLUMNS, "neighbour_id", "distance_miles")
    )
