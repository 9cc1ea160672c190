"""Distance and coordinate calculations on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The Earth's equatorial radius.
EARTH_RADIUS_MILES = 3963.0


def great_circle_miles(
    lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Return the great-circle distance in miles, rounded to five decimal places.

    Uses the spherical law of cosines on coordinates in degrees. Floating-point error can push the
    cosine above 1 for nearby points, or leave it just below 1 for identical points. The cosine is
    therefore clamped, and identical points return exactly 0.
    """
    lat1_rad = f"radians({lat1})"
    lat2_rad = f"radians({lat2})"
    delta_lon = f"abs(radians({lon1}) - radians({lon2}))"
    cosine = f"sin({lat1_rad}) * sin({lat2_rad}) + cos({lat1_rad}) * cos({lat2_rad}) * cos({delta_lon})"
    return expr(f"""
        CAST(CASE WHEN {lat1} = {lat2} AND {lon1} = {lon2} THEN 0
                  WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL
                  THEN NULL
                  ELSE {radius}D * acos(greatest(-1D, least(1D, {cosine})))
             END AS decimal(15,5))
        """)


def cartesian_miles(
    lat: str, lon: str, radius: float = EARTH_RADIUS_MILES
) -> dict[str, Column]:
    """Return a point's Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in miles.

    A grid on these coordinates has no discontinuity at the poles or the antimeridian, and the
    distance between two points on any axis never exceeds their great-circle distance.
    """
    return {
        "x": expr(f"{radius}D * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{radius}D * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{radius}D * sin(radians({lat}))"),
    }
