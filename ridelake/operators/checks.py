"""Key uniqueness checks that run before a table is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.errors import DataQualityError


def duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts in ``no_rows``."""
    return (
        df.groupBy(*key_columns).agg(expr("count(*) AS no_rows")).filter("no_rows > 1")
    )


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    for example in violations.take(1):
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def require_unique_stations(stations: DataFrame) -> None:
    """Raise ``DataQualityError`` if any station id is duplicated."""
    require_empty(duplicate_keys(stations, ["station_id"]), "Station ids are repeated")


def require_unique_trip_ids(trips: DataFrame) -> None:
    """Raise ``DataQualityError`` if any trip id is null or duplicated.

    Ids are dense, so they are shuffled as bitmaps of 32,768 ids rather than individually.
    """
    bucket_counts = trips.groupBy(expr("bitmap_bucket_number(id) AS id_block")).agg(
        expr("count(*) AS no_rows"),
        expr("bitmap_count(bitmap_construct_agg(bitmap_bit_position(id))) AS no_ids"),
    )
    require_empty(
        bucket_counts.filter("no_rows != no_ids"), "Trip ids are null or repeated"
    )
