"""Cleaning rules that filter trips before reporting.

Order matters. Unknown riders are dropped first, duration statistics are computed once on the
remaining trips, and only then are extreme durations and implausible ages dropped. A rule drops a
trip only when it is known to apply, so a null gender or duration is kept. A null age is dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.statistics import Moments, column_stats
from ridelake.operators.trips import (
    add_age,
    add_period,
    enrich_trips,
    has_both_stations,
    parse_trip_columns,
    type_trips,
)
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.location import Location

_IS_KNOWN_RIDER = "user_type IS NOT NULL AND NOT gender <=> 0"
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds for the published reports. Values equal to a threshold are kept."""

    max_z_score: float = 2.9
    min_seconds: int = 180
    max_age: int = 80


DEFAULT_RULES = CleaningRules()


def drop_unknown_riders(trips: DataFrame) -> DataFrame:
    """Drop trips without a user type or with gender code 0."""
    return trips.filter(_IS_KNOWN_RIDER)


def drop_short_trips(
    trips: DataFrame, min_seconds: int = DEFAULT_RULES.min_seconds
) -> DataFrame:
    """Drop trips shorter than ``min_seconds``, which are mostly bikes re-docked immediately."""
    return trips.filter(f"coalesce(trip_duration_sec >= {min_seconds}, true)")


def drop_implausible_ages(
    trips: DataFrame, max_age: int = DEFAULT_RULES.max_age
) -> DataFrame:
    """Drop trips whose rider's age is unknown or above ``max_age``."""
    return trips.filter(f"age <= {max_age}")


def max_inlier_duration(durations: Moments, max_z_score: float) -> int:
    """Return the longest non-outlier duration, or ``_MAX_INT`` without a standard deviation."""
    bounds = durations.band(max_z_score)
    return bounds[1] if bounds else _MAX_INT


def drop_duration_outliers(
    trips: DataFrame, durations: Moments, max_z_score: float = DEFAULT_RULES.max_z_score
) -> DataFrame:
    """Drop the trips that ``duration_outliers`` returns, using a filter to avoid a join on ids."""
    max_duration = max_inlier_duration(durations, max_z_score)
    return trips.filter(f"coalesce(trip_duration_sec <= {max_duration}, true)")


def duration_stats(trips: DataFrame) -> DataFrame:
    """Return the ``column_stats`` row for known riders' durations, used by the outlier rule."""
    return column_stats(drop_unknown_riders(trips), ["trip_duration_sec"])


def duration_moments(trips: DataFrame) -> Moments:
    """Run ``duration_stats`` on typed trips and collect the result as ``Moments``."""
    [stats] = duration_stats(trips).collect()
    return Moments.from_row(stats)


def duration_outliers(
    trips: DataFrame,
    max_z_score: float = DEFAULT_RULES.max_z_score,
    durations: Moments | None = None,
) -> DataFrame:
    """Return known riders' trips whose duration is above ``max_z_score``, with their ``z_score``."""
    durations = durations or duration_moments(trips)
    return (
        drop_unknown_riders(trips)
        .filter(f"trip_duration_sec > {max_inlier_duration(durations, max_z_score)}")
        .withColumn("z_score", durations.z_score("trip_duration_sec"))
    )


def clean_trips(
    raw: DataFrame,
    with_id: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
    durations: Moments | None = None,
    working: Location | None = None,
) -> DataFrame:
    """Parse, enrich and clean staged rows.

    Without ids this takes one narrow pass for the statistics and no shuffle. Ids are assigned
    before cleaning and require a sort; see ``add_trip_id`` for ``working``. Pass stored
    ``durations`` to clean a stream or a late batch using the statistics of an earlier load.
    """

    def build_enriched_trips() -> DataFrame:
        if with_id:
            return enrich_trips(type_trips(raw), working)
        return add_age(add_period(type_trips(raw, filtered_on=["start_time"])))

    trips, durations = run_concurrently(
        raw.sparkSession,
        build_enriched_trips,
        lambda: durations or duration_moments(type_trips(raw)),
    )
    return (
        drop_unknown_riders(trips)
        .transform(drop_duration_outliers, durations, rules.max_z_score)
        .transform(drop_short_trips, rules.min_seconds)
        .transform(drop_implausible_ages, rules.max_age)
    )


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count each file's staged rows by outcome: the first rule they fail, or ``kept``."""
    max_duration = max_inlier_duration(
        duration_moments(type_trips(raw)), rules.max_z_score
    )
    typed = parse_trip_columns(
        raw.withColumn("located", has_both_stations()), ["located", "file_name"]
    )
    outcome = expr(f"""
        CASE WHEN NOT located THEN 'unlocated'
             WHEN NOT ({_IS_KNOWN_RIDER}) THEN 'unknown_rider'
             WHEN trip_duration_sec > {max_duration} THEN 'too_long'
             WHEN trip_duration_sec < {rules.min_seconds} THEN 'too_short'
             WHEN age <= {rules.max_age} THEN 'kept'
             ELSE 'bad_age'
        END AS outcome
        """)
    counts = (
        add_age(typed).groupBy("file_name", outcome).agg(expr("count(*) AS no_rows"))
    )
    return counts.selectExpr(
        "*", "no_rows / sum(no_rows) OVER (PARTITION BY file_name) AS share"
    )
