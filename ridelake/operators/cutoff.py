"""Iterative sigma clipping for outliers masked when extreme values inflate the deviation."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from ridelake.operators.cleaning import (
    DEFAULT_RULES,
    drop_unknown_riders,
    max_inlier_duration,
)
from ridelake.operators.statistics import Moments
from ridelake.runtime.scratch import checkpoint_dataframe

_TRIM_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "no_trips": pa.int64(),
        "mean_sec": pa.float64(),
        "stddev_sec": pa.float64(),
        "cutoff_sec": pa.float64(),
        "no_removed": pa.int64(),
    }
)


def converged_duration_cutoff(
    trips: DataFrame,
    max_z_score: float = DEFAULT_RULES.max_z_score,
    tail_size: int = 2_000,
) -> DataFrame:
    """Apply the outlier rule to typed trips until it removes nothing; return one row per round.

    The trips are scanned once to build a duration histogram. Each round trims only the upper tail,
    so collecting the ``tail_size`` longest distinct durations once covers many rounds.
    """
    histogram = checkpoint_dataframe(
        drop_unknown_riders(trips)
        .groupBy(expr("trip_duration_sec AS seconds"))
        .agg(expr("count(trip_duration_sec) AS no_trips"))
        .filter("no_trips > 0")
    )
    moments = list(_iter_trimmed_moments(histogram, max_z_score, tail_size))
    rows = []
    for round_no, (before, after) in enumerate(
        zip(moments, moments[1:] + moments[-1:]), start=1
    ):
        cutoff = (
            None if before.stddev is None else before.mean + max_z_score * before.stddev
        )
        row = (
            round_no,
            before.count,
            before.mean,
            before.stddev,
            cutoff,
            before.count - after.count,
        )
        rows.append(dict(zip(_TRIM_SCHEMA.names, row, strict=True)))
    return trips.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _TRIM_SCHEMA))


def _iter_trimmed_moments(
    histogram: DataFrame, max_z_score: float, tail_size: int
) -> Iterator[Moments]:
    """Yield the moments of all durations, then the moments after each trim, until convergence."""
    moments, tail = _moments_and_tail(histogram, tail_size)
    while moments.count:
        yield moments
        max_duration = max_inlier_duration(moments, max_z_score)
        if tail[-1].seconds <= max_duration:
            return
        while tail and tail[-1].seconds > max_duration:
            moments = moments.without(*tail.pop())
        if not tail:
            moments, tail = _moments_and_tail(
                histogram.filter(f"seconds <= {max_duration}"), tail_size
            )


def _moments_and_tail(
    histogram: DataFrame, tail_size: int
) -> tuple[Moments, list[Row]]:
    [sums] = histogram.selectExpr(
        "sum(no_trips) AS no_values",
        "sum(CAST(no_trips AS decimal(16,0)) * seconds) AS total",
        "sum(CAST(no_trips AS decimal(16,0)) * seconds * seconds) AS total_squares",
    ).collect()
    return (
        Moments.from_row(sums),
        histogram.orderBy(desc("seconds")).take(tail_size)[::-1],
    )
