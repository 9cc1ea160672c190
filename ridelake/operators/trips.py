"""Parse staged string columns into typed, enriched trips."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from ridelake.functions.parsing import (
    digits_or_null,
    all_present,
    parse_mixed_timestamp,
    read_integer,
)
from ridelake.functions.wall_clock import year_month
from ridelake.operators.numbering import number_rows_single_sort
from ridelake.operators.tuning import evaluate_once
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import checkpoint_dataframe, scratch_folder
from ridelake.schemas import ROUTE_COLUMNS, TRIP_COLUMNS

TRIP_ORDER = ("start_time", *(name for name in TRIP_COLUMNS if name != "start_time"))

# Typed columns that must parse in strict mode, mapped to their staging column and parser.
REQUIRED_COLUMN_PARSERS = {
    "trip_duration_sec": ("trip_duration", read_integer),
    "start_time": ("start_time", parse_mixed_timestamp),
    "end_time": ("stop_time", parse_mixed_timestamp),
    "start_station_id": ("start_station_id", read_integer),
    "end_station_id": ("end_station_id", read_integer),
    "bike_id": ("bike_id", read_integer),
}


def has_both_stations() -> Column:
    """Return a predicate for staged rows with both station ids present, parseable or not."""
    return all_present(*ROUTE_COLUMNS)


def drop_unlocated_trips(raw_df: DataFrame) -> DataFrame:
    """Drop staged rows that are missing a start or end station id."""
    return raw_df.filter(has_both_stations())


def parse_trip_columns(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    strict: bool = False,
    filtered_on: Sequence[str] = (),
) -> DataFrame:
    """Parse staged rows like ``type_trips``, but retain rows with missing station ids."""
    parse_exprs = {name: digits_or_null(name) for name in ("birth_year", "gender")}
    for name, (source_col, parser) in REQUIRED_COLUMN_PARSERS.items():
        parsed = parser(source_col)
        parse_exprs[name] = (
            coalesce(parsed, _raise_unless_null(source_col)) if strict else parsed
        )
    early_exprs = {name: parse_exprs.pop(name) for name in filtered_on}
    typed_df = evaluate_once(raw_df.withColumns(early_exprs), filtered_on).withColumns(
        parse_exprs
    )
    return typed_df.selectExpr(*TRIP_COLUMNS, *keep)


def type_trips(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    strict: bool = False,
    filtered_on: Sequence[str] = (),
) -> DataFrame:
    """Parse staged rows that have both station ids into the nine trip columns, plus ``keep``.

    Unparseable values become null and their rows are retained. With ``strict``, an unparseable
    duration, timestamp or id fails the job instead. List in ``filtered_on`` the timestamp and
    numeric columns used by downstream filters: they are parsed first and only once. Also supports
    streaming DataFrames.
    """
    return parse_trip_columns(drop_unlocated_trips(raw_df), keep, strict, filtered_on)


def add_trip_id(trips_df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Add a deterministic, 1-based ``id`` in start-time order, using other columns as tiebreakers.

    Jobs that write the result should pass ``scratch_dir``, which then holds at most one copy of
    the trips. Otherwise the result is checkpointed, so it is cheap to read repeatedly.
    """
    if scratch_dir is not None:
        epoch_hour = expr("unix_date(date(start_time)) * 24L + hour(start_time)")
        return number_rows_single_sort(
            trips_df, TRIP_ORDER, epoch_hour, "id", scratch_dir
        )
    with scratch_folder(trips_df.sparkSession) as temp_dir:
        return checkpoint_dataframe(add_trip_id(trips_df, temp_dir))


def add_period(trips_df: DataFrame) -> DataFrame:
    """Add the start month as zero-padded strings: ``period`` (YYYYMM), ``yr`` and ``mnt``."""
    with_period_df = trips_df.withColumn("period", year_month("start_time"))
    return with_period_df.selectExpr(
        "*", "left(period, 4) AS yr", "right(period, 2) AS mnt"
    )


def add_age(trips_df: DataFrame) -> DataFrame:
    """Add ``age``, the start year minus the birth year."""
    return trips_df.selectExpr("*", "year(start_time) - birth_year AS age")


def enrich_trips(trips_df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Add the trip id, calendar keys and rider age to typed trips, ordered by start time."""
    enriched_df = add_age(add_period(add_trip_id(trips_df, scratch_dir)))
    return enriched_df.selectExpr(*trips_df.columns, "id", "period", "yr", "age", "mnt")


def started_within(
    trips_df: DataFrame,
    lo: datetime,
    hi: datetime | None = None,
    include_lo: bool = True,
) -> DataFrame:
    """Filter to trips starting between ``lo`` (inclusive if ``include_lo``) and ``hi`` (inclusive).

    The bounds are also applied to ``period``, if present, to enable partition pruning by month.
    """
    bounds = [(">=" if include_lo else ">", ">=", lo)] + (
        [("<=", "<=", hi)] if hi else []
    )
    predicates = [f"start_time {op} TIMESTAMP_NTZ '{ts}'" for op, _, ts in bounds]
    if "period" in trips_df.columns:
        predicates += [
            f"period {op} '{ts.year:04d}{ts.month:02d}'" for _, op, ts in bounds
        ]
    return trips_df.filter(" AND ".join(predicates))


def drop_null_station_ids(trips_df: DataFrame) -> DataFrame:
    """Drop typed trips with a null start or end station id."""
    return trips_df.filter(
        "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
    )


def deduplicate_trips(raw_df: DataFrame) -> DataFrame:
    """Return distinct typed trips with ``no_copies`` and the minimum file name as ``first_file``.

    Duplicates are detected after parsing, so they may differ in timestamp format, padding or
    station names.
    """
    return (
        type_trips(raw_df, keep=["file_name"])
        .groupBy(*TRIP_ORDER)
        .agg(expr("count(*) AS no_copies"), expr("min(file_name) AS first_file"))
        .selectExpr(*TRIP_COLUMNS, "no_copies", "first_file")
    )


def _raise_unless_null(source_col: str) -> Column:
    message = f"concat('Unreadable {source_col}: ', {source_col})"
    return expr(f"if({source_col} IS NULL, NULL, raise_error({message}))")
