"""Data quality checks: header drift, invalid values, file profiles and timestamp mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, spark_partition_id, xxhash64

from ridelake.functions.parsing import (
    NULL_TOKEN,
    digits_or_null,
    is_coordinate,
    parse_mixed_timestamp,
    read_integer,
)
from ridelake.functions.wall_clock import seconds_between
from ridelake.operators.skew import lookup_join
from ridelake.operators.trips import has_both_stations
from ridelake.operators.tuning import evaluate_once
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import COORDINATE_COLUMNS, ROUTE_COLUMNS, STAGED_COLUMNS
from ridelake.sources.layouts import normalize_field_names_sql

_INTEGER_COLUMNS = ("trip_duration", *ROUTE_COLUMNS, "bike_id")
_TIMESTAMP_COLUMNS = ("start_time", "stop_time")

# Maximum lengths, in characters, of the data model's string columns.
MAX_LENGTHS = {"start_station_name": 100, "end_station_name": 100, "user_type": 20}

PROBLEMS_DDL = "problems array<struct<column_name: string, problem: string>>"

# Some files omit seconds from their timestamps, which alone causes up to a minute of drift.
CLOCK_TOLERANCE_SEC = 60


def header_drift(headers: DataFrame) -> DataFrame:
    """Return the positions where a file's stored header differs from the most common layout.

    The comparison ignores case, spaces and underscores.
    """
    layouts = headers.selectExpr(
        "file_name", f"{normalize_field_names_sql('columns')} AS found"
    )
    expected_layout = (
        layouts.groupBy("found")
        .agg(expr("count(*) AS no_files"), expr("min(file_name) AS first_file"))
        .selectExpr("min_by(found, struct(-no_files, first_file))")
    )
    return (
        layouts.withColumn("expected", expected_layout.scalar())
        .selectExpr(
            "file_name", "posexplode(arrays_zip(expected, found)) AS (index, fields)"
        )
        .filter("NOT fields.expected <=> fields.found")
        .selectExpr(
            "file_name", "index + 1 AS position", "fields.expected", "fields.found"
        )
    )


def flag_problems(raw: DataFrame) -> DataFrame:
    """Add ``problems``, listing each staged row's columns that would fail a strictly typed load."""
    checks = _column_checks()
    flags = {f"bad_{name}": is_invalid for name, (_, is_invalid) in checks.items()}
    entries = []
    for name, (problem, _) in checks.items():
        present = (
            f"!= '{NULL_TOKEN}'"
            if name in ROUTE_COLUMNS + COORDINATE_COLUMNS
            else "IS NOT NULL"
        )
        entry = f"struct('{name}' AS column_name, '{problem}' AS problem)"
        entries.append(f"if(bad_{name} AND {name} {present}, array({entry}), array())")
    flagged = evaluate_once(raw.withColumns(flags), list(flags))
    return flagged.selectExpr(*raw.columns, f"concat({', '.join(entries)}) AS problems")


def summarise_problems(flagged: DataFrame) -> DataFrame:
    """Count ``flag_problems`` failures per file and column, with the minimum value as an example."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in STAGED_COLUMNS)
    invalid_value = f"CASE column_name {when_clauses} END"
    return (
        flagged.selectExpr("*", "inline(problems)")
        .groupBy("file_name", "column_name", "problem")
        .agg(expr("count(*) AS no_rows"), expr(f"min({invalid_value}) AS example"))
    )


def file_quality_profile(raw: DataFrame) -> DataFrame:
    """Compute data quality metrics for each staged file.

    The metrics cover row count, duplicates, missing stations, unparseable values, date format and
    late-arriving rows. A row is late if it starts before the month in its file name's prefix.
    """
    derived_cols = {
        "started": parse_mixed_timestamp("start_time"),
        "born": digits_or_null("birth_year"),
        "located": has_both_stations(),
        "file_month": digits_or_null("left(rpad(file_name, 6), 6)"),
    }

    def count_where(condition: str, alias: str) -> Column:
        return expr(f"count_if({condition}) AS {alias}")

    metrics = (
        evaluate_once(raw.withColumns(derived_cols), ["started"])
        .groupBy("file_name")
        .agg(
            expr("count(*) AS no_rows"),
            count_where("NOT located", "no_unlocated"),
            count_where("started IS NULL", "no_bad_start"),
            count_where("born IS NULL", "no_bad_birth"),
            count_where(
                "started IS NOT NULL AND contains(start_time, '/')", "no_month_first"
            ),
            expr("min(started) AS first_start"),
            expr("max(started) AS last_start"),
            count_where("year(started) * 100 + month(started) < file_month", "no_late"),
        )
    )
    return metrics.join(
        _count_duplicates_per_file(raw), "file_name", "left"
    ).selectExpr(
        "file_name",
        "no_rows",
        "coalesce(no_repeats, 0) AS no_repeats",
        *metrics.columns[2:],
    )


def clock_mismatches(
    trips: DataFrame, tolerance_sec: int = CLOCK_TOLERANCE_SEC
) -> DataFrame:
    """Return typed trips whose elapsed time and recorded duration differ beyond the tolerance.

    A drift of about an hour is labelled ``hour_shift`` (daylight saving time). Any other drift is
    a data error, labelled ``other``.
    """
    with_elapsed = trips.withColumn(
        "elapsed_sec", seconds_between("start_time", "end_time")
    )
    is_dst_shift = f"abs(abs(drift_sec) - 3600) <= {tolerance_sec}"
    return (
        with_elapsed.selectExpr("*", "elapsed_sec - trip_duration_sec AS drift_sec")
        .filter(f"coalesce(abs(drift_sec), 0) > {tolerance_sec}")
        .selectExpr(
            "bike_id",
            "start_time",
            "end_time",
            "trip_duration_sec",
            "drift_sec",
            f"if({is_dst_shift}, 'hour_shift', 'other') AS kind",
        )
    )


def _count_duplicates_per_file(raw: DataFrame) -> DataFrame:
    """Count duplicate rows per file. Only rows that share a hash are compared on all columns."""
    hashed = raw.withColumn("row_hash", xxhash64(*STAGED_COLUMNS))
    dup_hashes = checkpoint_dataframe(
        hashed.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    # Duplicates differ only in their input partition, so salt on that to spread out hot keys.
    with_partition_id = hashed.withColumn("origin", spark_partition_id())
    return (
        lookup_join(with_partition_id, dup_hashes, ["row_hash"], spread_by=["origin"])
        .groupBy(*STAGED_COLUMNS)
        .count()
        .groupBy("file_name")
        .agg(expr("sum(count - 1) AS no_repeats"))
    )


def _column_checks() -> dict[str, tuple[str, Column]]:
    """Map each validated column to its problem label and failure condition."""
    return {
        **{
            name: ("not_integer", isnull(read_integer(name)))
            for name in _INTEGER_COLUMNS
        },
        **{
            name: ("not_time", isnull(parse_mixed_timestamp(name)))
            for name in _TIMESTAMP_COLUMNS
        },
        **{name: ("not_number", ~is_coordinate(name)) for name in COORDINATE_COLUMNS},
        **{
            name: ("too_long", expr(f"length({name}) > {n}"))
            for name, n in MAX_LENGTHS.items()
        },
    }
