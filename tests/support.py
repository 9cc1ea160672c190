"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import FILE_COLUMNS, STAGED_COLUMNS, STATION_DDL
from ridelake.sources.inputs import INPUT_TABLES

STAGED_SCHEMA = pa.schema([(name, pa.string()) for name in STAGED_COLUMNS])
HEADER = ",".join(FILE_COLUMNS)


def make_staged_row(**values) -> dict[str, str | None]:
    """Build a synthetic staged row from defaults that pass cleaning, with optional overrides."""
    row = {
        "trip_duration": 600,
        "start_time": "2020-01-15 08:00:00",
        "stop_time": "2020-01-15 08:10:00",
        **make_station_fields("start", 1),
        **make_station_fields("end", 2),
        "bike_id": 100,
        "user_type": "Subscriber",
        "birth_year": 1985,
        "gender": 1,
        "file_name": "202001-trips.csv",
        **values,
    }
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_station_fields(
    prefix: str, station_id, lat=None, lon=None, name=None
) -> dict[str, object]:
    """Build a staged row's start or end station fields. Coordinates default to a 0.01-degree grid."""
    return {
        f"{prefix}_station_id": station_id,
        f"{prefix}_station_name": name or f"Station {station_id}",
        f"{prefix}_station_lat": (
            f"{40.74 + station_id % 5 / 100:.2f}" if lat is None else lat
        ),
        f"{prefix}_station_lon": (
            f"{-74 + station_id // 5 / 100:.2f}" if lon is None else lon
        ),
    }


def make_trip(
    bike,
    start: datetime | str,
    seconds: int,
    origin: int = 1,
    destination: int = 2,
    **values,
) -> dict:
    """Build a staged row with consistent start time, stop time and duration."""
    start = datetime.fromisoformat(str(start))
    times = {"start_time": start, "stop_time": start + timedelta(seconds=seconds)}
    stations = {
        **make_station_fields("start", origin),
        **make_station_fields("end", destination),
    }
    return make_staged_row(
        **{"bike_id": bike, "trip_duration": seconds, **times, **stations, **values}
    )


def staged(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from staged rows."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), STAGED_SCHEMA))


def make_redeliveries_df(
    spark: SparkSession, rows: Iterable[dict], delivered_at: str
) -> DataFrame:
    """Create a DataFrame of staged rows with the given redelivery timestamp."""
    return staged(spark, rows).selectExpr(
        "*", f"TIMESTAMP_NTZ '{delivered_at}' AS delivered_at"
    )


def make_stations_df(
    spark: SparkSession, coordinates: Iterable[tuple[float, float]]
) -> DataFrame:
    """Create a DataFrame of stations at the given coordinates, with IDs starting at 1."""
    rows = [
        (n, "", float(lat), float(lon))
        for n, (lat, lon) in enumerate(coordinates, start=1)
    ]
    uncast_df = spark.createDataFrame(
        rows, STATION_DDL.replace("decimal(8,4)", "double")
    )
    return uncast_df.to(spark.createDataFrame([], STATION_DDL).schema)


def csv_line(row: dict, columns=FILE_COLUMNS, quoting=csv.QUOTE_MINIMAL) -> str:
    """Serialize a staged row as a CSV line of a trip file."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[name] for name in columns
    )
    return buffer.getvalue()


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


def collect_in_order(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars for a single column."""
    table = df.selectExpr(*columns or ["*"]).toArrow()
    return table.column(0).to_pylist() if table.num_columns == 1 else _to_tuples(table)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``collect_in_order``, but sorted with nulls last."""
    return sorted(collect_in_order(df, *columns), key=_nulls_last_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a data directory."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: Path | str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas via Arrow so that dtypes match ``run_sql_to_pandas``."""
    return df.toArrow().to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sorted_tables = [
        sorted(_to_tuples(t.select(sort_columns)), key=_nulls_last_key)
        for t in (actual, expected)
    ]
    for got, wanted in zip(*sorted_tables):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{sort_columns}: {got} != {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nulls_last_key(row) -> list:
    return [
        (value is None, value) for value in (row if isinstance(row, tuple) else [row])
    ]


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
