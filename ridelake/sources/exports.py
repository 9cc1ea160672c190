"""CSV exports for dashboards and charting tools.

The output layout does not depend on data size: ``export_csv`` always writes a single file and
``export_csv_parts`` always writes a directory. Both are atomic and fully replace any earlier export
of the same name. The input is evaluated twice, so pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from ridelake.functions.csv_fields import join_fields
from ridelake.operators.ordering import sort_by_keys
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import temporary_folder
from ridelake.sources.tables import VersionStore

# RFC 4180 quoting, applied only where needed. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# With a Unicode noncharacter as the null marker, only an unquoted empty field is read as null:
# "" remains an empty string.
_SENTINEL_CHAR = chr(0xFFFF)


def export_csv(
    df: DataFrame, output_dir: Location, name: str, sort_keys: Sequence[str]
) -> Location:
    """Write a sorted report with a single header to ``<name>.csv``, and return that file.

    Tasks sort and format the rows in parallel, and their part files are concatenated as raw bytes.
    """
    writer = sort_by_keys(df, sort_keys).write.format("csv").options(**CSV_OPTIONS)
    return _write_single_file(
        writer, output_dir / f"{name}.csv", header=",".join(df.columns) + "\n"
    )


def export_csv_parts(
    df: DataFrame, output_dir: Location, name: str, sort_keys: Sequence[str]
) -> Location:
    """Write CSV part files as a new version of ``<name>/``, and return the version's directory.

    Use this for output that scales with trip volume. Rows are sorted across the part files, and
    each part has a header.
    """
    version_store = VersionStore(output_dir / name)
    version = version_store.begin()
    sort_by_keys(df, sort_keys).write.options(header=True, **CSV_OPTIONS).csv(
        version.uri
    )
    version_store.publish(version)
    return version


def export_field_lists(
    df: DataFrame, output_dir: Location, name: str, sort_keys: Sequence[str]
) -> Location:
    """Write each row's variable-length ``fields`` array as one CSV line, without a header."""
    lines_df = sort_by_keys(df, sort_keys).select(join_fields("fields"))
    return _write_single_file(
        lines_df.write.format("text"), output_dir / f"{name}.csv", header=""
    )


def read_export(location: Location, schema: str) -> DataFrame:
    """Read an exported file or directory with the given DDL schema, preserving values exactly."""
    options = {
        **CSV_OPTIONS,
        "nullValue": _SENTINEL_CHAR,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return (
        location.spark.read.schema(schema)
        .options(header=True, **options)
        .csv(location.pattern)
    )


def task_number(part: Location) -> int:
    """Return the index of the task that wrote a part file."""
    return int(part.name.split("-")[1])


def _write_single_file(
    writer: DataFrameWriter, output_file: Location, header: str
) -> Location:
    with temporary_folder(output_file.parent) as temp_dir:
        writer.save(temp_dir.uri)
        parts = sorted(temp_dir.glob("part-*"), key=task_number)
        output_file.write_bytes(header.encode(), followed_by=parts)
    return output_file
