"""Read and write the consolidated CSV: staged rows as headerless text, one record per line.

A dataset is a series of named batches, each of which is published atomically.
"""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ridelake.runtime.location import Location
from ridelake.schemas import STAGED_COLUMNS
from ridelake.sources.csv_records import (
    LINE_DDL,
    Records,
    add_row_id,
    add_split_columns,
    parse_records_with_header,
    parse_records,
)
from ridelake.sources.exports import CSV_OPTIONS
from ridelake.sources.tables import Table, VersionStore, list_current_versions

_CONCATENATED_FIELDS = f"concat_ws(',', {', '.join(STAGED_COLUMNS)})"
_HAS_LINE_BREAK = (
    rf"contains({_CONCATENATED_FIELDS}, '\n') OR contains({_CONCATENATED_FIELDS}, '\r')"
)


def write_consolidated(
    staged_df: DataFrame,
    target: Location,
    append_as: str | None = None,
    quarantine: Table | None = None,
) -> list[Location]:
    """Overwrite the dataset at ``target`` with staged rows, and return its batch directories.

    With ``append_as``, the rows are appended as a batch of that name instead. This replaces any
    batch with the same name, so appends are idempotent and safe to retry. Rows with a line break
    cannot be read back: they go to ``quarantine`` if given, and otherwise fail the write.
    """
    if quarantine is None:
        raise_error_expr = (
            f"raise_error(concat('A row has a line break: ', {_CONCATENATED_FIELDS}))"
        )
        valid_df = staged_df.filter(f"if({_HAS_LINE_BREAK}, {raise_error_expr}, true)")
    else:
        quarantine.replace(staged_df.filter(_HAS_LINE_BREAK))
        valid_df = staged_df.filter(f"NOT ({_HAS_LINE_BREAK})")
    dataset_store = VersionStore(target)
    existing_version = dataset_store.current() if append_as else None
    dataset_version = existing_version or dataset_store.begin()
    batch_store = VersionStore(
        dataset_version / f"batch-{quote(append_as or '', safe='')}"
    )
    batch_version = batch_store.begin()
    valid_df.selectExpr(*STAGED_COLUMNS).write.options(**CSV_OPTIONS).csv(
        batch_version.uri
    )
    batch_store.publish(batch_version)
    if not existing_version:
        dataset_store.publish(dataset_version)
    return list_current_versions(dataset_version, "batch-*")


def read_consolidated(
    sources: Sequence[Location],
    header: bool = False,
    scratch_dir: Location | None = None,
) -> Records:
    """Read consolidated CSV files or directories. Without a ``header``, every line is a record."""
    scan_df = (
        sources[0]
        .spark.read.schema(LINE_DDL)
        .text([source.pattern for source in sources])
    )
    if not header:
        return parse_records(scan_df, STAGED_COLUMNS)
    file_columns = {"scanned_name": col("_metadata.file_path"), "headed": lit(True)}
    lines_df = add_row_id(add_split_columns(scan_df).withColumns(file_columns))
    return parse_records_with_header(lines_df, STAGED_COLUMNS, scratch_dir)
