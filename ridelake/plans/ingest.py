"""Consolidate a folder of CSV files and load the result into the staging table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ridelake.errors import DataQualityError
from ridelake.operators.checks import require_empty
from ridelake.operators.quality import PROBLEMS_DDL, flag_problems
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import temporary_folder, scratch_folder
from ridelake.runtime.session import unsorted_writes
from ridelake.schemas import STAGED_DDL, TableSpec
from ridelake.sources.consolidated import read_consolidated, write_consolidated
from ridelake.sources.csv_folder import (
    CsvFolder,
    read_file_headers,
    ragged_records,
    read_csv_folder,
    read_drifted_folder,
)
from ridelake.sources.csv_records import ACCEPTED, REJECTED, STATUSES
from ridelake.sources.exports import export_field_lists
from ridelake.sources.tables import Table, Warehouse

REJECTED_DDL = "file_name string, no_fields int, line_text string"

REJECTED_RECORDS = TableSpec(
    "rejected_records", f"{REJECTED_DDL}, batch string", sparse=True
)
REALIGNED_STAGING = TableSpec("realigned_staging", f"{STAGED_DDL}, layout string")
REJECTED_REALIGNED = TableSpec("rejected_realigned", REJECTED_DDL, sparse=True)
REJECTED_LINES = TableSpec(
    "rejected_lines", "no_fields int, line_text string", sparse=True
)
RAGGED_RECORDS = TableSpec(
    "ragged_records",
    "file_name string, line_no bigint, no_fields int, line_text string",
)
VALIDATED_STAGING = TableSpec(
    "validated_staging",
    f"{STAGED_DDL}, {PROBLEMS_DDL}, status string",
    partition_by=("status",),
)

PASSED = "passed"
QUARANTINED = "quarantined"


def list_headers(folder: CsvFolder, warehouse: Warehouse) -> DataFrame:
    """Export each file's header, followed by its name, to ``headers.csv``; return the headers."""
    headers_df = read_file_headers(folder)
    export_df = headers_df.selectExpr(
        "file_name", "array_append(columns, file_name) AS fields"
    )
    export_field_lists(export_df, warehouse.exports, "headers", ["file_name"])
    return headers_df


def consolidate(
    folder: CsvFolder, warehouse: Warehouse, append_as: str | None = None
) -> list[Location]:
    """Merge the folder's records into the consolidated CSV and return its batch directories.

    Records with the wrong number of fields go to ``rejected_records``. Both outputs are
    overwritten by default. With ``append_as``, the records are appended as a named batch,
    replacing any existing batch of that name.
    """
    output_dir = warehouse.folder / "consolidated"
    quarantine = warehouse.table(REJECTED_RECORDS)
    with scratch_folder(warehouse.spark) as scratch_dir:
        records = read_csv_folder(folder, scratch_dir)
        rejected_df = records.rejected.withColumn("batch", lit(append_as or ""))
        if append_as and quarantine.exists():
            rejected_df = (
                quarantine.read()
                .filter(col("batch") != append_as)
                .unionByName(rejected_df)
            )
        batch_dirs, _ = run_concurrently(
            warehouse.spark,
            lambda: write_consolidated(records.accepted, output_dir, append_as),
            lambda: quarantine.replace(rejected_df),
        )
    return batch_dirs


def load_staging(
    csv_paths: Sequence[Location],
    staging: Table,
    quarantine: Table,
    header: bool = False,
) -> DataFrame:
    """Overwrite the staging table from a consolidated CSV, quarantining malformed lines.

    A single pass writes the lines partitioned by status; the accepted partition becomes the table.
    """
    with temporary_folder(staging.versions.folder) as scratch_dir:
        partitioned_dir = scratch_dir / "lines"
        lines_df = read_consolidated(csv_paths, header, scratch_dir).lines
        with unsorted_writes(lines_df.sparkSession, len(STATUSES)):
            lines_df.write.partitionBy("status").parquet(partitioned_dir.uri)
        rejected_dir = (partitioned_dir / f"status={REJECTED}").make_folder()
        reader = scratch_dir.spark.read.schema(quarantine.spec.columns)
        quarantine.replace(reader.parquet(rejected_dir.pattern))
        return staging.adopt(partitioned_dir / f"status={ACCEPTED}")


def stage_drifted_files(folder: CsvFolder, warehouse: Warehouse) -> DataFrame:
    """Stage files with schema drift, mapping columns by each file's own header."""
    with scratch_folder(warehouse.spark) as scratch_dir:
        records = read_drifted_folder(folder, scratch_dir)
        staged_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REALIGNED_STAGING).replace(records.accepted),
            lambda: warehouse.table(REJECTED_REALIGNED).replace(records.rejected),
        )
    return staged_df


def quarantine_ragged_records(
    folder: CsvFolder, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Quarantine malformed records with their line numbers. With ``strict``, fail if any exist."""
    ragged_df = warehouse.table(RAGGED_RECORDS).replace(ragged_records(folder))
    if strict:
        require_empty(ragged_df, "Records have the wrong number of fields")
    return ragged_df


def validate_staging(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each staged row once with its validation problems, as ``passed`` or ``quarantined``.

    The table is partitioned by ``status``, so one pass writes both and each can be read separately.
    """

    def require_matching_row_count(stored_df: DataFrame) -> None:
        num_stored, num_staged = run_concurrently(
            warehouse.spark, stored_df.count, raw_df.count
        )
        if num_stored != num_staged:
            raise DataQualityError(
                f"Validation stored {num_stored} of {num_staged} rows"
            )

    status_expr = f"if(size(problems) = 0, '{PASSED}', '{QUARANTINED}') AS status"
    validated_df = flag_problems(raw_df).selectExpr("*", status_expr)
    with unsorted_writes(raw_df.sparkSession, no_folders=2):
        return warehouse.table(VALIDATED_STAGING).replace(
            validated_df, check=require_matching_row_count
        )
