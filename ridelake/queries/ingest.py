"""Ingestion queries: header checks, quarantine, consolidation, staging and end-to-end runs."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.labels import OperatingYears
from ridelake.operators import quality
from ridelake.plans import folder_run, ingest
from ridelake.plans.reporting import DEFAULT_EDITION, Edition, union_reports
from ridelake.plans.staging import IncrementalStaging
from ridelake.runtime.scratch import new_scratch_location
from ridelake.schemas import STAGING
from ridelake.sources import csv_folder
from ridelake.sources.archive import (
    restore_archived_files,
    deliver_files,
    restore_folder,
    restore_headerless_file,
)
from ridelake.sources.consolidated import read_consolidated
from ridelake.sources.csv_folder import CsvFolder
from ridelake.sources.inputs import read_input
from ridelake.sources.tables import Warehouse

FIRST_LOAD_AT = datetime(2019, 6, 1)

# Shifts the report date ranges forward to the operating year starting in June 2020.
FOLLOWING_YEAR_EDITION = Edition(
    name="custom",
    years=OperatingYears(first_year=2019, start_month=6, count=2),
    stations_from=datetime(2020, 6, 1),
    stations_until=datetime(2021, 5, 31),
    mileage_after=datetime(2020, 5, 31),
)


def csv_folder_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived folder and return the six exported reports."""
    source = restore_folder(spark, data_dir)
    output = new_scratch_location(spark, "warehouse")
    options = folder_run.RunOptions(allow_empty=True)
    published_reports = folder_run.csv_folder_to_reports(
        spark, source.uri, output.uri, options
    )
    return union_reports(published_reports).drop("edition")


def consolidated_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived consolidated CSV for two report editions."""
    source_uri = restore_headerless_file(
        read_input(spark, data_dir, "consolidated_lines")
    ).uri
    options = folder_run.RunOptions(editions=(DEFAULT_EDITION, FOLLOWING_YEAR_EDITION))
    output_uri = new_scratch_location(spark, "warehouse").uri
    return union_reports(
        folder_run.consolidated_csv_to_reports(spark, source_uri, output_uri, options)
    )


def rebuild_from_appended_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reports after the first and the last load of ``append_new_files``.

    Returns the final reports, which match those of ``csv_folder_to_reports``.
    """
    warehouse = Warehouse.fresh(spark)
    options = folder_run.RunOptions(allow_empty=True)
    staging = IncrementalStaging(warehouse)
    snapshots = _iter_folder_snapshots(spark, data_dir)
    staging.append_new_files(next(snapshots))
    folder_run.rebuild_from_staging(warehouse, options)
    for folder in snapshots:
        staging.append_new_files(folder)
    return union_reports(folder_run.rebuild_from_staging(warehouse, options)).drop(
        "edition"
    )


def read_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records in the archived folder, each with its source file name."""
    return csv_folder.read_csv_folder(_folder(spark, data_dir)).accepted


def consolidate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived folder into one headerless CSV dataset and read it back."""
    consolidated = ingest.consolidate(_folder(spark, data_dir), Warehouse.fresh(spark))
    return read_consolidated(consolidated).accepted


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the header of every file, to detect schema drift before a load."""
    return ingest.list_headers(_folder(spark, data_dir), Warehouse.fresh(spark))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and column positions where a positional load would misalign values."""
    return quality.header_drift(csv_folder.read_file_headers(_folder(spark, data_dir)))


def realign_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived folder, mapping each file's columns by header name in any order."""
    return ingest.stage_drifted_files(_folder(spark, data_dir), Warehouse.fresh(spark))


def reject_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that would break a bulk load, with their file and line number."""
    return ingest.quarantine_ragged_records(
        _folder(spark, data_dir), Warehouse.fresh(spark)
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived consolidated CSV and quarantine its malformed lines."""
    warehouse = Warehouse.fresh(spark)
    consolidated = restore_headerless_file(
        read_input(spark, data_dir, "consolidated_lines")
    )
    quarantine = warehouse.table(ingest.REJECTED_LINES)
    return ingest.load_staging([consolidated], warehouse.table(STAGING), quarantine)


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived files in arrival order, and return each row with its load number.

    The first load runs at ``FIRST_LOAD_AT``, the second once all files have arrived, and the third
    is a no-op.
    """
    staging = IncrementalStaging(Warehouse.fresh(spark))
    for folder in _iter_folder_snapshots(spark, data_dir):
        staging.append_new_files(folder)
    return staging.read().drop("delivered_at")


def _iter_folder_snapshots(spark: SparkSession, data_dir: str) -> Iterator[CsvFolder]:
    files = restore_archived_files(spark, data_dir)
    folder = new_scratch_location(spark, "input")
    first_batch = [file for file in files if file.arrived_at < FIRST_LOAD_AT]
    for batch in (first_batch, files[len(first_batch) :], []):
        yield CsvFolder.listed(deliver_files(batch, folder))


def _folder(spark: SparkSession, data_dir: str) -> CsvFolder:
    return CsvFolder.listed(restore_folder(spark, data_dir))
