"""Restore files archived as two tables: a file manifest, and one row per line of text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridelake.functions.csv_fields import has_content
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import checkpoint_dataframe, new_scratch_location
from ridelake.runtime.session import get_shuffle_partitions
from ridelake.sources.exports import task_number
from ridelake.sources.file_names import build_stored_name
from ridelake.sources.inputs import read_input

# Files with up to this many lines are written by a single task, without splitting.
MAX_UNSPLIT_LINES = 100_000


@dataclass(frozen=True)
class RestoredFile:
    """A file restored from the archive as part files, not yet moved to its destination."""

    path: str
    arrived_at: datetime
    pieces: tuple[Location, ...]


def restore_folder(spark: SparkSession, data_dir: str) -> Location:
    """Restore the trip files archived in ``data_dir`` into a new scratch directory."""
    return deliver_files(
        restore_archived_files(spark, data_dir), new_scratch_location(spark, "input")
    )


def restore_archived_files(spark: SparkSession, data_dir: str) -> list[RestoredFile]:
    """Restore the files in ``trip_files`` and ``trip_file_lines``, ready for ``deliver_files``."""
    manifest_df = read_input(spark, data_dir, "trip_files")
    return restore_files(manifest_df, read_input(spark, data_dir, "trip_file_lines"))


def restore_files(
    manifest_df: DataFrame,
    lines_df: DataFrame,
    max_whole_lines: int = MAX_UNSPLIT_LINES,
) -> list[RestoredFile]:
    """Write each manifest file's lines in ``line_id`` order, and return the files in arrival order.

    Executors write the text, splitting large files into parts that are written in parallel. Only
    the manifest is collected to the driver.
    """
    staging_dir = new_scratch_location(lines_df.sparkSession, "restored")
    _range_partition_lines(lines_df, max_whole_lines).write.partitionBy("file_id").text(
        staging_dir.uri
    )
    parts_by_file_id = defaultdict(list)
    for part in sorted(staging_dir.glob("file_id=*/part-*"), key=task_number):
        parts_by_file_id[int(part.parent.name.removeprefix("file_id="))].append(part)
    files = [
        RestoredFile(
            row.file_path, row.arrived_at, tuple(parts_by_file_id[row.file_id])
        )
        for row in manifest_df.collect()
    ]
    return sorted(files, key=lambda file: (file.arrived_at, file.path))


def deliver_files(files: Iterable[RestoredFile], output_dir: Location) -> Location:
    """Move restored files to their relative paths under ``output_dir``, and return it."""
    output_dir.make_folder()
    for file in files:
        *subdirs, name = file.path.split("/")
        if {"", ".", ".."}.intersection(subdirs):
            raise ValueError(f"{file.path!r} is not a plain relative path")
        target_dir = (
            (output_dir / "/".join(subdirs)).make_folder() if subdirs else output_dir
        )
        if not file.pieces:
            (target_dir / build_stored_name(name)).touch()
        for part_index, part in reversed(list(enumerate(file.pieces))):
            part.move_to(target_dir / build_stored_name(name, part_index))
    return output_dir


def restore_headerless_file(lines_df: DataFrame) -> Location:
    """Write a headerless file's ``line_text`` to a directory. Line order is not preserved."""
    output_dir = new_scratch_location(lines_df.sparkSession, "restored")
    lines_df.selectExpr("line_text").write.text(output_dir.uri)
    return output_dir


def _range_partition_lines(lines_df: DataFrame, max_whole_lines: int) -> DataFrame:
    """Range-partition and sort lines, splitting only large files and never before the header."""
    large_files_df = checkpoint_dataframe(
        lines_df.withColumn("filled", has_content("line_text"))
        .groupBy("file_id")
        .agg(
            expr("min(if(filled, line_id, NULL)) AS header_id"),
            expr("count(*) AS no_lines"),
        )
        .filter(f"no_lines > {max_whole_lines}")
    )
    return (
        lines_df.join(broadcast_if_small(large_files_df), "file_id", "left")
        .selectExpr(
            "*", "if(no_lines IS NULL, 0, greatest(line_id, header_id)) AS cut_at"
        )
        .repartitionByRange(
            get_shuffle_partitions(lines_df.sparkSession), "file_id", "cut_at"
        )
        .sortWithinPartitions("file_id", "line_id")
        .selectExpr("file_id", "line_text")
    )
