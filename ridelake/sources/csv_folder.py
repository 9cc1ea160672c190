"""Batch and streaming readers for a directory of trip CSV files.

Every top-level file is read, regardless of extension. Subdirectories are ignored. A file's first
non-blank line is treated as its header, regardless of content. No file is skipped silently: if a
non-empty file has a name that Spark treats as hidden, the load fails with an error naming it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct, when

from ridelake.errors import DataQualityError
from ridelake.functions.csv_fields import has_content, split_fields
from ridelake.operators.skew import lookup_join
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import FILE_COLUMNS
from ridelake.sources.csv_records import (
    LINE_DDL,
    Records,
    add_row_id,
    add_split_columns,
    parse_records_with_header,
)
from ridelake.sources.feeds import watch_files
from ridelake.sources.file_names import (
    file_and_piece,
    source_file_name,
    source_piece_no,
)
from ridelake.sources.layouts import HEADERLESS, infer_file_layouts

_SPLIT_KEY_COLUMNS = ["file_name", "piece_no", "block_start"]


@dataclass(frozen=True)
class CsvFolder:
    """A snapshot of a directory listing. Files that arrive later are not read."""

    location: Location
    sizes: Mapping[str, int]

    @classmethod
    def listed(cls, location: Location) -> CsvFolder:
        """List the directory, ignoring empty hidden marker files such as ``_SUCCESS``."""
        sizes = _get_visible_file_sizes(location)
        parts = set(map(file_and_piece, sizes))
        if missing_first_part := sorted(
            {name for name, _ in parts if (name, 0) not in parts}
        ):
            raise DataQualityError(
                f"Files in {location} lack their first piece: {missing_first_part}"
            )
        return cls(location, sizes)

    @property
    def file_names(self) -> list[str]:
        """The source file names, sorted."""
        return sorted({file_and_piece(name)[0] for name in self.sizes})

    def only(self, file_names: Collection[str]) -> CsvFolder:
        """Return this listing filtered to the given source files."""
        selected_sizes = {
            n: size
            for n, size in self.sizes.items()
            if file_and_piece(n)[0] in file_names
        }
        return CsvFolder(self.location, selected_sizes)

    def scan(self, names: Collection[str]) -> DataFrame:
        """Read the given entries of the listing as ``line_text`` rows."""
        reader = self.location.spark.read.schema(LINE_DDL)
        return reader.text([(self.location / name).pattern for name in names])


def tag_source_file(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name``, the source file of each row in a file scan."""
    return scan_df.withColumn("file_name", source_file_name())


def read_csv_folder(folder: CsvFolder, scratch_dir: Location | None = None) -> Records:
    """Parse all lines in a single scan into the 15 positional trip fields plus ``file_name``.

    The result is materialized in ``scratch_dir`` if given, and checkpointed otherwise.
    """
    return parse_trip_file_lines(
        add_split_columns(folder.scan(folder.sizes)), scratch_dir
    )


def read_drifted_folder(
    folder: CsvFolder, scratch_dir: Location | None = None
) -> Records:
    """Like ``read_csv_folder``, but map columns by each file's header and add its ``layout``."""
    layouts_df = checkpoint_dataframe(infer_file_layouts(read_file_headers(folder)))
    lines_df = _add_file_columns(add_split_columns(folder.scan(folder.sizes)))
    with_layout_df = lookup_join(
        add_row_id(lines_df), layouts_df, ["file_name"], ["line_text"], "left"
    )
    has_header = expr(f"headed AND layout != '{HEADERLESS}'")
    return parse_records_with_header(
        with_layout_df.withColumn("headed", has_header), FILE_COLUMNS, scratch_dir
    )


def watch_csv_folder(folder: Location) -> DataFrame:
    """Stream the lines of incoming files. Parse each micro-batch with ``parse_trip_file_lines``.

    Files must appear atomically, so write them elsewhere and move them in.
    """
    _get_visible_file_sizes(folder)
    depth = len([segment for segment in folder.uri.split("/") if segment])
    is_top_level = f"regexp_count(_metadata.file_path, '/+') = {depth}"
    return add_split_columns(watch_files(folder, "text", LINE_DDL).filter(is_top_level))


def parse_trip_file_lines(
    lines_df: DataFrame, scratch_dir: Location | None = None
) -> Records:
    """Parse and classify the lines of complete trip files, as returned by ``add_split_columns``."""
    return parse_records_with_header(
        add_row_id(_add_file_columns(lines_df)), FILE_COLUMNS, scratch_dir
    )


def read_file_headers(folder: CsvFolder) -> DataFrame:
    """Return ``file_name`` and the header fields, ``columns``, for each file that has a header.

    One job reads the first split of every file. A second job runs only if some first splits are
    blank, and scans further into just those files.
    """
    first_parts = [name for name in folder.sizes if file_and_piece(name)[1] == 0]
    headers_df = checkpoint_dataframe(
        _find_first_nonblank_lines(
            add_split_columns(folder.scan(first_parts)).filter("block_start = 0")
        )
    )
    if unresolved_files := {
        row.file_name for row in headers_df.filter("line_text IS NULL").collect()
    }:
        rescan_df = add_split_columns(
            folder.scan(folder.only(unresolved_files).sizes.keys() & first_parts)
        )
        headers_df = headers_df.union(
            checkpoint_dataframe(_find_first_nonblank_lines(rescan_df))
        )
    return headers_df.dropna().select(
        "file_name", split_fields("line_text").alias("columns")
    )


def ragged_records(folder: CsvFolder) -> DataFrame:
    """Return the records that ``read_csv_folder`` rejects, with their 1-based ``line_no``.

    Valid lines are aggregated to one count per split before the shuffle, so numbering the
    malformed lines never shuffles a whole file into one partition.
    """
    # Checkpoint so both uses below see the same scan; a second one might split files differently.
    line_groups_df = checkpoint_dataframe(_group_lines_by_split(folder))
    return (
        line_groups_df.filter("line IS NOT NULL")
        .join(_compute_split_offsets(line_groups_df), _SPLIT_KEY_COLUMNS)
        .filter("NOT line.row_id <=> header_row")
        .selectExpr(
            "file_name",
            "line.row_id + row_to_line AS line_no",
            "line.no_fields",
            "line.line_text",
        )
    )


def _group_lines_by_split(folder: CsvFolder) -> DataFrame:
    """Aggregate each split to one row per malformed ``line``, plus a null one for all the rest."""
    lines_df = add_row_id(add_split_columns(folder.scan(folder.sizes))).withColumns(
        {
            "filled": has_content("line_text"),
            "no_fields": F.size(split_fields("line_text")),
        }
    )
    is_malformed = f"filled AND no_fields != {len(FILE_COLUMNS)}"
    return (
        lines_df.selectExpr(
            "*",
            f"if({is_malformed}, struct(row_id, no_fields, line_text), NULL) AS line",
        )
        .groupBy("scanned_name", "block_start", "line")
        .agg(
            expr("count(*) AS no_lines"),
            expr("min(row_id) AS first_row"),
            expr("min(if(filled, row_id, NULL)) AS first_filled"),
        )
        .withColumn("file_name", source_file_name("scanned_name"))
        .withColumn("piece_no", source_piece_no("scanned_name"))
    )


def _compute_split_offsets(line_groups_df: DataFrame) -> DataFrame:
    """Compute each split's offset from row id to line number, and its header row id, if any."""
    cumulative_window = "OVER (PARTITION BY file_name ORDER BY piece_no, block_start)"
    return (
        line_groups_df.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(
            expr("sum(no_lines) AS no_lines"),
            expr("min(first_row) AS first_row"),
            expr("min(first_filled) AS first_filled"),
        )
        .selectExpr(
            *_SPLIT_KEY_COLUMNS,
            f"sum(no_lines) {cumulative_window} - no_lines - first_row + 1 AS row_to_line",
            f"if(count(first_filled) {cumulative_window} = 1, first_filled, NULL) AS header_row",
        )
    )


def _get_visible_file_sizes(folder: Location) -> dict[str, int]:
    sizes = folder.file_sizes()
    hidden_files = {
        name for name in sizes if name[0] in "._" or name.endswith("._COPYING_")
    }
    if unreadable_files := sorted(name for name in hidden_files if sizes[name]):
        raise DataQualityError(
            f"Spark cannot read the hidden files in {folder}: {unreadable_files}"
        )
    return {name: size for name, size in sizes.items() if name not in hidden_files}


def _add_file_columns(lines_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``headed``, which flags lines in the part file that has the header."""
    with_file_name_df = lines_df.withColumn(
        "file_name", source_file_name("scanned_name")
    )
    return with_file_name_df.withColumn("headed", source_piece_no("scanned_name") == 0)


def _find_first_nonblank_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line in ``lines_df``, or null if there is none."""
    position = when(has_content("line_text"), struct("block_start", "row_id"))
    return (
        add_row_id(lines_df)
        .groupBy("scanned_name")
        .agg(min_by("line_text", position).alias("line_text"))
        .select(source_file_name("scanned_name").alias("file_name"), "line_text")
    )
