"""Parse CSV lines into records with string columns.

Every line is parsed once and gets one status: ``blank``, ``header``, ``accepted`` or ``rejected``.
A line with the wrong number of fields is rejected rather than padded or truncated, since its values
would end up in the wrong columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from ridelake.functions.csv_fields import has_content, split_fields
from ridelake.operators.tuning import broadcast_if_small, evaluate_once
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import checkpoint_dataframe, materialize_to_parquet

LINE_DDL = "line_text string"
BLANK = "blank"
HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"
STATUSES = (BLANK, HEADER, ACCEPTED, REJECTED)

_SPLIT_KEY_COLUMNS = ("scanned_name", "block_start")


@dataclass(frozen=True)
class Records:
    """Parsed ``lines``, each with its ``status``, ``no_fields`` and values for ``columns``."""

    lines: DataFrame
    columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The valid records: the parsed columns followed by any passthrough columns."""
        return self.lines.filter(f"status = '{ACCEPTED}'").drop(
            "status", "no_fields", "line_text"
        )

    @property
    def rejected(self) -> DataFrame:
        """The malformed lines, with their raw text in ``line_text``."""
        return self.lines.filter(f"status = '{REJECTED}'").drop("status", *self.columns)


def parse_records(lines_df: DataFrame, columns: Sequence[str]) -> Records:
    """Parse each ``line_text`` into the string ``columns``, passing other columns through.

    Fields are mapped by position, unless the input has ``width`` (the expected field count) and
    ``picks`` (the field index for each column). Empty fields become null; other text is unchanged.
    """
    has_column_mapping = "picks" in lines_df.columns
    passthrough_columns = [
        name for name in lines_df.columns if name not in ("line_text", "width", "picks")
    ]
    positions = [
        f"picks[{index}]" if has_column_mapping else index
        for index in range(len(columns))
    ]
    has_expected_width = (
        f"size(fields) = {'width' if has_column_mapping else len(columns)}"
    )
    fields_df = evaluate_once(
        lines_df.withColumn("fields", split_fields("line_text")), ["fields"]
    )
    parsed_df = fields_df.withColumn("filled", has_content("line_text")).selectExpr(
        *(
            f"nullif(get(fields, {position}), '') AS {name}"
            for position, name in zip(positions, columns)
        ),
        *passthrough_columns,
        "size(fields) AS no_fields",
        f"if({has_expected_width}, NULL, line_text) AS line_text",
        f"if(filled, if({has_expected_width}, '{ACCEPTED}', '{REJECTED}'), '{BLANK}') AS status",
    )
    return Records(parsed_df, columns)


def add_split_columns(scan_df: DataFrame) -> DataFrame:
    """Add the file name and byte offset of each row's input split to a file scan or stream."""
    return scan_df.selectExpr(
        "*",
        "_metadata.file_name AS scanned_name",
        "_metadata.file_block_start AS block_start",
    )


def add_row_id(lines_df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is consecutive within each split. It is not stable across scans."""
    return lines_df.withColumn("row_id", monotonically_increasing_id())


def parse_records_with_header(
    lines_df: DataFrame, columns: Sequence[str], scratch_dir: Location | None = None
) -> Records:
    """Like ``parse_records``, but also mark the header of each file flagged as ``headed``.

    The input needs the columns from ``add_split_columns`` and ``add_row_id``. The header is the
    first non-blank line, regardless of content. It is only known after the scan, so the parsed
    lines are materialized in ``scratch_dir`` if given, and checkpointed otherwise.
    """
    parsed_df = parse_records(lines_df, columns).lines
    materialized_df = (
        materialize_to_parquet(parsed_df, scratch_dir)
        if scratch_dir
        else checkpoint_dataframe(parsed_df)
    )
    headers_df = checkpoint_dataframe(
        materialized_df.filter(f"headed AND status != '{BLANK}'")
        .groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(expr("min(row_id) AS row_id"))
        .groupBy("scanned_name")
        .agg(expr("min_by(row_id, block_start) AS row_id"))
        .selectExpr("row_id", f"'{HEADER}' AS first")
    )
    classified_df = materialized_df.join(
        broadcast_if_small(headers_df), "row_id", "left"
    )
    classified_df = classified_df.withColumn("status", coalesce("first", "status"))
    return Records(
        classified_df.drop("first", "headed", "row_id", *_SPLIT_KEY_COLUMNS), columns
    )
