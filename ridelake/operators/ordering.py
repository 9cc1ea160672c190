"""Sorting, ranking and row numbering.

Sort keys are column names, each optionally followed by ``desc``. Nulls sort as the largest value:
last when ascending, first when descending.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_first,
    expr,
    spark_partition_id,
)

from ridelake.functions.literals import array_literal
from ridelake.runtime.scratch import checkpoint_dataframe

SLICE_COLUMN = "slice_no"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"

_DESC_SUFFIX = " desc"


def sort_columns(sort_keys: Sequence[str]) -> list[Column]:
    """Convert sort keys to Spark sort expressions."""
    return [
        (
            desc_nulls_first(key.removesuffix(_DESC_SUFFIX))
            if key.endswith(_DESC_SUFFIX)
            else asc_nulls_last(key)
        )
        for key in sort_keys
    ]


def repartition_by_order(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition by the sort keys, without sorting within partitions.

    The input partition id breaks ties, so even duplicate rows spread across partitions.
    """
    return (
        df.withColumn("input_partition", spark_partition_id())
        .repartitionByRange(*sort_columns(sort_keys), "input_partition")
        .drop("input_partition")
    )


def sort_by_keys(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort globally. Unlike ``orderBy``, this avoids sending all tied rows to a single task."""
    return repartition_by_order(df, sort_keys).sortWithinPartitions(
        *sort_columns(sort_keys)
    )


def rank_by_measure(
    df: DataFrame, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort by ``measure`` descending and add a 1-based ``position`` column."""
    return number_rows(df, [measure + _DESC_SUFFIX, *tie_breakers], "position")


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Return up to ``n`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(n)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(*sort_columns(sort_keys))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in sort order."""
    return top_per_group(df, group_cols, sort_keys, 1, "place").drop("place")


def split_into_sorted_slices(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort into similarly sized range partitions, adding ``slice_no`` and ``row_in_slice``.

    Spark resamples range boundaries in every job, so the result is checkpointed to keep them stable.
    """
    index_exprs = [
        f"spark_partition_id() AS {SLICE_COLUMN}",
        f"{ROW_IN_PARTITION} AS row_in_slice",
    ]
    return checkpoint_dataframe(
        sort_by_keys(df, sort_keys).selectExpr("*", *index_exprs)
    )


def number_rows(df: DataFrame, sort_keys: Sequence[str], output_col: str) -> DataFrame:
    """Sort globally and add consecutive 1-based row numbers in ``output_col``.

    Each partition offsets its local row index by the row count of all preceding partitions. Only
    those counts, one per partition, are collected to the driver.
    """
    sliced = split_into_sorted_slices(df, sort_keys)
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    ordered_sizes = (
        sizes.get(slice_no, 0) for slice_no in range(max(sizes, default=0))
    )
    offsets = array_literal(
        list(itertools.accumulate(ordered_sizes, initial=1)), "bigint"
    )
    row_number = expr(f"{offsets}[{SLICE_COLUMN}] + row_in_slice")
    return sliced.withColumn(output_col, row_number).drop(SLICE_COLUMN, "row_in_slice")
