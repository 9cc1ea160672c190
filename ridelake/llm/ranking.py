"""Assign consecutive row numbers within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from ridelake.runtime.session import get_shuffle_partitions


def rank_within_group(
    df: DataFrame,
    group_col: str,
    spread_by: Sequence[str],
    rank_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Number each non-null group's rows from 0, ordered by the ``spread_by`` hash, then ``ties``.

    The leading hash bits split every group into at least as many stripes (hash ranges) as there are
    shuffle partitions. Rows are numbered within each stripe and offset by the row count of the
    preceding stripes, so no task processes a whole group, and the result is independent of both the
    partitioning and the number of stripes.
    """
    stripe_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    row_hash = xxhash64(lit("rank"), *spread_by)
    striped_df = df.withColumn("stripe", shiftright(row_hash, 64 - stripe_bits))
    offset_window = Window.partitionBy(group_col).orderBy("stripe")
    stripe_offsets = (
        striped_df.groupBy(group_col, "stripe")
        .count()
        .withColumn("stripe_first", F.sum("count").over(offset_window) - col("count"))
        .drop("count")
    )
    stripe_window = Window.partitionBy(group_col, "stripe").orderBy(
        row_hash, *spread_by, *ties
    )
    return (
        striped_df.withColumn(rank_col, row_number().over(stripe_window) - 1)
        .join(stripe_offsets, [group_col, "stripe"])
        .select(*df.columns, (col("stripe_first") + col(rank_col)).alias(rank_col))
    )
