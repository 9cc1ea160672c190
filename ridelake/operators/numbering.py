"""Sequential row numbers for large DataFrames, using one narrow aggregation and one sort.

Rows are range-partitioned into slices with fixed boundaries, so every job assigns a row to the same
slice. Slices can therefore be counted without sorting, and sorted without being materialized.
"""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from ridelake.functions.literals import array_literal
from ridelake.operators.ordering import ROW_IN_PARTITION, SLICE_COLUMN, sort_columns
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import materialize_to_parquet
from ridelake.runtime.session import get_shuffle_partitions

MIN_SLICE_ROWS = 25_000

_SAMPLES_PER_SLICE = 200
_MAX_SAMPLES = 1_000_000


class _Slices(NamedTuple):
    rows: DataFrame
    sizes: list[int]


def number_rows_single_sort(
    df: DataFrame, order_by: Sequence[str], step: Column, name: str, working: Location
) -> DataFrame:
    """Sort rows ascending, nulls last, and number them from 1 in column ``name``.

    ``df`` must be deterministic, and the result must be read while ``working`` exists.

    ``step`` is a low-cardinality integer that is non-decreasing in sort order, such as the hour of
    a leading timestamp. Slice boundaries fall between step values. Only if skew in one value would
    make a slice too large are the rows materialized to ``working`` and split on sampled sort keys.
    """
    slices = _slice_by_step_counts(df, step)
    num_rows = sum(slices.sizes)
    num_slices = max(
        1, min(get_shuffle_partitions(df.sparkSession), num_rows // MIN_SLICE_ROWS)
    )
    if max(slices.sizes) > 2 * num_rows / num_slices:
        slices = _slice_by_sampling(df, order_by, num_rows, num_slices, working)
    offsets = array_literal(
        list(itertools.accumulate(slices.sizes, initial=1)), "bigint"
    )
    return (
        slices.rows.select(*df.columns, SLICE_COLUMN)
        .repartitionById(len(slices.sizes), SLICE_COLUMN)
        .sortWithinPartitions(*sort_columns(order_by))
        .selectExpr(
            *df.columns, f"{offsets}[{SLICE_COLUMN}] + ({ROW_IN_PARTITION}) AS {name}"
        )
    )


def _slice_by_step_counts(df: DataFrame, step: Column) -> _Slices:
    """Derive slice boundaries and sizes from per-step counts. The window has one row per step."""
    keyed = df.withColumn("sort_key", coalesce(step, lit(2**63 - 1)))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target_size = (
        f"greatest({MIN_SLICE_ROWS}, ceil(sum(count) OVER () / {num_partitions}))"
    )
    slice_stats = sorted(
        keyed.groupBy("sort_key")
        .count()
        .selectExpr(
            "*",
            f"(sum(count) OVER (ORDER BY sort_key) - count) div {target_size} AS {SLICE_COLUMN}",
        )
        .groupBy(SLICE_COLUMN)
        .agg(expr("max(sort_key) AS last_step"), expr("sum(count) AS no_rows"))
        .collect()
    )
    boundaries = expr(array_literal([row.last_step for row in slice_stats], "bigint"))
    sizes = [row.no_rows for row in slice_stats] or [0]
    return _Slices(_assign_slices(keyed, boundaries, len(sizes)), sizes)


def _slice_by_sampling(
    df: DataFrame,
    order_by: Sequence[str],
    num_rows: int,
    num_slices: int,
    working: Location,
) -> _Slices:
    """Slice at quantiles of a bounded sample. The input partition id breaks ties on duplicates."""
    materialized = materialize_to_parquet(
        df.withColumn("origin", spark_partition_id()), working
    )
    key_fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in order_by
    )
    keyed = materialized.selectExpr("*", f"struct({key_fields}, origin) AS sort_key")
    sample_size = min(_MAX_SAMPLES, _SAMPLES_PER_SLICE * num_slices)
    is_boundary = f"at > 0 AND bigint(at) * {num_slices} % size(keys) < {num_slices}"
    [(boundaries_json,)] = (
        keyed.sample(min(1.0, sample_size / num_rows), seed=0)
        .selectExpr("sort_array(collect_list(sort_key)) AS keys")
        .selectExpr(f"to_json(filter(keys, (key, at) -> {is_boundary}))")
        .collect()
    )
    boundaries = from_json(
        lit(boundaries_json),
        f"array<{keyed.schema['sort_key'].dataType.simpleString()}>",
    )
    sliced = _assign_slices(keyed, sort_array(boundaries), num_slices)
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    return _Slices(sliced, [sizes.get(slice_id, 0) for slice_id in range(num_slices)])


def _assign_slices(keyed: DataFrame, boundaries: Column, num_slices: int) -> DataFrame:
    """Set each row's slice to the number of boundaries below its key, by unrolled binary search."""
    sliced = keyed.withColumn(SLICE_COLUMN, lit(0))
    for power in reversed(range(math.ceil(math.log2(num_slices)))):
        candidate = col(SLICE_COLUMN) + 2**power
        is_past_boundary = get(boundaries, candidate - 1) < col("sort_key")
        sliced = sliced.withColumn(
            SLICE_COLUMN, when(is_past_boundary, candidate).otherwise(col(SLICE_COLUMN))
        )
    return sliced
