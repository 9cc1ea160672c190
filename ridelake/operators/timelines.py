"""Skew-tolerant window functions over each key's preceding rows.

A window partitioned by key sends all of a key's rows to one task. That works for ordinary keys
but fails under heavy skew, such as a placeholder id on a third of the rows. Heavy keys are split
into sorted slices; each is scanned independently and combined with an aggregate of earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from ridelake.operators.ordering import SLICE_COLUMN, split_into_sorted_slices
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.runtime.session import get_shuffle_partitions

# A single task handles a key with fewer rows quickly, regardless of its share of the data.
MIN_HEAVY_ROWS = 20_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def find_heavy_keys(
    df: DataFrame, key: str, min_rows: int = MIN_HEAVY_ROWS
) -> list[int]:
    """Return keys whose row count exceeds both ``min_rows`` and the average shuffle partition's.

    There are always fewer such keys than shuffle partitions, which bounds the result size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(key).agg(expr(f"count({key}) AS no_rows"))
    candidates = (
        counts_df.filter(f"no_rows > {min_rows}")
        .orderBy(desc("no_rows"))
        .take(num_partitions)
    )
    avg_partition_rows = df.count() / num_partitions if candidates else 0
    return [row[key] for row in candidates if row.no_rows > avg_partition_rows]


@dataclass(frozen=True)
class Timelines:
    """Rows split into ordinary keys (``whole``) and heavy keys (``sliced``) for windowing.

    The ``key`` and ``order`` columns must be non-null.
    """

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        heavy_keys: Sequence[int],
        distinct: bool = False,
    ) -> Timelines:
        """Build timelines, slicing the rows of ``heavy_keys``. With ``distinct``, deduplicate."""
        is_heavy = col(key).isin(list(heavy_keys))
        ordinary_df = df.filter(~is_heavy).repartition(key)
        heavy_df = df.filter(is_heavy)
        if distinct:
            ordinary_df = ordinary_df.distinct()
            heavy_df = heavy_df.distinct()
        return cls(
            key,
            order_by,
            ordinary_df,
            (
                split_into_sorted_slices(heavy_df, [key, *order_by])
                if heavy_keys
                else None
            ),
        )

    def with_earlier_max(self, value_expr: str, output_col: str) -> Timelines:
        """Add the running maximum of a SQL expression over the key's preceding rows."""
        order_by = ", ".join(self.order)
        running_max = f"max({value_expr}) OVER (PARTITION BY {self.key} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME})"
        ordinary_df = self.whole.selectExpr("*", f"{running_max} AS {output_col}")
        if self.sliced is None:
            return replace(self, whole=ordinary_df)

        prior_slices_max = f"max(top) OVER (PARTITION BY {self.key} ORDER BY {SLICE_COLUMN} {_PRECEDING_ROWS_FRAME})"
        prior_max_df = checkpoint_dataframe(
            self.sliced.groupBy(self.key, SLICE_COLUMN)
            .agg(expr(f"max({value_expr}) AS top"))
            .selectExpr(self.key, SLICE_COLUMN, f"{prior_slices_max} AS carried")
        )
        slice_window = f"OVER (PARTITION BY {self.key}, {SLICE_COLUMN} ORDER BY row_in_slice {_PRECEDING_ROWS_FRAME})"
        heavy_df = (
            self.sliced.join(broadcast_if_small(prior_max_df), [self.key, SLICE_COLUMN])
            .selectExpr(
                "*",
                f"greatest(carried, max({value_expr}) {slice_window}) AS {output_col}",
            )
            .drop("carried")
        )
        return replace(self, whole=ordinary_df, sliced=heavy_df)

    def with_previous(self, output_col: str) -> Timelines:
        """Add the ``order`` columns of the key's previous row as a struct, like ``lag``.

        Rows are sorted ascending by those columns, so the previous row is the running maximum.
        """
        return self.with_earlier_max(f"struct({', '.join(self.order)})", output_col)

    def summarise(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-key transformation to the ordinary and heavy keys and union the results.

        The ordinary keys are still partitioned by key, so grouping them needs no extra shuffle.
        """
        result_df = transform(self.whole)
        if self.sliced is None:
            return result_df
        return result_df.unionByName(
            transform(self.sliced.drop(SLICE_COLUMN, "row_in_slice"))
        )
