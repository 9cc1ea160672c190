"""Performance hints that affect Spark's execution plan without changing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a stored or checkpointed DataFrame fits within ``MAX_BROADCAST_BYTES``."""
    return measure_size_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave it to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def measure_size_bytes(rows: DataFrame) -> int:
    """Run a Spark job to estimate the size: one word per field, plus variable-width data."""
    size_exprs = [str(_WORD_BYTES * (len(rows.columns) + 1))]
    size_exprs += [
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith(_VARIABLE_WIDTH)
    ]
    [(size_bytes,)] = rows.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes


def evaluate_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate expensive derived columns once per row by blocking predicate pushdown on them.

    Catalyst pushes a filter through a projection by inlining the column's expression, so three
    predicates on a parsed timestamp would parse it four times. Filters on a generator's output
    are not pushed down, and this generator emits exactly one row per input row. Predicate
    pushdown and column pruning still apply to the other columns.
    """
    if not columns:
        return rows
    struct_fields = ", ".join(f"{name} AS once_{name}" for name in columns)
    select_exprs = [
        f"once_{name} AS {name}" if name in columns else name for name in rows.columns
    ]
    return rows.selectExpr("*", f"inline(array(struct({struct_fields})))").selectExpr(
        *select_exprs
    )
