"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    xxhash64,
)

from ridelake.operators.tuning import broadcast_if_small


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log n doubling steps."""

    def scan(values: Column) -> Column:
        num_steps = ceil(log2(greatest(size(values), lit(2)))).cast("int")
        return aggregate(sequence(lit(0), num_steps - 1), values, scan_step)

    def scan_step(totals: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    return let(numbers, scan)


def row_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``id`` and ``text_hash``, which identify a document even with duplicate or null IDs."""
    return [col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")]


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Semi- or anti-join the documents against a materialized table of ``row_key_columns``."""
    keys_df = broadcast_if_small(keys_df.select("id", "text_hash")).alias("listed")
    same_id = col(f"docs.`{id_col}`").eqNullSafe(col("listed.id"))
    same_text = xxhash64(col(f"docs.`{text_col}`")) == col("listed.text_hash")
    return docs.alias("docs").join(keys_df, same_id & same_text, how)
