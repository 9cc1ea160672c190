"""Joins that handle data skew by broadcasting or by salting hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from ridelake.operators.tuning import is_broadcastable
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.runtime.session import get_shuffle_partitions

SALT_COLUMN = "key_salt"

Join = Callable[[DataFrame, DataFrame, Sequence[str], Sequence[str], str], DataFrame]

_SPLITS_COLUMN = "key_splits"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a materialized lookup ``table`` with few rows per key.

    A small table is broadcast; otherwise both sides are salted by ``salt_join_sides`` and shuffled.
    The result is the same either way. Streams are not salted because their hot keys are unknown.
    """
    return choose_join_strategy(table)(rows, table, keys, spread_by, how)


def choose_join_strategy(table: DataFrame) -> Join:
    """Choose a broadcast or salted join based on the size of a materialized lookup table.

    The strategy can be reused for any ``lookup_join`` to this table or to one that is no larger.
    """
    return _broadcast_join if is_broadcastable(table) else _salted_join


def salt_join_sides(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, for use as an additional join key.

    A key with more than one partition's share of the rows is salted with the hash of ``spread_by``,
    which should vary across that key's rows. Its lookup rows are replicated for each salt value.
    """
    keys, num_partitions = list(keys), get_shuffle_partitions(rows.sparkSession)
    hot_keys = broadcast(_find_hot_keys(rows, keys, num_partitions))
    num_salts = f"coalesce({_SPLITS_COLUMN}, 1L)"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = pmod(
        xxhash64(*spread_by),
        expr(f"if({has_null_key}, {num_partitions}L, {num_salts})"),
    )
    all_salts = expr(f"explode(sequence(0L, {num_salts} - 1))")
    return (
        rows.join(hot_keys, keys, "left")
        .withColumn(SALT_COLUMN, salt)
        .drop(_SPLITS_COLUMN),
        table.join(hot_keys, keys, "left")
        .withColumn(SALT_COLUMN, all_salts)
        .drop(_SPLITS_COLUMN),
    )


def _broadcast_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], _: Sequence[str], how: str
) -> DataFrame:
    return rows.join(broadcast(table), list(keys), how)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    if rows.isStreaming:
        return rows.join(table, list(keys), how)
    salted_rows, replicated_table = salt_join_sides(rows, table, keys, spread_by)
    return salted_rows.join(replicated_table, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def _find_hot_keys(rows: DataFrame, keys: list[str], num_partitions: int) -> DataFrame:
    """Return the keys exceeding one partition's share of rows, with the number of salts for each.

    There are always fewer than ``num_partitions`` such keys.
    """
    target_size = max(1, math.ceil(rows.count() / num_partitions))
    salt_counts = rows.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {target_size}) AS {_SPLITS_COLUMN}")
    )
    return checkpoint_dataframe(salt_counts.filter(f"{_SPLITS_COLUMN} > 1"))
