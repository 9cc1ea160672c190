"""Deterministic, size-bounded sampling for model fitting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

SAMPLE_KEY = "lot"

_SAMPLE_KEY_BITS = 53


def with_sample_key(df: DataFrame) -> DataFrame:
    """Add a ``SAMPLE_KEY`` column in [0, 1), derived from a hash of each row's content."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(SAMPLE_KEY), *df.columns), 64 - _SAMPLE_KEY_BITS
    )
    return df.withColumn(SAMPLE_KEY, hash_bits / 2**_SAMPLE_KEY_BITS)


def is_sample_candidate(sample_size: int, total_rows: Column) -> Column:
    """Check if a row's sample key may be among the ``sample_size`` lowest. Few extra rows pass."""
    return col(SAMPLE_KEY) * total_rows < sample_size + 6 * math.sqrt(sample_size) + 20


def bounded_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest sample keys, regardless of partitioning."""
    candidates = with_sample_key(df).filter(
        is_sample_candidate(sample_size, lit(df.count()))
    )
    return candidates.orderBy(SAMPLE_KEY).limit(sample_size).drop(SAMPLE_KEY)
