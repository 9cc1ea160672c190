"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe

_ROWS_PER_BIN = 100_000
_MIN_BIN_BITS, _MAX_BIN_BITS = 7, 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(size / one_in_n)`` rows from each stratum and add their sampling ``weight``.

    The input must be materialized and have a unique ``id``. Each id is hashed with the seed and
    the lowest hashes in each stratum are selected, so the sample is deterministic. A histogram of
    the hashes identifies the bins to sample from; only their rows are shuffled and ranked per bin.
    """
    bin_bits = min(
        max((df.count() // _ROWS_PER_BIN).bit_length(), _MIN_BIN_BITS), _MAX_BIN_BITS
    )
    hashed = df.selectExpr(
        "*", f"struct({', '.join(strata)}) AS stratum", f"xxhash64({seed}L, id) AS lot"
    ).selectExpr("*", f"shiftright(lot, {64 - bin_bits}) AS bin")
    selected_bins = checkpoint_dataframe(
        hashed.groupBy("stratum", "bin")
        .agg(expr("count(*) AS size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY stratum) AS total",
            "sum(size) OVER (PARTITION BY stratum ORDER BY bin) - size AS below",
        )
        .selectExpr("*", f"(total + {one_in_n - 1}) div {one_in_n} AS no_drawn")
        .filter("below < no_drawn")
        .selectExpr(
            "stratum", "bin", "no_drawn - below AS places", "total / no_drawn AS weight"
        )
    )
    return (
        hashed.join(broadcast_if_small(selected_bins), ["stratum", "bin"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY stratum, bin ORDER BY lot, id) AS place",
        )
        .filter("place <= places")
        .selectExpr(*df.columns, "weight")
    )
