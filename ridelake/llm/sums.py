"""Sum fixed-size per-task arrays, such as counts or matrix products, through a shuffle.

Arrays are split into short, fixed-width stripes and aggregated by stripe index, so only the total
is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.llm.batches import list_array, mapped_batches, iter_slices

STRIPE_SCHEMA = "stripe bigint, values array<double>"

_STRIPE_WIDTH = 32


def to_stripes(array: np.ndarray) -> pa.RecordBatch:
    """Split an array into ``STRIPE_SCHEMA`` rows, omitting all-zero stripes."""
    flat = array.ravel().astype(np.float64)
    stripes = np.pad(flat, (0, -len(flat) % _STRIPE_WIDTH)).reshape(-1, _STRIPE_WIDTH)
    nonzero_ids = np.flatnonzero(stripes.any(axis=1))
    values = list_array(
        np.full(len(nonzero_ids), _STRIPE_WIDTH), stripes[nonzero_ids].ravel()
    )
    return pa.record_batch({"stripe": nonzero_ids, "values": values})


def sum_stripes(stripes: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum stripes element-wise by index and reassemble them into an array of the given shape."""
    sum_exprs = ", ".join(f"sum(values[{i}])" for i in range(_STRIPE_WIDTH))
    summed = (
        stripes.groupBy("stripe").agg(expr(f"array({sum_exprs}) AS values")).toArrow()
    )
    size = math.prod(shape)
    total = np.zeros((math.ceil(size / _STRIPE_WIDTH), _STRIPE_WIDTH))
    values = summed["values"].combine_chunks().flatten().to_numpy()
    total[summed["stripe"].to_numpy()] = values.reshape(-1, _STRIPE_WIDTH)
    return total.ravel()[:size].reshape(shape)


def sum_over_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to every slice of a string or binary column and sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for values in iter_slices(batch.column(0)):
                total += func(values)
        yield to_stripes(total)

    return sum_stripes(
        mapped_batches(df.select(column), sum_partition, STRIPE_SCHEMA), shape
    )
