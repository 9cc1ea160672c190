"""Helpers for running vectorised code over DataFrame text columns in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ridelake.runtime.shipping import ship_library

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# Keep batches small: the executor and its Python worker each hold several off-heap copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each of at most ``max_bytes``.

    A value that exceeds the limit gets its own slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, limit, "right"),
                start + 1,
                start + SLICE_ROWS,
            )
        )
        yield values[start:stop]
        start = stop


def sliced_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` slice by slice, returning one value per row."""
    _configure_session(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch))

    return arrow_udf(apply_to_slices, return_type)


def mapped_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with this library available on the executors."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts into lowercase runs of letters, marks and digits, or null if there are none."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    partly_normalised = pc.replace_substring_regex(
        lowercased, _NON_ASCII_SEPARATORS, " "
    )
    _, offsets, data = partly_normalised.buffers()
    normalised_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACES)
    )
    normalised = pa.Array.from_buffers(
        pa.string(), len(texts), [None, offsets, normalised_data]
    )
    trimmed = pc.ascii_trim_whitespace(normalised)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def list_array(
    sizes: np.ndarray | list[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


class WordCache(dict):
    """Memoizes a function for short words, evicting all entries when the cache is full."""

    MAX_WORDS = 690_000
    MAX_WORD_BYTES = 64

    def __init__(self, function: Callable[[bytes], object]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, word: bytes) -> object:
        value = self._function(word)
        if len(word) <= self.MAX_WORD_BYTES:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = value
        return value


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already set."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
