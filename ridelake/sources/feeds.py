"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame

from ridelake.runtime.location import Location
from ridelake.runtime.session import get_shuffle_partitions
from ridelake.schemas import STAGED_DDL

# About half a million staged rows.
FEED_BYTES_PER_TASK = 16 * 1024**2

_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # Process a backlog in micro-batches of this size to limit the work lost on failure.
    "maxBytesPerTrigger": 64 * 1024**3,
    # By default Spark ignores late-arriving files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def watch_files(folder: Location, source: str, columns: str, **options) -> DataFrame:
    """Stream files from a directory recursively, including late-arriving ones."""
    reader = folder.spark.readStream.format(source).schema(columns)
    return reader.options(**(_STREAM_OPTIONS | options)).load(folder.pattern)


def watch_feed(feed_dir: Location) -> DataFrame:
    """Stream staged rows from incoming Parquet files.

    Each aggregation task holds its partition's keys in memory, so micro-batches are limited to
    ``FEED_BYTES_PER_TASK`` per shuffle partition. A file is never split across micro-batches.
    """
    max_batch_bytes = FEED_BYTES_PER_TASK * get_shuffle_partitions(feed_dir.spark)
    return watch_files(
        feed_dir, "parquet", STAGED_DDL, maxBytesPerTrigger=max_batch_bytes
    )
