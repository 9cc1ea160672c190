"""Backfill a streaming job with historical data in chunks.

The job runs once per chunk, restarting from its checkpoint each time. Its table and state end up
as if it had been running continuously, and no batch has to hold the full history.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridelake.runtime.location import Location
from ridelake.runtime.scratch import temporary_folder, unique_name
from ridelake.runtime.session import unsorted_writes
from ridelake.sources.archive import RestoredFile, deliver_files
from ridelake.sources.csv_folder import watch_csv_folder
from ridelake.sources.feeds import watch_feed
from ridelake.streaming.job import StreamJob

DEFAULT_NUM_CHUNKS = 3


def backfill_rows(
    job: StreamJob,
    raw_df: DataFrame,
    feed_dir: Location,
    instalments: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Replay staged rows through the job's feed folder and return its output table.

    Rows are hash-partitioned into ``instalments`` chunks, which are balanced and not time-ordered.
    """
    chunk_expr = (
        f"pmod(xxhash64(file_name, start_time, bike_id), {instalments}) AS instalment"
    )
    stream_df = watch_feed(feed_dir.make_folder())
    with temporary_folder(feed_dir.parent) as staging_dir:
        with unsorted_writes(raw_df.sparkSession, instalments):
            raw_df.selectExpr("*", chunk_expr).write.partitionBy("instalment").parquet(
                staging_dir.uri
            )
        for chunk_dir in staging_dir.glob("instalment=*"):
            chunk_dir.move_to(feed_dir / unique_name("backfill"))
            job.catch_up(stream_df)
    return job.read()


def backfill_files(
    job: StreamJob,
    files: Sequence[RestoredFile],
    folder: Location,
    instalments: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Replay archived files through the job's watched folder and return its output table."""
    stream_df = watch_csv_folder(folder.make_folder())
    for chunk in itertools.batched(files, math.ceil(len(files) / instalments) or 1):
        deliver_files(chunk, folder)
        job.catch_up(stream_df)
    return job.read()
