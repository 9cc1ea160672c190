"""Spark session configuration tuned for the library's jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # A dimension too large to broadcast needs a shuffle join, which hot stations and routes skew.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code: jobs share parsing and cleaning stages, and iterations repeat stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing monthly partitions or files on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_writer_limit_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_sessions_with_raised_limit: set[SparkSession] = set()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for the library, or return the active one.

    Results never depend on these settings, nor on the session's time zone or ANSI mode, so any
    other session works too. Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("ridelake").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Fields are read by position, so suppress Spark's per-file header mismatch warning.
    log_configurator = spark._jvm.org.apache.logging.log4j.core.config.Configurator
    log_configurator.setLevel(
        "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", "ERROR"
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession, no_folders: int) -> Iterator[None]:
    """Enable concurrent file writers for a write to at most ``no_folders`` partitions.

    By default each task first sorts its rows by the partition columns, which takes many times
    their on-disk size in memory and then spills. An existing writer limit is left unchanged.
    """
    with steady_writes(spark):
        with _writer_limit_lock:
            if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
                # Spark falls back to sorting as soon as the limit is reached.
                spark.conf.set(MAX_FILE_WRITERS_SETTING, no_folders + 1)
                _sessions_with_raised_limit.add(spark)
        yield


@contextmanager
def steady_writes(spark: SparkSession) -> Iterator[None]:
    """Keep the writer limit set by ``unsorted_writes`` until all threads' writes have finished.

    A partitioned write that was planned without a sort fails if the limit is unset before it runs.
    """
    with _writer_limit_lock:
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _writer_limit_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                if spark in _sessions_with_raised_limit:
                    _sessions_with_raised_limit.remove(spark)
                    spark.conf.unset(MAX_FILE_WRITERS_SETTING)
