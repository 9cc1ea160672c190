"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelake.runtime.location import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, below the one named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    a folder on one machine is invisible to the others and is lost with that machine.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if checkpoint_dir := sc.getCheckpointDir():
            return checkpoint_dir
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ridelake-"))
        return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return an unused path in the checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / unique_name(prefix)


def unique_name(prefix: str) -> str:
    """Return a unique file name that starts with ``prefix``."""
    return f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Yield a new hidden directory path under ``parent`` and delete it on exit."""
    temp_dir = OwnedFolder(parent / unique_name("_working"))
    try:
        yield temp_dir.location
    finally:
        temp_dir.remove()


def scratch_folder(spark: SparkSession):
    """Return a ``temporary_folder`` in the checkpoint directory."""
    return temporary_folder(Location(spark, get_checkpoint_dir(spark)))


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, base_dir: Location) -> DataFrame:
    """Write ``df`` to Parquet under ``base_dir`` and read it back.

    Unlike a checkpoint, this replaces the planner's size estimate with the actual size. Iterative
    self-joins need that, or the estimate is squared on every iteration.
    """
    target = base_dir / unique_name("rows")
    df.write.parquet(target.uri)
    return df.sparkSession.read.schema(df.schema).parquet(target.pattern)
