"""Submit independent Spark jobs concurrently, so stragglers do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs in a thread pool and return their results in submission order.

    The jobs inherit the caller's job group and scheduler pool. If one fails, its error is raised
    once the others have finished.
    """
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(with_local_properties(job)) for job in jobs]
        return [future.result() for future in futures]
