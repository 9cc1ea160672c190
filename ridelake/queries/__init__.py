"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

The directory contains the tables defined in ``ridelake.sources.inputs``. Queries write their tables
and exports to a new warehouse in the session's shared directory; call the jobs in
``ridelake.plans`` to choose the output location. Companion ``_sql`` modules provide reference
implementations in DuckDB SQL, as constants named after the queries in upper case. The SQL is
written for clarity rather than scale, and only tests run it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "trips",
    "stations",
    "reports",
    "quality",
    "redeliveries",
    "ridership",
    "traffic",
    "fleet",
    "streams",
    "estimates",
    "network",
    "learning",
    "steps",
    "storage",
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
