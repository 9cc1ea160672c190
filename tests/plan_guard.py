"""Record the intermediate physical plans that jobs execute and detect operators that do not scale."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_physical_plan

_JOB_NAME = "tests.job"
_ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")
_UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    """Record the plan of every write, checkpoint or collect, keyed by the ``set_job_name`` name."""
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))

    def wrap_action(action):
        def record_and_run(df: DataFrame, *args, **kwargs):
            plans[spark.sparkContext.getLocalProperty(_JOB_NAME)].append(
                get_physical_plan(df)
            )
            return action(df, *args, **kwargs)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        for name in _ACTIONS:
            patch.setattr(
                dataframe_cls, name, wrap_action(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(wrap_action(dataframe_cls.write.fget))
        )
        yield plans


def set_job_name(spark: SparkSession, name: str) -> None:
    """Set the job name under which plans from this thread and its child threads are recorded."""
    spark.sparkContext.setLocalProperty(_JOB_NAME, name)


def find_unscalable_steps(plans: list[str]) -> list[str]:
    """Find cross joins, row-at-a-time Python UDFs, and grouped-map UDFs with a missing or constant key."""
    unscalable_steps = [
        step for plan in plans for step in _UNSCALABLE_STEPS if step in plan
    ]
    for plan in plans:
        constant_columns = set(re.findall(r"[\[ ]\d+ AS (\w+#\d+L?)", plan))
        for step, grouping_keys in re.findall(
            r"(FlatMap\w*GroupsIn\w+) (?:\[(.*?)])?", plan
        ):
            if not grouping_keys or constant_columns.intersection(
                grouping_keys.split(", ")
            ):
                unscalable_steps.append(step)
    return unscalable_steps
