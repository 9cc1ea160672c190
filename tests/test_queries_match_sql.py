"""Run every query on sample, edge-case and empty tables and compare it with its reference SQL, if any."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.queries import all_queries
from ridelake.runtime.concurrency import run_concurrently
from tests.odd_tables import write_tables
from tests.plan_guard import set_job_name, recorded_plans, find_unscalable_steps
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@pytest.fixture(scope="module")
def folders(sample, odd, tmp_path_factory):
    return {
        "sample": sample,
        "odd": odd,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, which is much faster because small jobs mostly wait."""

    def run_query(name: str, tables: str):
        set_job_name(spark, f"{name} {tables}")
        return (
            QUERIES[name](spark, str(folders[tables])).toArrow(),
            plans[f"{name} {tables}"],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with recorded_plans(spark) as plans:
        pool = ThreadPoolExecutor(6)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "planted",
    [
        lambda df: df.crossJoin(df.toDF("other")),
        lambda df: df.groupBy().applyInPandas(lambda pdf: pdf, "id bigint"),
        lambda df: df.selectExpr("0 AS n")
        .groupBy("n")
        .applyInPandas(lambda pdf: pdf, "n int"),
    ],
    ids=["cross join", "no group key", "constant group key"],
)
def test_plan_guard_detects_unscalable_step_in_materialized_query(
    spark, warehouse, planted
):
    set_job_name(spark, "planted")
    with recorded_plans(spark) as plans:
        run_concurrently(
            spark, lambda: warehouse.materialize(planted(spark.range(3)), "stored")
        )
    assert find_unscalable_steps(plans["planted"])


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, results, folders):
    actual, plans = results[name, tables].result()
    assert plans and find_unscalable_steps(plans) == []
    if sql := get_reference_sql(name):
        assert_same_table(actual, run_sql(sql, folders[tables]))
    else:
        assert (actual.num_rows == 0) == (tables == "empty")
