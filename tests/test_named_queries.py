"""Every named query runs on clean, messy and empty tables, and matches its reference SQL if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocktide.plans.registry import get_named_queries, get_reference_sql
from tests.messy_tables import write_tables
from tests.support import (
    TINY_TASK_CONF,
    assert_matches_sql,
    configured,
    get_physical_plan,
)

QUERIES = get_named_queries()


def check(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, data_dir, reference_sql)
    else:
        result_df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def checks(request, spark, data_root, messy_dir, tmp_path_factory):
    """Run the selected checks in a thread pool, since no single query saturates the cores on tables this small."""
    tiny_task_session = spark.newSession()
    inputs = {
        "sample": (spark, f"{data_root}/sf0.01"),
        "messy": (spark, messy_dir),
        "messy-split": (tiny_task_session, messy_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), events=0)),
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with configured(tiny_task_session, TINY_TASK_CONF), ThreadPoolExecutor(6) as pool:
        yield {
            (name, tables): pool.submit(check, name, *inputs[tables])
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "messy", "messy-split", "empty"])
def test_query(checks, name, tables):
    checks[name, tables].result()
