"""Check that every plan with a SQL equivalent matches DuckDB on deliberately dirty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketflow.operators.slicing import MIN_SLICE_ROWS_SETTING
from marketflow.plans import all_plans, plan_sql
from marketflow.sources.replay import MIN_BATCHES_SETTING
from tests.rough_data import write_dirty_dataset
from tests.support import assert_same_rows, dataset, run_sql

PLANS = all_plans()


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory) -> str:
    return write_dirty_dataset(dataset("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    """Run the selected plans concurrently with many slices and batches, and yield futures by plan name."""

    def run_plan(name: str):
        session = spark.newSession()
        session.conf.set(MIN_SLICE_ROWS_SETTING, "50")
        session.conf.set(MIN_BATCHES_SETTING, "4")
        return PLANS[name](session, rough_dir).toArrow()

    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in PLANS if plan_sql(name)])
def test_plan_matches_reference_sql(name, results, rough_dir):
    expected = run_sql(plan_sql(name), rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
