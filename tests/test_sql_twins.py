"""Parity tests: every job with an equivalent SQL query must return the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slatewise.cli import discover_jobs
from slatewise.plans import load_sql_definitions
from tests.support import LOW_THRESHOLD_CONF, assert_same_rows, run_sql, settings

JOBS = discover_jobs()
TWINS = load_sql_definitions()

# Maps each case to its data directory fixture and Spark config overrides.
CASES = {
    "samples": ("data_dir", {}),
    "rough_with_hot_keys_split": ("rough_dir", LOW_THRESHOLD_CONF),
}


@pytest.fixture(scope="module", params=CASES)
def finished(request, spark):
    """Return the data directory and a (rows, plan) future per selected job. Jobs are short, so run them concurrently."""
    dir_fixture, conf = CASES[request.param]
    input_dir = request.getfixturevalue(dir_fixture)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name):
        result_df = JOBS[name](spark, input_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with settings(spark, conf), ThreadPoolExecutor(max_workers=6) as pool:
        return input_dir, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", TWINS)
def test_job_matches_equivalent_sql(finished, name):
    input_dir, futures = finished
    rows, plan = futures[name].result()
    assert_same_rows(rows, run_sql(TWINS[name], input_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
