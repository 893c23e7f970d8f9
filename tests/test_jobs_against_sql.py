"""Check that every built-in job with a reference SQL query returns the same result as the query."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark import inheritable_thread_target

from loadbay.jobs import get_builtin_jobs
from tests.comparing import assert_matches_sql
from tests.conftest import get_sample_data_dir

# Floating-point sums of logarithms depend on summation order.
TOLERANCES = {"price_elasticity": 1e-9}

CASES = {
    name: (job, sql)
    for name, job in get_builtin_jobs().items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}
# The "odd" folder has the same tables with more nulls, duplicate rows and duplicate keys.
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each job mostly waits on small tasks."""

    def run_comparison(name, folder):
        (job, sql), data_dir = CASES[name], get_sample_data_dir(folder)
        if folder == "odd" and not os.path.isdir(data_dir):
            pytest.skip(f"there is no {data_dir}")
        assert_matches_sql(
            job(spark, data_dir), data_dir, sql, TOLERANCES.get(name, 0.0)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_comparison), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
