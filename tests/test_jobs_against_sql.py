"""Tests that every job with a DuckDB reference query returns exactly the same rows as that query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from finishline import plans
from finishline.cli import all_jobs
from finishline.errors import DataError
from tests.compare import assert_same_rows, run_sql

JOBS = all_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.iter_modules(plans.__path__, "finishline.plans.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Submit the selected jobs and yield the data directory and their futures, keyed by job name.

    Jobs run concurrently because they spend most of their time waiting on query planning.
    Automatic broadcast joins are disabled for the edge-case tables to exercise the plans used for large data.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_dir":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["runs"] == request.param]

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(runs, empty_dir, name):
    data_dir, futures = runs
    if (name, data_dir) == ("completion_labels", empty_dir):
        with pytest.raises(DataError, match="no row is 'correct'"):
            futures[name].result()
    else:
        assert_same_rows(
            futures[name].result(), run_sql(SQL_STATEMENTS[name], data_dir)
        )
