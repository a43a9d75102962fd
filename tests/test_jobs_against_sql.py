"""Tests that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallybook.catalog import JOBS
from tallybook.streaming.runner import StreamConfig
from tests.support import (
    LARGE_INPUT_CONF,
    assert_results_equal,
    ledger,
    query,
    session_settings,
    get_reference_sql,
)

PARAMETERS = {name: inspect.signature(job).parameters for name, job in JOBS.items()}
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
# These jobs return one row per hour of the week or per rule, regardless of the input data.
FIXED_ROW_COUNTS = {"forecast_hourly_postings": 168, "audit_table_constraints": 27}


def run_selected_jobs(
    request: pytest.FixtureRequest, spark, data_dir: str, **options
) -> dict[str, Future]:
    """Run the jobs for selected tests that use this fixture, concurrently since no single job saturates all cores."""

    def run_job(name: str) -> pa.Table:
        supported_options = {
            option: value
            for option, value in options.items()
            if option in PARAMETERS[name]
        }
        return JOBS[name](spark, data_dir, **supported_options).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def empty_ledger(tmp_path_factory) -> str:
    return ledger(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_ledger) -> dict[str, Future]:
    return run_selected_jobs(request, spark, sample_ledger)


@pytest.fixture(scope="module")
def hostile_results(request, spark, hostile_ledger) -> dict[str, Future]:
    with session_settings(spark, LARGE_INPUT_CONF):
        return run_selected_jobs(
            request, spark, hostile_ledger, feed=StreamConfig(batches=3)
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_ledger) -> dict[str, Future]:
    return run_selected_jobs(request, spark, empty_ledger)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_ledger(sample_ledger, sample_results, name):
    expected = query(sample_ledger, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_results_equal(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_adversarial_ledger_with_split_keys_and_restarts(
    hostile_ledger, hostile_results, name
):
    assert_results_equal(
        hostile_results[name].result(), query(hostile_ledger, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if "data_dir" in PARAMETERS[name]]
)
def test_empty_ledger(empty_ledger, empty_results, name):
    result = empty_results[name].result()
    if name in JOBS_WITH_SQL:
        assert_results_equal(result, query(empty_ledger, get_reference_sql(name)))
    else:
        assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
