"""Check each job's output against its reference SQL, where one exists."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from keyloom import jobs
from keyloom.expected import get_expected_sql
from tests.support import CLUSTER_SETTINGS, assert_matches_sql, settings

JOBS = [getattr(jobs, name) for name in jobs.__all__]
parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in JOBS if get_expected_sql(job)], ids=lambda job: job.__name__
)


@contextmanager
def results_on(
    request, folder: str, values: dict[str, object]
) -> Iterator[dict[Callable, Future]]:
    """Submit the jobs of all selected tests that use the requesting fixture, and yield their futures.

    On small tables a single job leaves most cores idle, so jobs run concurrently, each in its own SparkSession.
    """
    spark = request.getfixturevalue("spark")

    def run_job(job: Callable):
        session = spark.newSession()
        with settings(session, values):
            return job(session, folder).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, medium_data):
    with results_on(request, medium_data, {}) as results:
        yield results


@pytest.fixture(scope="module")
def odd_results(request, odd_data):
    with results_on(
        request,
        odd_data,
        CLUSTER_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    ) as results:
        yield results


@pytest.fixture(scope="module")
def empty_results(request, empty_data):
    with results_on(request, empty_data, {}) as results:
        yield results


@parametrize_sql_jobs
def test_sample_tables(sample_results, medium_data, job):
    assert assert_matches_sql(sample_results[job].result(), job, medium_data) > 0


@parametrize_sql_jobs
def test_edge_case_and_skewed_tables_without_auto_broadcast(odd_results, odd_data, job):
    assert assert_matches_sql(odd_results[job].result(), job, odd_data) > 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(empty_results, empty_data, job):
    result = empty_results[job].result()
    if get_expected_sql(job):
        assert_matches_sql(result, job, empty_data)
    else:
        assert [row for row in result.to_pylist() if any(row.values())] == []
