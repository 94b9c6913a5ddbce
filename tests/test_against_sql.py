"""Check that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from idlewatch.cli import discover_jobs
from idlewatch.plans import sql
from tests.compare import assert_same_rows, run_sql

SQL_BACKED_JOBS = sorted(discover_jobs().keys() & sql.names())


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected jobs to a thread pool up front, as they mostly wait on tiny tables."""
    jobs_by_name = discover_jobs()

    def run_job(name: str, source: str):
        return jobs_by_name[name](spark, source).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), name)
    assert len(expected) > 0 or tables == "small_tables"
    assert_same_rows(results[name, tables].result(), expected)
