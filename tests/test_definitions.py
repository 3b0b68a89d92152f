"""Test that each job with a SQL definition matches DuckDB's result for that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from wakeledger.definitions import load_definitions
from wakeledger.jobs import JOBS

DEFINITIONS = load_definitions()
DEFINED_JOBS = [name for name in JOBS if name in DEFINITIONS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_job(name, folder):
        return JOBS[name](spark, folder).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(request, results, name, tables):
    expected = run_sql(DEFINITIONS[name], request.getfixturevalue(tables))
    assert_same_rows(results[name, tables].result(), expected)
