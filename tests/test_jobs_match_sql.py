"""Every job returns exactly the same rows and schema as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tests.settings import LARGE_SCALE_CONF, settings
from tests.statements import SQL_BY_JOB

pytestmark = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


def run_selected_jobs(request, spark, input_dir):
    """Return a future per selected job. Jobs run concurrently because each uses only a few cores."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, input_dir).toArrow())
            for job in (test.callspec.params["job"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_selected_jobs(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def hostile_results(request, spark, hostile_dir):
    with settings(spark, LARGE_SCALE_CONF):
        return run_selected_jobs(request, spark, hostile_dir)


def test_matches_sql_on_sample_data(sample_results, data_dir, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir / "sf0.01")
    assert expected.num_rows > 0
    assert_same_table(sample_results[job].result(), expected)


def test_matches_sql_on_edge_case_data_with_large_scale_conf(
    hostile_results, hostile_dir, job
):
    assert_same_table(
        hostile_results[job].result(), run_sql(SQL_BY_JOB[job], hostile_dir)
    )
