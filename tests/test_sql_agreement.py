"""Tests that every job with a reference SQL query matches it on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_results_equal, run_sql, get_job_sql
from tillwise.jobs import JOBS

pytestmark = pytest.mark.slow

# Maps each dataset fixture to the Spark session fixture it runs in.
SESSION_FIXTURES = {
    "medium_shop": "spark",
    "odd_shop": "spread_spark",
    "empty_shop": "spark",
}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future for each selected test case. Jobs this small are mostly idle, so they run concurrently."""

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow()

    get_fixture = request.getfixturevalue
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["shop"]): pool.submit(
                run_job,
                case["name"],
                get_fixture(SESSION_FIXTURES[case["shop"]]),
                get_fixture(case["shop"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SESSION_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, shop):
    expected = run_sql(get_job_sql(JOBS[name]), request.getfixturevalue(shop))
    assert expected.num_rows or shop == "empty_shop"
    assert_results_equal(results[name, shop].result(), expected)
