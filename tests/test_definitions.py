"""Tests that every job with a reference SQL definition returns exactly that query's result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotledger.catalog import get_all_jobs, get_jobs_by_area
from slotledger.definitions import build_definition_sql, has_definition
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.filterwarnings(
    "ignore::slotledger.quality.data_tests.DataTestsFailed"
)

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, sample_data, messy, empty):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    scenarios = {
        "typical": (spark, str(sample_data / "sf0.01")),
        "messy_at_scale": (spark_at_scale, messy),
        "empty": (spark, empty),
    }

    def compare(job: str, scenario: str) -> None:
        session, source = scenarios[scenario]
        assert_matches_sql(
            JOBS[job](session, source), build_definition_sql(job), source
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", ["typical", "messy_at_scale", "empty"])
@pytest.mark.parametrize("job", list(filter(has_definition, JOBS)))
def test_job_matches_sql_definition(request, comparisons, job, scenario):
    comparisons[request.node.name].result()


def test_only_estimate_and_ml_jobs_lack_sql_definition():
    jobs_by_area = get_jobs_by_area()
    jobs_without_definition = {job for job in JOBS if not has_definition(job)}
    assert jobs_without_definition == {
        *jobs_by_area["estimates"],
        *jobs_by_area["learning"],
    }
