"""Tests that every job with a reference SQL query matches that query's columns, types and rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from evenmark.jobs import JOBS
from evenmark.plain_sql import has_sql
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, crowded, sample_dir, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single small job leaves most cores idle."""
    setups = {
        "sample": (spark, sample_dir),
        "awkward_and_crowded": (crowded, awkward_dir),
    }

    def run_comparison(name: str, setup: str) -> None:
        session, data_dir = setups[setup]
        assert_matches_sql(JOBS[name](session, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setup"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["sample", "awkward_and_crowded"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, setup):
    comparisons[name, setup].result()
