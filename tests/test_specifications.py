"""Tests that every job with a SQL specification returns exactly the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from mealmart import registry, specifications
from tests.comparison import assert_meets_specification

SPECIFIED_JOBS = [name for name in registry.jobs() if specifications.has_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_meets_specification(
            registry.jobs()[name](spark, data_dir), name, data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_meets_its_specification(comparisons, name, data):
    comparisons[name, data].result()
