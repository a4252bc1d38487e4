"""Check each job that has a SQL statement against DuckDB's result on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kennelworks.catalog import jobs
from kennelworks.statements import statement_files
from tests.comparing import assert_matches_statement

JOBS_WITH_STATEMENTS = [name for name in jobs() if name in statement_files()]


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def comparisons(spark, request):
    """Yield a future per selected comparison. They run concurrently because jobs on small tables mostly wait."""
    input_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_statement(jobs()[name](spark, input_dir), input_dir, name)

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
