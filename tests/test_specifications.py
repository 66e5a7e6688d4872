"""Tests that each job with a reference SQL query returns the same result as that query."""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from shelfmark import catalog
from shelfmark.bronze.queries import bronze_json_records
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    assert_same_table,
    get_expected_rows,
    records,
    run_sql,
)

JOBS = {
    name: job for name, job in catalog.discover_jobs().items() if name in SQL_STATEMENTS
}
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected test cases concurrently, since one small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, request, name, folder):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(folder))
    assert_same_table(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_parsed_json_records_match_reference_sql(spark, request, folder):
    def parse_records(rows):
        return [row | {"record": [json.loads(row["record"])]} for row in rows]

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        parse_records(records(bronze_json_records(spark, data_dir))),
        parse_records(get_expected_rows("json_records", data_dir)),
    )
