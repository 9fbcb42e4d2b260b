"""Every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from onsetflow.sources.schemas import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import (
    JOBS,
    assert_tables_equal,
    query,
    get_reference_sql,
    write_tables,
)

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
DATA_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    """Write a dataset with populated configuration tables and empty clinical tables."""
    input_dir = write_edge_case_tables(tmp_path_factory.mktemp("empty"))
    clinical_tables = SCHEMAS.keys() - {"signal_specs", "risk_weights"}
    return write_tables(input_dir, **dict.fromkeys(clinical_tables, []))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs spend most of their time idle."""

    def assert_matches_reference(job, data_set, input_dir):
        expected = query(input_dir, get_reference_sql(job))
        assert expected.num_rows > 0 or data_set == "empty"
        assert_tables_equal(JOBS[job](spark, input_dir), expected)

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["data_set"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, data_set): pool.submit(
            assert_matches_reference, job, data_set, request.getfixturevalue(data_set)
        )
        for job, data_set in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("data_set", DATA_SETS)
def test_job_matches_reference_sql(comparisons, job, data_set):
    comparisons[job, data_set].result()
