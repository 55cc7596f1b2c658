"""Check that each job with reference SQL returns the same rows and column types as that SQL."""

import pytest

from namesift.plans.catalogue import list_jobs, get_job_sql
from tests.support.compare import assert_same_rows
from tests.support.sweep import run_selected_jobs
from tests.support.tables import run_sql

JOBS_WITH_SQL = [job for job in list_jobs().values() if get_job_sql(job)]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, data_dir, job):
    expected = run_sql(data_dir, get_job_sql(job))
    actual = outcomes[job].result()

    assert len(expected) > 0
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
