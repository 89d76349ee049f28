"""Tests that every job with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from lakesync.jobs.registry import discover_jobs, load_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), data_dir, load_reference_sql(job))
