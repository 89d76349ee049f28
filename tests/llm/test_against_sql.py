"""Check SQL-expressible jobs against their reference SQL on sample, edge-case and empty tables."""

import pytest

from lakesync.jobs.registry import load_reference_sql
from lakesync.llm import jobs
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.substring_dedup, jobs.top_k_search]
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), corpus_dir, load_reference_sql(job))
