"""Verify that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_table, run_sql
from tripflow import plain_sql
from tripflow.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.definitions()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_table(JOBS[name](spark, awkward_dir), run_sql(name, awkward_dir))


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_table(JOBS[name](spark, sample_dir), run_sql(name, sample_dir))
