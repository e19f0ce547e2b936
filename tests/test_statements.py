"""Check that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from postledger.jobs import folder_jobs
from postledger.statements import load_statement, list_statement_names
from tests.support.results import assert_same_rows, sql

JOBS = folder_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())


def assert_job_matches_sql(spark, name, data_dir):
    expected = sql(data_dir, load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, as_if_large, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
