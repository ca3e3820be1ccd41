"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from clickmart.jobs import all_jobs
from clickmart.statements import build_statement, statement_names
from tests.compare import assert_same_rows, run_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def results(spark, data_dir, start_all, selected_names):
    return start_all(lambda name: JOBS[name](spark, data_dir).toArrow(), selected_names)


@pytest.mark.parametrize("name", [name for name in statement_names() if name in JOBS])
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(build_statement(name), data_dir))
