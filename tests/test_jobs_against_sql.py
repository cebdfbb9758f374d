"""Compare each job that has a reference SQL query against that query on sample, edge-case and empty tables."""

import inspect

import pytest

from colshield.jobs.registry import all_jobs
from tests.support.compare import assert_matches_sql

JOBS = all_jobs()
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_BY_JOB[name])


def test_every_sql_constant_has_a_registered_job():
    modules = {inspect.getmodule(job) for job in JOBS.values()}
    constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert constants == {f"{name.upper()}_SQL" for name in SQL_BY_JOB}
