"""Check each job that has an equivalent SQL query against DuckDB's result for that query."""

import pytest

from parcelake import catalog
from tests.support import query_duckdb, assert_same_table

JOBS_WITH_SQL = [job for job in catalog.jobs().values() if catalog.equivalent_sql(job)]


def assert_job_matches_sql(spark, job, data_dir):
    assert_same_table(
        job(spark, data_dir), query_duckdb(data_dir, catalog.equivalent_sql(job))
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_typical_exports(spark, job, medium_dir):
    assert_job_matches_sql(spark, job, medium_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, spread, scalable_plans, job, awkward_dir
):
    assert_job_matches_sql(spark, job, awkward_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_empty_exports(spark, job, empty_dir):
    assert_job_matches_sql(spark, job, empty_dir)
