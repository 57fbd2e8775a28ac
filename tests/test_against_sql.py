"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from marketlake.plans.sql import available, load_sql
from tests.helpers import duckdb_rows, job, same_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_sample(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, load_sql(name))
    assert df.columns == cols
    assert same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    cols, expected = duckdb_rows(odd, load_sql(name))
    assert df.columns == cols
    assert same_rows(df.collect(), expected)
