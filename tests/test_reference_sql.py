"""Every job that has reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from metagame.plans import jobs
from metagame.plans.reference import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, dataset, name):
    df = getattr(jobs, name)(spark, dataset)
    cols, expected = duckdb_rows(dataset, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, name)
