"""Every job that has reference SQL returns exactly what DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from costlens import jobs
from costlens.operators.sql import all_reference_sql
from tests.compare import assert_same_rows, duck_rows

JOB_FOR = {
    "categorize_services": jobs.categorize_services_job,
    "normalize_cost_lines": jobs.normalize_cost_lines_job,
}

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    df = job(spark, tables_dir)
    assert_same_rows(df.collect(), df.columns, duck_rows(tables_dir, SQL[name]))
