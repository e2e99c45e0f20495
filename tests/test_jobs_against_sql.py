"""Every job that SQL can state, compared row for row with its DuckDB statement.

The statements live beside the jobs (``telemetra/plans/sql``) and derive
every layer from the source tables on their own.
"""

from __future__ import annotations

import pytest
from compare import diff_rows, duck_rows, duckdb_over, spark_rows
from conftest import DATA_DIR

from telemetra.plans import jobs, sql

# The statement of the gold freshness check belongs to the report job.
JOB_OF = {"gold_freshness": "freshness_report"}

FOLDERS = [DATA_DIR / "sf0.001"] + ([DATA_DIR / "odd"] if (DATA_DIR / "odd").exists() else [])


@pytest.fixture(scope="module", params=FOLDERS, ids=lambda p: p.name)
def folder(request):
    return request.param


@pytest.mark.parametrize("name", sql.names())
def test_job_equals_statement(spark, folder, name):
    df = getattr(jobs, JOB_OF.get(name, name))(spark, str(folder))
    cols, want = duck_rows(duckdb_over(str(folder)), sql.statement(name))
    assert list(df.columns) == cols
    problems = diff_rows(spark_rows(df), want)
    assert not problems, "\n".join(problems)
