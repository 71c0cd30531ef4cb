"""Every job that has a DuckDB statement next to it must return the same
rows, at sf0.01 and on the small table copy with nulls and repeats."""

from __future__ import annotations

import pytest

from stagecraft.jobs import file_jobs, order_jobs, reading_jobs, request_jobs, stage_jobs

from .helpers import assert_matches_sql


def _pairs():
    for module in (stage_jobs, order_jobs, reading_jobs, request_jobs, file_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower())
                yield pytest.param(job, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}")


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
