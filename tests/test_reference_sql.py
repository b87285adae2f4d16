"""Every job with a reference SQL constant returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from firmflow.plans import coef_jobs, cohort_reports, feature_jobs, growth_jobs, load_jobs, panel_jobs, profile_jobs, score_jobs
from tests.rowcompare import assert_same_rows, run_duckdb

MODULES = (load_jobs, panel_jobs, growth_jobs, feature_jobs, profile_jobs, coef_jobs, score_jobs, cohort_reports)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=job.__name__))
    return out


PAIRS = _pairs()


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job,sql", PAIRS)
def test_tiny_tables(spark, tiny_dir, job, sql):
    assert_same_rows(job(spark, tiny_dir), run_duckdb(sql, tiny_dir))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), run_duckdb(sql, odd_dir))
