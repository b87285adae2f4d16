"""Model terms, fit reports, tuning and scoring of the next cohort."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmflow.operators import profile
from firmflow.operators.features import BS_NAMES, PL_NAMES, SIGNED_RATIOS, UNIT_RATIOS
from firmflow.operators.panel import finite_only, lag_diff
from firmflow.plans import model_jobs as mj
from firmflow.plans.next_cohort import GrowthModel, score_next_cohort
from firmflow.sources.firm_years import FIRM_YEARS_COLUMNS


def test_sizes_of_the_variable_sets():
    """With 8 industries, 3 regions, 3 location types and 25 flags that vary."""
    flags = [f"{c}_{f}" for c in UNIT_RATIOS for f in ("flag_high", "flag_error")] + [f"{c}_{f}" for c in SIGNED_RATIOS for f in ("flag_low", "flag_high", "flag_zero")]
    varying = ["curr_liab_bs_flag_high", "curr_liab_bs_flag_error"]
    varying += [f for f in flags if f not in varying][:23]
    columns = [*FIRM_YEARS_COLUMNS, *[f"{c}_pl" for c in PL_NAMES], *[f"{c}_bs" for c in BS_NAMES], *varying, *mj.ENG_VARS2, *mj.D1_VARS, *mj.HR_VARS,
               *mj.FIRM_VARS, *mj.SIZE, "total_assets_bs", "sales_mil", "d1_sales_mil_log"]
    levels = {"ind2_cat": ["20", "26", "27", "28", "29", "30", "33", "40"], "m_region_loc": ["Central", "East", "West"], "urban_m": ["1", "2", "3"]}
    terms = {m: mj.expand_terms(items, levels, columns) for m, items in mj.variable_sets(columns).items()}
    assert [len(terms[m]) for m in ("X1", "X2", "X3", "X4", "X5", "LASSO")] == [11, 18, 35, 76, 150, 150]
    assert set(terms["X5"]) == set(terms["LASSO"])
    assert not any("y_on_y" in t or "fast_growth" in t for items in terms.values() for t in items)


def plain_logit(x: np.ndarray, y: np.ndarray) -> tuple[int, bool, int]:
    """Steps, convergence and extreme rows of iteratively reweighted least squares, as GLM software runs it."""
    x = np.column_stack([np.ones(len(y)), x])
    mu = (y + 0.5) / 2
    deviance = lambda m: -2 * np.sum(np.where(y == 1, np.log(m), np.log1p(-m)))
    eta, before = np.log(mu / (1 - mu)), deviance(mu)
    for step in range(1, 26):
        w = mu * (1 - mu)
        root = np.sqrt(w)
        beta = np.linalg.lstsq(x * root[:, None], root * (eta + (y - mu) / w), rcond=None)[0]
        eta = x @ beta
        mu = np.clip(1 / (1 + np.exp(-eta)), 1e-15, 1 - 1e-15)
        now = deviance(mu)
        if abs(now - before) < 1e-8 * (abs(now) + 0.1):
            return step, True, int(np.sum((mu < 1e-6) | (mu > 1 - 1e-6)))
        before = now
    return 25, False, int(np.sum((mu < 1e-6) | (mu > 1 - 1e-6)))


def test_overview_against_numpy(spark):
    rng = np.random.default_rng(7)
    columns = {"a": rng.normal(size=500), "b": rng.integers(0, 5, 500).astype(float), "one_value": np.full(500, 2.5), "empty": np.full(500, np.nan)}
    columns["a"][:50] = np.nan
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    got = {r.column_name: r for r in profile.overview(spark.createDataFrame(rows, list(columns)), list(columns)).collect()}
    assert set(got) == set(columns)
    for name, values in columns.items():
        r, v = got[name], values[~np.isnan(values)]
        assert r.n_unique == len(np.unique(v)) and math.isclose(r.missing_share, 1 - len(v) / 500, abs_tol=1e-12)
        if not len(v):
            assert r[3:] == (None,) * 6
            continue
        assert np.allclose([r["mean"], r.sd, r["min"], r["median"], r["max"]], [v.mean(), v.std(ddof=1), v.min(), np.median(v), v.max()])
        want = np.histogram(v, 10)[0] if v.min() < v.max() else [len(v)] + [0] * 9
        assert r.histogram == list(want)


def test_infinite_numbers_and_gaps(spark):
    rows = [(1, 2010, 1.0), (1, 2011, math.inf), (1, 2012, -math.inf), (1, 2013, math.nan), (2, 2010, 1.0), (2, 2011, 3.0), (2, 2013, 4.0)]
    df = finite_only(spark.createDataFrame(rows, "comp_id long, year int, x double"))
    assert [r.x for r in df.orderBy("comp_id", "year").collect()] == [1.0, None, None, None, 1.0, 3.0, 4.0]
    second = df.where("comp_id = 2")
    lags = [[r.d for r in lag_diff(second, "x", "d", strict_gap=strict).orderBy("year").collect()] for strict in (False, True)]
    assert lags == [[None, 2.0, 1.0], [None, 2.0, None]]


def test_saved_model_is_the_same(spark):
    model = GrowthModel((("(Intercept)", 0.5), ("x", -1.0), ("urban_m=2", 0.25)), mj.SampleStats(("a_flag",), 41.5, None), {"ind2_cat": (), "m_region_loc": (), "urban_m": ("1", "2")})
    assert GrowthModel.load(model.save(spark)) == model
    rows = spark.createDataFrame([(1.0, 2), (1.0, 1), (1.0, 3), (None, 1), (1.0, None)], "x double, urban_m int")
    got = [r[0] for r in rows.select(model.probability(rows)).collect()]
    assert got == [pytest.approx(1 / (1 + math.exp(0.25))), pytest.approx(1 / (1 + math.exp(0.5))), None, None, None]


def test_later_figures_change_no_score(spark, tiny_dir, tmp_path):
    """Figures of 2014 are altered for the test; only the outcome may follow."""
    rows = spark.read.parquet(f"{tiny_dir}/cohort_years.parquet")
    late = F.col("year") == 2014
    rows.withColumn("sales", F.when(late, F.col("sales") * 3 + 5).otherwise(F.col("sales"))).write.parquet(f"{tmp_path}/cohort_years.parquet")
    before, after = ({r.comp_id: r for r in score_next_cohort(spark, d).collect()} for d in (tiny_dir, str(tmp_path)))
    assert {k: (r.p, r.accept) for k, r in before.items()} == {k: (r.p, r.accept) for k, r in after.items()}
    assert {k: r.fast_growth for k, r in before.items()} != {k: r.fast_growth for k, r in after.items()}
