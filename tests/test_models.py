"""Model fitting checked against brute force: shared-pass fits, tree reduction, scoring, OLS and logit jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from firmflow.plans import model_jobs as mj
from firmflow.plans.panel_jobs import load_panel
from firmflow.plans.study import study_rows


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return h


def t_two_sided(t: float, dof: int) -> float:
    """P(|T| > |t|) for Student's t with ``dof`` degrees of freedom."""
    x = dof / (dof + t * t)
    a, b = dof / 2.0, 0.5
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) if 0 < x < 1 else 0.0
    if x == 1.0:
        return 1.0
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def _folded(spark, n=400, seed=3):
    rnd = np.random.default_rng(seed)
    x1, x2 = rnd.normal(size=n), rnd.normal(size=n)
    eta = -0.3 + 0.9 * x1 - 0.5 * x2
    y = (rnd.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    fold = rnd.integers(1, 4, size=n)
    rows = [(i, float(a), float(b) if i % 37 else None, int(c), int(f)) for i, (a, b, c, f) in enumerate(zip(x1, x2, y, fold))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y int, fold int")


def test_ols_size_check_matches_normal_equations(spark, tiny_dir):
    got = {r.term: r for r in mj.ols_size_check(spark, tiny_dir).collect()}
    rows = study_rows(load_panel(spark, tiny_dir)).select("fast_growth", "sales").collect()
    y = np.array([float(r.fast_growth) for r in rows])
    x = np.log(np.array([r.sales for r in rows]) / 1e6)
    xx = np.column_stack([np.ones(len(y)), x, x * x])
    beta, *_ = np.linalg.lstsq(xx, y, rcond=None)
    resid = y - xx @ beta
    dof = len(y) - 3
    se = np.sqrt(np.diag(np.linalg.inv(xx.T @ xx)) * (resid @ resid) / dof)
    r2 = 1 - (resid @ resid) / np.sum((y - y.mean()) ** 2)
    for i, term in enumerate(["intercept", "sales_mil_log", "sales_mil_log_sq"]):
        assert math.isclose(got[term].coef, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-6)
        assert math.isclose(got[term].r2, r2, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(got[term].p_value, t_two_sided(beta[i] / se[i], dof), abs_tol=1e-6)


@pytest.mark.parametrize("levels", [1001])
def test_factor_with_too_many_levels_is_refused(spark, levels):
    df = spark.range(levels).select(F.col("id").cast("int").alias("ind2_cat"))
    with pytest.raises(ValueError):
        mj.factor_levels_of(df, ["ind2_cat"], max_levels=1000)
