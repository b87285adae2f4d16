"""Hand-built edge rows for the operators: unknown conditions, ties, gaps, bin edges, one-class groups."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmflow.functions.nullsafe import clamp, flag, if_known, in_levels, safe_ratio
from firmflow.operators import evaluate as ev
from firmflow.operators import features as feat
from firmflow.operators import panel as pn
from firmflow.operators import profile as prof
from firmflow.operators.ranks import count_values, quantile, running_totals
from firmflow.plans import panel_jobs


def test_if_known_keeps_unknown_conditions_null(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False), (3.0, None)], "x double, c boolean")
    out = df.select(if_known(F.col("c"), F.lit(1), F.lit(0)).alias("v")).collect()
    assert [r.v for r in out] == [1, 0, None]


def test_clamp_flag_ratio_and_levels(spark):
    df = spark.createDataFrame([(-3.0, 0.0, "East"), (0.5, 2.0, "east"), (None, 4.0, "West ")], "x double, d double, g string")
    rows = df.select(
        clamp("x", -1.0, 1.0).alias("c"), flag(F.col("x") > 0).alias("f"), safe_ratio("d", "x").alias("r"),
        in_levels("g", ["Central", "East", "West"]).alias("lv"),
    ).collect()
    assert [r.c for r in rows] == [-1.0, 0.5, None]
    assert [r.f for r in rows] == [0, 1, None]
    assert rows[0].r == 0.0 and rows[1].r == 4.0 and rows[2].r is None
    assert [r.lv for r in rows] == ["East", None, None]


def test_latest_filing_wins_with_nan_and_ties(spark):
    t = dt.datetime(2013, 3, 1)
    later = dt.datetime(2013, 5, 1)
    rows = [
        (1, 2012, t, 10.0, "a"),
        (1, 2012, later, float("nan"), "b"),  # NaN sales counts as missing
        (1, 2012, later, 5.0, "c"),  # same filing time, greater sales wins
        (2, 2012, t, None, "d"),
        (2, 2012, t, None, "d"),  # exact repeat collapses
    ]
    df = spark.createDataFrame(rows, "comp_id long, year int, filed_at timestamp, sales double, tag string")
    out = {(r.comp_id, r.year): r for r in pn.current_panel(df).collect()}
    assert out[(1, 2012)].tag == "c" and out[(1, 2012)].sales == 5.0
    assert out[(2, 2012)].tag == "d"
    assert pn.current_panel(pn.current_panel(df)).count() == 2


def test_duplicate_keys_counts_distinct_rows(spark):
    t = dt.datetime(2013, 3, 1)
    rows = [(1, 2012, t, 10.0), (1, 2012, t, 10.0), (1, 2012, t, float("nan")), (2, 2012, t, 1.0)]
    df = spark.createDataFrame(rows, "comp_id long, year int, filed_at timestamp, sales double")
    (r,) = pn.duplicate_keys(df).collect()
    assert (r.comp_id, r.n_rows, r.n_distinct, r.sales_values) == (1, 3, 2, 1)


def test_lag_uses_previous_reported_year_across_gaps(spark):
    df = spark.createDataFrame([(1, 2011, 1.0), (1, 2013, 4.0), (1, 2014, None), (2, 2012, 2.0)], "comp_id long, year int, v double")
    out = {(r.comp_id, r.year): r for r in pn.lag_diff(df, "v", "d", prev_period="prev").collect()}
    assert out[(1, 2013)].prev == 2011 and out[(1, 2013)].d == 3.0
    assert out[(1, 2014)].d is None and out[(2, 2012)].prev is None


def test_period_change_zero_and_negative_base(spark):
    df = spark.createDataFrame(
        [(1, 2012, 0.0), (1, 2013, 5.0), (2, 2012, -2.0), (2, 2013, 2.0), (3, 2012, 1.0)], "comp_id long, year int, sales double"
    )
    out = {r.comp_id: r for r in pn.period_change(df, ["sales"], 2012, 2013).collect()}
    assert out[1].change is None
    assert out[2].change == -2.0
    assert 3 not in out


def test_densify_marks_missing_years(spark):
    df = spark.createDataFrame([(1, 2011, 1.0), (1, 2013, None), (2, 2012, 2.0)], "comp_id long, year int, sales double")
    rows = {(r.comp_id, r.year): (r.present, r.sales) for r in pn.densify(df).collect()}
    assert len(rows) == 6
    assert rows[(1, 2012)] == (False, None) and rows[(1, 2013)] == (True, None)


def test_age_and_new_rule_order(spark):
    df = spark.createDataFrame(
        [(2012, 2012, 0, 0.5), (2012, 2000, 1, 0.5), (2012, 2000, None, 0.5), (2012, None, 0, 0.5), (2012, 2000, 0, None)],
        "year int, founded_year int, balsheet_notfullyear int, d1 double",
    )
    rows = feat.age_and_new(df, d1="d1").select("age", "new", "d1").collect()
    assert [(r.age, r.new, r.d1) for r in rows] == [(0, 1, 0.0), (12, 1, 0.0), (12, 1, 0.0), (None, 1, 0.0), (12, 1, 0.0)]


def test_asset_flag_null_only_overruled_by_negative(spark):
    df = spark.createDataFrame([(-1.0, None, 2.0), (None, 1.0, 2.0), (1.0, 1.0, 0.0)], "intang_assets double, curr_assets double, fixed_assets double")
    rows = feat.asset_features(df).collect()
    assert [r.flag_asset_problem for r in rows] == [1, None, 0]
    assert rows[0].intang_assets == 0.0 and rows[0].total_assets_bs is None and rows[2].total_assets_bs == 2.0


def test_industry_collapse_branches(spark):
    df = spark.createDataFrame([(v,) for v in (57, 25, 40, 31, None, 33, 55, 26)], "ind2 int")
    got = [r[0] for r in df.select(feat.collapse_industry("ind2")).collect()]
    assert got == [60, 20, 40, 30, 99, 33, 55, 26]


def _scores(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    # Made-up scores: two ordinary groups with ties across bucket edges, a one-class group, a reversed group.
    for g in range(2):
        for i in range(300):
            p = rnd.choice([0.0, 1.0, 0.1, 0.3, 0.7, 0.15, rnd.random(), round(rnd.random(), 2), 511 / 1024, 512 / 1024])
            rows.append(("M", None, None, None, g + 1, int(rnd.random() < p * 0.8 + 0.1), p))
    rows += [("M", None, None, None, 3, 1, rnd.random()) for _ in range(20)]
    rows += [("R", 0.1, None, None, None, y, 1.0 - 0.5 * y) for y in (0, 1, 0, 1, 1)]
    return rows


SCHEMA = "model string, lambda double, mtry int, min_node_size int, fold int, y int, p double"


def _brute_auc(rows):
    pos = [p for *_, y, p in rows if y == 1]
    neg = [p for *_, y, p in rows if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return won / (len(pos) * len(neg))


def _groups(rows):
    key = lambda r: r[:5]
    return {k: list(v) for k, v in itertools.groupby(sorted(rows, key=lambda r: tuple(str(x) for x in key(r))), key=key)}


def test_auc_matches_brute_force_pairs(spark):
    rows = _scores()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r[:5]): r.auc for r in ev.auc(df).collect()}
    for k, grp in _groups(rows).items():
        want = _brute_auc(grp)
        assert (got[k] is None) == (want is None)
        if want is not None:
            assert math.isclose(got[k], want, rel_tol=1e-12)


def test_roc_points_match_naive_counts_and_trapezoid(spark):
    rows = _scores(11)
    df = spark.createDataFrame(rows, SCHEMA)
    roc = ev.roc_points(df).collect()
    by_group = {}
    for r in roc:
        by_group.setdefault(tuple(r[:5]), []).append(r)
    aucs = {tuple(r[:5]): r.auc for r in ev.auc(df).collect()}
    for k, grp in _groups(rows).items():
        pts = sorted(by_group[k], key=lambda r: r.threshold)
        assert len(pts) == len({p for *_, p in grp}) + 1
        for r in pts:
            tp = sum(1 for *_, y, p in grp if y == 1 and p >= r.threshold)
            fp = sum(1 for *_, y, p in grp if y == 0 and p >= r.threshold)
            assert (r.tp, r.fp) == (tp, fp)
        if aucs[k] is not None:
            fpr = [1 - r.specificity for r in pts]
            tpr = [r.sensitivity for r in pts]
            area = sum((fpr[i] - fpr[i + 1]) * (tpr[i] + tpr[i + 1]) / 2 for i in range(len(pts) - 1))
            assert math.isclose(area, aucs[k], rel_tol=1e-9)


def test_ladder_is_independent_of_slice_count(spark):
    df = spark.createDataFrame(_scores(3), SCHEMA)
    a = sorted(tuple(r) for r in ev.score_ladder(df, slices=1).collect())
    b = sorted(tuple(r) for r in ev.score_ladder(df, slices=37).collect())
    assert [tuple(str(x) for x in r) for r in a] == [tuple(str(x) for x in r) for r in b]


def test_sweep_and_calibration_on_edges(spark):
    rows = [("M", None, None, None, 1, y, p) for y, p in [(1, 0.15), (0, 0.3), (1, 0.7), (0, 0.0), (1, 1.0), (0, 0.1)]]
    df = spark.createDataFrame(rows, SCHEMA)
    sweep = {r.threshold: r for r in ev.threshold_sweep(df, ev.fixed_thresholds()).collect()}
    assert sweep[0.15].tp == 3 and sweep[0.3].fp == 1 and sweep[0.1].fp == 2
    cal = {r.bin: r.n for r in ev.calibration(df).collect()}
    assert cal[1] == 2 and cal[2] == 1 and cal[3] == 1 and cal[7] == 1 and cal[10] == 1 and sum(cal.values()) == 6


def test_best_threshold_ties_take_smallest(spark):
    rows = [("M", None, None, None, 1, y, p) for y, p in [(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4)]]
    df = spark.createDataFrame(rows, SCHEMA)
    (r,) = ev.youden_threshold(df).collect()
    curve = ev.roc_points(df).collect()
    best = max(c.sensitivity + c.specificity for c in curve)
    smallest = min(c.threshold for c in curve if c.sensitivity + c.specificity == best)
    assert r.threshold == smallest
    marks = [c for c in ev.loss_curve(df).collect() if c.is_min]
    assert len(marks) == 1


def _data(spark, n=400, seed=3):
    rnd = np.random.default_rng(seed)
    x1 = rnd.normal(size=n)
    x2 = rnd.normal(size=n) * 1e6
    eta = -0.5 + 1.2 * x1 + 0.6e-6 * x2
    y = (rnd.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(float(a), float(b), float(2 * a), 1.0, int(c)) for a, b, c in zip(x1, x2, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, k double, y int"), np.column_stack([x1, x2]), y


def test_approximate_profiles_stay_in_bounds(spark):
    rnd = random.Random(1)
    vals = [(rnd.randint(0, 5000), rnd.choice(["a", "b"]), float(i)) for i in range(5000)]
    df = spark.createDataFrame(vals, "a int, b string, c double")
    got = {r.column_name: r.approx_distinct for r in prof.approx_distincts(df).collect()}
    exact = {"a": len({v[0] for v in vals}), "b": 2, "c": 5000}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    assert got["b"] == 2
    q = prof.approx_quantiles(df.withColumn("g", F.lit(1)), ["g"], "c", [0.01, 0.5, 0.99]).collect()
    for r in q:
        rank = r.value + 1
        assert abs(rank - r.q * r.n) <= 0.001 * r.n + 1


@pytest.mark.parametrize("rows", [[(1, "x"), (2, "y"), (3, None)]])
def test_frequencies_skip_nulls(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string")
    got = {(r.column_name, r.value): r.n for r in prof.frequencies(df, ["a", "b"]).collect()}
    assert got == {("a", "1"): 1, ("a", "2"): 1, ("a", "3"): 1, ("b", "x"): 1, ("b", "y"): 1}


def test_thresholds_of_exactly_tied_cuts(spark):
    """2/3 + 3/6 = 1/3 + 5/6, but the first sum is smaller in doubles."""
    ordered = [1, 0, 0, 0, 1, 0, 0, 1, 0]
    rows = [("M", None, None, None, 1, y, (i + 1) / 64) for i, y in enumerate(ordered)]
    (r,) = ev.youden_threshold(spark.createDataFrame(rows, SCHEMA)).collect()
    n_pos, n_neg = sum(ordered), len(ordered) - sum(ordered)

    def gain(cut):
        return Fraction(sum(ordered[cut:]), n_pos) + Fraction(ordered[:cut].count(0), n_neg)

    best = max(gain(c) for c in range(len(ordered) + 1))
    first = min(c for c in range(len(ordered) + 1) if gain(c) == best)
    assert r.threshold == (-math.inf if first == 0 else (first / 64 + (first + 1) / 64) / 2)


def test_crowded_scores_keep_their_ranks(spark):
    """All scores below 0.001, spread over many slices."""
    rows = [("M", None, None, None, 1, i % 3 == 0, i / 1e6) for i in range(1, 400)]
    df = spark.createDataFrame([(*r[:5], int(r[5]), r[6]) for r in rows], SCHEMA)
    lad = ev.score_ladder(df, slices=16).orderBy("p").collect()
    assert [r.pos_ge + r.neg_ge for r in lad] == list(range(399, 0, -1))
    assert [r.prev_p for r in lad] == [None, *[r.p for r in lad[:-1]]]


def test_quantiles_from_running_totals(spark):
    values = [5.0, 1.0, 1.0, 9.0, 2.0, 2.0, 2.0, 7.0, None]
    df = spark.createDataFrame([(g, v) for g in ("a", None) for v in values] + [("empty", None)], "g string, v double")
    counted = count_values(df, ["g"], "v", {"n": F.count(F.lit(1))}, slices=5)
    got = running_totals(counted, ["g"], ["n"]).groupBy("g").agg(*[quantile(q).alias(f"q{int(q * 100)}") for q in (0, 0.3, 0.5, 1)])
    assert {r.g: tuple(round(x, 9) for x in r[1:]) for r in got.collect()} == {g: (1.0, 2.0, 2.0, 9.0) for g in ("a", None)}


def test_panel_jobs_read_only_their_columns(spark, tiny_dir):
    plan = panel_jobs.lag_log_growth(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    (schema,) = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert {c.split(":")[0] for c in schema.split(",")} == {"comp_id", "year", "filed_at", "sales"}
