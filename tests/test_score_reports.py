"""Calibration maps against a direct least-squares search, and AUC differences against all pairs of firms."""

from __future__ import annotations

import math
import random
from statistics import mean, variance

import pytest

from firmflow.plans import score_reports
from firmflow.plans.score_reports import auc_differences, calibrate, calibration_maps, model_auc_differences

SCORES = "comp_id long, model string, lambda double, mtry int, min_node_size int, y int, p double"


def monotone(rows):
    """Fitted value of each distinct score: the largest mean that ends below, over the smallest that starts above."""
    ps = sorted({p for p, _ in rows})
    avg = lambda a, b: mean(y for p, y in rows if a <= p <= b)
    return {p: max(min(avg(a, b) for b in ps if b >= p) for a in ps if a <= p) for p in ps}


def test_calibration(spark, monkeypatch):
    monkeypatch.setattr(score_reports, "ROWS_PER_PART", 20)
    rng = random.Random(4)
    groups = [("A", None, None, None), ("B", 0.1, None, None), ("B", 0.2, None, None)]
    fitted = [(i, *rng.choice(groups), int(rng.random() < p), p) for i, p in enumerate(rng.choice(range(1, 40)) / 40 for _ in range(300))]
    later = [(i, *rng.choice([*groups, ("C", None, 5, 10)]), 0, rng.choice([0.0, 1.0, rng.random(), 0.5])) for i in range(90)] + [(99, *groups[0], 1, math.nan)] * 2
    maps = calibration_maps(spark.createDataFrame([*fitted, (7, *groups[0], 1, math.nan)], SCORES))
    got = calibrate(spark.createDataFrame(later, SCORES), maps).collect()
    assert len(got) == len(later)
    for group in groups:
        fit = monotone([(r[6], r[5]) for r in fitted if r[1:5] == group])
        for r in (r for r in got if r[1:5] == group):
            if math.isnan(r.p):
                assert r.calibrated_p is None
                continue
            low, high = max((p for p in fit if p <= r.p), default=min(fit)), min((p for p in fit if p >= r.p), default=max(fit))
            share = (r.p - low) / (high - low) if low < r.p < high else 0
            assert r.calibrated_p == pytest.approx(fit[low if r.p >= low else high] * (1 - share) + fit[high] * share)
    assert all(r.calibrated_p is None for r in got if r.model == "C")


def test_auc_differences(spark):
    rng = random.Random(6)
    label = {i: int(rng.random() < 0.3) for i in range(60)}
    rows = [(i, m, y, round(min(1.0, max(0.0, rng.gauss(0.4 + y * lift, 0.2))), 1)) for i, y in label.items() for m, lift in (("A", 0.3), ("B", 0.1), ("C", 0)) if rng.random() < 0.9]
    odd = [*rows[:5], (900, "A", 1, 0.5), (900, "B", 0, 0.5), (901, "Z", 1, 0.5), (901, "A", 1, 0.5)]
    got = {(r.model_a, r.model_b): r for r in auc_differences(spark.createDataFrame(rows + odd, "comp_id long, model string, y int, p double")).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C"), ("A", "Z")}
    assert got["A", "Z"].n_pos == 1 and got["A", "Z"].auc_a is None and got["A", "Z"].std_error is None and got["A", "Z"].p_value is None
    score = {(m, i): p for i, m, _, p in rows}
    won = lambda m, i, j: (score[m, i] > score[m, j]) + 0.5 * (score[m, i] == score[m, j])
    for a, b in (("A", "B"), ("A", "C"), ("B", "C")):
        firms = [i for i in label if (a, i) in score and (b, i) in score]
        pos, neg = [i for i in firms if label[i]], [i for i in firms if not label[i]]
        d = lambda i, j: won(a, i, j) - won(b, i, j)
        up, down = [mean(d(i, j) for j in neg) for i in pos], [mean(d(i, j) for i in pos) for j in neg]
        error = math.sqrt(variance(up) / len(pos) + variance(down) / len(neg))
        want = len(pos), len(neg), mean(won(a, i, j) for i in pos for j in neg), mean(won(b, i, j) for i in pos for j in neg), mean(up), error
        assert tuple(got[a, b])[2:8] == pytest.approx(want)
        assert got[a, b].p_value == pytest.approx(math.erfc(abs(mean(up)) / error / math.sqrt(2)))


def test_stored_scores(spark, odd_dir):
    assert model_auc_differences(spark, odd_dir).where("n_pos + n_neg > 0").count() > 0
    rows = score_reports.calibrate_scores(spark, odd_dir)
    assert rows.columns == ["comp_id", "model", "lambda", "mtry", "min_node_size", "y", "p", "calibrated_p"]
    assert rows.where("calibrated_p between 0 and 1").count() > 0
