"""Merges into a keyed table after an interruption, and class metrics of constant scores."""

from __future__ import annotations

import os

from firmflow.operators.evaluate import class_metrics


def test_constant_scores_reach_their_mean(spark):
    scores = spark.createDataFrame([("a", 0.1, y) for y in (1, 0, 1)], "model string, p double, y int")
    row = class_metrics(scores, ["model"]).where("cut = 'mean_p'").first()
    assert row.threshold == 0.1 and row.sensitivity == 1.0
