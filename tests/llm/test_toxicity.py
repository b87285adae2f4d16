"""Toxic passage search against all segments, and held-out accuracy on planted insults."""

from __future__ import annotations

import random
import time

import numpy as np

from firmflow.llm.toxicity import best_segments, fit_toxicity, score_toxicity, without_toxic


def test_best_segment_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 40)
        scores = [rng.choice([-0.02, -0.02, -2.0, 1.5, 3.0]) for _ in range(n)]
        at = np.array([i for i, s in enumerate(scores) if s != -0.02], int)
        found = best_segments(at, np.array([scores[i] for i in at]))
        best = max(sum(scores[i:j]) for i in range(n) for j in range(i + 1, n + 1))
        assert (found[0][0] if found else 0) == (round(best, 9) if best > 0 else 0) or abs(found[0][0] - best) < 1e-9
        for score, i, j in found:
            assert abs(score - sum(scores[i : j + 1])) < 1e-9
        spans = sorted((i, j) for _, i, j in found)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_time_grows_with_the_length():
    scores = np.tile([3.0, -3.1], 50_000)
    start = time.process_time()
    assert len(best_segments(np.arange(len(scores)), scores)) == 50_000
    assert len(best_segments(np.arange(len(scores)), -scores[::-1])) >= 1
    assert time.process_time() - start < 3


def test_learns_planted_insults(spark):
    """Insults made up for the test mark toxic texts; one label in twenty is wrong."""
    rng = random.Random(5)
    plain, bad = [f"w{i}" for i in range(400)], ["blorg", "snerf", "quib"]
    docs, labels = [], []
    for i in range(2000):
        text, toxic = [rng.choice(plain) for _ in range(rng.choice([5, 60, 300]))], i % 8 == 0
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(bad).upper() + ",")
        docs.append((i, " ".join(text), "x"))
        if i % 2 == 0:
            labels.append((i, int(toxic != (rng.random() < 0.05))))
    docs += [(5000, None, None), (5001, "", None), (None, "BLORG snerf", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    known = spark.createDataFrame([*labels, (7, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(frame, known)
    got = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got.values())
    wrong = [i for i in range(1, 2000) if (got[i].score >= 0.5) != (i % 8 == 0)]
    assert len(wrong) < 20
    assert got[5000].score == got[5001].score < 0.5 and got[5000].first_word is None
    assert got[None].score > 0.5
    # Rows without an id, or with that of a toxic text, are judged by their own text.
    rows = spark.createDataFrame([(None, "x", "BLORG snerf quib"), (None, "y", "w1 w2"), (8, "x", "w1"), (8, None, "blorg snerf quib"), (9, "z", None)], "doc_id long, score string, text string")
    assert sorted(r.text or "" for r in without_toxic(rows, model).collect()) == ["", "w1", "w1 w2"]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), none)).count() == 0
