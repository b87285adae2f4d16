"""Hard negatives against all pairs compared one by one. The vectors are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from firmflow.llm import negatives
from firmflow.llm.negatives import hard_negatives, multiply


def plain(rows: list[tuple]) -> set[tuple]:
    """Rows with unique ids; every seventh of them is an anchor."""
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in known:
        if i % 7:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, of) for j, of, w in known if j != i)
        for minus, j, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, k) for s, k, of in scored if of != label and -50 * minus <= -100 * s <= -95 * minus]
            out |= {(i, j, rank, k, -minus, -s) for rank, (s, k) in enumerate(inside[:3], 1)}
    return out


def made_up(n: int, width: int) -> list[tuple]:
    rng = random.Random(width)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        c = centres[rng.randrange(6)]
        # Rounded, so that equal scores occur.
        rows.append((i, rng.choice([1, 1, 1, 2, 3]), [round(x + rng.gauss(0, 0.1), 1) for x in c]))
    return rows


def test_matches_all_pairs(spark):
    rows = made_up(420, 5)
    rows += [(1001, None, [1.0] * 5), (1002, 1, None), (1003, 1, [1.0, None, 1.0, 1.0, 1.0]), (1008, 1, [math.nan] * 5), (1015, 2, [math.inf] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    got = hard_negatives(df, F.col("vec_id") % 7 == 0).collect()
    assert {tuple(r) for r in got} == plain(rows) and len(got) == len(plain(rows)) > 100


def test_tiles_are_merged(monkeypatch):
    """Many small tiles keep the same rows as one large one."""
    rows = made_up(300, 40)
    table = pa.table({"id": [r[0] for r in rows], "row": range(300), "label": [r[1] for r in rows],
                      "vector": pa.array([[math.floor(256 * x) for x in r[2]] for r in rows], pa.list_(pa.int64()))})
    anchors = table.slice(0, 90)
    windows = anchors.append_column("scores", pa.array([[90_000, 50_000][: i % 3] for i in range(90)], pa.list_(pa.int64())))
    results = []
    for size in (1024, 7):
        monkeypatch.setattr(negatives, "TILE_ROWS", size)
        found = negatives._best_positives(5, 40)(anchors, table), negatives._best_negatives(3, 5, 50, 95, 40)(windows, table)
        results.append([sorted(map(tuple, (r.values() for r in t.to_pylist()))) for t in found])
    assert results[0] == results[1] and all(results[0])


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for m, k, n, size in [(1, 1, 1, 9), (70, 65, 131, 1000), (129, 200, 64, 1 << 24), (0, 4, 5, 9)]:
        a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
        assert (multiply(a, b) == a.astype(object) @ b.astype(object)).all() if m else multiply(a, b).shape == (0, n)


def test_odd_rows(spark):
    shape = "vec_id long, label int, embedding array<float>"
    none = spark.createDataFrame([], shape)
    assert hard_negatives(none, F.lit(True)).count() == 0
    # A copy of an anchor is a positive of it; a short vector counts as filled up with zeros.
    rows = [(1, 1, [1.0, 0.0])] * 2 + [(2, 2, [0.75]), (None, 2, [0.75, 0.0]), (3, 2, [])]
    got = hard_negatives(spark.createDataFrame(rows, shape), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 2, 65536, 49152)] * 2
    assert hard_negatives(spark.createDataFrame(rows, shape), F.lit(None).cast("boolean")).count() == 0
