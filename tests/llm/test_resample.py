"""Resampling against a plain restatement: texts of all n-grams, one list, one sort. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from firmflow.llm.resample import importance_resample, shift


def features(text: str | None) -> tuple[list[str], int]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def plain(docs: list[tuple], target: list[str | None], percent: int) -> dict:
    s = Counter(crc32(f.encode()) % 10000 for _, text in docs for f in features(text)[0])
    t = Counter(crc32(f.encode()) % 10000 for text in target for f in features(text)[0])
    S, T = float(s.total()), float(t.total())
    gain = {b: math.floor(1000 * math.log((t[b] + 1.0) * (S + 10000) / ((s[b] + 1.0) * (T + 10000)))) for b in range(10000)}
    rows = {}
    for i, text in docs:
        found, n_words = features(text)
        weight = sum(gain[crc32(f.encode()) % 10000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((-r[3], i) for i, r in rows.items() if r[0] >= 20)
    for place, (_, i) in enumerate(long[: math.floor(percent * len(long) / 100)], 1):
        rows[i][4] = place
    return {i: tuple(r) for i, r in rows.items()}


def test_matches_plain_restatement(spark):
    rng = random.Random(2)
    words = ["Apple", "pear", "x" * 300, "été", "ÀB", "9", "plum", "中文", "Fig"]
    text = lambda most: "".join(rng.choice(words) + rng.choice([" ", ", ", "-\n", "\x00"]) for _ in range(rng.randrange(most)))
    docs = [(i * 3, text(60)) for i in range(400)] + [(5, None), (7, ""), (8, "!?"), (10, "fig plum " * 30_000)]
    docs += [(2000 + i, " ".join(rng.choices(words, k=i % 40))) for i in range(90)]
    target = [text(40) for _ in range(9)] + [None]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, weight int").repartition(5)
    got = importance_resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(docs, target, 25)


def test_shifted_crcs_cancel():
    for a, b in [(b"some", b" words"), (b"", b"x"), (b"x", b""), (b"y" * 99, b"z" * 70_000)]:
        moved = int(shift(np.array([crc32(a)], np.uint32), np.array([len(b)]))[0])
        assert moved ^ crc32(b) == crc32(a + b)


def test_odd_rows(spark):
    long = "one two three four five " * 6
    rows = [(None, long)] * 3 + [(1, long)] * 3 + [(2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = importance_resample(docs, none, percent=50).collect()
    assert len(got) == 8 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert importance_resample(docs.limit(0), none).count() == 0
