"""Suffix-tree scores: base score by hand, probabilities that add up to 1, longest suffixes, held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmflow.llm import suffix_tree
from firmflow.llm.suffix_tree import DEPTH, LEAST_GAIN, build_tree, byte_scores, retained_contexts, score_texts


def test_longest_suffix_decides():
    rows = [(0, b"", b"ab "), (1, b"a", b"b"), (2, b"ba", b"a"), (3, b"aba", b" "), (2, b"aa", b"b ")]
    counts = pd.DataFrame([(d, int.from_bytes(c, "big"), s, 10) for d, c, after in rows for s in after], columns=["depth", "context", "symbol", "n"])
    tree, after_of = build_tree(counts), {c: after for _, c, after in rows}

    def chance(context, symbol):
        """Smoothed with the next shorter retained context, down to 256 equal bytes."""
        while context not in after_of:
            context = context[1:]
        after = after_of[context]
        shorter = chance(context[1:], symbol) if context else 1 / 256
        return (10 * (symbol in after) + len(after) * shorter) / (11 * len(after))

    rng = random.Random(1)
    assert all(sum(chance(c, s) for s in range(256)) == pytest.approx(1) for c in after_of)
    texts = [bytes(rng.choice(b"ab z") for _ in range(700)) for _ in range(5)]
    want = [math.log10(chance(text[max(0, i - 3) : i], s)) for text in texts for i, s in enumerate(text)]
    got = byte_scores(tree, np.frombuffer(b"".join(texts), np.uint8), np.arange(6) * 700)
    assert np.allclose(got, want, rtol=1e-9)


def test_every_telling_context_is_retained(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abcdefghijklmnopqrst") for _ in range(7)) for _ in range(6000)})
    after = defaultdict(Counter)
    for text in (f"{w} \n".encode() for w in words):
        for i, s in enumerate(text):
            for d in range(min(i, DEPTH) + 1):
                after[text[i - d : i]][s] += 9
    share = {c: {s: n / a.total() for s, n in a.items()} for c, a in after.items()}
    telling = Counter(len(c) for c, a in after.items() if c and sum(n * math.log(share[c][s] / share[c[1:]][s]) for s, n in a.items()) > LEAST_GAIN)
    assert telling.total() > 20_000
    runs = Counter(int.from_bytes(text[max(0, i - DEPTH) : i + 1], "big") for text in (f"{w} \n".encode() for w in words) for i in range(len(text)))
    tree = retained_contexts(spark.createDataFrame([(run, 9 * n) for run, n in runs.items()], "key long, n long"))
    assert {r.depth: r.n for r in tree.groupBy("depth").agg(F.countDistinct("context").alias("n")).collect()} == {0: 1, **telling}


def test_scores(spark):
    rng = random.Random(2)
    parts = ["the", "ing", "on", "er", "ath", "É"]
    text = lambda: " ".join("".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 6]))) for _ in range(rng.choice([0, 5, 300])))
    rows = [(i, text(), "x") for i in range(300)] + [(400, None, "x"), (401, " \n", "x"), (None, "the the", "x"), (5, "the on", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_texts(docs, F.col("doc_id") < 200).collect()
    words = lambda t: [w for w in "".join(c.lower() if c.isascii() else c for c in t or "").split()]
    train = [words(t) for i, t, _ in rows if i is not None and i < 200]
    count = Counter(w for ws in train for w in ws)
    n, v = sum(count.values()) + len(train), len(count) + 1
    want = sorted((i or 0, len(words(t)) + 1, round(sum(math.log10((c + 1) / (n + v + 1)) for c in [*(count[w] for w in words(t)), len(train)]), 6)) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    held_out = [r for r in got if r.doc_id and 200 <= r.doc_id < 300]
    letters = Counter(b for ws in train for w in ws for b in f"{w} ".encode())
    single = lambda t: sum(math.log10(letters[b] / letters.total()) for w in words(t) for b in f"{w} ".encode())
    assert sum(r.score for r in held_out) > 0.6 * sum(single(t) for i, t, _ in rows if i and 200 <= i < 300)
    assert score_texts(docs, F.lit(False)).where("score >= 0").count() == 0 and score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_lots_of_any_size_score_alike(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdef") for _ in range(rng.choice([2, 5, 9]))) for _ in range(80)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=rng.choice([0, 4, 60])))) for i in range(60)], "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(docs, F.col("doc_id") < 20).collect()}
    want = scores()
    for size in (1, 700):
        monkeypatch.setattr(suffix_tree, "LOT_BYTES", size)
        got = scores()
        assert all(got[i] == pytest.approx(want[i], rel=1e-9) for i in want) and len(got) == len(want)


def test_scores_are_probabilities(spark):
    """All texts of up to eleven words "a", and all short texts of two words, are at most as likely as any text at all."""
    train = ["a"] * 6 + ["b a", ""]
    short = ["a " * n for n in range(12)] + [" ".join(w) for n in range(1, 5) for w in product("ab", repeat=n) if "b" in w]
    scores = score_texts(spark.createDataFrame(list(enumerate(short + train)), "doc_id long, text string"), F.col("doc_id") >= len(short)).collect()
    assert 0.3 < sum(10.0**r.score for r in scores if r.doc_id < len(short)) <= 1
