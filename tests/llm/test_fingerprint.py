"""Fingerprints: edits by hand, order independence, incremental changes and likeness."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from firmflow.llm.fingerprint import as_string, combined, edited_fingerprints, fingerprint, likeness, without


def test_edits_match_plain_strings(spark):
    rng = random.Random(9)
    line = lambda: "".join(rng.choice("abcdé😀 ") for _ in range(rng.randrange(1, 30)))
    rows = [(i * 7, "\n".join(line() for _ in range(rng.randrange(0, 12))), "x") for i in range(150)] + [(3, None, "x"), (4, "", "x")]
    rows += [(2000, rows[5][1], "x")]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, next string")).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(got) == len(rows)
    for (i, text, _), (_, follower, _) in zip(order, order[1:] + order[:1], strict=True):
        text, follower = text or "", follower or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + follower[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[2000].fingerprint == got[35].fingerprint and len({r.fingerprint for r in got.values()}) > 100


def test_fingerprints_add_up(spark):
    a, b, c = "first line", "second line", "third"
    row = spark.range(1).select(
        *(fingerprint(F.lit(t)).alias(n) for n, t in (("ab", f"{a}\n{b}"), ("ba", f"{b}\n\n{a}"), ("a", a), ("b", b), ("abc", f"{c}\n{a}\n{b}")))
    )
    got = row.select(
        as_string(F.col("ab")) == as_string(F.col("ba")), combined(F.col("a"), F.col("b")) == F.col("ab"),
        without(F.col("ab"), F.col("b")) == F.col("a"), F.col("ab") != F.col("abc"),
        (likeness(F.col("ab"), F.col("abc")) > 0.5) & (likeness(F.col("a"), F.col("b")) < 0.5), likeness(F.col("ab"), F.col("ba")) == 1,
    ).first()
    assert all(got)


def test_odd_rows(spark):
    rows = [(None, "some text", "x"), (1, "one text", "x"), (1, "one text", "x")]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, head string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.near_next) for r in got) == [(0, 9, 0.0), (1, 8, 1.0), (1, 8, 1.0)]
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
