"""License phrases against a word-by-word scan, and an edited notice."""

from __future__ import annotations

import random
import re

from firmflow.llm.licenses import NOTICES, PHRASES, scan_licenses


def direct(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def test_phrases_match_a_scan(spark):
    rng = random.Random(7)
    parts = ["under", "the", "MIT", "License.", "Apache", "license,", "Version", "2.0", "CC", "BY-NC", "4.0", "été", "x y", "_"]
    rows = []
    for i in range(300):
        text = [rng.choice(parts) for _ in range(rng.choice([0, 2, 5, 40]))]
        if i % 4 == 0:
            text += rng.choice(["Released under the MIT License.", "under the Apache License, Version 2.0", "CC BY-NC CC BY NC"]).split()
        rows.append((i, rng.choice([" ", "\n", ", "]).join(text), "x"))
    rows += [(900, None, "x"), (901, "", None)]
    got = {r[0]: tuple(r)[1:6] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()}
    assert got == {i: direct(text) for i, text, _ in rows}


def test_edited_notice_and_odd_rows(spark):
    words = NOTICES["gpl"].split()
    words[4:6] = ["alter", "or", "change"]
    rows = [(1, "start " + " ".join(words)), (2, "nothing here at all"), (3, "cc by nc"), (3, "cc by nc"), (None, "under the mit license")]
    got = sorted((r.doc_id or 0, r.n_base, r.labels, round(r.score, 1)) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 1, "mit", 1.0), (1, 0, "gpl", 0.8), (2, 0, "", 0.0), (3, 1, "cc-by-nc", 1.0), (3, 1, "cc-by-nc", 1.0)]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_words_of_a_notice_are_not_the_notice(spark):
    rows = [(1, "use copy modify " * 20), (2, "to use copy modify and or " * 9), *((10 + i, f"so {text} here") for i, text in enumerate(NOTICES.values()))]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("", 0.0), 2: ("", 0.0), **{10 + i: (label, 1.0) for i, label in enumerate(NOTICES)}}
