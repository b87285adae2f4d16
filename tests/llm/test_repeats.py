"""Passage removal against a direct scan of all word windows."""

from __future__ import annotations

import hashlib
import random
import re

from firmflow.llm.repeats import remove_repeats, repeat_digest

SCHEMA = "doc_id long, text string, lang string, n_words string"


def direct(rows, span):
    """What is left of each text when windows seen earlier go, by a plain dictionary of windows."""
    seen, out = {}, {}
    for i, text in sorted((r[0], r[1] or "") for r in rows if r[0] is not None):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for k in range(len(words) - span + 1):
            if seen.setdefault(tuple(words[k : k + span]), (i, k)) != (i, k):
                gone.update(range(k, k + span))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_rows(seed: int, n: int):
    """Random words, shared passages, copies, near copies, repeated words, and odd rows."""
    rng = random.Random(seed)
    words = ["a", "bé", "the", "ß　x", "of", "\x1cq"] + [f"w{i}" for i in range(300)]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.choice([0, 3, 20, 80, 300]))]
        if i % 3 == 0:
            at, a = rng.randrange(len(text) + 1), rng.randrange(30)
            text[at:at] = passage[a : a + rng.choice([19, 20, 30, 60])]
        if i % 5 == 0 and rows:
            text = re.findall(r"[^\x20\x09-\x0D]+", rng.choice(rows)[1] or "")
            if text and i % 2:
                text[rng.randrange(len(text))] = "changed"
        if i % 11 == 0:
            text += ["again"] * 45
        rows.append((i * 3, "".join(w + rng.choice([" ", "\n", " \t", "\r\n"]) for w in text), "en", "x"))
    return rows + [(1, None, None, None), (4, "", None, None), (7, " \n ", "en", None)]


def test_matches_direct_scan(spark):
    for seed, n, span in ((1, 60, 20), (2, 40, 6)):
        rows = made_up_rows(seed, n)
        got = {r[0]: tuple(r[1:]) for r in repeat_digest(spark.createDataFrame(rows, SCHEMA).repartition(5), span=span).collect()}
        assert got == direct(rows, span)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, "en", "x"), (1, text, "en", "x"), (1, text, "en", "x"), (2, text + "\nnew  end", None, None), (3, None, "en", "x")]
    out = remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    got = sorted(((r.doc_id or 0), r.text or "", r.n_words, r.n_removed) for r in out.collect())
    assert got == [(0, text, 30, 0), (1, text, 30, 0), (1, text, 30, 0), (2, "new  end", 32, 30), (3, "", 0, 0)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
