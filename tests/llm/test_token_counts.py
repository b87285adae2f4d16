"""Section token counts add up to whole-text counts and follow the border rule."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from firmflow.llm import token_counts
from firmflow.llm.token_counts import _encoding, allocate, section_tokens


def test_allocation_rules():
    tokens, sections = np.array([3, 7, 8, 12]), np.array([1, 6, 12])
    assert allocate(tokens, sections, "first").tolist() == [1, 1, 2]
    assert allocate(tokens, sections, "most").tolist() == [0, 2, 2]


def test_sums_equal_whole_text(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(8)
    words = ["the", "été", "naïve", "😀", "x1", "  ", "\n", "\n\n", "don't", ",", "straße"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 9, 200]))), "s") for i in range(80)] + [(900, None, "s"), (901, "", "s"), (None, "a\nb", "s")]
    with open(path, "rb") as f:
        encoding, _ = _encoding(f.read())
    assert all(encoding.encode_ordinary(t) == [x for p in cut(t, monkeypatch) for x in encoding.encode_ordinary(p)] for _, t, _ in rows if t)
    frame = spark.createDataFrame(rows, "doc_id long, text string, section string")
    for rule in ("first", "most"):
        got = {}
        for r in section_tokens(frame, path, rule=rule).collect():
            got.setdefault(r.doc_id, []).append((r.section, r.n_bytes, r.n_tokens))
        for i, text, _ in rows:
            assert sum(n for _, _, n in got[i]) == len(encoding.encode_ordinary(text or ""))
            assert [b for _, b, _ in sorted(got[i])] == [len(s.encode()) for s in (text or "").splitlines(True) or [""]]
    with pytest.raises(ValueError):
        section_tokens(frame, path, rule="half")


def cut(text, monkeypatch):
    monkeypatch.setattr(token_counts, "CUT_CHARS", 20)
    return list(token_counts._parts(text))
