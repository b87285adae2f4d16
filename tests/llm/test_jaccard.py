"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from firmflow.llm import jaccard
from firmflow.llm.jaccard import near_duplicates
from firmflow.llm.links import components


def direct(rows, percent=75):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows(seed):
    """Random texts with near copies of growing distance, exact copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("the of and a in to".split()) if rng.random() < 0.3 else f"w{rng.randrange(5000)}"
    line = [word() for _ in range(30)]
    rows = []
    for base in range(45):
        text = [word() for _ in range(rng.choice([1, 4, 5, 9, 40, 60, 70, 90, 110, 400]))]
        if base % 3 == 0:
            text += line
        for copy in range(rng.choice([1, 1, 3, 12])):
            new = list(text)
            for _ in range(int(len(text) * rng.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                new[rng.randrange(len(new))] = word()
            if copy % 3 == 1:
                new = new[: int(len(new) * rng.choice([0.8, 0.9]))] or new
            rows.append((rng.randrange(1 << 40), (" " if copy % 2 else "\n").join(new).upper() if copy % 4 == 2 else " ".join(new)))
    return rows + [(-5, ""), (-4, None), (-3, " \t")]


def test_matches_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
        assert got == direct(rows)


def test_distant_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Copies of a missing text, all a little too different to link, and two that do."""
    compared, linked = [], jaccard._linked

    def counted(pairs, sets, percent):
        compared.append(pairs.distinct().count())
        return linked(pairs, sets, percent)

    monkeypatch.setattr(jaccard, "_linked", counted)
    rng = random.Random(5)
    rows = []
    for copy in range(60):
        text = [f"w{k}" for k in range(400)]
        for at in rng.sample(range(0, 400, 10), 18):
            text[at] = f"own{copy}x{at}"
        rows.append((copy, " ".join(text)))
    rows.append((60, rows[30][1].replace("w201 ", "other ")))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == direct(rows) and got[60][1] == 30
    assert sum(compared) <= 4 * len(rows)


def test_distant_copies_meet_in_few_ngrams(spark, monkeypatch):
    """Groups of distant copies neither make a row for every pair and shared n-gram, nor lose the links between their components."""
    met, across = [], jaccard._across

    def counted(matchable, percent):
        pairs = across(matchable, percent)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "_across", counted)
    rng = random.Random(8)
    rows = []
    for copy in range(50):
        text = [f"w{k}" for k in range(300)]
        for at in rng.sample(range(0, 300, 10), 10 if copy % 10 else 2):
            text[at] = f"own{copy}x{at}"
        rows.append((copy, " ".join(text)))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == direct(rows)
    assert met[0] <= 4 * len(rows)


def test_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(7, text, "x"), (7, text, "x"), (9, text.upper(), "y"), (None, text, "z"), (3, "other words", None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, gram string"))
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got.collect()) == [(0, 4, None), (3, 1, 3), (7, 4, 7), (7, 4, 7), (9, 4, 7)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, k) for k in range(2, 30)] + [(500, 400), (400, 450), (3, 3)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 1 for k in range(1, 30)}, 400: 400, 450: 400, 500: 400}
