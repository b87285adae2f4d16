"""Benchmark passages planted in texts, whole, cut and with replaced words."""

from __future__ import annotations

import random

import numpy as np

from firmflow.llm.decontaminate import LEAST_SAME, find_overlaps, longest_alike, remove_contaminated


def test_longest_alike_is_the_best_of_all():
    rng = random.Random(2)
    for _ in range(300):
        same = np.array([rng.random() < 0.7 for _ in range(rng.randrange(0, 25))], bool)
        spans = [(i, j) for i in range(len(same)) for j in range(i + 1, len(same) + 1) if same[i:j].mean() >= LEAST_SAME - 1e-9]
        start, stop, equal = longest_alike(same)
        assert equal == max((int(same[i:j].sum()) for i, j in spans), default=0)
        assert equal == same[start:stop].sum()


def test_finds_planted_passages(spark):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {k: [word() for _ in range(30)] for k in range(6)}
    items |= {10: [word() for _ in range(9)], 11: ["tiny", "item"]}
    docs, planted = [], set()
    for i in range(120):
        text = [word() for _ in range(rng.choice([0, 20, 200]))]
        if i % 3 == 0:
            k = rng.choice([0, 1, 2, 3, 4, 5, 10])
            part = list(items[k]) if i % 2 or k == 10 else items[k][5:25]
            if len(part) > 10:
                for j in range(rng.randrange(7), len(part), 9):
                    part[j] = "replaced"
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
            planted.add((i, k))
        docs.append((i, ", ".join(text).upper() if i % 5 == 0 else " ".join(text), "x"))
    docs += [(500, None, None), (501, "", None), (None, " ".join(items[0]), None), (3, docs[3][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item string")
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(None, "a"), (20, None)], "item_id long, text string")
    got = find_overlaps(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted and len(got) == len(planted)
    left = remove_contaminated(frame, bench)
    assert left.columns == frame.columns
    assert left.count() == len(docs) - len(planted) - 1
    assert find_overlaps(frame, bench.limit(0)).count() == find_overlaps(frame.limit(0), bench).count() == 0


def test_short_items_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    items = {n: [f"i{n}x{j}" for j in range(n)] for n in (1, 2, 7, 8, 12, 13, 15, 16)}
    docs, want = [], set()
    for n, item in items.items():
        replaced = [*item[: n // 2], "replaced", *item[n // 2 + 1 :]]
        docs += [(n, " ".join(words[:20] + item + words[20:] + item)), (100 + n, " ".join(words[:9] + replaced + words[9:])), (200 + n, " ".join(item[: n // 2]))]
        want |= {(n, n, 20, n)} | ({(100 + n, n, 9, n - 1)} if n >= 8 else set())
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()] + [(0, "")], "item_id long, text string")
    got = find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.equal_words) for r in got) == sorted(want)
