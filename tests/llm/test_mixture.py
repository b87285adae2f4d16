"""Source targets against step-by-step resharing; exact totals and fair shards of the mix."""

from __future__ import annotations

import random

import pytest

from firmflow.llm.mixture import deal_blocks, mix_sources, plan_mixture, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def reshared(sizes):
    """Targets by handing the excess over twice a source's size to the others, again and again."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        unit = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: 2 * sizes[s] for s in rest if weight[s] * unit >= 2 * sizes[s]}
        if not over:
            return {**full, **{s: weight[s] * unit for s in rest}}
        full |= over


def made_up_rows():
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 30, 200, 900])), rng.choice(["a", "b", "hot", "hot", "hot", None, "é", "Z"]), None) for i in range(600)]
    return rows + [(1000, None, "a", None), (1001, "only one here", "rare", None), (1002, " \n", "empty", None), (None, "x y", "a", None), (5, rows[5][1], "b", None)]


def test_targets_and_takings(spark):
    rows = made_up_rows()
    got = plan_mixture(spark.createDataFrame(rows, SCHEMA)).join(spark.createDataFrame(rows, SCHEMA).select("doc_id", "source").distinct(), "doc_id").collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, taken = reshared(sizes), {}
    plan = plan_mixture(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(plan) == len(rows)
    for r in got:
        assert r.taken <= 2 * r.size
        if r.doc_id != 5:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source in set(sizes) - {"a", "b", rows[5][2]}:  # the repeated and the null id
        assert abs(taken[source] - want[source]) <= 1
    assert sum(r.taken for r in plan) == pytest.approx(1.5 * sum(sizes.values()), abs=len(sizes))
    assert sorted(map(str, plan)) == sorted(map(str, plan_mixture(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()))


def test_mixed_rows_hold_the_taken_words(spark):
    docs = spark.createDataFrame([r for r in made_up_rows() if r[0] not in (None, 5)], SCHEMA)
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "shard"]
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in plan_mixture(docs).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids_are_mixed_in(spark):
    rows = [(None if i % 3 == 0 else i // 2, f"t{i} " + "word " * (i % 50), "ab"[i % 2], None) for i in range(900)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * sum(len(text.split()) for _, text, *_ in rows), abs=2)
    found = {r.text.split()[0]: r.doc_id for r in mixed}
    assert all(found[f"t{i}"] == rows[i][0] for i in range(0, 900, 2))  # this source is taken whole
    assert any(r.doc_id is None and r.source == "b" for r in mixed)


def test_tree_keeps_totals_and_halves_fairly(spark):
    quotas = spark.createDataFrame([(0, 4000), (1, 100), (2, 1), (3, 0)], "number int, blocks long")
    got = deal_blocks(quotas, levels=3).collect()
    for number, blocks in ((0, 4000), (1, 100), (2, 1), (3, 0)):
        assert sum(r.dealt for r in got if r.number == number) == blocks
    shards = {s: [r.dealt for r in got if r.shard == s] for s in range(8)}
    assert all(abs(sum(s) - 4101 / 8) <= 1 and abs(s[1] - 12.5) < 14 for s in shards.values())
    assert len({s[1] for s in shards.values()}) > 2
