"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with vertical partitioning.

Sets of hashed n-grams are compared in a global order. Documents with equal
sets form one class, of which only the smallest id goes on.

- **Candidates.** Sets of up to ``WHOLE`` n-grams are compared whole: two sets
  above the threshold share an n-gram that is among the rarest quarter of
  both, and sets of equal size one among the rarest seventh. Of larger sets the
  ``SKETCH`` smallest hashes are compared. At or above the threshold two sets
  share at least ``SHARED`` of them (the chance to share fewer is below 1e-10
  for a pair right at 0.75 and far smaller above it), so they share one of the
  rarest ``SKETCH - SHARED + 1``. Frequent n-grams thus bring no unrelated
  documents together. Sizes around the limit take part in both comparisons.
- **Counting.** The hash order is cut into ``FRAGMENTS`` ranges. Every pair
  counts its overlap range by range, in separate rows, and the sums decide.
- **Groups of copies.** First each document is compared with the most typical
  one that shares a rare n-gram: that with fewest n-grams of its own, such as
  the text the others were copied from. Only documents still in different
  components are then compared with each other, so a group of thousands of
  near copies costs a few comparisons each, not all pairs.
- **Distant copies.** Copies of one text that differ too much to link share most
  rare n-grams all the same. What a set can share with another component is
  limited by those of its n-grams that occur in any other one. Few of them may
  be missing in a partner, so a pair that links meets in one of the rarest few,
  at a place that limits the partner's size. The numbers in ``BUCKETS`` hash
  buckets rule out most other pairs without a look at the sets. Neither drops a
  pair that links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmflow.llm.links import components
from firmflow.llm.tables import settled
from firmflow.llm.words import U64, Block, blocks, mix, span_hash

NGRAM = 5
PERCENT = 75
WHOLE = 192
SKETCH = 128
SHARED = 61
FRAGMENTS = 4
BUCKETS = 64


def _sets(block: Block, ngram: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each row; a text of fewer words is one n-gram."""
    tokens = block.hashes()
    at = np.arange(max(0, len(tokens) - ngram + 1))
    grams = span_hash(tokens, at, at + ngram)
    whole = span_hash(tokens, block.first[:-1], block.first[1:])
    for row, (a, b) in enumerate(zip(block.first[:-1], block.first[1:], strict=True)):
        yield np.unique(grams[a : b - ngram + 1]) if b - a >= ngram else whole[row : row + (b > a)]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    sizes = np.array([0, *map(len, parts)], np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate([np.zeros(0, U64), *parts]).view(np.int64)))


def _sketches(ngram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                size, one, two, whole, low = [], [], [], [], []
                for grams in _sets(block, ngram):
                    size.append(len(grams))
                    one.append(mix(grams).sum(dtype=U64))
                    two.append(mix(grams ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64))
                    whole.append(grams if len(grams) <= WHOLE else grams[:0])
                    low.append(grams[:SKETCH] if 100 * len(grams) > PERCENT * WHOLE else grams[:0])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.rows.start, block.rows.stop - block.rows.start),
                        pa.array(np.array(size, np.int64)),
                        pa.array(np.array(one, U64).view(np.int64)),
                        pa.array(np.array(two, U64).view(np.int64)),
                        _lists(whole),
                        _lists(low),
                    ],
                    names=["id", "n", "one", "two", "whole", "low"],
                )

    return run


def _fragments(ngram: int):
    cuts = np.arange(1, FRAGMENTS, dtype=U64) * U64((1 << 64) // FRAGMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                parts, row, part = [], [], []
                for r, grams in enumerate(_sets(block, ngram)):
                    for k, piece in enumerate(np.split(grams, np.searchsorted(grams, cuts))):
                        if len(piece):
                            parts.append(piece)
                            row.append(r + block.rows.start)
                            part.append(k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(part, pa.int32()), _lists(parts)], names=["id", "part", "grams"]
                )

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``n_a``, ``b``, ``n_b``) whose sets are alike enough."""
    near = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").distinct()
    left = sets.select(F.col("id").alias("a"), "part", F.col("grams").alias("x"))
    right = sets.select(F.col("id").alias("b"), "part", F.col("grams").alias("y"))
    partial = near.join(left, "a").join(right, ["b", "part"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("x", "y")).alias("shared"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def _matchable(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """The n-grams of each set in ``roots`` (``id``, ``n``, ``root``) that another component has too: their number ``total``, and each one's place ``at``, the rarest first."""
    grams = sets.join(roots, "id").select("id", "n", "root", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("often")).where("least < most")
    per_set = Window.partitionBy("id", "n")
    placed = grams.join(shared.select("gram", "often"), "gram").withColumn("at", F.row_number().over(per_set.orderBy("often", "gram")))
    return placed.select("id", "n", "root", "gram", "at", F.count("*").over(per_set).alias("total"))


def _bucket_counts(matchable: DataFrame) -> DataFrame:
    """How many n-grams of each set lie in each hash bucket."""
    filled = matchable.groupBy("id", "n", F.expr(f"int(pmod(gram, {BUCKETS}))").alias("bucket")).agg(F.count("*").alias("count"))
    held = filled.groupBy("id", "n").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("held"))
    return held.select("id", "n", F.expr(f"transform(sequence(0, {BUCKETS - 1}), k -> coalesce(held[k], 0L))").alias("counts"))


def _across(matchable: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that may link, once for every n-gram in which they meet."""
    # If the n-gram at place ``at`` is the first one in common, only the rest can be shared, which limits the partner's size.
    reach = F.expr(f"(total - at + 1) * {100 + percent} div {percent} - n")
    grouped = settled(matchable.select("gram", "root", "id", "n", reach.alias("reach")).where(f"100 * reach >= {percent} * n"), "matchable_by_component")
    left = grouped.where("reach >= n").select("gram", "root", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"))
    right = grouped.select("gram", F.col("root").alias("other"), F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("reach").alias("reach_b"))
    meet = left.groupBy("gram", "root").agg(F.min("n_a").alias("least"), F.max("reach_a").alias("most")).join(
        right.groupBy("gram", "other").agg(F.min("n_b").alias("other_least"), F.max("reach_b").alias("other_most")), "gram"
    )
    meet = meet.where("root <> other and least <= other_most and other_least <= most").select("gram", "root", "other", "other_most")
    rest = meet.join(left, ["gram", "root"]).where("n_a <= other_most").join(right, ["gram", "other"])
    return rest.where("n_a <= reach_b and n_b <= reach_a and (n_a < n_b or n_a = n_b and a < b)").select("a", "n_a", "b", "n_b")


def _may_link(pairs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sets cannot share enough, as too few n-grams of one or the other lie in each bucket."""
    left, right = (counts.select(F.col("id").alias(i), F.col("n").alias(f"n_{i}"), F.col("counts").alias(c)) for i, c in (("a", "x"), ("b", "y")))
    most = "aggregate(zip_with(x, y, (p, q) -> least(p, q)), 0L, (s, c) -> s + c)"
    return pairs.distinct().join(left, ["a", "n_a"]).join(right, ["b", "n_b"]).where(f"{100 + percent} * {most} >= {percent} * (n_a + n_b)").select(*pairs.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of lower-cased word n-grams have a
    Jaccard similarity of ``percent`` / 100 (0.75 or more) or above.
    ``component_id`` is the smallest id reachable over links, the document's
    own included. Empty and null texts have no n-grams and link to nothing.
    Rows with a null id stay alone, with a null component. Rows that repeat an
    id should repeat its text; if not, one of the texts is compared for all.
    """
    if percent < PERCENT:
        raise ValueError(f"the candidate search is laid out for similarities from {PERCENT} percent")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    same = ["n", "one", "two"]
    seen = settled(texts.mapInArrow(_sketches(ngram), f"id {id_type}, n long, one long, two long, whole array<long>, low array<long>"), "sketches")
    classes = seen.where("n > 0 and id is not null").groupBy(same).agg(F.min("id").alias("rep"))
    members = settled(seen.drop("whole", "low").join(classes, same, "left").select("id", "n", F.when(F.col("id").isNotNull(), F.col("rep")).alias("rep")), "classes")

    reps = seen.join(classes.withColumnRenamed("rep", "id"), [*same, "id"]).dropDuplicates([*same, "id"])
    kinds = F.array(F.struct(F.lit(True).alias("all"), F.col("whole").alias("grams")), F.struct(F.lit(False).alias("all"), F.col("low").alias("grams")))
    held = reps.select("id", "n", F.inline(kinds)).select("id", "n", "all", F.explode("grams").alias("gram"))
    often = held.groupBy("all", "gram").agg(F.count("*").alias("often")).where("often > 1")
    per_set = Window.partitionBy("id", "all")
    # A pair above the threshold shares percent / (100 + percent) of both sizes together. If the n-gram at place ``at`` is
    # the first one in common, only the rest can be shared, which limits the partner's size to ``reach``.
    reach = F.expr(f"if(all, (n - at + 1) * {100 + percent} div {percent} - n, {1 << 62})")
    rare = settled(
        held.join(often, ["all", "gram"])
        .withColumn("single", F.when(F.col("all"), F.col("n")).otherwise(SKETCH) - F.count("*").over(per_set))
        .withColumn("at", F.row_number().over(per_set.orderBy("often", "gram")) + F.col("single"))
        .where(F.col("at") <= F.expr(f"if(all, n - (n * {percent} + 99) div 100 + 1, {SKETCH - SHARED + 1})"))
        .select(F.xxhash64("all", "gram").alias("gram"), "id", "n", "single", reach.alias("reach")),
        "rare_ngrams",
    )
    sets = settled(
        texts.join(rare.select("id").distinct(), "id").dropDuplicates(["id"]).select("id", "text").mapInArrow(_fragments(ngram), f"id {id_type}, part int, grams array<long>"),
        "ngram_fragments",
    )
    hubs = rare.groupBy("gram").agg(F.min(F.struct("single", "id", "n", "reach")).alias("hub"), F.max(F.col("reach") - F.col("n")).alias("spare"))
    stars = rare.join(hubs.where("spare >= 0"), "gram").where("id <> hub.id and reach >= hub.n and hub.reach >= n")
    stars = stars.select(F.col("hub.id").alias("a"), F.col("hub.n").alias("n_a"), F.col("id").alias("b"), F.col("n").alias("n_b"))
    links = settled(_linked(stars, sets, percent), "star_links")

    grouped = settled(rare.join(components(links), "id", "left").withColumn("root", F.coalesce("root", "id")), "rare_by_component")
    met = grouped.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("gram")
    matchable = settled(_matchable(sets, grouped.join(met, "gram").select("id", "n", "root").distinct()), "matchable_ngrams")
    counts = settled(_bucket_counts(matchable), "matchable_counts")
    across = _linked(_may_link(_across(matchable, percent), counts, percent), sets, percent)
    whole = components(links.unionByName(across)).withColumnRenamed("id", "rep")
    return members.join(whole, "rep", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "rep", "id").alias("component_id"))
