"""Find benchmark passages in documents with spaced seeds, so that replaced words do not hide them.

A seed looks at ``SEED`` consecutive words through fixed masks and hashes only
the words a mask shows. A copy in which one word in each stretch was replaced
still meets the benchmark through the masks that ignore that word. Hits are
joined by hash, gathered by diagonal (document position minus item position),
and then verified: around a hit, the words of both texts are compared one by
one, and the longest stretch counts in which at least ``LEAST_SAME`` of the
words agree at any point from its ends. Items of fewer than ``SEED`` words are
hashed and found as a whole.

Benchmarks are small next to a corpus. While their seeds fit in ``MOST_SEEDS``
hashes, executors drop other document seeds before the join; beyond that all
seeds take part in it. The result is the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmflow.llm.words import NOT_LETTER, U64, blocks, mix

#: 1 shows a word, 0 ignores it. Any one of eight positions is ignored by some mask.
MASKS = ("11101101", "10110111", "11011011", "01111110")
SEED = 8
LEAST_WORDS = 13
LEAST_SAME = 0.8
MOST_SEEDS = 4_000_000


def least_equal(n: int) -> int:
    """How many words a passage must have in common with an item of ``n`` words."""
    return n if n < SEED else min(LEAST_WORDS, math.ceil(LEAST_SAME * n - 1e-9))


def _seeds(known: np.ndarray | None, short: Sequence[int], whole: bool = False):
    """Masked seed hashes with their word positions and length; only those in ``known`` unless it is None.

    Runs of each length in ``short`` are hashed too, the first of equal ones in a
    row; with ``whole`` only if the row has no other words.
    """
    shapes = [(number + 1, SEED, [m.start() for m in re.finditer("1", mask)]) for number, mask in enumerate(MASKS)]
    shapes += [(len(MASKS) + n, n, range(n)) for n in short]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True, between=NOT_LETTER):
                tokens = block.hashes()
                row = block.row_of_word()
                for number, size, shown in shapes:
                    start = np.flatnonzero(np.arange(len(tokens)) + size <= block.first[1:][row]) if len(tokens) else row
                    if whole and size < SEED:
                        start = start[block.counts()[row[start]] == size]
                    seed = np.full(len(start), number, U64)
                    for j in shown:
                        seed = mix(seed * U64(0x9FB21C651E98DF25) + tokens[start + j])
                    keep = np.arange(len(seed))
                    if known is not None:
                        at = np.minimum(np.searchsorted(known, seed), max(0, len(known) - 1))
                        keep = np.flatnonzero(known[at] == seed) if len(known) else keep[:0]
                    if size < SEED:
                        keep = keep[~pd.DataFrame({"row": row[start[keep]], "seed": seed[keep]}).duplicated().to_numpy()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(seed[keep].view(np.int64)),
                            batch.column(0).take(pa.array(row[start[keep]] + block.rows.start)),
                            pa.array((start[keep] - block.first[row[start[keep]]]).astype(np.int32)),
                            pa.array(np.full(len(keep), size, np.int32)),
                        ],
                        names=["seed", "id", "at", "size"],
                    )

    return run


def _words(text: pa.Array) -> list[np.ndarray]:
    out = []
    for block in blocks(text, lower=True, between=NOT_LETTER):
        tokens = block.hashes()
        out += [tokens[a:b] for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
    return out


def longest_alike(same: np.ndarray, least: float = LEAST_SAME) -> tuple[int, int, int]:
    """Stretch (start, stop, equal words) with most equal words whose share of equal words is at least ``least``.

    It begins and ends with an equal word. Linear after sorting prefix sums.
    """
    hits = np.flatnonzero(same)
    if not len(hits):
        return 0, 0, 0
    sums = np.append(0, np.cumsum(np.where(same, 1 - least, -least)))
    # The earliest start whose sum is no higher than the sum after the stretch.
    lowest = np.minimum.accumulate(sums[hits] - 1e-9)
    first = np.searchsorted(-lowest, -sums[hits + 1])
    equal = np.arange(len(hits)) - first + 1
    best = int(np.argmax(equal))
    return int(hits[first[best]]), int(hits[best]) + 1, int(equal[best])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare both texts along each diagonal on which they have a common seed."""
    for batch in batches:
        texts, pairs = _words(batch.column(1)), batch.column(2).to_pylist()
        rows = []
        for row, hits in enumerate(pairs):
            items = dict(zip([h["item"] for h in hits], _words(pa.array([h["words"] for h in hits], pa.string())), strict=True))
            doc = texts[row]
            for hit in hits:
                item, shift = items[hit["item"]], hit["shift"]
                a, b = max(0, shift), min(len(doc), shift + len(item))
                start, stop, equal = longest_alike(doc[a:b] == item[a - shift : b - shift])
                if equal >= least_equal(len(item)):
                    rows.append((row, hit["item"], a + start, a + stop, equal, equal / len(item)))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(columns[0], pa.int64())),
                pa.array(columns[1], batch.column(2).type.value_type.field("item").type),
                *(pa.array(c, pa.int32()) for c in columns[2:5]),
                pa.array(columns[5], pa.float64()),
            ],
            names=["id", "item", "start", "stop", "equal", "share"],
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's and the item's id, ``first_word`` and ``last_word``
    of the passage in the document (words of letters, digits and non-ASCII
    characters, counted from 0), ``equal_words`` and ``item_share``. A passage
    has at least ``LEAST_WORDS`` words in common with the item, or a share of
    ``LEAST_SAME`` of the item's words if that is less. Items of fewer than
    ``SEED`` words must occur word by word. Null ids and texts take no part;
    repeated rows are reported once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("words")).where("item is not null and words is not null")
    id_type, item_type = (f.dataType.simpleString() for f in (texts.schema["id"], items.schema["item"]))
    wanted = items.mapInArrow(_seeds(None, range(1, SEED), whole=True), f"seed long, item {item_type}, at int, size int").distinct()
    some = wanted.select("seed").distinct().limit(MOST_SEEDS + 1).toPandas()["seed"].to_numpy(np.int64)
    short = sorted(r.size for r in wanted.where(F.col("size") < SEED).select("size").distinct().collect())
    known = np.sort(some.view(U64)) if len(some) <= MOST_SEEDS else None
    seeds = texts.mapInArrow(_seeds(known, short), f"seed long, id {id_type}, at int, size int")
    shift = (F.col("d.at") - F.col("w.at")).alias("shift")
    hits = seeds.alias("d").join(wanted.alias("w"), "seed").select("id", "item", shift).distinct()
    listed = hits.join(items.dropDuplicates(["item"]), "item").groupBy("id").agg(F.collect_list(F.struct("item", "shift", "words")).alias("hits"))
    found = texts.join(listed, "id").select("id", "text", "hits").mapInArrow(
        _verify, f"id {id_type}, item {item_type}, start int, stop int, equal int, share double"
    )
    best = found.groupBy("id", "item").agg(F.max(F.struct("equal", (-F.col("start")).alias("early"), "stop", "share")).alias("best"))
    names = {"first_word": -F.col("best.early"), "last_word": F.col("best.stop") - 1, "equal_words": F.col("best.equal"), "item_share": F.col("best.share")}
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), *(c.alias(n) for n, c in names.items()))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows with a null id stay."""
    leaks = find_overlaps(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)
