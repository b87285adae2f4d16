"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Vectors are turned into whole numbers, so all scores are exact. Anchors and
candidates meet in tiles of bounded size. A tile's inner products come from
Strassen's recursive multiplication (seven products of half the size instead of
eight), with tiles padded by zeros. Each tile keeps only its best rows per anchor,
and these short lists are merged: first the positives, then, in the score window
that each positive opens, the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmflow.llm.tables import settled

SCALE = 256
#: Components, once scaled, must be below this; scores of vectors with up to 2^14 of them then fit into 64 bits.
LARGEST = 1 << 24
#: Vector components in one side of a tile group, and the rows multiplied at once.
GROUP_VALUES, TILE_ROWS = 1 << 20, 1024
#: Halves of at most this size are multiplied directly.
DIRECT = 32
#: Below every score, and still in range with its sign changed.
NONE = -np.iinfo(np.int64).max


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b; in floating point where every sum is sure to be exact, which is much faster."""
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return _direct(a, b)
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
        return multiply(a, b)[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out


class Best:
    """The ``k`` best candidates of each line, by score; ties go to the candidate that comes first."""

    def __init__(self, lines: int, k: int):
        self.scores = np.full((lines, k), NONE)
        self.columns = np.full((lines, k), -1)

    def add(self, lines: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        """Merge in one tile. Its rising ``columns`` come after all earlier ones; ``scores`` is used up."""
        for _ in range(self.scores.shape[1]):
            at = scores.argmax(axis=1)
            score = np.take_along_axis(scores, at[:, None], 1)
            better = score[:, 0] > self.scores[lines, -1]
            if not better.all():
                lines, at, score, scores = lines[better], at[better], score[better], scores[better]
            if not len(lines):
                return
            merged = np.hstack([self.scores[lines], score])
            who = np.hstack([self.columns[lines], columns[at][:, None]])
            order = np.argsort(-merged, axis=1, kind="stable")[:, :-1]
            self.scores[lines] = np.take_along_axis(merged, order, 1)
            self.columns[lines] = np.take_along_axis(who, order, 1)
            np.put_along_axis(scores, at[:, None], NONE, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, column and score of every candidate kept."""
        line, place = np.nonzero(self.columns >= 0)
        return line, self.columns[line, place], self.scores[line, place]


def _matrix(lists: pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """Rows of a list column as a matrix, short ones filled up."""
    rows = lists.combine_chunks()
    out = np.full((len(rows), width), fill, np.int64)
    out[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return out


def _tiles(lines: np.ndarray, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(lines), TILE_ROWS):
        for j in range(0, len(columns), TILE_ROWS):
            yield lines[i : i + TILE_ROWS], columns[j : j + TILE_ROWS]


def _best_positives(k: int, width: int):
    """The ``k`` best other rows of each anchor's label, within one group of anchors and one of candidates."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
        a, c = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width).T
        row, other = anchors["row"].to_numpy(), candidates["row"].to_numpy()
        label, of = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        best = Best(len(anchors), k)
        for value in np.unique(label):
            for lines, columns in _tiles(np.flatnonzero(label == value), np.flatnonzero(of == value)):
                scores = multiply(a[lines], c[:, columns])
                scores[row[lines][:, None] == other[columns]] = NONE
                best.add(lines, columns, scores)
        line, column, score = best.found()
        return pa.table({"anchor": row[line], "id": candidates["id"].to_numpy()[column], "row": other[column], "score": score})

    return run


def _best_negatives(k: int, positives: int, low: int, high: int, width: int):
    """For each anchor and positive, the ``k`` best rows of other labels in the positive's score window."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
        a, c = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width).T
        label, of = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        score_of = _matrix(anchors["scores"], positives, NONE)
        known = score_of != NONE
        # 100 s <= high p and 100 s >= low p, as whole numbers.
        top = np.where(known, score_of * known * high // 100, NONE)
        bottom = -(-score_of * known * low // 100)
        best = [Best(len(anchors), k) for _ in range(positives)]
        for lines, columns in _tiles(np.arange(len(anchors)), np.arange(len(candidates))):
            scores = multiply(a[lines], c[:, columns])
            scores[label[lines][:, None] == of[columns]] = NONE
            for place, kept in enumerate(best):
                kept.add(lines, columns, np.where(scores <= top[lines, place, None], scores, NONE))
        parts = []
        for place, kept in enumerate(best):
            line, column, score = kept.found()
            inside = score >= bottom[line, place]
            line, column, score = line[inside], column[inside], score[inside]
            parts.append(pa.table({
                "anchor": anchors["row"].to_numpy()[line],
                "place": np.full(len(line), place, np.int32),
                "id": candidates["id"].to_numpy()[column],
                "row": candidates["row"].to_numpy()[column],
                "score": score,
            }))
        return pa.concat_tables(parts)

    return run


def _meet(anchors: DataFrame, candidates: DataFrame, groups: tuple[int, int], run, shape: str) -> DataFrame:
    """Call ``run`` on every pair of an anchor group and a candidate group."""
    a, c = groups

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    keys = ["anchor_group", "candidate_group"]
    left, right = dealt(anchors, keys[0], a, keys[1], c), dealt(candidates, keys[1], c, keys[0], a)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, shape)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows per key with their ``rank``, from the short lists of all groups."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score lies in a window.

    Scores are inner products of ``floor(256 x)``. An anchor's ``positives`` are the
    best other rows of its label. A negative must score from ``low`` to ``high``
    percent of the positive. Higher scores come first, ties go to the smaller id.

    Rows without an id, label or vector take no part, nor do rows with a null, infinite
    or huge component (2^16 or more). Shorter vectors count as filled up with zeros. Rows
    that repeat an id are rows of their own, so a copy may be a positive. The
    result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST // SCALE, F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("bigint"))
    # The row number tells repeated rows apart; it is fixed once written.
    rows = settled(rows.withColumn("vector", whole).withColumn("row", F.monotonically_increasing_id()), "scaled_vectors")
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    per_group = max(1, GROUP_VALUES // max(width, 1))
    groups = -(-max(n_anchors, 1) // per_group), -(-max(n, 1) // per_group)

    candidates = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")
    near = _meet(anchors, candidates, groups, _best_positives(positives, width), "anchor bigint, id bigint, row bigint, score bigint")
    near = _first(near, ["anchor"], positives).groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    near = settled(near, "positives")
    windows = anchors.join(near.withColumnRenamed("anchor", "row"), "row").select("row", "label", "vector", "positives.score")
    windows = windows.toDF("row", "label", "vector", "scores")  # new columns, as both sides of the next step come from one table
    shape = "anchor bigint, place int, id bigint, row bigint, score bigint"
    found = _first(_meet(windows, candidates, groups, _best_negatives(negatives, positives, low, high, width), shape), ["anchor", "place"], negatives)
    of = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")).join(near, "anchor")
    positive = F.col("positives")[F.col("place")]
    return found.join(of, "anchor").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
