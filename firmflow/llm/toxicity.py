"""Toxic passages: maximum-scoring segments of word log-odds, calibrated by extreme values.

A word's score is the log-odds of meeting it in toxic rather than clean
documents, shrunk by a Dirichlet prior that follows the word's overall
frequency. Words without a clear difference count ``-DRIFT``. A linear scan
then finds every passage whose summed score is the largest possible. The best
score in clean text grows with the logarithm of the text's length, so scores
are compared after taking that off, and a two-parameter logistic curve turns
the result into a probability.

The word scores and the curve are fitted on at most ``SAMPLE_ROWS`` labelled
documents, drawn by a hash of the id. Every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmflow.llm.words import NOT_LETTER, U64, blocks

SAMPLE_ROWS = 20_000
PRIOR_SHARE = 0.02
LEAST_Z = 2.5
LEAST_ODDS = 3.0
DRIFT = 0.02
#: Expected number of such passages in a clean text, below which a passage counts.
SIGNIFICANT = 0.01


@dataclass
class ToxicityModel:
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, U64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = 0.0
    slope: float = 0.0


def best_segments(at: np.ndarray, scores: np.ndarray, drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word), best first.

    ``at`` are the positions of words with a score of their own; every other
    word costs ``drift``. Linear in the number of scored words: a segment is
    merged with earlier ones only when that raises its score, and each keeps a
    link to the nearest earlier one that starts from a lower sum.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, link
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        total -= drift * (place - last - 1)
        last = place
        before, total = total, total + score
        if score <= 0:
            continue
        after, first, k = total, place, len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= after:
                found.append((before, after, first, place, k))
                break
            before, _, first, _, link = found[k]
            del found[k:]
            k = link
    return sorted(((b - a, i, j) for a, b, i, j, _ in found), key=lambda s: (-s[0], s[1]))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word and label, summed over each batch."""
    for batch in batches:
        toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64)
        parts = []
        for block in blocks(batch.column(0), lower=True, between=NOT_LETTER):
            pairs = pd.DataFrame({"word": block.hashes().view(np.int64), "row": block.row_of_word()}).drop_duplicates()
            parts.append(pairs.assign(toxic=toxic[block.rows][pairs["row"]], docs=1).groupby("word")[["toxic", "docs"]].sum().reset_index())
        if parts:
            yield pa.RecordBatch.from_pandas(pd.concat(parts), preserve_index=False)


def _scan(model: ToxicityModel):
    """Best passage of every text: calibrated score, word range and number of significant passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            best, first, last, count = np.zeros(n), np.full(n, -1), np.full(n, -1), np.zeros(n, np.int64)
            for block in blocks(batch.column(1), lower=True, between=NOT_LETTER):
                words = block.hashes()
                where = np.minimum(np.searchsorted(model.words, words), max(0, len(model.words) - 1))
                hits = np.flatnonzero(model.words[where] == words) if len(model.words) else where[:0]
                cut = np.searchsorted(hits, block.first)
                for row in np.flatnonzero(np.diff(cut)):
                    own = hits[cut[row] : cut[row + 1]]
                    segments = best_segments(own - block.first[row], model.scores[where[own]])
                    length = np.log(DRIFT * (block.first[row + 1] - block.first[row]) + 1)
                    if segments:
                        r = row + block.rows.start
                        best[r], first[r], last[r] = max(0.0, segments[0][0] - length), segments[0][1], segments[0][2]
                        count[r] = sum(s - length > -np.log(SIGNIFICANT) for s, _, _ in segments)
            score = 1 / (1 + np.exp(-(model.intercept + model.slope * best)))
            rest = {"best": pa.array(best), "score": pa.array(score), "passages": pa.array(count)}
            ends = {"first_word": pa.array(first, mask=first < 0), "last_word": pa.array(last, mask=last < 0)}
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), **rest, **ends})

    return run


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` by Newton steps, with a weak prior on the slope."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        bend = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.1, 0.1])
        step = np.linalg.solve(bend, design.T @ (y - p) - 0.1 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn word scores and calibration from ``labels`` (0/1; null labels and ids are left out).

    Without documents of both kinds the model gives every text the same score.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    seen = texts.select("text", "toxic").mapInArrow(_vocabulary, "word long, toxic long, docs long").groupBy("word")
    counts = seen.agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    size = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")).first()
    toxic, docs_seen = size.toxic or 0, size.docs
    if not 0 < toxic < docs_seen:
        return ToxicityModel(intercept=float(np.log((toxic + 0.5) / (docs_seen - toxic + 0.5))))
    prior, prior_docs = F.col("docs") * PRIOR_SHARE, docs_seen * PRIOR_SHARE
    in_toxic, in_clean = F.col("toxic") + prior, F.col("docs") - F.col("toxic") + prior
    odds = F.log(in_toxic / (toxic + prior_docs)) - F.log(in_clean / (docs_seen - toxic + prior_docs))
    clear = counts.select("word", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
    clear = clear.where((F.abs("z") >= LEAST_Z) & (F.abs("odds") >= LEAST_ODDS))
    words = clear.toPandas()
    key = words["word"].to_numpy(np.int64).view(U64)
    order = np.argsort(key)
    model = ToxicityModel(key[order], words["odds"].to_numpy(float)[order], 0.0, 1.0)
    fitted = texts.select("toxic", "text").mapInArrow(_scan(model), _schema("int")).select("id", "best").toPandas()
    model.intercept, model.slope = _curve(fitted["best"].to_numpy(float), fitted["id"].to_numpy(float))
    return model


def _schema(id_type: str) -> str:
    return f"id {id_type}, best double, score double, passages long, first_word long, last_word long"


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` (0 to 1), ``passages`` (significant ones), and the word range of the best passage.

    Words are counted from 0 and consist of letters, digits and non-ASCII
    characters. Empty and null texts get the score of a text without any
    scored word. Null and repeated ids are scored like any other row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(_scan(model), _schema(texts.schema["id"].dataType.simpleString()))
    return out.select(F.col("id").alias(id_col), "score", "passages", "first_word", "last_word")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; each row is judged by its own text, whatever its id."""
    at, scan = docs.columns.index(text_col), _scan(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(at)], names=["id", "text"])
            for scored in scan(iter([texts])):
                yield batch.filter(pa.array(scored.column("score").to_numpy() < 0.5))

    return docs.mapInArrow(clean, docs.schema)
