"""Remove long word passages that already occurred earlier in the corpus.

The corpus is seen as a de Bruijn graph: every window of ``span`` words is an
edge between its first and its last ``span - 1`` words. Repeated passages are
paths in it, and paths without branches are compacted to one row:

1. Neighbouring windows that share their smallest ``ANCHOR``-word gram form a
   run. Equal windows always have the same anchor gram, wherever they stand.
2. Runs meet by anchor. If all runs of an anchor hold the same words, no path
   branches there: all their windows repeat together, and the earliest run
   decides for the whole run.
3. Where runs differ, the path branches. Only those runs are opened into
   single windows, which meet by a 128-bit hash.

Source coordinates (document id, word position) tell which occurrence is the
earliest. Runs are about eight windows long, so the shuffles carry an eighth
of the windows. Counts and minima are taken before the shuffle, and hot
anchors are joined back, so no task holds all places of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmflow.llm.tables import settled
from firmflow.llm.words import U64, Block, blocks, mix, span_hash

SPAN = 20
ANCHOR = 5


@dataclass
class Runs:
    """Runs of windows with one anchor: first window, number of windows, row and anchor gram of each."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    anchor: np.ndarray


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in each stretch of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def find_runs(block: Block, tokens: np.ndarray, span: int) -> Runs:
    none = np.zeros(0, np.int64)
    if len(tokens) < span:
        return Runs(none, none, none, none.astype(U64))
    size = min(ANCHOR, span)
    grams = np.zeros(len(tokens) - size + 1, U64)
    for j in range(size):
        grams = grams * U64(0x9FB21C651E98DF25) + tokens[j : j + len(grams)]
    grams = mix(grams)
    at = _leftmost_minimum(grams, span - size + 1)
    row = block.row_of_word()
    inside = np.flatnonzero(np.arange(len(at)) + span <= block.first[1:][row[: len(at)]])
    if not len(inside):
        return Runs(none, none, none, none.astype(U64))
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(at[inside]) != 0)
    heads = np.flatnonzero(new)
    start = inside[heads]
    return Runs(start, np.diff(np.append(heads, len(inside))), row[start], grams[at[start]])


def _runs_of_batches(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                tokens = block.hashes()
                r = find_runs(block, tokens, span)
                body = span_hash(tokens, r.start, r.start + r.windows + span - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(r.anchor.view(np.int64)),
                        pa.array(body.view(np.int64)),
                        ids.take(pa.array(r.row + block.rows.start)),
                        pa.array((r.start - block.first[r.row]).astype(np.int32)),
                        pa.array(r.windows.astype(np.int32)),
                    ],
                    names=["anchor", "body", "id", "start", "windows"],
                )

    return run


def _windows_of_batches(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0), batch.column(2)
            for block in blocks(batch.column(1)):
                tokens = block.hashes()
                r = find_runs(block, tokens, span)
                part = wanted.slice(block.rows.start, block.rows.stop - block.rows.start)
                sizes = np.diff(part.offsets.to_numpy())
                open_at = part.flatten().to_numpy() + np.repeat(block.first[:-1], sizes)
                keep = np.isin(r.start, open_at)
                start, count, row = r.start[keep], r.windows[keep], r.row[keep]
                place = np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                row = np.repeat(row, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(span_hash(tokens, place, place + span, 0).view(np.int64)),
                        pa.array(span_hash(tokens, place, place + span, 1).view(np.int64)),
                        ids.take(pa.array(row + block.rows.start)),
                        pa.array((place - block.first[row]).astype(np.int32)),
                    ],
                    names=["key", "check", "id", "start"],
                )

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """Word ranges that repeat an earlier passage: ``id``, ``cuts`` (array of ``start``, ``stop``).

    A range covers windows of ``span`` words whose word sequence also starts
    earlier: in a row with a smaller id, or earlier in the same text. Ranges of
    one document may overlap. Documents without any have no row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(_runs_of_batches(span), f"anchor long, body long, id {id_type}, start int, windows int")
    place = F.struct("id", "start")
    met = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high"), F.min(place).alias("earliest"))
        .where("n > 1")
    )
    repeated = settled(
        runs.join(met, "anchor").select(
            "id", "start", "windows", (F.col("low") != F.col("high")).alias("branches"), (place > F.col("earliest")).alias("later")
        ).where("branches or later"),
        "repeated_runs",
    )
    opened = repeated.where("branches").groupBy("id").agg(F.collect_list("start").alias("starts"))
    windows = settled(
        texts.join(opened, "id").select("id", "text", "starts").mapInArrow(
            _windows_of_batches(span), f"key long, check long, id {id_type}, start int"
        ),
        "branching_windows",
    )
    keys = ["key", "check"]
    first = windows.groupBy(keys).agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    later = windows.join(first, keys).where(place > F.col("earliest")).select("id", "start", (F.col("start") + span).alias("stop"))
    whole = repeated.where("not branches").select("id", "start", (F.col("start") + F.col("windows") + (span - 1)).alias("stop"))
    return whole.unionByName(later).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))


def _cut(text: str, cuts: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words in ``cuts``, and how many words that were."""
    block = next(blocks(pa.array([text])))
    change = np.zeros(len(block.starts) + 1, np.int64)
    for start, stop in cuts:
        change[min(start, len(change) - 1)] += 1
        change[min(stop, len(change) - 1)] -= 1
    gone = np.cumsum(change[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    edge = np.append(block.starts, len(block.data))
    data, kept, done = block.data.tobytes(), [], 0
    for a, b in turns.reshape(-1, 2):
        kept.append(data[done : edge[a]])
        done = edge[b]
    kept.append(data[done:])
    out = b"".join(kept)
    return (out.rstrip(b" \t\n\v\f\r") if len(gone) and gone[-1] else out).decode(), int(gone.sum())


def _cut_batches(text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            cuts = columns.pop("_cuts")
            words = np.concatenate([np.zeros(0, np.int64), *(b.counts() for b in blocks(batch.column(text_at)))])
            removed = np.zeros(len(words), np.int64)
            hit = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                texts = batch.column(text_at).to_pylist()
                for i in hit:
                    if texts[i]:
                        texts[i], removed[i] = _cut(texts[i], [(c["start"], c["stop"]) for c in cuts[int(i)].as_py()])
                columns[batch.schema.names[text_at]] = pa.array(texts, batch.column(text_at).type)
            columns |= {"n_words": pa.array(words), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """``docs`` with every passage cut that repeats an earlier one, plus ``n_words`` and ``n_removed``.

    The earliest occurrence stays. White space around kept words stays as it
    was; texts without repeats come back unchanged. Columns of the input named
    ``n_words`` or ``n_removed`` are replaced. Null texts stay null with 0
    words; rows with a null id are never cut; rows repeating an id count as
    one document.
    """
    kept = docs.drop("n_words", "n_removed")
    cuts = settled(repeated_passages(docs, id_col, text_col, span), "passage_cuts").toDF("_cut_id", "_cuts")
    joined = kept.join(cuts, kept[id_col] == cuts["_cut_id"], "left").drop("_cut_id")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut_batches(kept.columns.index(text_col), schema.names), schema)


def repeat_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """Per document the word count, the words removed and the SHA-256 of the kept words joined by one blank."""
    out = remove_repeats(docs.select(id_col, text_col), id_col, text_col, span)
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[ \t-\r]+", " "))
    return out.select(id_col, "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
