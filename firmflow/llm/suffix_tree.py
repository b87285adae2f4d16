"""Language-model scores from a probabilistic suffix tree over the bytes of words.

A text is read as its lower-cased words, each closed by a blank, and one end
sign. The tree holds contexts of up to ``DEPTH`` bytes. A context is retained
if its next-byte distribution diverges from that of its suffix by a clear
gain in log-likelihood over the whole training corpus, so the tree grows with
the corpus. Distributions are smoothed with those of the next shorter context
(Witten and Bell), down to all 256 bytes. Only the bytes that were seen after a
context are stored with it; any other byte takes its probability from the next
shorter retained context, times a weight.

The tree never passes through the driver: executors write it to the shared work
folder, and each worker that scores texts fetches the files once. Word counts
stay a table: texts are dealt into lots of about ``LOT_BYTES``, each lot lists
its distinct words once, and a join gives the lot their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.llm.tables import settled
from firmflow.llm.words import U64, Block, blocks

DEPTH = 5
LEAST_GAIN = 6.0
LOT_BYTES = 32 << 20
#: Weight of a token's own frequency (a word's or the end's) against its probability byte by byte.
WHOLE_WORDS = 0.5
END = 10


def byte_stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, a blank after each and ``END`` after each row; and where rows start."""
    sizes = block.ends - block.starts
    row, letters = block.row_of_word(), int(sizes.sum())
    before = np.cumsum(sizes) - sizes
    first = before + np.arange(len(sizes)) + row
    out = np.full(letters + len(sizes) + len(block.first) - 1, 32, np.uint8)
    steps = np.arange(letters)
    out[np.repeat(first - before, sizes) + steps] = block.data[np.repeat(block.starts - before, sizes) + steps]
    length = np.bincount(row, sizes + 1, len(block.first) - 1).astype(np.int64) + 1
    starts = np.append(0, np.cumsum(length))
    out[starts[1:] - 1] = END
    return out, starts


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the runs of ``DEPTH`` + 1 bytes, summed over many blocks before they leave the task."""
    held, size = [], 0
    for batch in batches:
        for block in blocks(batch.column(0), lower=True):
            held.append(np.unique(_ngrams(*byte_stream(block)), return_counts=True))
            size += len(held[-1][0])
            if size > 3_000_000:
                held = [_summed(held)]
                size = len(held[0][0])
                if size > 1_500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], names=["key", "n"])
                    held, size = [], 0
    if held:
        keys, n = _summed(held)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _ngrams(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it (0 before the start), the newest lowest."""
    place = np.arange(len(stream)) - np.repeat(starts[:-1], np.diff(starts))
    out = stream.astype(U64)
    for k in range(1, DEPTH + 1):
        out[k:] |= np.where(place[k:] >= k, stream[:-k], 0).astype(U64) << U64(8 * k)
    return out


def _newest_first(keys: np.ndarray) -> np.ndarray:
    """The bytes of ``keys`` in reverse, so that a shorter context is a prefix and sorted keys stay sorted when cut."""
    return keys.astype(U64).byteswap()


def _first_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & U64(((1 << 8 * n) - 1) << 8 * (8 - n))


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand in the sorted, non-empty ``known``, and whether they do."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


@dataclass
class Level:
    """Retained contexts of one length with the log10 weight of bytes not seen after them, and the seen bytes with their log10 probability."""

    contexts: np.ndarray
    unseen: np.ndarray
    runs: np.ndarray
    logp: np.ndarray


@dataclass
class SuffixTree:
    """One ``Level`` per context length, from 0. Keys are bytes, newest first."""

    levels: list[Level]

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of the first byte of each key after the others, by the longest retained context."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for depth, level in reversed(list(enumerate(self.levels))):
            if not len(level.contexts):
                continue
            at, held = _find(level.contexts, _first_bytes(keys[left] << U64(8), depth))
            inside = np.flatnonzero(held)
            run, seen = _find(level.runs, _first_bytes(keys[left[inside]], depth + 1))
            out[left[inside]] += np.where(seen, level.logp[run], level.unseen[at[inside]])
            left = np.delete(left, inside[seen])
        out[left] -= np.log10(256)
        return out


def build_tree(counts: pd.DataFrame) -> SuffixTree:
    """Tree from the retained contexts' rows ``depth``, ``context``, ``symbol``, ``n`` (the empty context included)."""
    tree = SuffixTree([])
    depths = counts["depth"].to_numpy(np.int64)
    for depth in range(int(depths.max(initial=-1)) + 1):
        rows = counts[depths == depth]
        runs = _newest_first(rows["context"].to_numpy(np.int64) << 8 | rows["symbol"].to_numpy(np.int64))
        order = np.argsort(runs)
        runs, n = runs[order], rows["n"].to_numpy(float)[order]
        contexts, of = np.unique(runs << U64(8), return_inverse=True)
        kinds, total = np.bincount(of, minlength=len(contexts)), np.bincount(of, n, len(contexts))
        chance = (n + kinds[of] * 10.0 ** tree.log_chances(runs)) / (total + kinds)[of]
        tree.levels.append(Level(contexts, np.log10(kinds / (total + kinds)), runs, np.log10(chance)))
    return tree


def byte_scores(tree: SuffixTree, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after those before it in its row."""
    keys, where = np.unique(_newest_first(_ngrams(stream, starts)), return_inverse=True)
    return tree.log_chances(keys)[where]


def word_scores(tree: SuffixTree, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each word, spelled byte by byte, and of the end of each row."""
    stream, starts = byte_stream(block)
    scores = byte_scores(tree, stream, starts)
    sizes = block.ends - block.starts + 1
    ends = np.cumsum(sizes) + block.row_of_word()
    sums = np.append(0, np.cumsum(scores))
    return sums[ends] - sums[ends - sizes], scores[starts[1:] - 1]


def _in_lots(lot_bytes: int):
    """Add the column ``lot``: neighbouring rows of about ``lot_bytes`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            upto = done + np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            lot = first + np.append(done, upto[:-1])[: len(upto)] // lot_bytes
            done = int(upto[-1]) if len(upto) else done
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lot)], names=["id", "text", "learn", "lot"])

    return run


def _lot_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each lot, with how often they occur in its training texts."""

    def counted(lot: int, held: list) -> pa.RecordBatch:
        keys, n = _summed(held)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), lot)), pa.array(keys.view(np.int64)), pa.array(n)], names=["lot", "key", "n"])

    held, current = [], None
    for batch in batches:
        lots = batch.column(2).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(lots)) + 1), len(lots)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a and lots[a] != current:
                if held:
                    yield counted(current, held)
                held, current = [], int(lots[a])
            part = batch.slice(a, b - a)
            learn = part.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(part.column(0), lower=True):
                held.append(_summed([(block.hashes(), learn[block.rows][block.row_of_word()])]))
            held = [_summed(held)] if held else held
    if held:
        yield counted(current, held)


def retained_contexts(runs: DataFrame) -> DataFrame:
    """The contexts that tell most, with the bytes seen after them: ``depth``, ``context``, ``symbol``, ``n``.

    ``runs`` has each run of ``DEPTH`` + 1 bytes (``key``, newest byte lowest, 0 before
    the start of a text) with its count ``n``. The empty context is always retained.
    """
    depths = runs.withColumn("depth", F.explode(F.array(*map(F.lit, range(DEPTH + 1)))))
    context = F.expr("shiftright(key, 8) & (shiftleft(1L, 8 * depth) - 1)")
    started = F.expr("depth = 0 or (shiftright(key, 8 * depth) & 255) > 0")
    rows = depths.where(started).groupBy("depth", context.alias("context"), F.expr("int(key & 255)").alias("symbol")).agg(F.sum("n").alias("n"))
    rows = settled(rows, "context_counts")
    totals = rows.groupBy("depth", "context").agg(F.sum("n").alias("total"))
    shares = rows.join(totals, ["depth", "context"]).withColumn("share", F.col("n") / F.col("total"))
    parent = shares.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "symbol", F.col("share").alias("expected"))
    suffix = F.expr("context & (shiftleft(1L, 8 * (depth - 1)) - 1)")
    gains = shares.where("depth > 0").withColumn("suffix", suffix).join(parent, ["depth", "suffix", "symbol"]).groupBy("depth", "context")
    best = gains.agg(F.sum(F.col("n") * F.log(F.col("share") / F.col("expected"))).alias("gain")).where(F.col("gain") > LEAST_GAIN)
    return rows.join(best.select("depth", "context"), ["depth", "context"]).unionByName(rows.where("depth = 0").select("depth", "context", "symbol", "n"))


@lru_cache(maxsize=1)
def _fetched_tree(files: tuple[str, ...]) -> SuffixTree:
    """The tree from the written files, once per worker."""
    return build_tree(pa.concat_tables([pq.read_table(SparkFiles.get(name)) for name in files]).to_pandas())


def _share_files(table: DataFrame) -> tuple[str, ...]:
    """Let every executor fetch the files of a written table; their names."""
    paths = sorted(table.inputFiles())
    for path in paths:
        table.sparkSession.sparkContext.addFile(path)
    return tuple(path.rsplit("/", 1)[-1] for path in paths)


def _score_lot(files: tuple[str, ...], total: int, ends: int):
    """Score the texts of a lot with the tree in ``files`` and the training counts of the lot's words."""
    end_share = ends / max(1, total)

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        tree = _fetched_tree(files)
        keys, counts = known.column("key").to_numpy().view(U64), known.column("n").to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        parts = [np.zeros((4, 0))]
        for block in blocks(texts.column("text"), lower=True):
            row, n = block.row_of_word(), len(block.first) - 1
            count = counts[np.searchsorted(keys, block.hashes())]
            spelled, end = word_scores(tree, block)
            chances = np.log10(WHOLE_WORDS * count / max(1, total) + (1 - WHOLE_WORDS) * 10.0**spelled + 1e-300)
            end = np.log10(WHOLE_WORDS * end_share + (1 - WHOLE_WORDS) * 10.0**end)
            per_row = lambda weights: np.bincount(row, weights, n)
            parts.append(np.stack([block.counts(), per_row(count > 0), per_row(np.log10(count + 1)), per_row(chances) + end]))
        words, hits, logs, score = np.concatenate(parts, axis=1)
        columns = [texts.column("id"), pa.array(words.astype(np.int64) + 1), pa.array(hits.astype(np.int64) + int(ends > 0)), pa.array(logs), pa.array(score)]
        return pa.Table.from_arrays(columns, names=["id", "n_tokens", "n_known", "logs", "score"])

    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text, by the suffix tree and by smoothed word frequencies.

    Both are learned from the rows of ``docs`` for which ``training`` is true.
    Columns: ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score``, ``score``. Null texts count as
    empty. Without training rows all bytes are equally likely. Null and
    repeated ids are scored row by row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    id_type = texts.schema["id"].dataType.simpleString()
    texts = settled(texts.mapInArrow(_in_lots(LOT_BYTES), f"id {id_type}, text string, learn boolean, lot long"), "texts_in_lots")
    runs = settled(texts.where("learn").select("text").mapInArrow(_count_runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "byte_runs")
    files = _share_files(settled(retained_contexts(runs), "suffix_tree"))
    found = settled(texts.select("text", "learn", "lot").mapInArrow(_lot_words, "lot long, key long, n long"), "lot_words")
    words = settled(found.groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    size, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first(), texts.where("learn").count()
    total, distinct = size.n + ends, size.distinct + (ends > 0)
    lots = texts.select("lot", "id", "text").groupBy("lot").cogroup(found.select("lot", "key").join(words, "key").groupBy("lot"))
    scored = lots.applyInArrow(_score_lot(files, total, ends), f"id {id_type}, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
