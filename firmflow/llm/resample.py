"""Importance resampling of documents towards a target distribution of word n-grams.

Every word n-gram falls into one of ``buckets`` buckets by its CRC-32. A bucket's
gain compares its share of the target's n-grams with its share of the corpus. A
document's weight is its mean gain, and documents are drawn without replacement
by weight plus Gumbel noise that is fixed by the document's id and a seed.

The CRC of an n-gram is not computed from its text. Each document, its words
joined by one blank, is scanned once and the CRC up to every word is kept. CRCs are
linear over GF(2), so the CRC up to the n-gram's start, shifted over the n-gram's
length, cancels out of the CRC up to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmflow.llm.tables import settled
from firmflow.llm.words import NOT_LETTER, Block, blocks

BUCKETS, LONGEST, LEAST_WORDS, SEED = 10_000, 2, 20, 7
_BLANK = crc32(b" ")


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its results for each byte at each of the four places."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _shifts() -> np.ndarray:
    """Maps that shift a CRC over 1, 2, 4, ... 2^31 further bytes."""
    bytes_at = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    # CRC(a + b) = shift(CRC(a), len(b)) ^ CRC(b), here with one zero byte for b.
    one = np.array([[crc32(b"\0", int(c)) ^ crc32(b"\0") for c in row] for row in bytes_at], np.uint32)
    maps = [one]
    for _ in range(31):
        maps.append(_apply(maps[-1], _apply(maps[-1], bytes_at)))
    return np.array(maps)


_SHIFTS = _shifts()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC contributes to the CRC of a text that goes on for ``lengths`` bytes."""
    out = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        moved = np.flatnonzero(lengths >> bit & 1)
        out[moved] = _apply(_SHIFTS[bit], out[moved])
    return out


def ngram_crcs(block: Block, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``longest``: first word and CRC-32 of every n-gram that lies within one row."""
    text = block.data.tobytes()
    words = map(text.__getitem__, map(slice, block.starts.tolist(), block.ends.tolist()))
    ends = accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0)
    ends = np.fromiter(ends, np.uint32, len(block.starts) + 1)
    starts = _apply(_SHIFTS[0], ends[:-1]) ^ np.uint32(_BLANK)
    sizes = block.ends - block.starts
    total = np.append(0, np.cumsum(sizes + 1))
    row = block.row_of_word()
    for n in range(1, longest + 1):
        first = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :]) if len(row) >= n else np.zeros(0, np.int64)
        yield first, ends[first + n] ^ shift(starts[first], total[first + n] - total[first] - 1)


def _bucket_counts(buckets: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), lower=True, between=NOT_LETTER):
                for _, crcs in ngram_crcs(block, longest):
                    counts += np.bincount(crcs % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], names=["bucket", "n"])

    return run


def count_buckets(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """``bucket`` and ``n``, the n-grams of all texts that fall into it; buckets without any are left out."""
    parts = texts.select(F.col(text_col).alias("text")).mapInArrow(_bucket_counts(buckets, longest), "bucket int, n bigint")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus share, per bucket, with one added to every count.

    Both inputs are tables of :func:`count_buckets`, at most ``buckets`` rows each.
    """
    counts = np.zeros((2, buckets))
    for side, table in enumerate((corpus, target)):
        for bucket, n in table.collect():
            counts[side, bucket] = n
    (s, t), (s_all, t_all) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))).astype(np.int64)


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, sums = [], [], []
            for block in blocks(batch.column(1), lower=True, between=NOT_LETTER):
                n, total = np.zeros((2, len(block.first) - 1), np.int64)
                for first, crcs in ngram_crcs(block, longest):
                    so_far = np.append(0, np.cumsum(gains[crcs % len(gains)]))
                    at = np.searchsorted(first, block.first)
                    n += np.diff(at)
                    total += np.diff(so_far[at])
                words.append(block.counts())
                features.append(n)
                sums.append(total)
            if words:
                n = np.concatenate(features)
                columns = np.concatenate(words), n, np.concatenate(sums) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=["id", "n_words", "n_features", "weight"]
                )

    return run


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
) -> DataFrame:
    """Every document with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, highest
    scores first and ties to the smaller id; their ``rank`` counts from 1, the others'
    is null. A null or empty text has no features and weight 0. Rows without an id
    share one noise value and come last among ties; rows that repeat an id are drawn
    one by one. Without any target text the weights come from the corpus alone.
    """
    gains = bucket_gains(count_buckets(docs, text_col, buckets, longest), count_buckets(target, target_text_col, buckets, longest), buckets)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = texts.mapInArrow(_weights(gains, longest), shape).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))).cast("bigint")
    )
    # Rows that may be drawn come first. The row number splits up repeated rows; both it and the slices are fixed once written.
    scored = settled(scored.withColumn("short", F.col("n_words") < least_words).withColumn("row", F.monotonically_increasing_id()), "resampling_scores")
    order = [F.asc("short"), F.desc("score"), F.asc_nulls_last("id"), F.asc("row")]
    sliced = settled(scored.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "resampling_order")
    sizes = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("short")).alias("long"))
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "slice",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.floor(F.sum("long").over(every) * percent / 100).alias("drawn"),
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    ranked = sliced.join(offsets, "slice").withColumn("place", place)
    rank = F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("bigint").alias("rank")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank)
