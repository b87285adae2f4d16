"""Token counts of document sections from one encoding of the whole text.

Counting sections one by one gives wrong sums, because tokens may cross their
borders. Here every document is encoded once. The tokens of a byte-level
vocabulary tile the text's bytes, so their lengths give each token's span, and
an interval join of token spans with section spans allocates the tokens. A
token that crosses a border belongs to the section that holds its first byte
(``rule="first"``) or most of its bytes, the earlier one if equal (``"most"``).
Section counts add up to the document's count under either rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut before encoding, at a blank between two letters, where no token of ``PIECES`` crosses.
CUT_CHARS = 100_000
_SAFE_CUT = re.compile(r"[^\W\d_](?= [^\W\d_])")


@cache
def _encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the byte length of every token, built once per worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), lengths


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CUT_CHARS:
        found = _SAFE_CUT.search(text, start + CUT_CHARS)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, for consecutive spans that both cover the same bytes."""
    starts = np.append(0, token_ends[:-1])
    home = np.searchsorted(section_ends, starts, "right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends - 1, "right")
        for t in np.flatnonzero(home != last):
            edges = np.clip(np.append(starts[t], section_ends[home[t] : last[t] + 1]), starts[t], token_ends[t])
            home[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(home, minlength=len(section_ends))


def _count(rank_file, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(rank_file.value)
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                if not text:
                    rows.append((row, 0, 0, 0))
                    continue
                tokens = np.concatenate([np.asarray(encoding.encode_ordinary(p), np.int64) for p in _parts(text)])
                data = np.frombuffer(text.encode(), np.uint8)
                ends = np.append(np.flatnonzero(data[:-1] == 10) + 1, len(data))
                counts = allocate(np.cumsum(lengths[tokens]), ends, rule)
                rows += zip([row] * len(ends), range(len(ends)), np.diff(np.append(0, ends)).tolist(), counts.tolist(), strict=True)
            row, section, size, tokens = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int32()) for c in (section, size, tokens))],
                names=["id", "section", "n_bytes", "n_tokens"],
            )

    return run


def section_tokens(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "first") -> DataFrame:
    """One row per document and section (line, with its line break): ``section`` from 0, ``n_bytes``, ``n_tokens``.

    ``rank_path`` is the rank file of a byte-level vocabulary on storage that
    Spark reads; it has a fixed size of a few MB. An empty or null text has one
    empty section. Rows with null or repeated ids are counted like any other.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    spark: SparkSession = docs.sparkSession
    ranks = spark.read.format("binaryFile").load(rank_path).select("content").first().content
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, section int, n_bytes int, n_tokens int"
    return texts.mapInArrow(_count(spark.sparkContext.broadcast(bytes(ranks)), rule), shape).withColumnRenamed("id", id_col)
