"""Byte-level BPE: texts to token ids and back, exactly as the merge rules have it.

Merging pairs step by step takes time that grows faster than the text. Here an
Aho-Corasick trie (bytes mapped to Latin-1 characters, one each) gives the longest
token that starts at a byte. Encoding walks from longest match to longest match. A token may follow another only if the merge rules would leave that pair
alone, which is remembered per pair. Where no token fits, the walk steps back
and the place is never tried again, so the time is linear in the text.

An encoding made of such pairs is the one that merging gives: a prefix of a text
has one valid chain of tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmflow.llm.token_counts import PIECES, _parts

#: Encodings that a worker remembers: this many pieces, each of at most ``SHORT`` characters.
REMEMBERED, SHORT = 1 << 18, 64
_PIECE = regex.compile(PIECES)


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids; the id is also the rank of the merge that makes the token."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class _Remembered(dict):
    """Ids of the pieces seen lately, as packed int32; others are worked out by ``encode``.

    A full table becomes the older one, from which pieces that are still in use come back.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or array("i", self.encode(piece)).tobytes()
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """A vocabulary of ranked tokens. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, ranks))
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.trie.add_word(token)
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)
        self.halves = lru_cache(None)(self._halves)
        self.piece_ids = _Remembered(self.encode_piece)

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts that the last merge of ``token`` joins, or None if merging never makes this token."""
        parts = list(token)
        while len(parts) > 2:
            pairs = [a + b for a, b in zip(parts, parts[1:])]
            known = [self.ranks[pair] for pair in pairs if pair in self.ranks]
            if not known:
                return None
            i = pairs.index(self.tokens[min(known)])
            parts[i : i + 2] = [pairs[i]]
        return tuple(parts)

    def _fits(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens side by side (``before`` is empty at the start).

        Their merges are undone, the latest first. At no time may the parts that
        touch have made a pair that was due before the merge just undone.
        """
        ranks, halves = self.ranks, self.halves
        if len(token) > 1 and not halves(token):
            return False
        due = len(ranks) + 256
        while before:
            if ranks.get(before + token, due) < due:
                return False
            if len(before) > 1 and (len(token) == 1 or ranks[before] > ranks[token]):
                due, before = ranks[before], halves(before)[1]
            elif len(token) > 1:
                # Of equal pairs the left one is merged first, so the touching pair also wins a draw.
                due, token = ranks[token] + 1, halves(token)[0]
            else:
                break
        return True

    def _shorter(self, token: str) -> str:
        """The longest token that ``token`` starts with, apart from itself; empty if none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece; a piece that is a token is that token."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        ranks, fits, shorter, prefix, most = self.ranks, self.fits, self.shorter, self.trie.longest_prefix, self.longest
        dead: set[int] = set()
        tokens = [""]
        at, token = 0, None
        while at < len(text):
            if token is None:
                # The trie knows how far some token matches; one may end earlier.
                ahead = text[at : at + most]
                token = ahead[: prefix(ahead)]
                if token not in ranks:
                    token = shorter(token)
            while token and (dead and at + len(token) in dead or not fits(tokens[-1], token)):
                token = shorter(token)
            if token:
                tokens.append(token)
                at += len(token)
                token = None
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
        return list(map(ranks.__getitem__, tokens[1:]))

    def encode(self, text: str) -> np.ndarray:
        pieces = chain.from_iterable(map(_PIECE.findall, _parts(text)))
        return np.frombuffer(b"".join(map(self.piece_ids.__getitem__, pieces)), np.int32)


class TokenBytes:
    """The bytes of all tokens in one array, for decoding many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@cache
def _encoder(rank_file: bytes) -> BytePairs:
    return BytePairs(read_ranks(rank_file))


@cache
def _decoder(rank_file: bytes) -> TokenBytes:
    return TokenBytes(read_ranks(rank_file))


def _encode(ranks: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value).encode
        for batch in batches:
            made = pa.array([encode(text.as_py()) for text in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=["id", "tokens"])

    return run


def _decode(ranks: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(ranks.value).decode
        for batch in batches:
            made = [decode(tokens.values.to_numpy()).tobytes() for tokens in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], names=["id", "tokens", "decoded"])

    return run


def broadcast_ranks(docs: DataFrame, rank_path: str) -> Broadcast:
    """The rank file, a few MB that do not grow with the data, for all workers."""
    spark = docs.sparkSession
    content = spark.read.format("binaryFile").load(rank_path).select("content").first().content
    return spark.sparkContext.broadcast(bytes(content))


def encode_texts(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``tokens`` (array of ids) of every row; a null or empty text has no tokens.

    Rows with null or repeated ids are encoded like any other; other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, tokens array<int>"
    return texts.mapInArrow(_encode(ranks), shape).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: Broadcast, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``id_col``, ``tokens`` and ``decoded`` (the bytes that the ids stand for); null tokens give no bytes."""
    ids = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(tokens_col), F.array().cast("array<int>")).alias("tokens"))
    shape = f"id {ids.schema['id'].dataType.simpleString()}, tokens array<int>, decoded binary"
    return ids.mapInArrow(_decode(ranks), shape).withColumnRenamed("id", id_col)
