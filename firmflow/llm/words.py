"""Words of whole Arrow string columns as numpy arrays, for use inside ``mapInArrow``.

Texts are cut at white space (blank, tab to carriage return). A block of texts
is handled at once: one byte array, word starts and ends, and 64-bit word
hashes that are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
NOT_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equal only for equal input)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            for name, base in (("up", self.base), ("down", _inverse(self.base))):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=U64))
        return self.up, self.down


_BYTES, _SPANS = Powers(0x9E3779B97F4A7C15), (Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F))
_CODE = mix(np.arange(1, 257, dtype=U64) * U64(0x2545F4914F6CDD1D))


def _between(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * down[starts]


def span_hash(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of the token sequence ``tokens[start:end]`` for each span; ``which`` picks one of two independent hashes."""
    up, down = _SPANS[which].upto(len(tokens) + 1)
    sums = np.zeros(len(tokens) + 1, U64)
    np.cumsum(tokens * up[: len(tokens)], out=sums[1:])
    return mix(_between(sums, down, starts, ends) + (ends - starts).astype(U64))


@dataclass
class Block:
    """Words of a run of rows. Row ``r`` has the words ``first[r]:first[r + 1]``."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        up, down = _BYTES.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, U64)
        np.cumsum(_CODE[self.data] * up[: len(self.data)], out=sums[1:])
        return mix(_between(sums, down, self.starts, self.ends) + (self.ends - self.starts).astype(U64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def text(self, a: int, b: int) -> bytes:
        """Words ``a:b`` joined by one blank each."""
        return b" ".join(self.data[self.starts[a] : self.ends[b - 1]].tobytes().split()) if b > a else b""


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of at most ``most`` bytes, or of one longer row."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield slice(a, b)
        a = b


def blocks(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Iterator[Block]:
    """The words of ``column``, block by block; ``lower`` puts A-Z into lower case, ``between`` marks the bytes that separate words."""
    body, offsets = raw_bytes(column)
    for rows in row_blocks(offsets):
        at = offsets[rows.start : rows.stop + 1]
        data = body[at[0] : at[-1]]
        at = at - at[0]
        if lower:
            data = LOWER[data]
        word = ~between[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        filled = at[:-1] < at[1:]
        before[at[:-1][filled]] = False
        after[at[1:][filled] - 1] = False
        starts = np.flatnonzero(word & ~before)
        ends = np.flatnonzero(word & ~after) + 1
        yield Block(rows, data, starts, ends, np.searchsorted(starts, at))
