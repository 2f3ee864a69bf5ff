"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a maximal run of bytes other than space and the ASCII controls 9 to
13. All of those are single bytes in UTF-8, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [9, 10, 11, 12, 13, 32]
IS_SPACE = np.isin(np.arange(256), SPACES)
#: A-Z to a-z; every other byte stays.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Texts are worked on in runs of about this many bytes, so that temporary arrays stay in the CPU's cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class Chunk:
    """Consecutive rows of a text column: row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into chunks of whole rows; null counts as an empty text.

    A row longer than ``limit`` gets a chunk of its own.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def word_bounds(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the index of its first word (one more at the end)."""
    n = len(chunk.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(chunk) + 1, np.int64)
    space = IS_SPACE[chunk.data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < n)]
    before[inner] = True
    after[inner - 1] = True
    word = ~space
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            step = min(filled, size - filled)
            table[filled : filled + step] = table[:step] * np.uint64(pow(base, filled, 1 << 64))
            filled += step
        out.append(table)
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = np.arange(256, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(0xA0761D6478BD642F)
_LOWER_VALUES = _VALUES[LOWER]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, such as a word; it depends on its bytes alone, with A-Z lower-cased if asked."""
    size = 1 << max(19, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    values = _LOWER_VALUES if lower else _VALUES
    np.cumsum(values[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of the rows ``rows``: whether each occurs again in its row, and whether it has occurred before there."""
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if len(hashes) > 1:
        own = mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        later[order[1:][same]] = True
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
    return twice, later


def as_signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
