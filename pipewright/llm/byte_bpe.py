"""Byte-level BPE: encode whole texts to token ids, and ids back to bytes.

A text is split by a pattern and each piece is merged separately. The pieces of
a batch of texts are found at once, from the kinds of its characters. Its distinct
pieces are grouped by length into padded matrices of ids. In each round, every
row merges its leftmost pair of lowest rank; finished rows leave the matrix.
Ranks of pairs come from a hash table. Pieces seen before are looked up, so
common ones are merged once for each task.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kinds of characters that the pattern tells apart; all others are of kind 0.
SPACE, LETTER, NUMBER = 1, 2, 3
ENDINGS = "s", "t", "m", "d", "re", "ve", "ll"
#: Pieces whose ids a task keeps; beyond this it starts afresh.
KEPT_PIECES = 300_000
#: Longer pieces are merged one by one from a heap, as a matrix row would take quadratic time.
MATRIX_BYTES = 1024
MATRIX_CELLS = 1 << 17
#: Rows go back to Spark in batches made from about this much input.
BATCH_BYTES = 4 << 20
NONE = np.int32(2**31 - 1)
_RANDOM = np.random.default_rng(0)
BYTE_WEIGHTS, PLACE_WEIGHTS = (_RANDOM.integers(1, 2**64, n, np.uint64) for n in (256, MATRIX_BYTES))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a text file of lines ``<base64> <rank>``, through Spark's reader."""
    rows = spark.read.text(path).where("value <> ''").collect()  # one row for each vocabulary entry
    return {base64.b64decode(token): int(rank) for token, rank in (r["value"].split() for r in rows)}


class PairTable:
    """Hash table from a pair of token ids to the rank of their concatenation, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.bits = max(4, (4 * len(found)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys, values = np.array(list(found), np.int64), np.array(list(found.values()), np.int32)
        slots = self._slots(keys)
        self.probes = 0
        while len(keys):  # those that find their slot taken try the next one
            self.probes += 1
            free = self.keys[slots] == -1
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NONE``; an id below 0 has no pair."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        out[(left.ravel() < 0) | (right.ravel() < 0)] = NONE
        return out.reshape(left.shape)


class ByteBpe:
    """An encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        by_rank = [b""] * size
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.token_ends = np.cumsum([len(t) for t in by_rank])
        self.token_sizes = np.array([len(t) for t in by_rank])
        self.token_bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of similar length: all in a row, and the number of ids of each."""
        width = max(map(len, pieces))
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        done, done_sizes = ids.copy(), sizes.copy()
        rows = np.arange(len(pieces))
        ranks = self.pairs(ids[:, :-1], ids[:, 1:]) if width > 1 else np.full((len(rows), 1), NONE)
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of the lowest
            best = ranks[np.arange(len(rows)), at]
            left = best != NONE
            if not left.all():
                out = rows[~left]
                done[out, : ids.shape[1]] = ids[~left]
                done_sizes[out] = sizes[~left]
                ids, ranks, rows, sizes, at, best = (x[left] for x in (ids, ranks, rows, sizes, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            sizes = sizes - 1
            keep = np.ones(ids.shape, bool)  # closes the gap after the merged pair
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            if ids.shape[1] == 1:
                ranks = np.full((len(rows), 1), NONE)
                continue
            keep = np.ones(ranks.shape, bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for near in (at - 1, at):  # only pairs with the new token change
                has = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                ranks[has, near[has]] = self.pairs(ids[has, near[has]], ids[has, near[has] + 1])
        return done[np.arange(width) < done_sizes[:, None]], done_sizes

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, from a heap of pairs over a linked list."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NONE]
        heapq.heapify(heap)
        tokens: dict[int, bytes] = {}

        def token(i: int) -> bytes:
            if i not in tokens:
                tokens[i] = self.token_bytes[self.token_ends[i] - self.token_sizes[i] : self.token_ends[i]].tobytes()
            return tokens[i]

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else n
            if j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (r := self.ranks.get(token(ids[a]) + token(ids[b]))) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def merge(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece: all in a row, and where each piece starts in them (with the end at last)."""
        whole = np.fromiter((self.ranks.get(b, -1) for b in raw), np.int32, len(raw))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        sizes = np.ones(len(raw), np.int64)
        order, found = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        below = 1
        while below < 2 * MATRIX_BYTES:
            fits = (lengths > below // 2) & (lengths <= below) & (whole < 0)
            for part in np.array_split(np.flatnonzero(fits), -(-int(fits.sum()) * below // MATRIX_CELLS) or 1):
                if len(part):
                    ids, sizes[part] = self.merge_matrix([raw[k] for k in part.tolist()])
                    order.append(part)
                    found.append(ids)
            below *= 2
        for k in np.flatnonzero((lengths > MATRIX_BYTES) & (whole < 0)).tolist():
            found.append(self.merge_long(raw[k]))
            order.append(np.array([k]))
            sizes[k] = len(found[-1])
        order = np.concatenate(order)
        starts = np.empty(len(raw), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(found)[spans(starts, sizes)], np.concatenate(([0], np.cumsum(sizes)))

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The number under which each of the distinct pieces is kept; new ones are merged first."""
        if len(self.index) > KEPT_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self.index]
        if new:
            ids, bounds = self.merge(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.flat = np.concatenate([self.flat, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + bounds[1:]])
        return np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends in them (with a leading 0).

        ``data`` holds the UTF-8 bytes of all texts, ``ends`` where each one ends in them.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(ends) + 1, np.int64)
        raw = data.tobytes()
        starts = piece_starts(raw, ends)
        sizes = np.diff(starts, append=len(data))
        group, first = alike(data, starts, sizes)
        at = self._numbers([raw[a:b] for a, b in zip(starts[first].tolist(), (starts + sizes)[first].tolist())])[group]
        begins, counts = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate(([0], np.cumsum(counts)))
        return self.flat[spans(begins, counts)], total[np.concatenate(([0], np.searchsorted(starts, ends)))]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each id."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[spans(self.token_ends[ids] - sizes, sizes)], sizes


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def piece_starts(raw: bytes, ends: np.ndarray) -> np.ndarray:
    """Where each match of ``PATTERN`` starts in the UTF-8 bytes of texts that end at ``ends``."""
    codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    data = np.frombuffer(raw, np.uint8)
    at = np.arange(len(data)) if len(codes) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
    n, kind = len(codes), _kinds()[codes]
    opens = np.zeros(n + 1, bool)  # texts
    opens[0] = True
    opens[np.searchsorted(at, ends)] = True
    starts = opens.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    # The last of some spaces stands alone before other characters, or joins them if it is a plain one.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:n])
    starts[last] = True
    starts[last[codes[last] == 0x20] + 1] = False
    # A quote that starts a piece takes a short ending of the letters behind it.
    quotes = np.flatnonzero((codes[:-1] == 0x27) & starts[: n - 1] & (kind[1:] == LETTER) & ~opens[1:n])
    for ending in ENDINGS:
        held = quotes[quotes + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            held = held[(codes[held + i] == ord(letter)) & ~opens[held + i]]
        starts[held + 1] = False
        starts[held + len(ending) + 1] = True
    return at[np.flatnonzero(starts[:n])]


def alike(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal spans of ``data`` that cover it: the group of each span, and a span of each group.

    Spans are grouped by a hash and then compared; one that differs from its group's span gets a group of its own.
    """
    spot = np.arange(len(data), dtype=np.int32)
    place = spot - np.repeat(starts.astype(np.int32), sizes)
    hashes = np.add.reduceat(BYTE_WEIGHTS[data] * PLACE_WEIGHTS[place & (len(PLACE_WEIGHTS) - 1)], starts)
    group, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[group[::-1]] = np.arange(len(starts))[::-1]
    other = spot - np.repeat((starts - starts[first[group]]).astype(np.int32), sizes)
    same = np.logical_and.reduceat(data == data[other], starts) & (sizes == sizes[first[group]])
    alone = np.flatnonzero(~same)
    group[alone] = len(first) + np.arange(len(alone))
    return group, np.concatenate([first, alone])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@lru_cache(maxsize=2)
def _coder(packed: bytes) -> ByteBpe:
    """One coder for each vocabulary and Python worker."""
    import pickle

    return ByteBpe(pickle.loads(packed))


def _pack(ranks: dict[bytes, int]) -> bytes:
    import pickle

    return pickle.dumps(ranks)


def parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``most``."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield row, end
        row = end


def encode(documents: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids",
           replace: bool = False) -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text as array<int>, without special tokens.

    A null text counts as empty and has no ids. ``replace`` drops the text
    column, which then isn't sent to the executors' Python and back. All other
    columns, their order and repeated rows stay. An existing ``ids_col`` is replaced.
    """
    return _mapped(documents, ranks, text_col, ids_col, "array<int>", _encode_column, replace)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", bytes_col: str = "decoded",
           replace: bool = False) -> DataFrame:
    """Add ``bytes_col``, the bytes that each row's ids stand for; null ids give no bytes."""
    return _mapped(encoded, ranks, ids_col, bytes_col, "binary", _decode_column, replace)


def _encode_column(coder: ByteBpe, column: pa.Array) -> pa.Array:
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    flat, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in parts(np.diff(bounds), 1 << 20):
        ids, own = coder.encode(data[bounds[a] : bounds[b]], bounds[a + 1 : b + 1] - bounds[a])
        flat.append(ids)
        ends.append(own[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(flat), pa.int32()))


def _decode_column(coder: ByteBpe, column: pa.Array) -> pa.Array:
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ids = column.flatten().to_numpy(zero_copy_only=False)
    done, data, ends = 0, [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    for a, b in parts(sizes, 1 << 19):
        own = sizes[a:b]
        out, lengths = coder.decode(ids[done : done + int(own.sum())])
        done += int(own.sum())
        data.append(out)
        total = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        ends.append(total[np.cumsum(own)] + ends[-1][-1])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(column), [None, pa.py_buffer(np.concatenate(ends)), pa.py_buffer(np.concatenate(data))]).cast(pa.binary())


def _mapped(frame: DataFrame, ranks: dict[bytes, int], source: str, target: str, kind: str, column_of, replace: bool) -> DataFrame:
    packed = frame.sparkSession.sparkContext.broadcast(_pack(ranks))  # a vocabulary has a fixed size
    others = [c for c in frame.columns if c != target and not (replace and c == source)]
    names = [f"c{i}" for i in range(len(others))]
    taken = frame.select(F.col(f"`{source}`").alias("source"), *(F.col(f"`{c}`").alias(n) for c, n in zip(others, names)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(packed.value)
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):  # small ones, to save memory on both sides
                yield pa.RecordBatch.from_arrays([*part.columns[1:], column_of(coder, part.column(0))], [*names, "target"])

    schema = ", ".join([*(f"{n} {taken.schema[n].dataType.simpleString()}" for n in names), f"target {kind}"])
    return taken.mapInArrow(run, schema).toDF(*others, target)
