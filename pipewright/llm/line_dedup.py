"""Remove lines that many documents share, keeping each in one document.

1. Every task hashes the long lines of its documents into two Bloom filters: one
   for hashes seen once, one for those seen again. Tasks' filters are merged
   piece by piece: what two tasks have seen once each has been seen twice.
2. Only lines that the second filter holds can repeat. Their digests are
   shuffled, counted exactly, and each one's keeper is chosen.
3. Documents that lose lines are rewritten; all others pass as they are.

The filters have a fixed size, so what is sent to the tasks doesn't grow with the
corpus. A filter that fills up lets more lines through to the exact count, which
costs time but changes no result; more ``filter_bits`` avoid that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm import words
from pipewright.llm.columns import free_name
from pipewright.session import ensure_checkpoint_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FILTER_BITS = 1 << 26
#: Bits of a filter that are merged as one row.
PIECE_BITS = 1 << 19
#: Groups of tasks whose filters are merged first, so that no task merges those of all tasks.
MERGE_GROUPS = 32
#: Keys held by more than this share of all suspects are at most as many, and are looked up without a shuffle.
HOT_SHARE = 1000

_WHITE = bytes(words.SPACES)


@dataclass
class Lines:
    """Lines of a chunk of texts: each one's row, hash, and place in the chunk's bytes."""

    data: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def long_lines(column: pa.Array, min_chars: int) -> Iterator[Lines]:
    """Lines of at least ``min_chars`` code points, without white space around them and hashed with A-Z lower-cased.

    A line that repeats within its row comes once.
    """
    for chunk in words.chunks(column):
        data, offsets = chunk.data, chunk.offsets
        starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        starts = starts[starts < len(data)]
        solid = np.flatnonzero(~words.IS_SPACE[data])
        first = np.searchsorted(solid, starts)
        last = np.searchsorted(solid, np.append(starts[1:], len(data))) - 1
        some = last >= first
        starts, ends = solid[first[some]], solid[last[some]] + 1
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        long = chars[ends] - chars[starts] >= min_chars
        starts, ends = starts[long], ends[long]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        hashes = words.span_hashes(data, starts, ends)
        new = ~words.repeats(hashes, rows)[1]
        yield Lines(data, chunk.first + rows[new], hashes[new], starts[new], ends[new])


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bits that stand for each hash."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def _filters(min_chars: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for lines in long_lines(batch.column(0), min_chars):
                hashes, count = np.unique(lines.hashes, return_counts=True)
                at = places(hashes, bits)
                twice[at[:, (count > 1) | once[at].all(axis=0)]] = True
                once[at] = True
        yield from _pieces({k: (np.packbits(once[k * PIECE_BITS:(k + 1) * PIECE_BITS]), np.packbits(twice[k * PIECE_BITS:(k + 1) * PIECE_BITS]))
                            for k in range(-(-bits // PIECE_BITS))})

    return run


def _pieces(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for piece, (once, twice) in found.items():
        if once.any():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of a partition, piece by piece."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, *packed in zip(*(batch.column(n).to_pylist() for n in ("piece", "once", "twice"))):
            once, twice = (np.frombuffer(p, np.uint8) for p in packed)
            if piece in found:
                a, b = found[piece]
                once, twice = a | once, b | twice | (a & once)
            found[piece] = once, twice
    yield from _pieces(found)


def seen_twice(documents: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter, packed to bytes, of all long lines that occur in two rows or more."""
    schema = "piece int, once binary, twice binary"
    part = documents.select(F.col(text_col).cast("string")).mapInArrow(_filters(min_chars, bits), schema)
    part = part.repartition("piece", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).mapInArrow(_merge, schema)
    merged = part.repartition("piece").mapInArrow(_merge, schema)
    out = np.zeros(-(-bits // 8), np.uint8)
    for row in merged.select("piece", "twice").toLocalIterator():  # as large as the filter, whatever the corpus
        start = row["piece"] * PIECE_BITS // 8
        out[start:start + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return out


def line_key(line: bytes) -> bytes:
    """Digest of a line without white space around it, A-Z lower-cased."""
    return blake2b(line.strip(_WHITE).lower(), digest_size=16).digest()


def _without(texts: pa.Array, lost: pa.Array) -> pa.Array:
    """Each text without the lines of its lost digests, and how many these were."""
    out = []
    for text, gone in zip(texts.to_pylist(), map(set, lost.to_pylist())):
        if not gone:
            out.append({"text": text, "n": 0})
            continue
        lines = text.encode().split(b"\n")
        kept = [line for line in lines if line_key(line) not in gone]
        out.append({"text": b"\n".join(kept).decode(), "n": len(lines) - len(kept)})
    return pa.array(out, pa.struct({"text": pa.string(), "n": pa.int64()}))


def drop_shared_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Take lines of ``min_chars`` or more code points that ``min_documents`` or more documents hold out of all but one.

    Lines are compared without white space around them and with A-Z lower-cased.
    The document with the largest id keeps all of its copies; the others lose
    all of theirs. Returns the rows with their new text and ``n_lines`` (lines
    before, split at line feeds; a null or empty text has one) and ``n_dropped``.
    A null text stays null. Rows that share an id count as one document. Rows
    with a null id don't count and lose nothing. Other columns stay;
    existing columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    twice = spark.sparkContext.broadcast(seen_twice(documents.where(F.col(id_col).isNotNull()), text_col, min_chars, filter_bits))

    @F.arrow_udf("array<binary>")
    def suspects(texts: pa.Array) -> pa.Array:
        """Digests of the lines of each text that may occur elsewhere."""
        rows, keys = [np.zeros(0, np.int64)], []
        for lines in long_lines(texts, min_chars):
            at = places(lines.hashes, filter_bits)
            held = (twice.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)
            rows.append(lines.rows[held])
            keys += [line_key(lines.data[a:b].tobytes()) for a, b in zip(lines.starts[held].tolist(), lines.ends[held].tolist())]
        order = np.argsort(found := np.concatenate(rows), kind="stable")
        ends = np.searchsorted(found[order], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.binary()).take(pa.array(order)))

    whole = F.col(text_col).cast("string")
    counted = documents.drop("n_lines", "n_dropped").withColumns({
        text_col: whole, "n_lines": F.coalesce(F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1, F.lit(1)).cast("long")})
    mark, lost_col = free_name(documents, "suspects"), free_name(documents, "lost")
    # Spark runs this function again where its result is used, which takes less than storing all texts.
    marked = counted.withColumn(mark, F.when(F.col(id_col).isNotNull(), suspects(F.coalesce(text_col, F.lit("")))))
    pairs = marked.select(F.col(id_col).alias("id"), F.explode(mark).alias("key")).distinct().checkpoint()
    lost = _lost_lines(pairs, min_documents).select(F.col("id").alias(id_col), F.col("keys").alias(lost_col))

    some = F.coalesce(F.size(mark) > 0, F.lit(False))
    rest = F.arrow_udf(_without, "struct<text:string,n:long>")(text_col, F.coalesce(lost_col, F.array().cast("array<binary>")))
    changed = marked.where(some).drop(mark).join(lost, id_col, "left").withColumn(lost_col, rest).withColumns(
        {text_col: F.when(F.col(text_col).isNotNull(), F.col(f"`{lost_col}`.text")), "n_dropped": F.col(f"`{lost_col}`.n")})
    same = marked.where(~some).withColumn("n_dropped", F.lit(0).cast("long"))
    return same.select(*counted.columns, "n_dropped").union(changed.select(*counted.columns, "n_dropped"))


def _lost_lines(pairs: DataFrame, min_documents: int) -> DataFrame:
    """For each document ``id`` that loses lines, their ``keys``; ``pairs`` has one row for each document and key."""
    shared = pairs.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_documents).checkpoint()
    frequent = F.col("n") * HOT_SHARE > pairs.count()
    hot = F.broadcast(shared.where(frequent))  # fewer than HOT_SHARE rows, as the counts add up to all pairs
    found = pairs.join(hot, "key").unionByName(pairs.join(hot, "key", "left_anti").join(shared.where(~frequent), "key"))
    return found.where("id <> keeper").groupBy("id").agg(F.collect_list("key").alias("keys"))
