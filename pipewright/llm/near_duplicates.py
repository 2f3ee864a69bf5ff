"""Near-duplicate documents by one-permutation MinHash.

A document is its set of distinct five-word shingles. Two documents are linked
when their sets' Jaccard similarity reaches a threshold; a component of linked
documents is one group of copies.

1. Each set is sketched in one pass: one hash orders all shingles, the hash
   range is cut into bins, and each bin keeps its smallest value. An empty bin
   borrows from a filled one that is picked by a random order fixed per bin
   (optimal densification). Documents with equal sets share one node from here.
2. Bands of bins are bucket keys. In each bucket, the smallest id is linked with
   every other member: a star, so candidates grow with the bucket and not with
   its square. Full sets confirm every edge.
3. A star can miss a link between two members that its centre resembles less.
   So buckets that still hold members of different components are compared in
   full, in blocks, inside tasks; only links that join two components come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm import words
from pipewright.llm.components import connected_components
from pipewright.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 85
BINS = 256
BAND_BINS = 8
#: Members of a bucket that one task compares with one another.
BLOCK = 512

_SHINGLE = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(1, SHINGLE_WORDS + 1)]
_SHORT = np.uint64(0x8CB92BA72F3D8DD7)
_BAND = np.random.default_rng(5).integers(1, 1 << 63, (BINS // BAND_BINS, BAND_BINS), np.int64).astype(np.uint64) | np.uint64(1)
#: For each bin, the order in which it asks the others for a value.
_ORDER = np.argsort(np.random.default_rng(6).random((BINS, BINS)), axis=1).astype(np.uint8)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    Fewer than five words give one shingle of them all; no words give none.
    """
    for chunk in words.chunks(column):
        starts, ends, rows = words.word_bounds(chunk)
        hashes = words.span_hashes(chunk.data, starts, ends)
        full = len(hashes) - SHINGLE_WORDS + 1
        if full > 0:
            shingles = hashes[:full] * _SHINGLE[0]
            for k in range(1, SHINGLE_WORDS):
                shingles += hashes[k : full + k] * _SHINGLE[k]
            shingles = words.mix(shingles)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(shingles[a : b - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = sum(hashes[a + k : a + k + 1] * _SHINGLE[k] for k in range(b - a))
                yield words.mix(short + _SHORT * np.array([b - a], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def sketch(own: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin; an empty bin takes that of the first filled one in its order."""
    bins = (own >> np.uint64(56)).astype(np.int64)
    first = np.concatenate(([True], bins[1:] != bins[:-1]))
    out = np.zeros(BINS, np.uint64)
    filled = bins[first]
    out[filled] = own[first]
    if len(filled) < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = out[filled[_ORDER[empty][:, filled].argmin(axis=1)]]
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, sketched = [], [], []
        for own in shingle_sets(batch.column(1)):
            counts.append(len(own))
            keys.append(np.array([own.sum(), np.bitwise_xor.reduce(words.mix(own + _SHORT))], np.uint64).tobytes())
            if len(own):
                sketched.append(sketch(own))
        n_bands = len(_BAND)
        values = np.array(sketched, np.uint64).reshape(-1, n_bands, BAND_BINS)
        bands = words.mix((values * _BAND).sum(axis=2) + np.arange(n_bands, dtype=np.uint64))
        ends = np.concatenate(([0], np.cumsum(np.array(counts) > 0))) * n_bands
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.as_signed(bands.ravel())))],
            ["id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = iter(shingle_sets(batch.column(1)))
        for start in range(0, batch.num_rows, 500):  # sets take more room than texts
            part = batch.column(0).slice(start, 500)
            own = [next(rows) for _ in range(len(part))]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in own])))
            flat = np.concatenate(own) if own else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.as_signed(flat)))],
                ["id", "shingles"])


def similar(common, size_a, size_b, percent: int = SIMILARITY):
    """Whether the Jaccard similarity is at least ``percent``, in whole numbers; for columns or arrays."""
    return common * 100 >= (size_a + size_b - common) * percent


def _joining_links(table: pa.Table) -> pa.Table:
    """Links of one block of a bucket that join different components, found by exact set intersections."""
    ids, parts = table.column("id").to_numpy(), table.column("component").to_numpy()
    column = table.column("shingles").combine_chunks()
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    n = len(ids)
    _, values, seen = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), sizes)
    shared = seen[values] > 1
    rows, values = rows[shared], np.unique(values[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)  # counts stay exact below 2**24
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    width = 8192
    for low in range(0, int(values[-1]) + 1 if len(values) else 0, width):
        a, b = np.searchsorted(values, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[rows[a:b], values[a:b] - low] = 1
        common += has @ has.T
    a, b = np.nonzero(np.triu(similar(common.astype(np.int64), sizes[:, None], sizes[None, :]), 1))
    apart = parts[a] != parts[b]
    a, b = np.minimum(parts[a], parts[b])[apart], np.maximum(parts[a], parts[b])[apart]
    found = np.unique(np.stack([a, b], axis=1), axis=0)
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    kept = []
    for x, y in found.tolist():  # a spanning forest is enough
        if (p := top(x)) != (q := top(y)):
            root[q] = p
            kept.append((x, y))
    return pa.table({"a": pa.array([x for x, _ in kept], pa.int64()), "b": pa.array([y for _, y in kept], pa.int64())})


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.85 or more.

    Words are lower-cased (A-Z). Returns one row for each input row:
    ``id_col``, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (whether it is that
    smallest id). A text without words, or null, has an empty set and no links.
    Rows that repeat an id count as one document and share its component. A
    null id has no component and is kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = texts.mapInArrow(_sketches, "id long, n_shingles long, set_key binary, bands array<long>").checkpoint()

    # Equal sets share one node, named by their smallest id.
    nodes = sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("node"), F.first("bands").alias("bands")).checkpoint()
    slots = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = slots.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("members")).where("members > 1")
    members = slots.join(buckets, "bucket").checkpoint()

    wanted = members.select(F.col("node").alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>").checkpoint()

    stars = members.where("node <> centre").select("centre", "node").distinct()
    left = sets.select(F.col("id").alias("node"), F.col("shingles").alias("own"))
    right = sets.select(F.col("id").alias("centre"), "shingles")
    common = F.size(F.array_intersect("own", "shingles"))
    links = stars.join(left, "node").join(right, "centre").where(
        similar(common, F.size("own"), F.size("shingles"))).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    found = connected_components(links)

    # Buckets whose members are still apart are compared in full.
    placed = members.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        "bucket", "node", "members", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")).where("low < high")
    once = apart.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))  # bands often repeat a bucket
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = placed.join(once.select("bucket"), "bucket", "left_semi").select(
        "bucket", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "bucket", F.col("node").alias("id"), "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    more = dealt.join(sets, "id").groupBy("bucket", "x", "y").applyInArrow(_joining_links, "a long, b long")
    joined = connected_components(more)

    final = found.join(joined.select(F.col("id").alias("component"), F.col("component").alias("further")), "component", "left").select(
        F.col("id").alias("node"), F.coalesce("further", "component").alias("component"))
    alone = joined.join(found, "id", "left_anti").select(F.col("id").alias("node"), "component")
    component = nodes.select("set_key", "node").join(final.union(alone), "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return sketched.select("id", "n_shingles", "set_key").join(component, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
