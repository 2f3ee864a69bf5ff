"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks, queries into groups. A task gets one of each,
builds a tree over both and walks pairs of nodes. The largest inner product a
pair can hold follows from the two centres and covering radii; the pair is
dropped when that is below the worst k-th score of its queries so far. Each task
returns k rows for a query at most, which are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 16_384
GROUP_ROWS = 2_048
LEAF_ROWS = 256
#: Rows that half a node's radius around this many centres doesn't cover have no structure to use at that scale.
MOST_CHILDREN = 64


@dataclass
class Node:
    """A centre, the distance from it to its farthest row, and its rows; a leaf has no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """Each level halves the radius that its nodes cover, until a node's rows are few, alike, or too scattered.

    The centres of a node's children lie more than half its radius apart, and
    every row is within half the radius of one. Radii halve from level to level,
    so the depth doesn't depend on the number of rows. ``centre`` is the number of
    a row of ``points``.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    distance = np.sqrt(((own - points[centre]) ** 2).sum(axis=1))
    node = Node(points[centre], float(distance.max()), rows)
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    nearest, part, centres = distance, np.zeros(len(rows), np.int64), [centre]
    for k in range(1, MOST_CHILDREN):  # each new centre is the row that the others cover worst
        far = int(nearest.argmax())
        if nearest[far] * 2 <= node.radius:
            node.children = [cover_tree(points, rows[part == c], at) for c, at in enumerate(centres)]
            break
        centres.append(int(rows[far]))
        d = np.sqrt(((own - own[far]) ** 2).sum(axis=1))
        closer = d < nearest
        part[closer], nearest = k, np.minimum(d, nearest)
    return node


class Search:
    """The best rows so far for each query of one group, over one block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def walk(self, a: Node, b: Node) -> None:
        """Search the rows of ``b`` for the queries of ``a``."""
        size_a, size_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        bound = a.centre @ b.centre + size_a * b.radius + size_b * a.radius + a.radius * b.radius
        if bound + 1e-9 * abs(bound) + 1e-6 < self.scores[a.rows, -1].min():  # ties have to stay
            return
        if b.children and (len(b.rows) >= len(a.rows) or not a.children):
            for child in sorted(b.children, key=lambda c: -float(a.centre @ c.centre + size_a * c.radius)):
                self.walk(a, child)
        elif a.children:
            for child in a.children:
                self.walk(child, b)
        else:
            for start in range(0, len(b.rows), 4 * LEAF_ROWS):
                self.compare(a.rows, b.rows[start : start + 4 * LEAF_ROWS])

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score a leaf pair and keep each query's k best, smaller ids first among equals."""
        scores = self.queries[queries] @ self.points[rows].T
        ids = self.ids[rows]
        scores[self.query_ids[queries][:, None] == ids] = -np.inf
        better = np.flatnonzero((scores >= self.scores[queries, -1:]).any(axis=1))
        if not len(better):
            return
        which = queries[better]
        both = np.concatenate([self.scores[which], scores[better]], axis=1)
        names = np.concatenate([self.found[which], np.broadcast_to(ids, (len(which), len(ids)))], axis=1)
        order = np.lexsort((names, -both), axis=1)[:, : self.k]
        self.scores[which] = np.take_along_axis(both, order, axis=1)
        self.found[which] = np.take_along_axis(names, order, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(len(column), -1)


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that is null or holds a null, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` candidates of highest inner product, all if there are fewer, the query's own id left out.

    Vectors are arrays of whole numbers as double; scores are exact below 2**53.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to
    the smaller id. Rows with a null id or vector, or an empty vector, take no
    part, and only vectors of equal length are compared. Repeated candidates
    count once for each row, and so do repeated queries' results once in all.
    """
    there = F.col(id_col).isNotNull() & (F.size(vector_col) > 0)
    asked = queries.where(there).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("length")).dropDuplicates(["id"])
    stored = candidates.where(there).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("length"))
    blocks, groups = (max(1, -(-frame.count() // rows)) for frame, rows in ((stored, BLOCK_ROWS), (asked, GROUP_ROWS)))
    left = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", _each(blocks))
    right = stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", _each(groups))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        x, y = _matrix(a.column("v")), _matrix(b.column("v"))
        run = Search(x, a.column("id").to_numpy(), y, b.column("id").to_numpy(), k)
        run.walk(cover_tree(x), cover_tree(y))
        real = run.scores > -np.inf
        return pa.table({"query_id": np.repeat(run.query_ids, real.sum(axis=1)), "found": run.found[real], "score": run.scores[real]})

    keys = ["length", "block", "part"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, found long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(id_col), F.col("score").cast("long").alias("score"))
