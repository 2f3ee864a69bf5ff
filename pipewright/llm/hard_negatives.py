"""Hard negatives: rows of another label that score just below an anchor's positives.

1. All vectors are stored in Parquet blocks along a Hilbert curve, so that a block
   holds vectors near one another. A zone map keeps the least and greatest value of
   each dimension in each block.
2. What is looked for is a window: an anchor, a range of scores, and how many of the
   best rows in it are wanted. By interval arithmetic, a zone map gives the least
   and greatest score that a block can hold for an anchor. Only blocks that can
   reach the window are read.
3. Each window first reads its most promising block. The scores found there raise
   the lower end of the window, which leaves fewer blocks for the second pass.

Positives are the best rows of the anchor's label over all scores; each of them then
opens a window for negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pipewright.session import ensure_checkpoint_dir, scratch_path

BLOCK_ROWS = 16_384
#: Anchors that share a read of a block.
TILE_ROWS = 4_096
#: Zone maps that are tested against a tile at once.
ZONE_ROWS = 4_096
#: The curve runs through the dimensions that vary most.
CURVE_DIMS = 8
CURVE_BITS = 7


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole numbers below ``2**bits`` on a Hilbert curve, after Skilling (2004)."""
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for row in x:
            turn = (row >> level & 1).astype(bool)
            swap = np.where(turn, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turn, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> level & 1
    return place


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``, for each such pair."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


@dataclass
class Blocks:
    """Stored vectors (``block``, ``id``, ``label``, ``v``), their zone maps, and the number of dimensions."""

    rows: DataFrame
    zones: DataFrame
    width: int


def _curve(frame: DataFrame, width: int) -> Column:
    """Each vector's place on the curve, from the spread of all of them."""
    spread = frame.select(*(f(F.col("v")[i]).alias(f"{n}{i}") for i in range(width) for n, f in (("m", F.mean), ("s", F.stddev_pop)))).head()
    mean, deviation = (np.array([spread[f"{n}{i}"] or 0.0 for i in range(width)]) for n in "ms")
    dims = np.argsort(-deviation, kind="stable")[:CURVE_DIMS]
    mean, step = mean[dims], np.maximum(deviation[dims], 1e-9) * 4 / (1 << CURVE_BITS)

    @F.arrow_udf("long")
    def place(vectors: pa.Array) -> pa.Array:
        cell = np.floor((_matrix(vectors, width)[:, dims] - mean) / step) + (1 << CURVE_BITS - 1)
        return pa.array(hilbert(np.clip(cell, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return place("v")


def store_blocks(vectors: DataFrame) -> Blocks:
    """Write ``id``, ``label`` and ``v`` to Parquet blocks along the curve; shorter vectors are filled up with zeros."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).head()
    full = vectors.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    path = scratch_path(spark, "vector-blocks")
    (full.withColumn("curve", _curve(full, width)).repartitionByRange(max(1, -(-n // BLOCK_ROWS)), "curve", "id")
     .sortWithinPartitions("curve", "id").withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path))
    rows = spark.read.schema("id long, label long, v array<double>, curve long, block int").parquet(path)
    each = [F.col("v")[i] for i in range(width)]
    zones = rows.groupBy("block").agg(
        F.array(*map(F.min, each)).alias("low"), F.array(*map(F.max, each)).alias("high"),
        F.min("label").alias("first"), F.max("label").alias("last")).checkpoint()
    return Blocks(rows, zones, width)


def _possible(anchors: pa.Table, low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks can reach each window, and the greatest score they can hold for it."""
    at_least, at_most = score_bounds(_matrix(anchors.column("v"), low.shape[1]), low, high)
    label = anchors.column("label").to_numpy()[:, None]
    fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
    return fits & (at_most >= anchors.column("low").to_numpy()[:, None]) & (at_least <= anchors.column("high").to_numpy()[:, None]), at_most


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _reads(windows: DataFrame, tiles: int, blocks: Blocks, same: bool, most_promising: bool = False) -> DataFrame:
    """The blocks that each tile of windows has to read, or only the most promising one of each window."""
    width = blocks.width

    def choose(asked: pa.Table, zones: pa.Table) -> pa.Table:
        wanted = np.zeros(0, np.int64)
        if asked.num_rows and zones.num_rows:
            limits = [_matrix(zones.column(c), width) for c in ("low", "high")]
            fits, at_most = _possible(asked, *limits, *(zones.column(c).to_numpy() for c in ("first", "last")), same)
            if most_promising:
                wanted = np.unique(np.where(fits, at_most, -np.inf).argmax(axis=1)[fits.any(axis=1)])
            else:
                wanted = np.flatnonzero(fits.any(axis=0))
        tile = asked.column("tile").to_numpy()[:1].repeat(len(wanted))
        return pa.table({"tile": pa.array(tile, pa.int32()), "block": pa.array(zones.column("block").to_numpy()[wanted], pa.int32())})

    parts = int(blocks.zones.agg(F.coalesce(F.max("block"), F.lit(0))).head()[0]) // ZONE_ROWS + 1
    asked = windows.select("tile", "v", "label", "low", "high", _each(parts).alias("part"))
    zones = blocks.zones.withColumns({"part": F.floor(F.col("block") / ZONE_ROWS).cast("int"), "tile": _each(tiles)})
    return asked.groupBy("tile", "part").cogroup(zones.groupBy("tile", "part")).applyInArrow(choose, "tile int, block int")


def _read(windows: DataFrame, reads: DataFrame, blocks: Blocks, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each window in each block that its tile reads."""
    width = blocks.width

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # among equal scores the smaller id comes first
        points, ids, labels = _matrix(rows.column("v"), width), rows.column("id").to_numpy(), rows.column("label").to_numpy()
        fits, _ = _possible(asked, points.min(axis=0)[None], points.max(axis=0)[None], labels.min()[None], labels.max()[None], same)
        asked = asked.filter(pa.array(fits[:, 0])).sort_by("anchor")
        anchor, window, label, low, high = (asked.column(c).to_numpy() for c in ("anchor", "window", "label", "low", "high"))
        vectors = _matrix(asked.column("v"), width)
        at, found = [], []
        scores, last = None, None
        for i in range(len(anchor)):
            if anchor[i] != last:  # an anchor's windows follow one another
                scores, last = points @ vectors[i], anchor[i]
            there = np.flatnonzero(((labels == label[i]) == same) & (scores >= low[i]) & (scores <= high[i]) & (ids != last))
            if len(there) > k:
                own = scores[there]
                there = there[own >= np.partition(own, len(own) - k)[len(own) - k]]
            there = there[np.argsort(-scores[there], kind="stable")[:k]]
            at.append(np.full(len(there), i))
            found.append(np.stack([ids[there], scores[there].astype(np.int64)]))
        at = np.concatenate([np.zeros(0, np.int64), *at]).astype(np.int64)
        found = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.table({"anchor": anchor[at], "window": pa.array(window[at], pa.int32()), "id": found[0], "score": found[1]})

    asked = windows.join(reads, "tile").select("tile", "block", "anchor", "window", "label", "v", "low", "high")
    rows = blocks.rows.drop("curve").join(reads, "block")
    keys = ["tile", "block"]
    both = asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
    return both.applyInArrow(search, "anchor long, window int, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_windows(windows: DataFrame, tiles: int, blocks: Blocks, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each window, of the anchor's label (``same``) or any other, with their ``rank``.

    A window has ``anchor`` (whose own row is left out), ``window`` (its number),
    ``tile``, ``label``, ``v``, and the range of scores ``low`` to ``high``.
    """
    first_reads = _reads(windows, tiles, blocks, same, most_promising=True).checkpoint()
    first = _read(windows, first_reads, blocks, same, k).checkpoint()
    worst = _best(first, k).where(F.col("rank") == k).select("anchor", "window", F.col("score").alias("worst"))
    raised = windows.join(worst, ["anchor", "window"], "left").withColumn("low", F.greatest("low", "worst")).drop("worst").checkpoint()
    reads = _reads(raised, tiles, blocks, same).join(first_reads, ["tile", "block"], "left_anti").checkpoint()
    return _best(first.union(_read(raised, reads, blocks, same, k)), k)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels at ``low`` to ``high`` percent of the positive's score.

    ``anchors`` says which rows are anchors. Vectors are arrays of whole numbers as
    double, a score is their inner product, and labels are whole numbers. An
    anchor's positives are the ``positives`` other rows of its label that score
    best. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id, and there
    are fewer rows where not enough are found. Rows with a null id, label or
    vector take no part, and shorter vectors are filled up with zeros. Rows that
    share an id are searched one by one, but only one of them is an anchor.
    """
    kept = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    blocks = store_blocks(kept.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v")))
    named = blocks.rows.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.col("v").alias(vector_col), "curve")
    chosen = named.where(anchors).toDF("anchor", "label", "v", "curve").dropDuplicates(["anchor"]).checkpoint()
    tiles = max(1, -(-chosen.count() // TILE_ROWS))
    placed = chosen.repartitionByRange(tiles, "curve", "anchor").withColumn("tile", F.spark_partition_id()).drop("curve").checkpoint()
    tiles = placed.agg(F.coalesce(F.max("tile"), F.lit(0))).head()[0] + 1

    every = placed.withColumns({"window": F.lit(0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    close = search_windows(every, tiles, blocks, True, positives).select(
        "anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    score = F.col("positive_score")  # no score lies between the two shares of a negative one
    windows = placed.join(close.where(score >= 0), "anchor").select(
        "anchor", "window", "tile", "label", "v", F.expr(f"(positive_score * {low} + 99) div 100").cast("double").alias("low"),
        F.expr(f"positive_score * {high} div 100").cast("double").alias("high"))
    found = search_windows(windows.checkpoint(), tiles, blocks, False, negatives)
    return found.join(close, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
