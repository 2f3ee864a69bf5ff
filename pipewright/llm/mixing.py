"""Mix sources to target sizes: which documents, how often, in which output shard.

1. Every source gets a target in words. It may repeat its documents, up to a cap.
2. A source's documents are dealt by a hash into blocks of about equal size; its
   quota is the number of blocks that reach its target, counted on into a second
   round over the same blocks where the target exceeds the source.
3. A splitting tree deals the quotas to the shards: each node draws how many
   blocks of each source go to its left half from the multivariate
   hypergeometric distribution, so every shard holds the global mix by chance
   alone and all quotas are used exactly.
4. Shards take disjoint runs of each source's blocks; rows get a random place
   within their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pipewright.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Size of the mix over that of all documents.
SHARE = 1.5
#: How often a document may be taken.
REPEATS = 2
BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 64


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> dict[str | None, float]:
    """Split ``share`` times all sizes by weight; what exceeds ``repeats`` times a source's size goes to the others by weight.

    Sources take the weights in turn, by code point, null last.
    """
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, free, out = share * sum(sizes.values()), list(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > repeats * sizes[s]]
        if not full:
            return out | {s: weight[s] * unit for s in free}
        for s in full:
            out[s] = float(repeats * sizes[s])
            left -= out[s]
        free = [s for s in free if s not in out]
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to the shards: a row for each shard, whose columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draw = np.random.default_rng((seed, shards, *quotas.tolist())).multivariate_hypergeometric(
        quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(draw, left, 2 * seed + 1), split_quotas(quotas - draw, shards - left, 2 * seed + 2)])


def plan_mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and where each copy goes.

    Returns one row for each input row: ``id_col``, ``size`` (words; a null text
    has none), ``source_size``, ``target`` (words of its source), ``taken``
    (words the mix takes from it), ``shards`` (the shard of each copy; empty
    if it isn't taken) and ``places`` (a random number for each copy, by which
    a shard's rows are to be ordered). The same rows give the same mix. Repeated rows are dealt
    alike. A null source is a source of its own. One row for each source reaches
    the driver: a source is a data set, not a host. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                             F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = {r["source"]: int(r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(totals)
    spark = documents.sparkSession
    about = [(s, n, float(targets[s]), max(1, -(-n // BLOCK_WORDS))) for s, n in totals.items()]
    sources = F.broadcast(spark.createDataFrame(about, "name string, source_size long, target double, n_blocks long"))

    draw = F.xxhash64(F.lit(seed), "id")
    dealt = sized.join(sources, F.col("source").eqNullSafe(F.col("name")), "left").withColumn("block", F.pmod(draw, "n_blocks"))
    blocks = dealt.groupBy("name", "block").agg(F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    # A block's place in its source's run of blocks, in each round over the source.
    order = Window.partitionBy("name").orderBy("block")
    placed = blocks.withColumn("first", F.sum("block_size").over(order) - F.col("block_size")).withColumn(
        "place", F.row_number().over(order) - 1).checkpoint()
    begun = [F.when(F.col("first") + r * F.col("source_size") < F.col("target"), 1).otherwise(0) for r in range(REPEATS)]
    quotas = {r["name"]: int(r["n"]) for r in placed.groupBy("name").agg(F.sum(sum(begun[1:], begun[0])).alias("n")).collect()}
    names = list(quotas)
    per_source = np.array([quotas[s] for s in names], np.int64)
    shards = max(1, -(-int(per_source.sum()) // SHARD_BLOCKS))
    table = split_quotas(per_source, shards, seed) if len(names) else np.zeros((1, 0), np.int64)
    ends = np.cumsum(table, axis=0)
    runs = [(names[j], int(ends[i, j] - table[i, j]), int(ends[i, j]), i) for j in range(len(names)) for i in range(shards) if table[i, j]]
    # One row for each drawn block, with its shard.
    drawn = spark.createDataFrame(runs, "run_source string, a long, b long, shard int").select(
        "run_source", "shard", F.explode(F.sequence(F.col("a"), F.col("b") - 1)).alias("turn"))
    rounds = placed.groupBy("name").agg(F.count("*").alias("own"))
    spread = placed.join(rounds.withColumnRenamed("name", "owner"), F.col("name").eqNullSafe(F.col("owner")))
    for r in range(REPEATS):
        own = drawn.select(F.col("run_source").alias(f"s{r}"), F.col("turn").alias(f"t{r}"), F.col("shard").alias(f"shard{r}"))
        spread = spread.join(own, F.col("name").eqNullSafe(F.col(f"s{r}")) & (F.col("place") + r * F.col("own") == F.col(f"t{r}")), "left")
    spread = spread.select(F.col("name").alias("of"), F.col("block").alias("at"), "first", *(f"shard{r}" for r in range(REPEATS)))

    rows = dealt.join(spread, F.col("name").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    within = Window.partitionBy("name", "block").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id")
    before = F.sum("size").over(within) - F.col("size") + F.col("first")
    rows = rows.withColumn("middle", before + F.col("size") / 2)
    # The last block of a quota is taken in part, up to the target.
    copies = F.filter(F.array(*(F.when((F.col("size") > 0) & (F.col("middle") + r * F.col("source_size") <= F.col("target")), F.struct(
        F.coalesce(F.col(f"shard{r}"), F.lit(0)).alias("shard"), F.xxhash64(F.lit(seed + 2), F.lit(r), "id").alias("place")))
                                for r in range(REPEATS))), lambda c: c.isNotNull())
    return rows.withColumn("copies", copies).withColumns({"shards": F.col("copies.shard"), "places": F.col("copies.place")}).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards", "places")
