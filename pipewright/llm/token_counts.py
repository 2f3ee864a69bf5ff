"""Tokens of each document in flat token files that have no index.

A token file is a run of ids of fixed width; an end-of-document id follows each
document. Files are read in blocks of any size, each searched for that id at
once. A document may span blocks, so a prefix scan over one small row for each
block carries the count of the open document, and the number of documents so
far, into the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_BYTES = 8 << 20


def scan_block(ids: np.ndarray, separator: int) -> tuple[list[int], int]:
    """Tokens before each separator since the one before it, and tokens after the last one."""
    ends = np.flatnonzero(ids == separator)
    if not len(ends):
        return [], len(ids)
    return (np.diff(ends, prepend=-1) - 1).tolist(), len(ids) - int(ends[-1]) - 1


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document of the token files under ``path``.

    Returns ``file``, ``document`` (its number in the file, from 0),
    ``n_tokens`` without the separator, and ``ended``: false for tokens after a
    file's last separator, which count as a last document. Two separators in a
    row enclose an empty document; an empty file has none. Bytes that don't fill
    an id at the end of a file are left out.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width) * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    blocks = files.withColumn("size", F.col("length") - F.col("length") % width).where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / step))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(min(step, size - block * step), block * step)
                counts, rest = scan_block(np.frombuffer(data, dtype), separator)
                yield pa.RecordBatch.from_pydict({"path": pa.array([path]), "block": pa.array([block], pa.int64()),
                                                  "counts": pa.array([counts], pa.list_(pa.int64())), "rest": pa.array([rest], pa.int64())})

    spread = blocks.repartition(F.col("path"), F.col("block"))
    scanned = spread.mapInArrow(scan, "path string, block long, counts array<long>, rest long")

    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    runs = scanned.withColumn("ends", F.size("counts")).withColumns({
        "documents": F.coalesce(F.sum("ends").over(before), F.lit(0)),
        "run": F.sum(F.when(F.col("ends") > 0, 1).otherwise(0)).over(order),  # blocks that share an open document
        "last": F.lead("block").over(order).isNull()})
    open_ = F.sum("rest").over(Window.partitionBy("path", "run").orderBy("block"))
    carried = runs.withColumn("open", open_).withColumn("carried", F.coalesce(F.lag("open").over(order), F.lit(0)))

    ended = carried.select("path", "documents", "carried", F.posexplode("counts").alias("i", "n")).select(
        F.col("path").alias("file"), (F.col("documents") + F.col("i")).alias("document"),
        (F.col("n") + F.when(F.col("i") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = carried.where("last AND open > 0").select(
        F.col("path").alias("file"), (F.col("documents") + F.col("ends")).alias("document"), F.col("open").alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)
