"""Prepare a document corpus for training: five stages, each over all that the one before has kept.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output folder>

Every stage is written as Parquet and read again, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import byte_bpe, compression_quality, mixing, near_duplicates, personal_data
from pipewright.llm.jobs import VOCABULARY
from pipewright.session import configure, scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds likelier bad than good."""
    model = compression_quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return compression_quality.with_score(docs, model, "quality?").where(F.col("quality?") >= 0.5).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-identical ones, and one row of each id.

    Rows without an id stay.
    """
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.join(copies, "doc_id", "left_anti").withColumn("row?", own).dropDuplicates(["doc_id", "row?"]).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in the place of each piece of personal data."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs), spans_col="spans?")
    return personal_data.redact(found, spans_col="spans?").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks, none to two times; rows without an id can't be drawn.

    Each shard of the mix is one partition, in random order.
    """
    plan = mixing.plan_mix(docs).select("doc_id", F.inline(F.arrays_zip("shards", "places")).alias("shard?", "place?"))
    return docs.join(plan, "doc_id").repartition("shard?").sortWithinPartitions("shard?", "place?").select(*COLUMNS)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the result has token ids in their place."""
    ranks = byte_bpe.read_ranks(spark, f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{VOCABULARY}")
    return byte_bpe.encode(docs, ranks, replace=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
