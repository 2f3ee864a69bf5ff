"""Corpus jobs: one operator each over the whole tables of a folder, ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import (byte_bpe, compression_quality, context_mixing, hard_negatives, line_dedup, mixing, near_duplicates,
                            personal_data, quality_rules, token_alignment, top_k)
from pipewright.llm.samples import fold
from pipewright.session import configure

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _tokenizer_file(folder: str | None, name: str) -> str:
    return f"file://{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/{name}"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compression-based quality of every document, learned from two thirds of the labels; the rest is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = compression_quality.train(documents, labels.where(fold("doc_id", 3) != 1))
    return compression_quality.score(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, after rounding down to 64ths."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them; the rest is held out."""
    held_out = fold("doc_id", 7) == 2
    scored = context_mixing.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; returns digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, _tokenizer_file(tokenizer_dir, VOCABULARY))
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks, replace=True)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of half as much again as all documents."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PATTERNS))
    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Countable faults of every document and whether it passes the quality rules."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality_rules.apply_rules(documents, quality_rules.train(documents, labels))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that it shares with four others or more."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of two tokenizers meet in every document, and how usual their links are."""
    models = [token_alignment.read_file(spark, _tokenizer_file(tokenizer_dir, name)) for name in ALIGNED]
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents").select("doc_id", "text"), *models, groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after rounding down to 256ths; every seventh label is moved on by one.

    The moved labels stand for wrong ones, as labels made by people have them.
    """
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        top_k.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
