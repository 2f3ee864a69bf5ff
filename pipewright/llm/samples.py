"""Bounded samples of labelled documents, to fit small classifiers on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not drawn into a sample; they are scored like all others.
MAX_SAMPLE_CHARS = 20_000


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each document: the CRC-32 of its id's decimal digits modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> tuple[dict[int, list[bytes]], dict[int, int]]:
    """Up to ``rows`` texts of each class 0 and 1, and the number of labels of each class.

    Rows are drawn by a hash of their id, so a rerun draws the same ones. At
    most ``2 * rows`` texts of at most ``MAX_SAMPLE_CHARS`` characters reach the driver.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    counts = {r["label"]: r["n"] for r in named.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = [named.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows) for k in (0, 1)]
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.where(F.length("text") <= MAX_SAMPLE_CHARS).join(F.broadcast(drawn[0].union(drawn[1])), "id")
    out: dict[int, list[bytes]] = {0: [], 1: []}
    for r in sorted(found.distinct().collect(), key=lambda r: (r["id"], r["text"])):
        out[r["label"]].append(r["text"].encode())
    return out, {k: counts.get(k, 0) for k in (0, 1)}


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic fit, by damped Newton steps with a slight ridge on the slope."""
    centre, scale = float(x.mean()), float(x.std()) or 1.0
    data = np.stack([(x - centre) / scale, np.ones(len(x))], axis=1)
    ridge = np.diag([1e-3, 1e-6]) * weight.sum()

    def loss(beta: np.ndarray) -> float:
        return float((weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (data @ beta))).sum() + beta @ ridge @ beta / 2)

    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        step = np.linalg.solve((data * (weight * p * (1 - p))[:, None]).T @ data + ridge, data.T @ (weight * (y - p)) - ridge @ beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1] - beta[0] * centre / scale)
