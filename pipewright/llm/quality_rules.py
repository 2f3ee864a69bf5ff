"""Quality rules: countable faults of a text, and a learned verdict against a fixed threshold.

The counts are words, symbols, repeated lines and repeated word triples. The
verdict comes from a logistic regression on hashed word and character n-grams,
fitted to labelled rows and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm import words
from pipewright.llm.samples import fit_logistic, labelled_sample

#: Labelled texts of each class to fit on: three quarters for the weights, a quarter for the calibration.
SAMPLE_ROWS = 2000
#: Hashed features: half for words and word pairs, half for character runs.
FEATURES = 1 << 18
CHARACTERS = 4
#: A text with a lower probability of being good fails.
MIN_SCORE = 0.5
MIN_WORDS = 50
#: Most words in percent that may stand in repeated word triples.
MAX_REPEATED = 50
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def _features(chunk: words.Chunk, hashes: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature numbers of each kind, with the bounds of each row: words, word pairs and runs of four bytes."""
    shift, half = np.uint64(64 - int(FEATURES).bit_length() + 2), FEATURES // 2
    single = (hashes >> shift).astype(np.int32)
    pairs = (words.mix(hashes[:-1] * _PAIR + hashes[1:]) >> shift).astype(np.int32) if len(hashes) else single
    data = words.LOWER[chunk.data].astype(np.uint32)
    runs = data[: max(0, len(data) - CHARACTERS + 1)].copy()
    for k in range(1, CHARACTERS):
        runs = (runs << np.uint32(8)) | data[k : k + len(runs)]
    runs = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(half).bit_length() + 1)).astype(np.int32) + half
    return [single, pairs, runs], [rows, rows, chunk.offsets]


def _spans(kind: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each row's features of a kind; pairs and runs don't cross rows."""
    less = (0, 1, CHARACTERS - 1)[kind]
    return bounds[:-1], np.maximum(bounds[1:] - less, bounds[:-1])


@dataclass(frozen=True)
class NgramModel:
    """Weights of the hashed features, and the calibration of their mean."""

    weights: np.ndarray
    slope: float
    intercept: float

    def margins(self, chunk: words.Chunk, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each text the sum, over the kinds of feature, of the mean weight; 0 without features."""
        out = np.zeros(len(chunk))
        for kind, (numbers, bounds) in enumerate(zip(*_features(chunk, hashes, rows))):
            total = np.concatenate(([0.0], np.cumsum(self.weights[numbers], dtype=float)))
            a, b = _spans(kind, bounds)
            b = np.minimum(b, len(numbers))
            a = np.minimum(a, b)
            out += (total[b] - total[a]) / np.maximum(1, b - a)
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> NgramModel:
    """Fit on up to ``rows`` labelled texts of each class. With one class only, every score is the labels' mean."""
    texts, counts = labelled_sample(documents, labels, rows, id_col, text_col, label_col)
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    weights = np.zeros(FEATURES, np.float32)
    if min(len(texts[0]), len(texts[1])) < 2:
        return NgramModel(weights, 0.0, prior)
    y = np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])])
    column = pa.array([t.decode() for k in (0, 1) for t in texts[k]], pa.large_string())
    held = np.arange(len(y)) % 4 == 3
    examples: list[tuple[np.ndarray, np.ndarray]] = []
    for chunk in words.chunks(column):
        starts, ends, bounds = words.word_bounds(chunk)
        kinds = _features(chunk, words.span_hashes(chunk.data, starts, ends), bounds)
        for i in range(len(chunk)):
            numbers, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
            for kind, (own, at) in enumerate(zip(*kinds)):
                a, b = (int(x[i]) for x in _spans(kind, at))
                found, n = np.unique(own[a:b], return_counts=True)
                numbers.append(found)
                shares.append((n / max(1, b - a)).astype(np.float32))
            examples.append((np.concatenate(numbers), np.concatenate(shares)))
    order, squares = np.random.default_rng(7), np.full(FEATURES, 1e-6, np.float32)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    bias = 0.0
    for _ in range(5):  # adaptive gradient steps, one text at a time
        for i in order.permutation(np.flatnonzero(~held)):
            numbers, shares = examples[i]
            p = 1 / (1 + np.exp(-np.clip(float(weights[numbers] @ shares) + bias, -30, 30)))
            slope = (balance[i] * (p - y[i])) * shares
            squares[numbers] += slope * slope
            weights[numbers] -= 0.5 * slope / np.sqrt(squares[numbers])
            bias -= 0.05 * balance[i] * (p - y[i])
    margin = np.array([float(weights[numbers] @ shares) for numbers, shares in examples])[held]
    y = y[held]
    weight = np.where(y == 1, counts[1] / max(1, (y == 1).sum()), counts[0] / max(1, (y == 0).sum()))
    return NgramModel(weights, *fit_logistic(margin, y, weight / weight.mean()))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def counts(chunk: words.Chunk) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The countable faults of each text; also the words' lower-cased hashes and each row's first word."""
    starts, ends, rows = words.word_bounds(chunk)
    n = len(chunk)
    row = np.repeat(np.arange(n), np.diff(rows))
    hashes = words.span_hashes(chunk.data, starts, ends, lower=False)

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = np.flatnonzero(row[2:] == row[:-2])
        triples = words.mix(words.mix(hashes[inside] * _PAIR + hashes[inside + 1]) * _PAIR + hashes[inside + 2])
        again = inside[words.repeats(triples, row[inside])[0]]
        for k in range(3):
            covered[again + k] = True

    breaks = np.flatnonzero(chunk.data == 10)
    edges = np.unique(np.concatenate((chunk.offsets[:-1], breaks + 1)))
    edges = edges[edges < len(chunk.data)]
    line_ends = np.append(edges[1:], len(chunk.data))
    line_ends = np.where(chunk.data[line_ends - 1] == 10, line_ends - 1, line_ends) if len(edges) else line_ends[:0]
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, edges)
    edges, line_ends = edges[filled], line_ends[filled]
    line_row = np.searchsorted(chunk.offsets, edges, side="right") - 1
    later = words.repeats(words.span_hashes(chunk.data, edges, line_ends, lower=False), line_row)[1]

    data = chunk.data
    found = {
        "n_words": np.diff(rows),
        "word_chars": _sums(((data & 0xC0) != 0x80) & ~words.IS_SPACE[data], chunk.offsets),
        "n_symbols": _sums(_IS_SYMBOL[data], chunk.offsets),
        "n_dup_lines": np.bincount(line_row[later], minlength=n),
        "n_repeat_words": _sums(covered, rows),
    }
    return found, words.span_hashes(data, starts, ends), rows


def apply_rules(documents: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each whole text's faults and judge it.

    Returns for each input row, repeated rows included: ``id_col``; ``n_words``;
    ``word_chars`` (characters in words); ``n_symbols``; ``n_dup_lines`` (lines
    with a word that equal an earlier line); ``n_repeat_words`` (words in word
    triples that occur twice or more); ``base_failed`` (under 50 words, or over
    half of them repeated); ``kept`` (false if ``base_failed``, else whether the
    model's ``score`` is at least 0.5). A null text counts as empty and fails.
    Other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(1)):
                found, hashes, rows = counts(chunk)
                score = model.probability(model.margins(chunk, hashes, rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), *(pa.array(found[k], pa.int64()) for k in names), pa.array(score)],
                    ["id", *names, "score"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, {', '.join(f'{k} long' for k in names)}, score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), *names, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= MIN_SCORE)).alias("kept"), "score")
