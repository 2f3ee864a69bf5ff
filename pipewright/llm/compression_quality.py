"""Document quality by compression: which of two dictionaries makes a text smaller?

One Zstandard dictionary is built from good labelled texts and one from bad
ones. A text is cut into windows, each compressed with both. The difference of
the two sizes over the text's own size says which class it resembles, and a
logistic fit on held-back labelled rows turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.samples import fit_logistic, labelled_sample

#: Labelled texts of each class to fit on: half for the dictionaries, half for the calibration.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 64 << 10
#: Short windows keep a text's own repetitions from outweighing the dictionaries.
WINDOW_BYTES = 1024
LEVEL = 1


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the calibration; ``dictionaries`` is empty if a class has too few labelled texts."""

    dictionaries: tuple[bytes, ...]
    slope: float
    intercept: float
    #: Differences beyond these count as these: far ones say no more, and would bend the fit.
    low: float = -1.0
    high: float = 1.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_checksum=False, write_dict_id=False)
            for d in self.dictionaries
        ]

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.clip(difference, self.low, self.high) + self.intercept, -30, 30)))


def size_difference(text: bytes | memoryview, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Compressed size by the bad dictionary less that by the good one, over the text's size; 0 for an empty text."""
    if not len(text) or not compressors:
        return 0.0
    good, bad = compressors
    total = 0
    for start in range(0, len(text), WINDOW_BYTES):
        window = text[start : start + WINDOW_BYTES]
        total += len(bad.compress(window)) - len(good.compress(window))
    return total / len(text)


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> CompressionModel:
    """Fit on up to ``rows`` labelled texts of each class. A class without enough text gives the labels' mean as every score."""
    texts, counts = labelled_sample(documents, labels, rows, id_col, text_col, label_col)
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    try:
        # A dictionary needs several times its size to learn from; both get the same size.
        size = min(DICTIONARY_BYTES, *(sum(map(len, texts[k][::2])) // 8 for k in (0, 1)))
        dictionaries = tuple(zstandard.train_dictionary(size, texts[k][::2], level=LEVEL).as_bytes() for k in (1, 0))
    except (zstandard.ZstdError, ValueError):  # too few or too short samples
        return CompressionModel((), 0.0, prior)
    rest = {k: texts[k][1::2] for k in (0, 1)}
    if not rest[0] or not rest[1]:
        return CompressionModel((), 0.0, prior)
    both = CompressionModel(dictionaries, 1.0, 0.0).compressors()
    x = np.array([size_difference(t, both) for k in (0, 1) for t in rest[k]])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weight = np.repeat([counts[k] / len(rest[k]) for k in (0, 1)], [len(rest[0]), len(rest[1])])
    low, high = (float(v) for v in np.quantile(x[y == 1], [0.01, 0.9]))
    return CompressionModel(dictionaries, *fit_logistic(np.clip(x, low, high), y, weight / weight.mean()), low, high)


def score(documents: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``score`` of each input row, repeated rows included; see ``with_score``."""
    return with_score(documents.select(id_col, text_col), model, "score", text_col, replace=True)


def with_score(documents: DataFrame, model: CompressionModel, score_col: str = "score", text_col: str = "text", replace: bool = False) -> DataFrame:
    """Add ``score_col``, the calibrated probability that each whole text is good.

    A null text counts as empty; an empty text gets the calibration's value at a
    difference of 0. All other columns and repeated rows stay, an existing
    ``score_col`` is replaced, and ``replace`` drops the text.
    """
    others = [c for c in documents.columns if c != score_col and not (replace and c == text_col)]
    names = [f"c{i}" for i in range(len(others))]
    rows = documents.select(F.col(f"`{text_col}`").cast("string").alias("text"), *(F.col(f"`{c}`").alias(n) for c, n in zip(others, names)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            column = batch.column(0).cast(pa.large_binary())
            difference = np.array([size_difference(t.as_buffer() if t.is_valid else b"", compressors) for t in column], float)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(difference))], [*names, "score"])

    schema = ", ".join([*(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names), "score double"])
    return rows.mapInArrow(run, schema).toDF(*others, score_col)
