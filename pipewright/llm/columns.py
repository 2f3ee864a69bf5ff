"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of the frame has that name in any case."""
    taken = {c.lower() for c in frame.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
