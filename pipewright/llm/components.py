"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has long columns ``a`` and ``b``. Returns ``id`` and
    ``component``, one row for each id in a link. Every round gives each id the
    smallest label among its neighbours and then follows that label's own
    label, so paths shrink by more than half a round. Labels are checkpointed
    each round and never leave the executors.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.id == near.a).select(
            "id", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        of_label = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        step = step.join(of_label, "next", "left").select(
            "id", F.least("next", F.coalesce("further", "next")).alias("component"), "old").checkpoint()
        labels = step.select("id", "component")
        if step.where("component <> old").isEmpty():
            return labels
