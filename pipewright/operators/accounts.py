"""Account-level profiles: replayed lead runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright import config

KEYS = ("company_name", "industry", "employee_count")
# Width of the time buckets a group is split into; the per-bucket summaries
# of one group have at most one row per bucket of the data's time range.
BUCKET_SECONDS = 3600


def replay_duplicates(accounts: DataFrame, window_seconds: int = config.REPLAY_WINDOW_SECONDS,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Accounts stored again by a replayed lead run.

    Within each exact (company, industry, headcount) group, ordered by
    creation time then id, an account created at most ``window_seconds``
    after the previous one is a replay; its original is the first account of
    its unbroken run of such steps.

    A group is not ordered in one task. Rows are windowed per (group, time
    bucket); the previous row of a bucket's first row, and the run start
    carried into a bucket, come from one-row-per-bucket summaries windowed
    per group. A group holding a third of all accounts is thus spread over
    its buckets.
    """
    keys = list(KEYS)
    rows = accounts.select("lead_id", *keys, "created_at").distinct() \
        .where(F.col("company_name").isNotNull() & F.col("industry").isNotNull()
               & F.col("employee_count").isNotNull() & F.col("created_at").isNotNull()) \
        .withColumn("_us", F.unix_micros("created_at")) \
        .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_us", "lead_id")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_group = Window.partitionBy(*keys).orderBy("_b")

    # Previous row: within the bucket, else the last row of the group's previous non-empty bucket.
    rows = rows.withColumn("_prev", F.lag("_us").over(in_bucket))
    ends = rows.groupBy(*keys, "_b").agg(F.max(F.struct("_us", "lead_id")).getField("_us").alias("_last")) \
        .withColumn("_prev_bucket_last", F.lag("_last").over(by_group)).drop("_last")
    rows = rows.join(ends, [*keys, "_b"]).withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))

    gap = F.col("_us") - F.col("_prev")
    rows = rows.withColumn("_replay", F.col("_prev").isNotNull() & (gap <= window_seconds * 1_000_000))
    start = F.when(~F.col("_replay"), F.struct(F.col("_us").alias("us"), F.col("lead_id").alias("id")))
    rows = rows.withColumn("_start", F.last(start, ignorenulls=True).over(upto))

    # Run start carried into each bucket: the last start of the group's earlier buckets.
    starts = rows.groupBy(*keys, "_b").agg(F.max(F.when(~F.col("_replay"), F.struct(
        F.col("_us").alias("us"), F.col("lead_id").alias("id")))).alias("_bucket_start"))
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.last("_bucket_start", ignorenulls=True).over(before)) \
        .drop("_bucket_start")
    rows = rows.join(starts, [*keys, "_b"]).withColumn("_orig", F.coalesce("_start", "_carry"))

    return rows.where("_replay").select(
        "lead_id",
        F.col("_orig").getField("id").alias("original_lead_id"),
        F.floor((F.col("_us") - F.col("_orig").getField("us")) / F.lit(1_000_000)).cast("bigint")
        .alias("seconds_after_original"),
    )


def merge_replays(accounts: DataFrame, deals: DataFrame, replays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct accounts without the replayed ones, and distinct deals moved to the account that stays.

    ``replays`` has ``lead_id`` and ``original_lead_id``, as ``replay_duplicates`` returns them.
    """
    kept = accounts.distinct().join(replays, "lead_id", "left_anti").select(*accounts.columns)
    moves = replays.select(F.col("lead_id").alias("account_id"), F.col("original_lead_id").alias("_to"))
    moved = deals.distinct().join(moves, "account_id", "left") \
        .withColumn("account_id", F.coalesce("_to", "account_id")).select(*deals.columns)
    return kept, moved
