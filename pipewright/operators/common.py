"""Shared relational pieces: de-duplication, account lookups and bounded top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a top-k is first taken over, so one hot group never sorts in one task.
TOP_K_SPLITS = 64
# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 10_000
# A key is hot when it holds more than 1 / HOT_KEY_SHARE of all rows (so there are at most that many)
# and more than HOT_KEY_MIN_ROWS rows.
HOT_KEY_SHARE = 1000
HOT_KEY_MIN_ROWS = 1_000_000
# Tasks that the rows of one hot key are spread over.
HOT_KEY_PARTS = 256
# A column of this name marks a table whose repeated rows are gone already.
SINGLE_ROWS = "_single_rows"


def distinct_rows(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Rows repeated in full counted once, keeping only ``key`` and ``cols``.

    Rows that share the key are copies, so projecting before the distinct is
    safe and shuffles only the columns the caller needs. The distinct runs as
    a partial (map-side) aggregate followed by a final one. It is left out
    for tables marked with ``SINGLE_ROWS``.
    """
    rows = df.select(key, *[c for c in cols if c != key])
    return rows if SINGLE_ROWS in df.columns else rows.distinct()


def distinct_deals(deals: DataFrame, *cols: str) -> DataFrame:
    return distinct_rows(deals, "deal_id", *cols)


def distinct_accounts(accounts: DataFrame, *cols: str) -> DataFrame:
    return distinct_rows(accounts, "lead_id", *cols)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after counting it; larger tables keep a shuffle join.

    For lookup tables such as the tier ladder, whose few distinct keys would
    otherwise put every deal of a tier into one sort-merge partition. The
    count is one action over the (small) lookup table, never over the facts.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def with_account(per_account: DataFrame, accounts: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """Attach account columns to rows keyed by ``account_id``.

    Callers pass rows already aggregated per account where they can, so the
    join is one-to-one and the largest account cannot skew it. Row-level
    callers rely on adaptive skew-join splitting (see ``session.configure``).
    """
    acc = distinct_accounts(accounts, *cols).withColumnRenamed("lead_id", "account_id")
    return per_account.join(acc, "account_id", how)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    tie_key: str, splits: int = TOP_K_SPLITS) -> DataFrame:
    """The first ``k`` rows of each group under ``order``.

    Done in two rounds: first within ``splits`` hash sub-groups of each
    group, then over the at most ``k * splits`` survivors. A group holding a
    third of all rows is thus sorted by many tasks, never by one. The
    group's top k is always among the sub-groups' top k.
    """
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(splits))
    first = Window.partitionBy(*group, "_split").orderBy(*order)
    survivors = (
        df.withColumn("_split", salt)
        .withColumn("_pos", F.row_number().over(first))
        .where(F.col("_pos") <= k)
        .drop("_pos", "_split")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("_pos", F.row_number().over(final)).where(F.col("_pos") <= k).drop("_pos")


def join_accounts_split_hot(rows: DataFrame, accounts: DataFrame, *cols: str, keys: DataFrame, how: str = "inner",
                            max_hot: int = HOT_KEY_SHARE, min_rows: int = HOT_KEY_MIN_ROWS,
                            parts: int = HOT_KEY_PARTS) -> DataFrame:
    """Attach account columns to deals, spreading the deals of the largest accounts over many tasks.

    ``keys`` is the stored table that ``rows`` come from; only its
    ``account_id`` is read, to find the at most ``max_hot`` largest accounts
    with more than ``min_rows`` rows. Their deals are dealt into ``parts`` by
    ``deal_id`` and their account rows are repeated once for each part, so
    one join serves all rows.
    """
    hot = keys.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows) \
        .orderBy(F.desc("_n")).limit(max_hot).select("account_id", F.lit(True).alias("_hot"))
    hot = F.broadcast(hot)
    acc = distinct_accounts(accounts, *cols).withColumnRenamed("lead_id", "account_id").join(hot, "account_id", "left")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    acc = acc.withColumn("_part", F.explode(copies)).drop("_hot")
    spread = F.col("_hot") | F.col("account_id").isNull()
    part = F.when(spread, F.pmod(F.xxhash64("deal_id"), F.lit(parts)).cast("int")).otherwise(F.lit(0))
    dealt = rows.join(hot, "account_id", "left").withColumn("_part", part).drop("_hot")
    return dealt.join(acc, ["account_id", "_part"], how).drop("_part")
