"""Reports and updates from the log of deal stage changes.

A deal has few log entries, so everything about one deal is worked out in
windows over ``deal_id``, which no single deal can skew. Rows are reduced to
counts and sums before they meet an account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions import exact
from pipewright.functions.dates import MICROS_PER_DAY, quarter_start, utc_date
from pipewright.functions.labels import is_lost, is_won, size_bracket
from pipewright.functions.text import trim_space
from pipewright.operators.common import distinct_deals, with_account

# Stages a deal passes on its way to a sale, in order.
FUNNEL = config.OPEN_STAGES + (config.WON,)
# The first of each month with logged stages, up to the reporting snapshot.
MONTH_STARTS = tuple(dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(1, 19))


def known_stage(stage: Column) -> Column:
    """The stage name that a text stands for, whatever its case and outer white space; NULL for other texts."""
    text = F.lower(trim_space(stage))
    return F.coalesce(*[F.when(text == name.lower(), name) for name in config.STAGES])


def current_stages(log: DataFrame) -> DataFrame:
    """``deal_id``, ``stage`` and ``entered_at``: each deal's latest stage, and when it last moved into it."""
    deal = Window.partitionBy("deal_id")
    entries = log.select("deal_id", known_stage(F.col("stage")).alias("entry"), "entered_at").where("entry IS NOT NULL")
    entries = entries.withColumn("stage", F.max_by("entry", "entered_at").over(deal))
    before = F.max(F.when(F.col("entry") != F.col("stage"), F.col("entered_at"))).over(deal)
    entries = entries.withColumn("before", before).where("before IS NULL OR entered_at > before")
    return entries.groupBy("deal_id", "stage").agg(F.min("entered_at").alias("entered_at"))


def sync_stages(deals: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct deals, each moved to its current stage by the log.

    A deal that moves gets the close date and the win probability of its new
    stage; a deal already there, or without entries, keeps all its values.
    """
    now = current_stages(log).select("deal_id", F.col("stage").alias("_stage"), F.col("entered_at").alias("_entered"))
    moved = F.col("_stage").isNotNull() & ~F.col("_stage").eqNullSafe(F.col("deal_stage"))
    closed = F.col("_stage").isin(config.WON, config.LOST)
    new = {
        "deal_stage": F.when(moved, F.col("_stage")).otherwise(F.col("deal_stage")),
        "close_date": F.when(moved, F.when(closed, utc_date(F.col("_entered")))).otherwise(F.col("close_date")),
        "win_probability": F.when(moved & closed, is_won(F.col("_stage")).cast("decimal(4,3)"))
        .otherwise(F.col("win_probability")),
    }
    joined = deals.distinct().join(now, "deal_id", "left")
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in deals.columns])


def unusable_entries(deals: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct log entries with an unknown stage or deal, and a ``reason``."""
    ids = deals.select("deal_id").distinct().withColumn("_known", F.lit(True))
    reason = F.when(known_stage(F.col("stage")).isNull(), "unknown_stage").when(F.col("_known").isNull(), "unknown_deal")
    rows = log.distinct().join(ids, "deal_id", "left").withColumn("reason", reason)
    return rows.where("reason IS NOT NULL").select(*log.columns, "reason")


def kpi_history(deals: DataFrame, log: DataFrame, snapshots: Sequence[dt.date] = MONTH_STARTS) -> DataFrame:
    """Open pipeline, won ARR and win rate as they stood at 00:00 UTC of each date in ``snapshots``.

    An entry holds from its time until the deal's next one, so it covers a
    run of snapshots. Deals are first added up per run and kind of stage,
    and only these few sums are repeated for each snapshot of their run.
    """
    days = sorted(set(snapshots))
    starts = F.array(*[F.lit((d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY).cast("bigint") for d in days])

    def passed(ts: Column) -> Column:
        """Number of snapshots at or before ``ts``."""
        return F.size(F.filter(starts, lambda s: s <= F.unix_micros(ts)))

    after = F.lead("entered_at").over(Window.partitionBy("deal_id").orderBy("entered_at"))
    held = log.select("deal_id", "stage", "entered_at", after.alias("left_at")).select(
        "deal_id", F.when(is_won(F.col("stage")), "won").when(is_lost(F.col("stage")), "lost").otherwise("open").alias("kind"),
        passed(F.col("entered_at")).alias("first"),
        F.when(F.col("left_at").isNull(), len(days)).otherwise(passed(F.col("left_at"))).alias("end"),
    ).where(F.col("first") < F.col("end"))
    rows = held.join(distinct_deals(deals, "arr_value", "created_at"), "deal_id")
    runs = rows.groupBy("first", "end", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_value").alias("arr"),
        F.sum(F.unix_date(utc_date(F.col("created_at")))).alias("created"), F.count("created_at").alias("dated"))
    each = runs.withColumn("at", F.explode(F.sequence("first", F.col("end") - 1)))

    def total(kind: str, col: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(col)))

    figures = each.groupBy("at").agg(
        total("open", "n").alias("open"), total("won", "n").alias("won"), total("lost", "n").alias("lost"),
        total("open", "arr").alias("open_arr"), total("won", "arr").alias("won_arr"),
        total("open", "created").alias("created"), total("open", "dated").alias("dated"))
    dates = deals.sparkSession.createDataFrame(list(enumerate(days)), "at int, snapshot_date date")
    won, lost = (F.coalesce(c, F.lit(0)) for c in ("won", "lost"))
    age = F.unix_date("snapshot_date") * F.col("dated") - F.col("created")
    return F.broadcast(dates).join(figures, "at", "left").select(
        "snapshot_date", F.coalesce("open", F.lit(0)).cast("bigint").alias("open_deals"),
        F.col("open_arr").cast("decimal(22,2)").alias("open_arr"), F.col("won_arr").cast("decimal(22,2)").alias("total_won_arr"),
        exact.fraction_or_zero(won, won + lost).alias("overall_win_rate"),
        exact.ratio(age, F.col("dated"), 6).alias("avg_open_age_days"))


def stage_conversion(deals: DataFrame, log: DataFrame) -> DataFrame:
    """Per quarter of creation, the share of deals that ever reached each later stage of the funnel.

    A deal that entered a later stage has reached those before it.
    """
    place = F.array_position(F.array(*[F.lit(s) for s in FUNNEL]), F.col("stage"))
    furthest = log.groupBy("deal_id").agg(F.max(place).alias("place"))
    cohorts = distinct_deals(deals, "created_at").join(furthest, "deal_id", "left").groupBy(
        quarter_start(utc_date(F.col("created_at"))).alias("created_quarter")).agg(
        F.count(F.lit(1)).alias("cohort_deals"),
        F.array(*[F.struct(F.lit(name).alias("stage"), F.count_if(F.col("place") >= at).alias("reached_deals"))
                  for at, name in enumerate(FUNNEL, 1) if at > 1]).alias("stages"))
    return cohorts.select("created_quarter", "cohort_deals", F.inline("stages")).select(
        "created_quarter", "stage", "cohort_deals", "reached_deals",
        exact.percent(F.col("reached_deals"), F.col("cohort_deals")).alias("reached_pct"))


def time_in_stage(accounts: DataFrame, deals: DataFrame, log: DataFrame,
                  snapshot: dt.datetime = config.SNAPSHOT_TS) -> DataFrame:
    """Mean days of finished and still running stays per company size and open stage, as of ``snapshot``.

    Entries that repeat the stage before them belong to the same stay.
    """
    deal = Window.partitionBy("deal_id").orderBy("entered_at")
    moves = log.where(F.col("entered_at") < F.lit(snapshot)).withColumn("_last", F.lag("stage").over(deal)) \
        .where("NOT stage <=> _last").withColumn("_left", F.lead("entered_at").over(deal)) \
        .where(F.col("stage").isin(*config.OPEN_STAGES))
    micros = F.unix_micros(F.coalesce("_left", F.lit(snapshot))) - F.unix_micros("entered_at")
    stays = moves.select("deal_id", "stage", F.col("_left").isNotNull().alias("finished"), micros.cast("decimal(38,0)").alias("micros"))
    parts = {
        "finished_stays": F.count_if("finished"), "finished_micros": F.sum(F.when(F.col("finished"), F.col("micros"))),
        "running_stays": F.count_if(~F.col("finished")), "running_micros": F.sum(F.when(~F.col("finished"), F.col("micros"))),
    }
    per_account = stays.join(distinct_deals(deals, "account_id"), "deal_id").groupBy("account_id", "stage").agg(
        *[c.alias(name) for name, c in parts.items()])
    sums = with_account(per_account, accounts, "employee_count").groupBy(
        size_bracket(F.col("employee_count")).alias("company_size_bracket"), "stage").agg(
        *[F.sum(name).alias(name) for name in parts])

    def mean_days(kind: str) -> Column:
        day = F.lit(MICROS_PER_DAY).cast("decimal(38,0)")
        return exact.ratio(F.col(f"{kind}_micros"), F.col(f"{kind}_stays") * day, 1, 10).alias(f"avg_{kind}_days")

    return sums.select("company_size_bracket", "stage", "finished_stays", mean_days("finished"),
                       "running_stays", mean_days("running"))
