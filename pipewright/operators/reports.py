"""The four pipeline reports and their building blocks.

Deal facts are first aggregated per account (a partial, map-side aggregate,
so the largest account collapses to one row per task), then joined
one-to-one with the account attributes, then rolled up by bracket or band.
Every ratio is rounded once from exact integers (``functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions import exact
from pipewright.functions.dates import age_micros, cycle_days
from pipewright.functions.labels import (
    deal_size_bracket, icp_band, is_closed_stage, is_won, size_bracket, stage_position,
)
from pipewright.functions.text import industry_key
from pipewright.operators.common import (
    broadcast_if_small, distinct_deals, join_accounts_split_hot, top_k_per_group, with_account,
)

MICROS_PER_DAY = 86_400_000_000


def _sum_if(cond, value):
    return F.sum(F.when(cond, value))


def closed_velocity(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Per size bracket: dated closes, mean cycle days, and won ARR per cycle day."""
    dated = distinct_deals(deals, "account_id", "deal_stage", "arr_value", "close_date", "created_at") \
        .where(F.col("close_date").isNotNull())
    per_account = dated.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cycle_days(F.col("created_at"), F.col("close_date"))).alias("cycle"),
        _sum_if(is_won(F.col("deal_stage")), F.col("arr_value")).alias("won_arr"),
    )
    by_bracket = (
        with_account(per_account, accounts, "employee_count")
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"))
        .agg(F.sum("n").alias("n"), F.sum("cycle").alias("cycle"), F.sum("won_arr").alias("won_arr"))
    )
    velocity = exact.ratio(
        exact.integral(F.col("won_arr"), 2) * exact.wide(F.col("n")),
        exact.wide(F.col("cycle")) * F.lit(100).cast(exact.WIDE),
        0, 20,
    )
    return by_bracket.select(
        "company_size_bracket",
        F.col("n").cast("bigint").alias("closed_deals"),
        exact.ratio(F.col("cycle"), F.col("n"), 1, 10).alias("avg_days_to_close"),
        velocity.alias("pipeline_velocity_eur_per_day"),
    )


def open_stage_age(accounts: DataFrame, deals: DataFrame, snapshot=config.SNAPSHOT_TS) -> DataFrame:
    """Per size bracket and stored stage: open deals and their mean fractional age in days."""
    open_deals = distinct_deals(deals, "account_id", "deal_stage", "close_date", "created_at") \
        .where(F.col("close_date").isNull())
    per_account = open_deals.groupBy("account_id", "deal_stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(age_micros(F.col("created_at"), snapshot)).alias("age"),
    )
    grouped = (
        with_account(per_account, accounts, "employee_count")
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"),
                 F.col("deal_stage").alias("open_stage"))
        .agg(F.sum("n").alias("n"), F.sum("age").alias("age"))
    )
    return grouped.select(
        "company_size_bracket",
        "open_stage",
        F.col("n").cast("bigint").alias("open_deals"),
        exact.ratio(F.col("age"), exact.wide(F.col("n")) * F.lit(MICROS_PER_DAY).cast(exact.WIDE), 1, 10)
        .alias("avg_days_in_pipeline"),
    )


def velocity_report(accounts: DataFrame, deals: DataFrame, snapshot=config.SNAPSHOT_TS) -> DataFrame:
    """Report A: closed velocity per bracket beside the open pipeline's age per stage, funnel order.

    Equal to ``closed_velocity`` left-joined to ``open_stage_age`` on the
    bracket (a NULL bracket matches nothing), but computed from a single
    scan: one aggregate per (bracket, stage) carries both the dated and the
    undated parts, and small per-bracket windows spread the closed figures
    over the bracket's open-stage rows.
    """
    d = distinct_deals(deals, "account_id", "deal_stage", "arr_value", "close_date", "created_at")
    dated = F.col("close_date").isNotNull()
    per_account = d.groupBy("account_id", "deal_stage").agg(
        F.count_if(dated).alias("n"),
        F.sum(F.when(dated, cycle_days(F.col("created_at"), F.col("close_date")))).alias("cycle"),
        _sum_if(dated & is_won(F.col("deal_stage")), F.col("arr_value")).alias("won_arr"),
        F.count_if(~dated).alias("open_n"),
        F.sum(F.when(~dated, age_micros(F.col("created_at"), snapshot))).alias("age"),
    )
    cells = (
        with_account(per_account, accounts, "employee_count")
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"), "deal_stage")
        .agg(*[F.sum(x).alias(x) for x in ("n", "cycle", "won_arr", "open_n", "age")])
    )
    bracket = Window.partitionBy("company_size_bracket")
    first = Window.partitionBy("company_size_bracket").orderBy(F.col("deal_stage").asc_nulls_first())
    cells = (cells
             .withColumn("_n", F.sum("n").over(bracket))
             .withColumn("_cycle", F.sum("cycle").over(bracket))
             .withColumn("_won", F.sum("won_arr").over(bracket))
             .withColumn("_has_open", F.max(F.col("open_n") > 0).over(bracket))
             .withColumn("_pos", F.row_number().over(first))
             .where(F.col("_n") > 0))
    joins = F.col("company_size_bracket").isNotNull() & F.col("_has_open")
    open_row = joins & (F.col("open_n") > 0)
    keep = open_row | (~joins & (F.col("_pos") == 1))
    velocity = exact.ratio(
        exact.integral(F.col("_won"), 2) * exact.wide(F.col("_n")),
        exact.wide(F.col("_cycle")) * F.lit(100).cast(exact.WIDE), 0, 20)
    out = cells.where(keep).select(
        "company_size_bracket",
        F.col("_n").cast("bigint").alias("closed_deals"),
        exact.ratio(F.col("_cycle"), F.col("_n"), 1, 10).alias("avg_days_to_close"),
        velocity.alias("pipeline_velocity_eur_per_day"),
        F.when(open_row, F.col("deal_stage")).alias("open_stage"),
        F.when(open_row, F.col("open_n")).cast("bigint").alias("open_deals"),
        F.when(open_row, exact.ratio(
            F.col("age"), exact.wide(F.col("open_n")) * F.lit(MICROS_PER_DAY).cast(exact.WIDE), 1, 10))
        .alias("avg_days_in_pipeline"),
    )
    return out.orderBy(
        F.col("company_size_bracket").asc_nulls_last(),
        stage_position(F.col("open_stage")).asc_nulls_last(),
        F.col("open_stage").asc_nulls_last(),
    )


def tier_targets(tiers: DataFrame) -> DataFrame:
    """Upsell target per tier: its rank and the midpoint of the next tier's ARR range."""
    nxt = tiers.select(
        (F.col("tier_rank") - 1).alias("tier_rank"),
        ((F.col("arr_min") + F.col("arr_max")) * F.lit(0.5).cast("decimal(2,1)")).alias("mid"),
    )
    return tiers.select("contract_tier", "tier_rank").join(nxt, "tier_rank").select(
        "contract_tier",
        F.col("tier_rank").cast("int").alias("tier_rank"),
        F.col("mid").cast("decimal(12,2)").alias("next_tier_midpoint"),
    )


def expansion_candidates(accounts: DataFrame, deals: DataFrame, tiers: DataFrame,
                         min_signal=config.EXPANSION_MIN_SIGNAL, *account_cols: str) -> DataFrame:
    """Healthy won deals below their upsell target, with exact potential and weighted value."""
    lower_tiers = [t for t in config.TIERS if t != config.TOP_TIER]
    cand = (
        distinct_deals(deals, "account_id", "deal_stage", "contract_tier", "arr_value",
                       "expansion_signal_score", "close_date")
        .where(is_won(F.col("deal_stage"))
               & F.col("contract_tier").isin(*lower_tiers)
               & (F.col("expansion_signal_score") > min_signal)
               & F.col("arr_value").isNotNull())
        .join(broadcast_if_small(tier_targets(tiers).select("contract_tier", "next_tier_midpoint")),
              "contract_tier")
        .where(F.col("arr_value") < F.col("next_tier_midpoint"))
    )
    potential = F.col("next_tier_midpoint") - F.col("arr_value")
    weighted = potential * F.col("expansion_signal_score") * F.lit(0.01).cast("decimal(3,2)")
    cand = cand.withColumn("potential", potential).withColumn("weighted", weighted)
    return join_accounts_split_hot(cand, accounts, "company_name", "industry", *account_cols, keys=deals)


def expansion_queue(accounts: DataFrame, deals: DataFrame, tiers: DataFrame,
                    min_signal=config.EXPANSION_MIN_SIGNAL, limit: int = config.EXPANSION_LIMIT) -> DataFrame:
    """Report B: the ``limit`` won deals with most weighted upsell value, ranked with gaps.

    The cut is taken first (a bounded top-k per task, then merged), and the
    rank is computed over the kept rows only: every candidate ranked ahead of
    a kept row is itself kept, so the ranks equal those over all candidates.
    """
    top = expansion_candidates(accounts, deals, tiers, min_signal) \
        .orderBy(F.col("weighted").desc(), F.col("deal_id").asc()).limit(limit)
    rank = F.rank().over(Window.orderBy(F.col("weighted").desc()))
    return top.select(
        rank.cast("int").alias("expansion_rank"),
        "company_name",
        "industry",
        F.col("contract_tier").alias("current_tier"),
        F.round("arr_value", 0).cast("decimal(12,0)").alias("current_arr"),
        F.col("expansion_signal_score").cast("decimal(5,2)").alias("health_score"),
        F.round("potential", 0).cast("decimal(12,0)").alias("arr_expansion_potential"),
        F.round("weighted", 0).cast("decimal(12,0)").alias("weighted_expansion_value"),
        F.col("close_date").alias("customer_since"),
        F.col("weighted").alias("_w"),
        F.col("deal_id").alias("_d"),
    ).orderBy(F.col("_w").desc(), F.col("_d")).drop("_w", "_d")


def expansion_queue_by_industry(accounts: DataFrame, deals: DataFrame, tiers: DataFrame,
                                per_industry: int = config.EXPANSION_PER_INDUSTRY,
                                min_signal=config.EXPANSION_MIN_SIGNAL) -> DataFrame:
    """Per merged industry, the ``per_industry`` won deals with most weighted upsell value."""
    cand = expansion_candidates(accounts, deals, tiers, min_signal) \
        .withColumn("industry_key", industry_key(F.col("industry")))
    order = [F.col("weighted").desc(), F.col("deal_id").asc()]
    kept = top_k_per_group(cand, ["industry_key"], order, per_industry, tie_key="deal_id")
    rank = F.rank().over(Window.partitionBy("industry_key").orderBy(F.col("weighted").desc()))
    return kept.select(
        "industry_key",
        rank.cast("int").alias("industry_rank"),
        "deal_id",
        "company_name",
        F.round("weighted", 0).cast("decimal(12,0)").alias("weighted_expansion_value"),
    )


def win_rate_elasticity(deals: DataFrame) -> DataFrame:
    """Report C: win rate per tier and deal-size bracket, and its gap to the tier's pooled rate."""
    closed = distinct_deals(deals, "deal_stage", "contract_tier", "arr_value") \
        .where(is_closed_stage(F.col("deal_stage")))
    won = is_won(F.col("deal_stage"))
    cells = closed.groupBy(
        "contract_tier", deal_size_bracket(F.col("arr_value")).alias("deal_size_bracket"),
    ).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(won).alias("w"),
        _sum_if(won, F.col("arr_value")).alias("won_arr"),
        F.count(F.when(won, F.col("arr_value"))).alias("won_arr_n"),
    )
    tier = Window.partitionBy("contract_tier")
    cells = cells.withColumn("tc", F.sum("c").over(tier)).withColumn("tw", F.sum("w").over(tier))
    w, c, tw, tc = (exact.wide(F.col(x)) for x in ("w", "c", "tw", "tc"))
    gap = exact.ratio((w * tc - tw * c) * F.lit(100).cast(exact.WIDE), c * tc, 1, 4)
    return cells.select(
        "contract_tier",
        "deal_size_bracket",
        F.col("c").cast("bigint").alias("closed_deals"),
        F.col("w").cast("bigint").alias("won"),
        (F.col("c") - F.col("w")).cast("bigint").alias("lost"),
        exact.percent(F.col("w"), F.col("c")).alias("win_rate_pct"),
        exact.mean(F.col("won_arr"), F.col("won_arr_n"), 2, 0, 12).alias("avg_won_arr"),
        gap.alias("win_rate_vs_tier_avg_pp"),
    ).orderBy("contract_tier", "deal_size_bracket")


def band_counts(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Closed and won deals per fit-score band of the owning account."""
    closed = distinct_deals(deals, "account_id", "deal_stage").where(is_closed_stage(F.col("deal_stage")))
    per_account = closed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(is_won(F.col("deal_stage"))).alias("w"),
    )
    return (
        with_account(per_account, accounts, "icp_score")
        .groupBy(icp_band(F.col("icp_score")).alias("icp_band"))
        .agg(F.sum("c").alias("c"), F.sum("w").alias("w"))
    )


def icp_validation(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Report D: win rate and lift over the overall rate per fit-score band."""
    bands = band_counts(accounts, deals)
    everything = Window.partitionBy()
    bands = bands.withColumn("tc", F.sum("c").over(everything)).withColumn("tw", F.sum("w").over(everything))
    w, c, tw, tc = (exact.wide(F.col(x)) for x in ("w", "c", "tw", "tc"))
    return bands.select(
        "icp_band",
        F.col("c").cast("bigint").alias("closed_deals"),
        F.col("w").cast("bigint").alias("won"),
        exact.percent(F.col("w"), F.col("c")).alias("win_rate_pct"),
        exact.ratio(w * tc, c * tw, 2, 6).alias("lift_vs_overall"),
    ).orderBy(F.col("icp_band").asc_nulls_last())


def industry_win_rates(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Win rate, won ARR and open ARR per merged industry spelling."""
    d = distinct_deals(deals, "account_id", "deal_stage", "arr_value")
    closed = is_closed_stage(F.col("deal_stage"))
    won = is_won(F.col("deal_stage"))
    per_account = d.groupBy("account_id").agg(
        F.count_if(closed).alias("c"),
        F.count_if(won).alias("w"),
        _sum_if(won, F.col("arr_value")).alias("won_arr"),
        _sum_if(~closed, F.col("arr_value")).alias("open_arr"),
    )
    grouped = (
        with_account(per_account, accounts, "industry")
        .groupBy(industry_key(F.col("industry")).alias("industry_key"))
        .agg(*[F.sum(x).alias(x) for x in ("c", "w", "won_arr", "open_arr")])
    )
    return grouped.select(
        "industry_key",
        F.col("c").cast("bigint").alias("closed_deals"),
        F.col("w").cast("bigint").alias("won"),
        exact.percent(F.col("w"), F.col("c")).alias("win_rate_pct"),
        F.col("won_arr").cast("decimal(22,2)").alias("won_arr"),
        F.col("open_arr").cast("decimal(22,2)").alias("open_arr"),
    )


def win_rate_by_created_quarter(deals: DataFrame) -> DataFrame:
    """Cohorts by creation quarter: deals, closed, won, win rate and still open."""
    from pipewright.functions.dates import quarter_start, utc_date

    d = distinct_deals(deals, "deal_stage", "created_at")
    grouped = d.groupBy(quarter_start(utc_date(F.col("created_at"))).alias("created_quarter")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_closed_stage(F.col("deal_stage"))).alias("c"),
        F.count_if(is_won(F.col("deal_stage"))).alias("w"),
    )
    return grouped.select(
        "created_quarter",
        F.col("n").cast("bigint").alias("deals"),
        F.col("c").cast("bigint").alias("closed_deals"),
        F.col("w").cast("bigint").alias("won"),
        exact.percent(F.col("w"), F.col("c")).alias("win_rate_pct"),
        (F.col("n") - F.col("c")).cast("bigint").alias("open_deals"),
    )


def account_summary(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per account: deal counts, won and open ARR, weighted open ARR, latest close."""
    d = distinct_deals(deals, "account_id", "deal_stage", "arr_value", "win_probability", "close_date")
    won = is_won(F.col("deal_stage"))
    is_open = ~is_closed_stage(F.col("deal_stage"))
    per_account = d.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(won).alias("won_deals"),
        F.count_if(is_open).alias("open_deals"),
        _sum_if(won, F.col("arr_value")).alias("won_arr"),
        _sum_if(is_open, F.col("arr_value")).alias("open_arr"),
        _sum_if(is_open, F.col("arr_value") * F.col("win_probability")).alias("weighted_open_arr"),
        F.max("close_date").alias("last_close_date"),
    )
    acc = accounts.select(F.col("lead_id").alias("account_id")).distinct()
    joined = acc.join(per_account, "account_id", "left")
    zero2 = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        F.col("account_id").alias("lead_id"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce(F.col("won_deals"), F.lit(0)).cast("bigint").alias("won_deals"),
        F.coalesce(F.col("open_deals"), F.lit(0)).cast("bigint").alias("open_deals"),
        F.coalesce(F.col("won_arr"), zero2).cast("decimal(22,2)").alias("won_arr"),
        F.coalesce(F.col("open_arr"), zero2).cast("decimal(22,2)").alias("open_arr"),
        F.coalesce(F.col("weighted_open_arr"), F.lit(0).cast("decimal(27,5)")).cast("decimal(27,5)")
        .alias("weighted_open_arr"),
        "last_close_date",
    )


# Age buckets for open deals, by whole days from creation to the snapshot (upper bounds inclusive).
AGE_BUCKETS = ((30, "1. 0-30"), (60, "2. 31-60"), (90, "3. 61-90"), (180, "4. 91-180"))
AGE_BUCKET_TOP = "5. 181+"
AGE_BUCKET_FUTURE = "0. created after snapshot"


def quarterly_bookings(deals: DataFrame) -> DataFrame:
    """Won deals and won ARR per calendar quarter of the close date and contract tier."""
    from pipewright.functions.dates import quarter_start

    won = distinct_deals(deals, "deal_stage", "contract_tier", "arr_value", "close_date") \
        .where(is_won(F.col("deal_stage")) & F.col("close_date").isNotNull())
    g = won.groupBy(quarter_start(F.col("close_date")).alias("close_quarter"), "contract_tier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_value").alias("arr"), F.count("arr_value").alias("arr_n"))
    return g.select(
        "close_quarter", "contract_tier", F.col("n").cast("bigint").alias("won_deals"),
        F.col("arr").cast("decimal(22,2)").alias("won_arr"),
        exact.mean(F.col("arr"), F.col("arr_n"), 2, 0, 12).alias("avg_won_arr"),
    )


def icp_validation_by_size(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Win rate and lift per fit-score band within each company size bracket."""
    closed = distinct_deals(deals, "account_id", "deal_stage").where(is_closed_stage(F.col("deal_stage")))
    per_account = closed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(is_won(F.col("deal_stage"))).alias("w"))
    cells = (
        with_account(per_account, accounts, "employee_count", "icp_score")
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"),
                 icp_band(F.col("icp_score")).alias("icp_band"))
        .agg(F.sum("c").alias("c"), F.sum("w").alias("w"))
    )
    bracket = Window.partitionBy("company_size_bracket")
    cells = cells.withColumn("tc", F.sum("c").over(bracket)).withColumn("tw", F.sum("w").over(bracket))
    w, c, tw, tc = (exact.wide(F.col(x)) for x in ("w", "c", "tw", "tc"))
    return cells.select(
        "company_size_bracket", "icp_band",
        F.col("c").cast("bigint").alias("closed_deals"), F.col("w").cast("bigint").alias("won"),
        exact.percent(F.col("w"), F.col("c")).alias("win_rate_pct"),
        exact.ratio(w * tc, c * tw, 2, 6).alias("lift_vs_bracket"),
    )


def open_pipeline_aging(deals: DataFrame, snapshot=config.SNAPSHOT_DATE) -> DataFrame:
    """Open deals and their ARR per open stage and age bucket at the snapshot date."""
    from pipewright.functions.dates import utc_date
    from pipewright.functions.labels import is_open_stage

    d = distinct_deals(deals, "deal_stage", "arr_value", "created_at").where(is_open_stage(F.col("deal_stage")))
    age = F.datediff(F.lit(snapshot), utc_date(F.col("created_at")))
    bucket = F.when(age < 0, F.lit(AGE_BUCKET_FUTURE))
    for bound, label in AGE_BUCKETS:
        bucket = bucket.when(age <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_BUCKET_TOP))
    g = d.groupBy("deal_stage", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_value").alias("arr"))
    return g.select("deal_stage", stage_position(F.col("deal_stage")).alias("stage_position"), "age_bucket",
                    F.col("n").cast("bigint").alias("open_deals"), F.col("arr").cast("decimal(22,2)").alias("open_arr"))
