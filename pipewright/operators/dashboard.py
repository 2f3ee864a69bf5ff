"""Tables behind the dashboard visuals and the data-profile checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions import exact
from pipewright.functions.dates import cycle_days, quarter_end, quarter_start
from pipewright.functions.labels import (
    deal_size_bracket, is_closed_stage, is_won, size_bracket, stage_position,
)
from pipewright.operators.common import distinct_deals, with_account
from pipewright.operators.measures import expansion_readiness_index, measures
from pipewright.operators.reports import band_counts


def kpi_cards(accounts: DataFrame, deals: DataFrame, snapshot=config.SNAPSHOT_DATE) -> DataFrame:
    """One row of headline figures: snapshot, weighted ARR, win rate, cycle days, conversion.

    All five come from one pass over the deals (see ``measures.measures``).
    """
    return measures(accounts, deals,
                    ["snapshot_date", "weighted_arr", "overall_win_rate", "avg_days_to_close", "icp_conversion"],
                    snapshot=snapshot)


def stage_funnel(deals: DataFrame) -> DataFrame:
    """Deals and ARR per stored stage, with its funnel position; not cumulative."""
    d = distinct_deals(deals, "deal_stage", "arr_value")
    grouped = d.groupBy("deal_stage").agg(F.count(F.lit(1)).alias("deals"), F.sum("arr_value").alias("arr"))
    return grouped.select(
        "deal_stage",
        stage_position(F.col("deal_stage")).alias("stage_position"),
        F.col("deals").cast("bigint"),
        F.col("arr").cast("decimal(22,2)"),
    ).orderBy(F.col("stage_position").asc_nulls_last(), "deal_stage")


def cycle_by_size(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Mean days to close per company size bracket, over deals joined to their account."""
    d = distinct_deals(deals, "account_id", "close_date", "created_at")
    dated = F.col("close_date").isNotNull()
    per_account = d.groupBy("account_id").agg(
        F.count_if(dated).alias("n"),
        F.sum(F.when(dated, cycle_days(F.col("created_at"), F.col("close_date")))).alias("cycle"),
    )
    grouped = (
        with_account(per_account, accounts, "employee_count")
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"))
        .agg(F.sum("n").alias("n"), F.sum("cycle").alias("cycle"))
    )
    return grouped.select(
        "company_size_bracket",
        F.col("n").cast("bigint").alias("dated_deals"),
        exact.ratio(F.col("cycle"), F.col("n"), 6).alias("avg_days_to_close"),
    )


def readiness_gauge(deals: DataFrame, target: int = config.READINESS_TARGET) -> DataFrame:
    """The expansion readiness index against its target."""
    idx = F.col("readiness_index")
    return expansion_readiness_index(deals).select(
        idx,
        F.lit(target).cast("int").alias("target"),
        (idx - F.lit(target)).cast("decimal(20,6)").alias("gap"),
        (idx > F.lit(target)).alias("above_target"),
    )


def _closed_cells(deals: DataFrame) -> DataFrame:
    closed = distinct_deals(deals, "deal_stage", "contract_tier", "arr_value") \
        .where(is_closed_stage(F.col("deal_stage")))
    return closed


def win_rate_matrix(deals: DataFrame) -> DataFrame:
    """Win rate per tier (rows) and deal-size bracket (columns); NULL for an empty cell."""
    labels = [label for _, label in config.DEAL_BRACKETS] + [config.DEAL_BRACKET_TOP]
    names = ["lt_25k", "from_25k_to_75k", "from_75k_to_150k", "from_150k"]
    closed = _closed_cells(deals).withColumn("bracket", deal_size_bracket(F.col("arr_value")))
    # Rows with a NULL bracket match no pivot value, so they fill no cell but still give their tier a row.
    out = closed.groupBy("contract_tier").pivot("bracket", labels).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(is_won(F.col("deal_stage"))).alias("w"),
    )
    cols = [exact.percent(F.col(f"`{label}_w`"), F.col(f"`{label}_c`")).alias(name)
            for label, name in zip(labels, names)]
    return out.select("contract_tier", *cols)


def won_lost_by_tier(deals: DataFrame) -> DataFrame:
    """Won, lost and win rate per stored contract tier."""
    grouped = _closed_cells(deals).groupBy("contract_tier").agg(
        F.count_if(is_won(F.col("deal_stage"))).alias("won"),
        F.count_if(~is_won(F.col("deal_stage"))).alias("lost"),
    )
    return grouped.select(
        "contract_tier",
        F.col("won").cast("bigint"),
        F.col("lost").cast("bigint"),
        exact.percent(F.col("won"), exact.wide(F.col("won")) + exact.wide(F.col("lost"))).alias("win_rate_pct"),
    ).orderBy("contract_tier")


def quarter_end_concentration(deals: DataFrame, days: int = 7) -> DataFrame:
    """Share of closes in the last ``days`` days of their calendar quarter, per quarter and overall."""
    d = distinct_deals(deals, "close_date").where(F.col("close_date").isNotNull())
    last_week = F.datediff(quarter_end(F.col("close_date")), F.col("close_date")).between(0, days - 1)
    grouped = d.rollup(quarter_start(F.col("close_date")).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("closes"),
        F.count_if(last_week).alias("last_week_closes"),
        F.grouping_id().alias("_g"),
    )
    return grouped.select(
        F.when(F.col("_g") == 0, F.col("quarter_start")).alias("quarter_start"),
        F.col("closes").cast("bigint"),
        F.col("last_week_closes").cast("bigint"),
        exact.percent(F.col("last_week_closes"), F.col("closes")).alias("last_week_share_pct"),
    ).orderBy(F.col("quarter_start").asc_nulls_last())


def expansion_intent_share(deals: DataFrame, min_signal=config.EXPANSION_MIN_SIGNAL) -> DataFrame:
    """Share of won Starter and Growth deals with an expansion signal above ``min_signal``."""
    d = distinct_deals(deals, "deal_stage", "contract_tier", "expansion_signal_score") \
        .where(is_won(F.col("deal_stage")) & F.col("contract_tier").isin("Starter", "Growth"))
    row = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("expansion_signal_score") > min_signal).alias("strong"),
    )
    return row.select(
        F.col("n").cast("bigint").alias("won_lower_tier_deals"),
        F.col("strong").cast("bigint").alias("strong_signal_deals"),
        exact.percent(F.col("strong"), F.col("n")).alias("strong_signal_share_pct"),
    )


def score_monotonicity(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Whether win rates rise strictly across the three fit bands, and the top/bottom ratio."""
    bands = band_counts(accounts, deals).where(F.col("icp_band").isNotNull())
    labels = [label for _, label in config.ICP_BANDS] + [config.ICP_BAND_TOP]

    def band(i, col):
        return F.max(F.when(F.col("icp_band") == labels[i], F.col(col)))

    row = bands.agg(*[band(i, x).alias(f"{x}{i + 1}") for i in range(3) for x in ("c", "w")])
    w1, c1, w2, c2, w3, c3 = (exact.wide(F.col(x)) for x in ("w1", "c1", "w2", "c2", "w3", "c3"))
    present = F.col("c1").isNotNull() & F.col("c2").isNotNull() & F.col("c3").isNotNull()
    rising = (w1 * c2 < w2 * c1) & (w2 * c3 < w3 * c2)
    return row.select(
        F.when(present, rising).alias("monotonic"),
        exact.ratio(w3 * c1, c3 * w1, 2, 10).alias("top_to_bottom_ratio"),
    )
