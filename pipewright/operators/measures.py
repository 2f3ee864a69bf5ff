"""Dashboard measures, evaluable at any grouping and under a deal-stage slicer.

Each measure is decomposed into sums and counts. Deals are reduced per
account (and per any deal-level grouping column) in one partial aggregate,
joined one-to-one with the account attributes, then re-aggregated at the
requested grain. A stage slicer is applied inside the aggregate with
``when``, so the measures that honour it and those that override it come
from the same single pass over the deals:

* honour the slicer: weighted_arr, avg_days_to_close, expansion_readiness_index,
  avg_open_deal_age_days, overall_win_rate;
* override it: total_won_arr, open_arr, icp_conversion (its win test and its
  account denominator ignore stage filters).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions import exact
from pipewright.functions.dates import cycle_days, utc_date
from pipewright.functions.labels import is_closed_stage, is_lost, is_won
from pipewright.operators.common import distinct_accounts, distinct_deals

MEASURES = (
    "weighted_arr", "avg_days_to_close", "expansion_readiness_index", "icp_conversion",
    "snapshot_date", "avg_open_deal_age_days", "total_won_arr", "overall_win_rate", "open_arr",
)
ACCOUNT_COLUMNS = ("company_name", "industry", "employee_count", "icp_score", "bdr_ai_snippet", "created_at")


def _parts(stage: Column, in_slicer: Column, snapshot: dt.date = config.SNAPSHOT_DATE) -> dict[str, Column]:
    """Partial sums and counts behind the measures, by name."""
    arr, p, sig = F.col("arr_value"), F.col("win_probability"), F.col("expansion_signal_score")
    dated = F.col("close_date").isNotNull()
    undated = F.col("close_date").isNull()
    readiness = is_won(stage) & (F.col("contract_tier") != F.lit(config.TOP_TIER))
    return {
        "m_weighted": F.sum(F.when(in_slicer, arr * p)),
        "m_cycle": F.sum(F.when(in_slicer & dated, cycle_days(F.col("created_at"), F.col("close_date")))),
        "m_dated": F.count_if(in_slicer & dated),
        "m_signal": F.sum(F.when(in_slicer & readiness, sig)),
        "m_signal_n": F.count(F.when(in_slicer & readiness, sig)),
        "m_age": F.sum(F.when(in_slicer & undated, F.datediff(F.lit(snapshot), utc_date(F.col("created_at"))))),
        "m_open_n": F.count_if(in_slicer & undated),
        "m_won": F.count_if(in_slicer & is_won(stage)),
        "m_lost": F.count_if(in_slicer & is_lost(stage)),
        "m_won_arr": F.sum(F.when(is_won(stage), arr)),
        "m_open_arr": F.sum(F.when(~is_closed_stage(stage), arr)),
        "m_any_won": F.count_if(is_won(stage)),
    }


# The deal columns and the partial sums that each measure is made from.
_INPUTS = {
    "weighted_arr": (("arr_value", "win_probability"), ("m_weighted",)),
    "avg_days_to_close": (("close_date", "created_at"), ("m_cycle", "m_dated")),
    "expansion_readiness_index": (("deal_stage", "contract_tier", "expansion_signal_score"), ("m_signal", "m_signal_n")),
    "avg_open_deal_age_days": (("close_date", "created_at"), ("m_age", "m_open_n")),
    "total_won_arr": (("deal_stage", "arr_value"), ("m_won_arr",)),
    "open_arr": (("deal_stage", "arr_value"), ("m_open_arr",)),
    "overall_win_rate": (("deal_stage",), ("m_won", "m_lost")),
    "icp_conversion": (("deal_stage",), ("m_any_won",)),
    "snapshot_date": ((), ()),
}
# Measures that look through a stage grouping or slicer.
_OVERRIDES = ("m_won_arr", "m_open_arr", "m_converted")


def _finish(name: str, snapshot: dt.date = config.SNAPSHOT_DATE) -> Column:
    c = F.col
    if name == "weighted_arr":
        return c("m_weighted").cast("decimal(27,5)")
    if name == "avg_days_to_close":
        return exact.ratio(c("m_cycle"), c("m_dated"), 6)
    if name == "expansion_readiness_index":
        return exact.mean(c("m_signal"), c("m_signal_n"), 2, 6)
    if name == "avg_open_deal_age_days":
        return exact.ratio(c("m_age"), c("m_open_n"), 6)
    if name == "total_won_arr":
        return c("m_won_arr").cast("decimal(22,2)")
    if name == "open_arr":
        return c("m_open_arr").cast("decimal(22,2)")
    if name == "overall_win_rate":
        return exact.fraction_or_zero(c("m_won"), exact.wide(c("m_won")) + exact.wide(c("m_lost")))
    if name == "snapshot_date":
        return F.lit(snapshot)
    raise KeyError(name)


def measures(accounts: DataFrame, deals: DataFrame, names: Sequence[str] = MEASURES,
             by: Sequence[str] = (), stages: Sequence[str] | None = None,
             filters: Mapping[str, Sequence] | None = None,
             snapshot: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """Evaluate the named measures per ``by`` group, under optional slicers, as of ``snapshot``.

    ``by`` may name account columns (deals take their account's value; deals
    with no account fall into the NULL group) or deal columns. A group
    appears when it holds a deal or, if ``icp_conversion`` is grouped by
    account columns alone, an account. Grouped by ``deal_stage``, won ARR,
    open ARR and conversion look through the stage and repeat the value of
    the remaining groups on each of their rows. Deal columns never shrink the
    accounts that conversion divides by.

    ``filters`` maps a column to the values a slicer keeps (``stages`` is the
    same as a ``deal_stage`` filter). Account slicers reach the deals and the
    conversion's accounts. Deal slicers other than the stage apply to every
    deal measure and to the conversion's win test, but never shrink its
    account denominator. A stage slicer is honoured by the measures listed in
    the module docstring and replaced by won ARR, open ARR and the win test.

    Deals are reduced per account before they meet the accounts, and only
    the columns that the named measures need are read.
    """
    names = list(names)
    filters = dict(filters or {})
    if stages is not None:
        filters["deal_stage"] = list(stages)
    account_filters = {k: v for k, v in filters.items() if k in ACCOUNT_COLUMNS}
    account_by = [b for b in by if b in ACCOUNT_COLUMNS]
    deal_by = [b for b in by if b not in ACCOUNT_COLUMNS]
    conversion = "icp_conversion" in names
    for col, values in filters.items():
        if col not in ACCOUNT_COLUMNS and col != "deal_stage":
            deals = deals.where(F.col(col).isin(*values))
    needed = [part for part in _parts(F.lit(""), F.lit(True)) if any(part in _INPUTS[n][1] for n in names)]
    columns = {"account_id", *deal_by, *(c for n in names for c in _INPUTS[n][0])} | ({"deal_stage"} & set(filters))
    in_slicer = F.col("deal_stage").isin(*filters["deal_stage"]) if "deal_stage" in filters else F.lit(True)
    sums = _parts(F.col("deal_stage"), in_slicer, snapshot)
    parts = distinct_deals(deals, *sorted(columns)).groupBy("account_id", *deal_by).agg(
        F.count(F.lit(1)).alias("m_deals"), *[sums[p].alias(p) for p in needed])

    high = F.col("_account") & (F.col("icp_score") >= config.HIGH_FIT_SCORE)
    if account_by or conversion or account_filters:
        acc_cols = list(dict.fromkeys(account_by + list(account_filters) + (["icp_score"] if conversion else [])))
        acc = distinct_accounts(accounts, *acc_cols).withColumnRenamed("lead_id", "account_id") \
            .withColumn("_account", F.lit(True))
        for col, values in account_filters.items():
            acc = acc.where(F.col(col).isin(*values))
        # Accounts without deals count for conversion, but belong to no deal column's group.
        keep_accounts = conversion and not deal_by
        how = {(True, True): "right", (True, False): "inner", (False, True): "full", (False, False): "left"}
        parts = parts.join(acc, "account_id", how[bool(account_filters), keep_accounts])
    aggs = [F.sum(p).alias(p) for p in needed]
    if conversion:
        aggs.append(F.count_if(high & (F.coalesce(F.col("m_any_won"), F.lit(0)) > 0)).alias("m_converted"))
        if not deal_by:
            aggs.append(F.count_if(high).alias("m_high"))
    grouped = parts.groupBy(*by).agg(F.sum("m_deals").alias("m_deals"), *aggs)
    if "deal_stage" in by:
        others = Window.partitionBy(*[b for b in by if b != "deal_stage"])
        for part in set(_OVERRIDES) & set(grouped.columns):
            grouped = grouped.withColumn(part, F.sum(part).over(others))
    if conversion and deal_by:
        fit = acc.groupBy(*[F.col(b).alias(f"_{b}") for b in account_by]).agg(F.count_if(high).alias("m_high"))
        same = F.lit(True)
        for b in account_by:
            same = same & F.col(b).eqNullSafe(F.col(f"_{b}"))
        grouped = grouped.join(fit, same, "left")
    out = [exact.fraction_or_zero(F.col("m_converted"), F.col("m_high")).alias(n) if n == "icp_conversion"
           else _finish(n, snapshot).alias(n) for n in names]
    return grouped.select(*by, *out)


def icp_conversion(accounts: DataFrame, deals: DataFrame, min_score=config.HIGH_FIT_SCORE) -> DataFrame:
    """Share of accounts scoring at least ``min_score`` that won at least one deal."""
    won = distinct_deals(deals, "account_id", "deal_stage").where(is_won(F.col("deal_stage")))
    winners = won.select(F.col("account_id").alias("lead_id")).distinct().withColumn("won_any", F.lit(True))
    high = distinct_accounts(accounts, "icp_score").where(F.col("icp_score") >= min_score)
    row = high.join(winners, "lead_id", "left").agg(
        F.count_if(F.col("won_any").isNotNull()).alias("converted_accounts"),
        F.count(F.lit(1)).alias("high_score_accounts"),
    )
    return row.select(
        F.col("converted_accounts").cast("bigint"),
        F.col("high_score_accounts").cast("bigint"),
        exact.fraction_or_zero(F.col("converted_accounts"), F.col("high_score_accounts")).alias("icp_conversion"),
    )


def _one_row(deals: DataFrame, name: str, of: Column | None = None, snapshot: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """The parts of one measure over all distinct deals, reading its own columns of the rows ``of`` keeps."""
    columns, parts = _INPUTS[name]
    sums = _parts(F.col("deal_stage"), F.lit(True), snapshot)
    rows = distinct_deals(deals if of is None else deals.where(of), *columns)
    return rows.agg(*[sums[p].alias(p) for p in parts])


def weighted_arr(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "weighted_arr").select(_finish("weighted_arr").alias("weighted_arr"))


def avg_days_to_close(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "avg_days_to_close", F.col("close_date").isNotNull()).select(
        _finish("avg_days_to_close").alias("avg_days_to_close"), F.col("m_dated").cast("bigint").alias("dated_deals"))


def expansion_readiness_index(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "expansion_readiness_index", is_won(F.col("deal_stage"))).select(
        _finish("expansion_readiness_index").alias("readiness_index"))


def avg_open_deal_age_days(deals: DataFrame, snapshot: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    return _one_row(deals, "avg_open_deal_age_days", F.col("close_date").isNull(), snapshot).select(
        _finish("avg_open_deal_age_days").alias("avg_open_age_days"), F.col("m_open_n").cast("bigint").alias("open_deals"))


def total_won_arr(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "total_won_arr", is_won(F.col("deal_stage"))).select(_finish("total_won_arr").alias("total_won_arr"))


def overall_win_rate(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "overall_win_rate", is_closed_stage(F.col("deal_stage"))).select(
        F.col("m_won").cast("bigint").alias("won"), F.col("m_lost").cast("bigint").alias("lost"),
        _finish("overall_win_rate").alias("overall_win_rate"))


def open_arr_total(deals: DataFrame) -> DataFrame:
    return _one_row(deals, "open_arr", ~is_closed_stage(F.col("deal_stage"))).select(_finish("open_arr").alias("open_arr"))


def measures_by_tier_and_stage(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """The measures with contract tier and deal stage on a visual's axes."""
    return measures(accounts, deals,
                    ["weighted_arr", "avg_days_to_close", "overall_win_rate", "total_won_arr", "open_arr", "icp_conversion"],
                    by=["contract_tier", "deal_stage"])


def measures_by_industry(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """The main measures per account industry exactly as stored."""
    return measures(accounts, deals,
                    ["weighted_arr", "total_won_arr", "open_arr", "overall_win_rate", "icp_conversion"],
                    by=["industry"])


def measures_with_stage_slicer(accounts: DataFrame, deals: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Headline measures under a deal-stage slicer; won ARR, open ARR and conversion ignore it."""
    return measures(accounts, deals,
                    ["weighted_arr", "overall_win_rate", "total_won_arr", "open_arr", "icp_conversion"],
                    stages=list(stages))
