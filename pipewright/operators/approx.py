"""Cheap summaries for very large tables: quantiles and distinct counts.

Quantiles of whole-day cycles come from a (bracket, days) histogram built
with partial aggregates, so they are exact and never hold raw rows; ARR is
continuous, so its quantiles use Spark's mergeable ``percentile_approx``
sketch. Distinct contacts use HyperLogLog++.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright.functions.dates import cycle_days, utc_date
from pipewright.functions.labels import size_bracket
from pipewright.operators.common import distinct_deals, with_account

# Relative accuracy of percentile_approx: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of approx_count_distinct.
DISTINCT_RSD = 0.01


def histogram_quantiles(hist: DataFrame, group: str, value: str, count: str,
                        probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles per group from a (group, value, count) histogram.

    The p-quantile is the smallest value whose cumulative count reaches
    ``ceil(p * n)`` (at least 1). Each group's window holds one row per
    distinct value, not per input row.
    """
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum(count).over(w)) \
        .withColumn("_n", F.sum(count).over(Window.partitionBy(group)))
    picks = []
    for p, name in zip(probs, names):
        num, den = Fraction(p).limit_denominator(10_000).as_integer_ratio()
        # ceil(n * p) in integers, so 0.9 * 10 is 9 and not 10.
        target = F.greatest(F.call_function("div", F.col("_n") * F.lit(num) + F.lit(den - 1), F.lit(den)), F.lit(1))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(group).agg(F.max("_n").alias("_n"), *picks)


def approx_cycle_percentiles(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Median and 90th-percentile days to close per size bracket."""
    dated = distinct_deals(deals, "account_id", "close_date", "created_at").where(F.col("close_date").isNotNull())
    per_account = dated.groupBy("account_id", cycle_days(F.col("created_at"), F.col("close_date")).alias("days")) \
        .agg(F.count(F.lit(1)).alias("k"))
    hist = with_account(per_account, accounts, "employee_count") \
        .groupBy(size_bracket(F.col("employee_count")).alias("company_size_bracket"), "days") \
        .agg(F.sum("k").alias("k"))
    q = histogram_quantiles(hist, "company_size_bracket", "days", "k", [0.5, 0.9], ["p50_days", "p90_days"])
    return q.select("company_size_bracket", F.col("_n").cast("bigint").alias("dated_deals"),
                    F.col("p50_days").cast("int"), F.col("p90_days").cast("int"))


def arr_quantiles_by_tier(deals: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile ARR per stored contract tier."""
    d = distinct_deals(deals, "contract_tier", "arr_value").where(F.col("arr_value").isNotNull())
    q = d.groupBy("contract_tier").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("arr_value", [0.05, 0.5, 0.95], ACCURACY).alias("q"),
    )
    return q.select("contract_tier", F.col("deals").cast("bigint"),
                    *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(("p05_arr", "p50_arr", "p95_arr"))])


def approx_daily_unique_contacts(events: DataFrame) -> DataFrame:
    """Rows and approximate distinct contacts per UTC day of contact creation."""
    g = events.groupBy(utc_date(F.col("occurredAt")).alias("contact_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_contacts"),
    )
    return g.select("contact_day", F.col("rows").cast("bigint"), F.col("approx_contacts").cast("bigint"))
