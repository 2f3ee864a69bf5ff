"""Expected closes of deals against bookings targets and against what was won."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions import exact
from pipewright.functions.dates import MICROS_PER_DAY, quarter_start
from pipewright.functions.labels import is_closed_stage, is_won
from pipewright.operators.common import distinct_deals


def pipeline_coverage(deals: DataFrame, forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Weighted ARR of open deals per quarter of expected close, over the quarter's bookings target.

    Deals without a forecast, or whose latest one was withdrawn, form the NULL quarter.
    """
    latest = forecasts.groupBy("deal_id").agg(F.max_by("expected_close_date", "recorded_at").alias("expected"))
    open_deals = distinct_deals(deals.where(~is_closed_stage(F.col("deal_stage"))), "arr_value", "win_probability")
    quarters = open_deals.join(latest, "deal_id", "left").groupBy(quarter_start(F.col("expected")).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("open_deals"), F.sum(F.col("arr_value") * F.col("win_probability")).alias("weighted"))
    weighted = F.coalesce("weighted", F.lit(0)).cast("decimal(27,5)")
    return quarters.join(targets, "quarter_start", "full").select(
        "quarter_start", F.coalesce("open_deals", F.lit(0)).cast("bigint").alias("open_deals"), weighted.alias("weighted_arr"),
        "target_arr", exact.ratio(exact.integral(weighted, 5), exact.integral(F.col("target_arr"), 5), 2).alias("coverage"))


def forecast_backtest(deals: DataFrame, forecasts: DataFrame, before: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """ARR forecast at the start of each quarter that began before ``before``, and how much of it was won in time.

    A forecast speaks for the quarter of its expected close alone, and only
    if it was the deal's latest one when that quarter began. So each row is
    tested against one quarter and none are repeated.
    """
    revised = F.lead("recorded_at").over(Window.partitionBy("deal_id").orderBy("recorded_at"))
    begins = F.unix_date("quarter_start").cast("bigint") * MICROS_PER_DAY
    standing = forecasts.select("deal_id", "recorded_at", revised.alias("revised_at"),
                                quarter_start(F.col("expected_close_date")).alias("quarter_start")) \
        .where((F.col("quarter_start") < F.lit(before)) & (F.unix_micros("recorded_at") < begins)
               & (F.col("revised_at").isNull() | (F.unix_micros("revised_at") >= begins)))
    rows = standing.join(distinct_deals(deals, "deal_stage", "arr_value", "close_date"), "deal_id") \
        .where("close_date IS NULL OR close_date >= quarter_start")
    won = is_won(F.col("deal_stage")) & F.coalesce(quarter_start(F.col("close_date")) == F.col("quarter_start"), F.lit(False))
    sums = rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("forecast_deals"), F.coalesce(F.sum("arr_value"), F.lit(0)).cast("decimal(22,2)").alias("forecast_arr"),
        F.count_if(won).alias("won_deals"),
        F.coalesce(F.sum(F.when(won, F.col("arr_value"))), F.lit(0)).cast("decimal(22,2)").alias("won_arr"))
    share = exact.percent(exact.integral(F.col("won_arr"), 2), exact.integral(F.col("forecast_arr"), 2), precision=20)
    return sums.withColumn("won_arr_pct", share)
