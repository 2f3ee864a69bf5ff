"""Approximate summaries and learned views over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewright import sources
from pipewright.operators import approx, models
from pipewright.session import configure


def approx_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return approx.approx_cycle_percentiles(sources.accounts(spark, data_dir), sources.deals(spark, data_dir))


def arr_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return approx.arr_quantiles_by_tier(sources.deals(spark, data_dir))


def approx_daily_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return approx.approx_daily_unique_contacts(sources.contact_events(spark, data_dir))


def icp_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return models.icp_score_calibration(sources.accounts(spark, data_dir), sources.deals(spark, data_dir))


def win_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return models.win_propensity_scores(sources.accounts(spark, data_dir), sources.deals(spark, data_dir))
