"""Report, measure and dashboard jobs over a folder of stored tables.

Each job takes a session and the folder holding ``<table>.parquet`` files,
and returns the result DataFrame without running it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipewright import sources
from pipewright.operators import dashboard, measures, reports
from pipewright.session import configure


def _ad(spark: SparkSession, data_dir: str):
    configure(spark)
    return sources.accounts(spark, data_dir), sources.deals(spark, data_dir)


def _d(spark: SparkSession, data_dir: str):
    configure(spark)
    return sources.deals(spark, data_dir)


def closed_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.closed_velocity(*_ad(spark, data_dir))


def open_stage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_stage_age(*_ad(spark, data_dir))


def velocity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.velocity_report(*_ad(spark, data_dir))


def tier_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return reports.tier_targets(sources.contract_tiers(spark, data_dir))


def expansion_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    a, d = _ad(spark, data_dir)
    return reports.expansion_queue(a, d, sources.contract_tiers(spark, data_dir))


def expansion_queue_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    a, d = _ad(spark, data_dir)
    return reports.expansion_queue_by_industry(a, d, sources.contract_tiers(spark, data_dir))


def win_rate_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.win_rate_elasticity(_d(spark, data_dir))


def icp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.icp_validation(*_ad(spark, data_dir))


def industry_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.industry_win_rates(*_ad(spark, data_dir))


def win_rate_by_created_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.win_rate_by_created_quarter(_d(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_summary(*_ad(spark, data_dir))


def weighted_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.weighted_arr(_d(spark, data_dir))


def avg_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.avg_days_to_close(_d(spark, data_dir))


def expansion_readiness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.expansion_readiness_index(_d(spark, data_dir))


def icp_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.icp_conversion(*_ad(spark, data_dir))


def avg_open_deal_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.avg_open_deal_age_days(_d(spark, data_dir))


def total_won_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.total_won_arr(_d(spark, data_dir))


def overall_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.overall_win_rate(_d(spark, data_dir))


def open_arr_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.open_arr_total(_d(spark, data_dir))


def measures_by_tier_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures_by_tier_and_stage(*_ad(spark, data_dir))


def measures_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures_by_industry(*_ad(spark, data_dir))


def measures_with_stage_slicer(spark: SparkSession, data_dir: str, stages: Sequence[str]) -> DataFrame:
    return measures.measures_with_stage_slicer(*_ad(spark, data_dir), stages)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_cards(*_ad(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.stage_funnel(_d(spark, data_dir))


def cycle_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.cycle_by_size(*_ad(spark, data_dir))


def readiness_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.readiness_gauge(_d(spark, data_dir))


def win_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.win_rate_matrix(_d(spark, data_dir))


def won_lost_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.won_lost_by_tier(_d(spark, data_dir))


def quarter_end_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.quarter_end_concentration(_d(spark, data_dir))


def expansion_intent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.expansion_intent_share(_d(spark, data_dir))


def score_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.score_monotonicity(*_ad(spark, data_dir))


def quarterly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_bookings(_d(spark, data_dir))


def icp_validation_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.icp_validation_by_size(*_ad(spark, data_dir))


def open_pipeline_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_pipeline_aging(_d(spark, data_dir))
