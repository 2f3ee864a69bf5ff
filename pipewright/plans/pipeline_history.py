"""Jobs on the stage log, the forecasts and the contacts of accounts, over a folder of stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipewright import sources
from pipewright.operators import accounts as account_ops
from pipewright.operators import customers, forecasts, stage_log
from pipewright.plans.store import TableStore
from pipewright.session import configure, scratch_path

LOG_REJECTS = "stage_log_rejects"
REPLAYS = "replayed_accounts"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [sources.read_table(spark, name, data_dir) for name in names]


def sync_deal_stages(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the deals with the stages their log shows, and the log entries that can't be used; return the new values."""
    deals, log = _tables(spark, data_dir, "commercial_deals", "deal_stage_history")
    store = TableStore(spark, store_root or scratch_path(spark, "stage-sync"))
    store.replace({"commercial_deals": stage_log.sync_stages(deals, log), LOG_REJECTS: stage_log.unusable_entries(deals, log)})
    return store.read("commercial_deals").select("deal_id", "deal_stage", "close_date", "win_probability")


def account_dedup_merge(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store accounts without replays, and deals under the accounts that stay; return each deal's account."""
    accounts, deals = _tables(spark, data_dir, "accounts_and_leads", "commercial_deals")
    store = TableStore(spark, store_root or scratch_path(spark, "account-merge"))
    # Both outputs look replays up, so these are found once.
    store.replace({REPLAYS: account_ops.replay_duplicates(accounts)})
    kept, moved = account_ops.merge_replays(accounts, deals, store.read(REPLAYS))
    store.replace({"accounts_and_leads": kept, "commercial_deals": moved})
    return store.read("commercial_deals").select("deal_id", "account_id")


def kpi_history(spark: SparkSession, data_dir: str, snapshots: Sequence[dt.date] = stage_log.MONTH_STARTS) -> DataFrame:
    return stage_log.kpi_history(*_tables(spark, data_dir, "commercial_deals", "deal_stage_history"), snapshots)


def stage_conversion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_log.stage_conversion(*_tables(spark, data_dir, "commercial_deals", "deal_stage_history"))


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_log.time_in_stage(*_tables(spark, data_dir, "accounts_and_leads", "commercial_deals", "deal_stage_history"))


def pipeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.pipeline_coverage(*_tables(spark, data_dir, "commercial_deals", "deal_forecasts", "bookings_targets"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_backtest(*_tables(spark, data_dir, "commercial_deals", "deal_forecasts"))


def existing_customer_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.existing_customer_leads(
        *_tables(spark, data_dir, "contact_events", "accounts_and_leads", "commercial_deals"))


def win_rate_by_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.win_rate_by_lead_source(*_tables(spark, data_dir, "commercial_deals", "account_contacts", "crm_contacts"))
