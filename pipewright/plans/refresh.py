"""One consistent dashboard refresh: every report, measure and dashboard table for one snapshot.

Repeated rows are removed once; the distinct accounts and deals are stored as
Parquet, and every output reads its own columns of that copy. All outputs
are published together in a single store commit: a reader sees either the
previous refresh or this one, never a mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright import config, sources
from pipewright.operators import approx, dashboard, measures, reports
from pipewright.operators.common import SINGLE_ROWS
from pipewright.plans.store import TableStore
from pipewright.session import configure, scratch_path


def dashboard_tables(accounts: DataFrame, deals: DataFrame, tiers: DataFrame,
                     snapshot: dt.date = config.SNAPSHOT_DATE) -> dict[str, DataFrame]:
    """Every report, measure and dashboard table as of 00:00 UTC of ``snapshot``, by name."""
    a, d = accounts, deals
    instant = dt.datetime.combine(snapshot, dt.time(), dt.timezone.utc)
    return {
        "velocity_report": reports.velocity_report(a, d, instant),
        "closed_velocity": reports.closed_velocity(a, d),
        "open_stage_age": reports.open_stage_age(a, d, instant),
        "tier_targets": reports.tier_targets(tiers),
        "account_summary": reports.account_summary(a, d),
        "expansion_queue": reports.expansion_queue(a, d, tiers),
        "win_rate_elasticity": reports.win_rate_elasticity(d),
        "icp_validation": reports.icp_validation(a, d),
        "expansion_queue_by_industry": reports.expansion_queue_by_industry(a, d, tiers),
        "industry_win_rates": reports.industry_win_rates(a, d),
        "win_rate_by_created_quarter": reports.win_rate_by_created_quarter(d),
        "quarterly_bookings": reports.quarterly_bookings(d),
        "icp_validation_by_size": reports.icp_validation_by_size(a, d),
        "open_pipeline_aging": reports.open_pipeline_aging(d, snapshot),
        "kpi_cards": dashboard.kpi_cards(a, d, snapshot),
        "measures": measures.measures(a, d, snapshot=snapshot),
        "measures_by_industry": measures.measures_by_industry(a, d),
        "stage_funnel": dashboard.stage_funnel(d),
        "cycle_by_size": dashboard.cycle_by_size(a, d),
        "readiness_gauge": dashboard.readiness_gauge(d),
        "win_rate_matrix": dashboard.win_rate_matrix(d),
        "won_lost_by_tier": dashboard.won_lost_by_tier(d),
        "quarter_end_concentration": dashboard.quarter_end_concentration(d),
        "expansion_intent_share": dashboard.expansion_intent_share(d),
        "score_monotonicity": dashboard.score_monotonicity(a, d),
        "approx_cycle_percentiles": approx.approx_cycle_percentiles(a, d),
        "arr_quantiles_by_tier": approx.arr_quantiles_by_tier(d),
    }


def refresh(spark: SparkSession, accounts: DataFrame, deals: DataFrame, tiers: DataFrame,
            store: TableStore, snapshot: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """Write all dashboard tables into ``store`` in one commit; return (table_name, rows) read back."""
    configure(spark)
    copies = TableStore(spark, scratch_path(spark, "dashboard-input"))
    copies.replace({"accounts": accounts.distinct(), "deals": deals.distinct()})
    once = {name: copies.read(name).withColumn(SINGLE_ROWS, F.lit(True)) for name in ("accounts", "deals")}
    store.replace(dashboard_tables(once["accounts"], once["deals"], tiers, snapshot))
    counts = [store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name in sorted(store.state())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_dashboard(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      snapshot: dt.date = config.SNAPSHOT_DATE) -> DataFrame:
    """Refresh every dashboard table from the tables in ``data_dir``."""
    configure(spark)
    store = TableStore(spark, store_root or scratch_path(spark, "dashboard"))
    return refresh(spark, sources.accounts(spark, data_dir), sources.deals(spark, data_dir),
                   sources.contract_tiers(spark, data_dir), store, snapshot)
