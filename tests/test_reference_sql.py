"""Reports, measures and dashboard tables against independent DuckDB SQL on the shared tables."""

from __future__ import annotations

import pytest

from pipewright.operators import dashboard_sql, leads_sql, measures_sql, pipeline_history_sql, quality_sql, reports_sql
from pipewright.plans import leads, pipeline_history, quality_jobs, reporting
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    ("closed_velocity", reporting.closed_velocity, reports_sql.CLOSED_VELOCITY),
    ("open_stage_age", reporting.open_stage_age, reports_sql.OPEN_STAGE_AGE),
    ("velocity_report", reporting.velocity_report, reports_sql.VELOCITY_REPORT),
    ("tier_targets", reporting.tier_targets, reports_sql.TIER_TARGETS),
    ("expansion_queue", reporting.expansion_queue, reports_sql.EXPANSION_QUEUE),
    ("expansion_queue_by_industry", reporting.expansion_queue_by_industry, reports_sql.EXPANSION_QUEUE_BY_INDUSTRY),
    ("win_rate_elasticity", reporting.win_rate_elasticity, reports_sql.WIN_RATE_ELASTICITY),
    ("icp_validation", reporting.icp_validation, reports_sql.ICP_VALIDATION),
    ("industry_win_rates", reporting.industry_win_rates, reports_sql.INDUSTRY_WIN_RATES),
    ("win_rate_by_created_quarter", reporting.win_rate_by_created_quarter, reports_sql.WIN_RATE_BY_CREATED_QUARTER),
    ("account_summary", reporting.account_summary, reports_sql.ACCOUNT_SUMMARY),
    ("quarterly_bookings", reporting.quarterly_bookings, reports_sql.QUARTERLY_BOOKINGS),
    ("icp_validation_by_size", reporting.icp_validation_by_size, reports_sql.ICP_VALIDATION_BY_SIZE),
    ("open_pipeline_aging", reporting.open_pipeline_aging, reports_sql.OPEN_PIPELINE_AGING),
    ("weighted_arr", reporting.weighted_arr, measures_sql.WEIGHTED_ARR),
    ("avg_days_to_close", reporting.avg_days_to_close, measures_sql.AVG_DAYS_TO_CLOSE),
    ("expansion_readiness_index", reporting.expansion_readiness_index, measures_sql.EXPANSION_READINESS_INDEX),
    ("icp_conversion", reporting.icp_conversion, measures_sql.ICP_CONVERSION),
    ("avg_open_deal_age_days", reporting.avg_open_deal_age_days, measures_sql.AVG_OPEN_DEAL_AGE_DAYS),
    ("total_won_arr", reporting.total_won_arr, measures_sql.TOTAL_WON_ARR),
    ("overall_win_rate", reporting.overall_win_rate, measures_sql.OVERALL_WIN_RATE),
    ("open_arr_total", reporting.open_arr_total, measures_sql.OPEN_ARR_TOTAL),
    ("measures_by_industry", reporting.measures_by_industry, measures_sql.MEASURES_BY_INDUSTRY),
    ("kpi_cards", reporting.kpi_cards, measures_sql.KPI_CARDS),
    ("stage_funnel", reporting.stage_funnel, dashboard_sql.STAGE_FUNNEL),
    ("cycle_by_size", reporting.cycle_by_size, dashboard_sql.CYCLE_BY_SIZE),
    ("readiness_gauge", reporting.readiness_gauge, dashboard_sql.READINESS_GAUGE),
    ("win_rate_matrix", reporting.win_rate_matrix, dashboard_sql.WIN_RATE_MATRIX),
    ("won_lost_by_tier", reporting.won_lost_by_tier, dashboard_sql.WON_LOST_BY_TIER),
    ("quarter_end_concentration", reporting.quarter_end_concentration, dashboard_sql.QUARTER_END_CONCENTRATION),
    ("expansion_intent_share", reporting.expansion_intent_share, dashboard_sql.EXPANSION_INTENT_SHARE),
    ("score_monotonicity", reporting.score_monotonicity, dashboard_sql.SCORE_MONOTONICITY),
    ("check_required", quality_jobs.check_required, quality_sql.CHECK_REQUIRED),
    ("check_ranges", quality_jobs.check_ranges, quality_sql.CHECK_RANGES),
    ("check_domains", quality_jobs.check_domains, quality_sql.CHECK_DOMAINS),
    ("conform_types", quality_jobs.conform_types, quality_sql.CONFORM_TYPES),
    ("check_keys", quality_jobs.check_keys, quality_sql.CHECK_KEYS),
    ("check_references", quality_jobs.check_references, quality_sql.CHECK_REFERENCES),
    ("audit_deals", quality_jobs.audit_deals, quality_sql.AUDIT_DEALS),
    ("quarantine_invalid_rows", quality_jobs.quarantine_invalid_rows, quality_sql.QUARANTINE_INVALID_ROWS),
    ("industry_variants", quality_jobs.industry_variants, quality_sql.INDUSTRY_VARIANTS),
    ("replay_duplicate_accounts", quality_jobs.replay_duplicate_accounts, quality_sql.REPLAY_DUPLICATE_ACCOUNTS),
    ("typed_table_scan", quality_jobs.typed_table_scan, quality_sql.TYPED_TABLE_SCAN),
    ("flatten_contact_events", leads.flatten_contact_events, leads_sql.FLATTEN_CONTACT_EVENTS),
    ("latest_contact_state", leads.latest_contact_state, leads_sql.LATEST_CONTACT_STATE),
    ("build_prompts", leads.build_prompts, leads_sql.BUILD_PROMPTS),
    ("normalize_headcount", leads.normalize_headcount, leads_sql.NORMALIZE_HEADCOUNT),
    ("baseline_scores", leads.baseline_scores, leads_sql.BASELINE_SCORES),
    ("parse_replies", leads.parse_replies, leads_sql.PARSE_REPLIES),
    ("route_leads", leads.route_leads, leads_sql.ROUTE_LEADS),
    ("scorer_error_rates", leads.scorer_error_rates, leads_sql.SCORER_ERROR_RATES),
    ("rescore_variance", leads.rescore_variance, leads_sql.RESCORE_VARIANCE),
    ("rescore_queue", leads.rescore_queue, leads_sql.RESCORE_QUEUE),
    ("lead_enrichment_batch", leads.lead_enrichment_batch, leads_sql.LEAD_ENRICHMENT_BATCH),
    ("routing_mix_by_day", leads.routing_mix_by_day, leads_sql.ROUTING_MIX_BY_DAY),
    ("lead_flow_balance", leads.lead_flow_balance, leads_sql.LEAD_FLOW_BALANCE),
    ("assign_surrogate_ids", leads.assign_surrogate_ids, leads_sql.ASSIGN_SURROGATE_IDS),
    ("crm_writeback_merge", leads.crm_writeback_merge, leads_sql.CRM_WRITEBACK_MERGE),
    ("dataset_fingerprint", quality_jobs.dataset_fingerprint, quality_sql.DATASET_FINGERPRINT),
    ("sync_deal_stages", pipeline_history.sync_deal_stages, pipeline_history_sql.SYNC_DEAL_STAGES),
    ("account_dedup_merge", pipeline_history.account_dedup_merge, pipeline_history_sql.ACCOUNT_DEDUP_MERGE),
    ("kpi_history", pipeline_history.kpi_history, pipeline_history_sql.KPI_HISTORY),
    ("stage_conversion_cohorts", pipeline_history.stage_conversion_cohorts, pipeline_history_sql.STAGE_CONVERSION_COHORTS),
    ("time_in_stage", pipeline_history.time_in_stage, pipeline_history_sql.TIME_IN_STAGE),
    ("pipeline_coverage", pipeline_history.pipeline_coverage, pipeline_history_sql.PIPELINE_COVERAGE),
    ("forecast_backtest", pipeline_history.forecast_backtest, pipeline_history_sql.FORECAST_BACKTEST),
    ("existing_customer_leads", pipeline_history.existing_customer_leads, pipeline_history_sql.EXISTING_CUSTOMER_LEADS),
    ("win_rate_by_lead_source", pipeline_history.win_rate_by_lead_source, pipeline_history_sql.WIN_RATE_BY_LEAD_SOURCE),
    ("measures_by_tier_and_stage", reporting.measures_by_tier_and_stage, pipeline_history_sql.MEASURES_BY_TIER_AND_STAGE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    import os
    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    got = rows_of(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
