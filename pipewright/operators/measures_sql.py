"""DuckDB reference SQL for the dashboard measures in ``measures``."""

from __future__ import annotations

from pipewright.operators.sql_rounding import DEALS, cents, days, ratio, utc_date

WEIGHTED_ARR = f"SELECT CAST(sum(arr_value * win_probability) AS DECIMAL(27,5)) AS weighted_arr FROM {DEALS} d"

AVG_DAYS_TO_CLOSE = f"""
SELECT {ratio('s', 'n', 6)} AS avg_days_to_close, CAST(n AS BIGINT) AS dated_deals
FROM (SELECT sum({days(utc_date('created_at'), 'close_date')}) AS s, count(*) AS n
      FROM {DEALS} d WHERE close_date IS NOT NULL) t
"""

EXPANSION_READINESS_INDEX = f"""
SELECT {ratio('s', 'n * 100', 6)} AS readiness_index
FROM (SELECT sum({cents('expansion_signal_score')}) AS s, count(expansion_signal_score) AS n
      FROM {DEALS} d WHERE deal_stage = 'Closed Won' AND contract_tier <> 'Enterprise') t
"""

_HIGH = """
SELECT a.lead_id, EXISTS (SELECT 1 FROM commercial_deals d
                          WHERE d.account_id = a.lead_id AND d.deal_stage = 'Closed Won') AS won
FROM (SELECT DISTINCT lead_id, icp_score FROM accounts_and_leads) a WHERE a.icp_score >= 75
"""

ICP_CONVERSION = f"""
SELECT CAST(c AS BIGINT) AS converted_accounts, CAST(h AS BIGINT) AS high_score_accounts,
       coalesce({ratio('c', 'h', 6)}, CAST(0 AS DECIMAL(20,6))) AS icp_conversion
FROM (SELECT count(*) FILTER (WHERE won) AS c, count(*) AS h FROM ({_HIGH}) x) t
"""

AVG_OPEN_DEAL_AGE_DAYS = f"""
SELECT {ratio('s', 'n', 6)} AS avg_open_age_days, CAST(n AS BIGINT) AS open_deals
FROM (SELECT sum({days(utc_date('created_at'), "DATE '2026-07-01'")}) AS s, count(*) AS n
      FROM {DEALS} d WHERE close_date IS NULL) t
"""

TOTAL_WON_ARR = f"""
SELECT CAST(sum(arr_value) AS DECIMAL(22,2)) AS total_won_arr FROM {DEALS} d WHERE deal_stage = 'Closed Won'
"""

OVERALL_WIN_RATE = f"""
SELECT CAST(w AS BIGINT) AS won, CAST(l AS BIGINT) AS lost,
       coalesce({ratio('w', 'w + l', 6)}, CAST(0 AS DECIMAL(20,6))) AS overall_win_rate
FROM (SELECT count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w,
             count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS l FROM {DEALS} d) t
"""

OPEN_ARR_TOTAL = f"""
SELECT CAST(sum(arr_value) AS DECIMAL(22,2)) AS open_arr FROM {DEALS} d
WHERE deal_stage NOT IN ('Closed Won', 'Closed Lost')
"""

_BY_INDUSTRY_DEALS = f"""
SELECT a.industry, sum(d.arr_value * d.win_probability) AS weighted_arr,
       sum(CASE WHEN d.deal_stage = 'Closed Won' THEN d.arr_value END) AS won_arr,
       sum(CASE WHEN d.deal_stage NOT IN ('Closed Won', 'Closed Lost') THEN d.arr_value END) AS open_arr,
       count(*) FILTER (WHERE d.deal_stage = 'Closed Won') AS w,
       count(*) FILTER (WHERE d.deal_stage = 'Closed Lost') AS l
FROM {DEALS} d LEFT JOIN (SELECT DISTINCT lead_id, industry FROM accounts_and_leads) a ON d.account_id = a.lead_id
GROUP BY 1
"""

_BY_INDUSTRY_ACCOUNTS = """
SELECT a.industry,
       count(*) FILTER (WHERE a.icp_score >= 75 AND EXISTS (
           SELECT 1 FROM commercial_deals d WHERE d.account_id = a.lead_id AND d.deal_stage = 'Closed Won')) AS c,
       count(*) FILTER (WHERE a.icp_score >= 75) AS h
FROM (SELECT DISTINCT lead_id, industry, icp_score FROM accounts_and_leads) a
GROUP BY 1
"""

MEASURES_BY_INDUSTRY = f"""
SELECT coalesce(x.industry, y.industry) AS industry,
       CAST(x.weighted_arr AS DECIMAL(27,5)) AS weighted_arr,
       CAST(x.won_arr AS DECIMAL(22,2)) AS total_won_arr,
       CAST(x.open_arr AS DECIMAL(22,2)) AS open_arr,
       coalesce({ratio('x.w', 'x.w + x.l', 6)}, CAST(0 AS DECIMAL(20,6))) AS overall_win_rate,
       coalesce({ratio('y.c', 'y.h', 6)}, CAST(0 AS DECIMAL(20,6))) AS icp_conversion
FROM ({_BY_INDUSTRY_DEALS}) x FULL OUTER JOIN ({_BY_INDUSTRY_ACCOUNTS}) y ON x.industry IS NOT DISTINCT FROM y.industry
"""

KPI_CARDS = f"""
SELECT DATE '2026-07-01' AS snapshot_date, w.weighted_arr, r.overall_win_rate, c.avg_days_to_close, i.icp_conversion
FROM ({WEIGHTED_ARR}) w, ({OVERALL_WIN_RATE}) r, ({AVG_DAYS_TO_CLOSE}) c, ({ICP_CONVERSION}) i
"""


def measures_with_stage_slicer(stages: list[str]) -> str:
    """Reference SQL for the stage-sliced measures, for a given slicer."""
    inlist = ", ".join("'" + s.replace("'", "''") + "'" for s in stages)
    return f"""
SELECT CAST(sum(CASE WHEN deal_stage IN ({inlist}) THEN arr_value * win_probability END) AS DECIMAL(27,5))
         AS weighted_arr,
       coalesce({ratio("count(*) FILTER (WHERE deal_stage IN (" + inlist + ") AND deal_stage = 'Closed Won')",
                       "count(*) FILTER (WHERE deal_stage IN (" + inlist + ") AND deal_stage IN ('Closed Won', 'Closed Lost'))",
                       6)}, CAST(0 AS DECIMAL(20,6))) AS overall_win_rate,
       CAST(sum(CASE WHEN deal_stage = 'Closed Won' THEN arr_value END) AS DECIMAL(22,2)) AS total_won_arr,
       CAST(sum(CASE WHEN deal_stage NOT IN ('Closed Won', 'Closed Lost') THEN arr_value END) AS DECIMAL(22,2))
         AS open_arr,
       (SELECT icp_conversion FROM ({ICP_CONVERSION}) i) AS icp_conversion
FROM {DEALS} d
"""
