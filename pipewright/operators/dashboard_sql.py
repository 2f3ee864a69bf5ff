"""DuckDB reference SQL for the dashboard tables in ``dashboard``."""

from __future__ import annotations

from pipewright.operators.measures_sql import EXPANSION_READINESS_INDEX
from pipewright.operators.reports_sql import _BANDS
from pipewright.operators.sql_rounding import DEALS, days, deal_bracket, ratio, size_bracket, utc_date

STAGE_FUNNEL = f"""
SELECT deal_stage,
       CAST(CASE deal_stage WHEN 'Discovery' THEN 1 WHEN 'Qualification' THEN 2 WHEN 'Proposal' THEN 3
            WHEN 'Negotiation' THEN 4 WHEN 'Closed Won' THEN 5 WHEN 'Closed Lost' THEN 6 END AS INTEGER)
         AS stage_position,
       CAST(count(*) AS BIGINT) AS deals, CAST(sum(arr_value) AS DECIMAL(22,2)) AS arr
FROM {DEALS} d GROUP BY deal_stage
"""

CYCLE_BY_SIZE = f"""
SELECT company_size_bracket, CAST(n AS BIGINT) AS dated_deals, {ratio('s', 'n', 6)} AS avg_days_to_close
FROM (
  SELECT {size_bracket('a.employee_count')} AS company_size_bracket,
         count(d.close_date) AS n,
         sum(CASE WHEN d.close_date IS NOT NULL THEN {days(utc_date('d.created_at'), 'd.close_date')} END) AS s
  FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, employee_count FROM accounts_and_leads) a ON d.account_id = a.lead_id
  GROUP BY 1
) t
"""

READINESS_GAUGE = f"""
SELECT readiness_index, 60 AS target, CAST(readiness_index - 60 AS DECIMAL(20,6)) AS gap,
       readiness_index > 60 AS above_target
FROM ({EXPANSION_READINESS_INDEX}) r
"""

_CELLS = f"""
SELECT contract_tier, {deal_bracket('arr_value')} AS b, count(*) AS c,
       count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w
FROM {DEALS} d WHERE deal_stage IN ('Closed Won', 'Closed Lost') GROUP BY 1, 2
"""


def _cell(label: str) -> str:
    return ratio(f"100 * max(CASE WHEN b = '{label}' THEN w END)", f"max(CASE WHEN b = '{label}' THEN c END)", 1, 4)


WIN_RATE_MATRIX = f"""
SELECT contract_tier, {_cell('1. <€25K')} AS lt_25k, {_cell('2. €25K-€75K')} AS from_25k_to_75k,
       {_cell('3. €75K-€150K')} AS from_75k_to_150k, {_cell('4. €150K+')} AS from_150k
FROM ({_CELLS}) x GROUP BY contract_tier
"""

WON_LOST_BY_TIER = f"""
SELECT contract_tier, CAST(w AS BIGINT) AS won, CAST(l AS BIGINT) AS lost, {ratio('100 * w', 'w + l', 1, 4)} AS win_rate_pct
FROM (SELECT contract_tier, count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w,
             count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS l
      FROM {DEALS} d WHERE deal_stage IN ('Closed Won', 'Closed Lost') GROUP BY 1) t
"""

_QUARTERS = f"""
SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS q,
       CAST(date_trunc('quarter', close_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS qe, close_date
FROM {DEALS} d WHERE close_date IS NOT NULL
"""

QUARTER_END_CONCENTRATION = f"""
SELECT quarter_start, CAST(n AS BIGINT) AS closes, CAST(k AS BIGINT) AS last_week_closes,
       {ratio('100 * k', 'n', 1, 4)} AS last_week_share_pct
FROM (
  SELECT q AS quarter_start, count(*) AS n,
         count(*) FILTER (WHERE datediff('day', close_date, qe) BETWEEN 0 AND 6) AS k
  FROM ({_QUARTERS}) x GROUP BY ROLLUP (q)
) t
"""

EXPANSION_INTENT_SHARE = f"""
SELECT CAST(n AS BIGINT) AS won_lower_tier_deals, CAST(s AS BIGINT) AS strong_signal_deals,
       {ratio('100 * s', 'n', 1, 4)} AS strong_signal_share_pct
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE expansion_signal_score > 80) AS s
      FROM {DEALS} d WHERE deal_stage = 'Closed Won' AND contract_tier IN ('Starter', 'Growth')) t
"""

SCORE_MONOTONICITY = f"""
SELECT CASE WHEN c1 IS NULL OR c2 IS NULL OR c3 IS NULL THEN NULL
            ELSE (w1 * c2 < w2 * c1) AND (w2 * c3 < w3 * c2) END AS monotonic,
       {ratio('w3 * c1', 'c3 * w1', 2, 10)} AS top_to_bottom_ratio
FROM (
  SELECT max(CASE WHEN icp_band LIKE '1.%' THEN CAST(c AS HUGEINT) END) AS c1,
         max(CASE WHEN icp_band LIKE '1.%' THEN CAST(w AS HUGEINT) END) AS w1,
         max(CASE WHEN icp_band LIKE '2.%' THEN CAST(c AS HUGEINT) END) AS c2,
         max(CASE WHEN icp_band LIKE '2.%' THEN CAST(w AS HUGEINT) END) AS w2,
         max(CASE WHEN icp_band LIKE '3.%' THEN CAST(c AS HUGEINT) END) AS c3,
         max(CASE WHEN icp_band LIKE '3.%' THEN CAST(w AS HUGEINT) END) AS w3
  FROM ({_BANDS}) b
) t
"""
