"""DuckDB reference SQL for the reports in ``reports``, over views named like the stored tables."""

from __future__ import annotations

from pipewright.operators.sql_rounding import (
    DEALS, cents, days, deal_bracket, icp_band, industry_key, ratio, size_bracket, utc_date,
)

_CLOSED_VELOCITY_BODY = f"""
SELECT {size_bracket('a.employee_count')} AS company_size_bracket,
       count(*) AS n,
       sum({days(utc_date('d.created_at'), 'd.close_date')}) AS cyc,
       sum(CASE WHEN d.deal_stage = 'Closed Won' THEN d.arr_value END) AS won_arr
FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, employee_count FROM accounts_and_leads) a ON d.account_id = a.lead_id
WHERE d.close_date IS NOT NULL
GROUP BY 1
"""

CLOSED_VELOCITY = f"""
SELECT company_size_bracket, CAST(n AS BIGINT) AS closed_deals,
       {ratio('cyc', 'n', 1, 10)} AS avg_days_to_close,
       {ratio(f"{cents('won_arr')} * n", 'cyc * 100', 0, 20)} AS pipeline_velocity_eur_per_day
FROM ({_CLOSED_VELOCITY_BODY}) t
"""

OPEN_STAGE_AGE = f"""
SELECT company_size_bracket, open_stage, CAST(n AS BIGINT) AS open_deals,
       {ratio('age', 'n * 86400000000', 1, 10)} AS avg_days_in_pipeline
FROM (
  SELECT {size_bracket('a.employee_count')} AS company_size_bracket, d.deal_stage AS open_stage,
         count(*) AS n,
         sum(CAST(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') AS HUGEINT) - epoch_us(d.created_at)) AS age
  FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, employee_count FROM accounts_and_leads) a ON d.account_id = a.lead_id
  WHERE d.close_date IS NULL
  GROUP BY 1, 2
) t
"""

VELOCITY_REPORT = f"""
SELECT c.company_size_bracket, c.closed_deals, c.avg_days_to_close, c.pipeline_velocity_eur_per_day,
       o.open_stage, o.open_deals, o.avg_days_in_pipeline
FROM ({CLOSED_VELOCITY}) c LEFT JOIN ({OPEN_STAGE_AGE}) o ON c.company_size_bracket = o.company_size_bracket
"""

TIER_TARGETS = """
SELECT t.contract_tier, t.tier_rank, CAST((n.arr_min + n.arr_max) / 2 AS DECIMAL(12,2)) AS next_tier_midpoint
FROM contract_tiers t JOIN contract_tiers n ON n.tier_rank = t.tier_rank + 1
"""

_CANDIDATES = f"""
SELECT d.deal_id, a.company_name, a.industry, d.contract_tier, d.arr_value, d.expansion_signal_score,
       d.close_date, (m.next_tier_midpoint - d.arr_value) AS potential,
       (m.next_tier_midpoint - d.arr_value) * d.expansion_signal_score / 100 AS weighted_exact,
       (CAST(m.next_tier_midpoint * 100 AS HUGEINT) - CAST(d.arr_value * 100 AS HUGEINT))
         * CAST(d.expansion_signal_score * 100 AS HUGEINT) AS weighted_units
FROM {DEALS} d
JOIN ({TIER_TARGETS}) m ON d.contract_tier = m.contract_tier
JOIN (SELECT DISTINCT lead_id, company_name, industry FROM accounts_and_leads) a ON d.account_id = a.lead_id
WHERE d.deal_stage = 'Closed Won' AND d.contract_tier IN ('Starter', 'Growth', 'Scale')
  AND d.expansion_signal_score > 80 AND d.arr_value IS NOT NULL AND d.arr_value < m.next_tier_midpoint
"""

EXPANSION_QUEUE = f"""
SELECT CAST(rank() OVER (ORDER BY weighted_units DESC) AS INTEGER) AS expansion_rank,
       company_name, industry, contract_tier AS current_tier,
       {ratio(cents('arr_value'), '100', 0, 12)} AS current_arr,
       expansion_signal_score AS health_score,
       {ratio(cents('potential'), '100', 0, 12)} AS arr_expansion_potential,
       {ratio('weighted_units', '1000000', 0, 12)} AS weighted_expansion_value,
       close_date AS customer_since
FROM (SELECT * FROM ({_CANDIDATES}) c ORDER BY weighted_units DESC, deal_id LIMIT 25) k
"""

EXPANSION_QUEUE_BY_INDUSTRY = f"""
SELECT industry_key, CAST(rank() OVER (PARTITION BY industry_key ORDER BY weighted_units DESC) AS INTEGER)
         AS industry_rank, deal_id, company_name,
       {ratio('weighted_units', '1000000', 0, 12)} AS weighted_expansion_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY industry_key ORDER BY weighted_units DESC, deal_id) AS pos
  FROM (SELECT *, {industry_key('industry')} AS industry_key FROM ({_CANDIDATES}) c) x
) y
WHERE pos <= 10
"""

WIN_RATE_ELASTICITY = f"""
SELECT contract_tier, deal_size_bracket, CAST(c AS BIGINT) AS closed_deals, CAST(w AS BIGINT) AS won,
       CAST(c - w AS BIGINT) AS lost,
       {ratio('100 * w', 'c', 1, 4)} AS win_rate_pct,
       {ratio('won_cents', 'won_n * 100', 0, 12)} AS avg_won_arr,
       {ratio('100 * (w * tc - tw * c)', 'c * tc', 1, 4)} AS win_rate_vs_tier_avg_pp
FROM (
  SELECT *, sum(c) OVER (PARTITION BY contract_tier) AS tc, sum(w) OVER (PARTITION BY contract_tier) AS tw
  FROM (
    SELECT contract_tier, {deal_bracket('arr_value')} AS deal_size_bracket, count(*) AS c,
           count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w,
           sum(CASE WHEN deal_stage = 'Closed Won' THEN {cents('arr_value')} END) AS won_cents,
           count(CASE WHEN deal_stage = 'Closed Won' THEN arr_value END) AS won_n
    FROM {DEALS} d WHERE deal_stage IN ('Closed Won', 'Closed Lost')
    GROUP BY 1, 2
  ) g
) h
"""

_BANDS = f"""
SELECT {icp_band('a.icp_score')} AS icp_band, count(*) AS c,
       count(*) FILTER (WHERE d.deal_stage = 'Closed Won') AS w
FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, icp_score FROM accounts_and_leads) a ON d.account_id = a.lead_id
WHERE d.deal_stage IN ('Closed Won', 'Closed Lost')
GROUP BY 1
"""

ICP_VALIDATION = f"""
SELECT icp_band, CAST(c AS BIGINT) AS closed_deals, CAST(w AS BIGINT) AS won,
       {ratio('100 * w', 'c', 1, 4)} AS win_rate_pct,
       {ratio('w * tc', 'c * tw', 2, 6)} AS lift_vs_overall
FROM (SELECT *, sum(c) OVER () AS tc, sum(w) OVER () AS tw FROM ({_BANDS}) b) t
"""

INDUSTRY_WIN_RATES = f"""
SELECT industry_key, CAST(c AS BIGINT) AS closed_deals, CAST(w AS BIGINT) AS won,
       {ratio('100 * w', 'c', 1, 4)} AS win_rate_pct,
       CAST(won_arr AS DECIMAL(22,2)) AS won_arr, CAST(open_arr AS DECIMAL(22,2)) AS open_arr
FROM (
  SELECT {industry_key('a.industry')} AS industry_key,
         count(*) FILTER (WHERE d.deal_stage IN ('Closed Won', 'Closed Lost')) AS c,
         count(*) FILTER (WHERE d.deal_stage = 'Closed Won') AS w,
         sum(CASE WHEN d.deal_stage = 'Closed Won' THEN d.arr_value END) AS won_arr,
         sum(CASE WHEN d.deal_stage NOT IN ('Closed Won', 'Closed Lost') THEN d.arr_value END) AS open_arr
  FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, industry FROM accounts_and_leads) a ON d.account_id = a.lead_id
  GROUP BY 1
) t
"""

WIN_RATE_BY_CREATED_QUARTER = f"""
SELECT created_quarter, CAST(n AS BIGINT) AS deals, CAST(c AS BIGINT) AS closed_deals, CAST(w AS BIGINT) AS won,
       {ratio('100 * w', 'c', 1, 4)} AS win_rate_pct, CAST(n - c AS BIGINT) AS open_deals
FROM (
  SELECT CAST(date_trunc('quarter', {utc_date('created_at')}) AS DATE) AS created_quarter, count(*) AS n,
         count(*) FILTER (WHERE deal_stage IN ('Closed Won', 'Closed Lost')) AS c,
         count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w
  FROM {DEALS} d GROUP BY 1
) t
"""

ACCOUNT_SUMMARY = f"""
SELECT a.lead_id, CAST(coalesce(s.n, 0) AS BIGINT) AS deals, CAST(coalesce(s.won, 0) AS BIGINT) AS won_deals,
       CAST(coalesce(s.open, 0) AS BIGINT) AS open_deals,
       CAST(coalesce(s.won_arr, 0) AS DECIMAL(22,2)) AS won_arr,
       CAST(coalesce(s.open_arr, 0) AS DECIMAL(22,2)) AS open_arr,
       CAST(coalesce(s.weighted_open_arr, 0) AS DECIMAL(27,5)) AS weighted_open_arr,
       s.last_close_date
FROM (SELECT DISTINCT lead_id FROM accounts_and_leads) a
LEFT JOIN (
  SELECT account_id, count(*) AS n,
         count(*) FILTER (WHERE deal_stage = 'Closed Won') AS won,
         count(*) FILTER (WHERE deal_stage NOT IN ('Closed Won', 'Closed Lost')) AS open,
         sum(CASE WHEN deal_stage = 'Closed Won' THEN arr_value END) AS won_arr,
         sum(CASE WHEN deal_stage NOT IN ('Closed Won', 'Closed Lost') THEN arr_value END) AS open_arr,
         sum(CASE WHEN deal_stage NOT IN ('Closed Won', 'Closed Lost') THEN arr_value * win_probability END)
           AS weighted_open_arr,
         max(close_date) AS last_close_date
  FROM {DEALS} d GROUP BY 1
) s ON s.account_id = a.lead_id
"""

QUARTERLY_BOOKINGS = f"""
SELECT close_quarter, contract_tier, CAST(n AS BIGINT) AS won_deals, CAST(arr AS DECIMAL(22,2)) AS won_arr,
       {ratio('arr_cents', 'arr_n * 100', 0, 12)} AS avg_won_arr
FROM (
  SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS close_quarter, contract_tier, count(*) AS n,
         sum(arr_value) AS arr, sum({cents('arr_value')}) AS arr_cents, count(arr_value) AS arr_n
  FROM {DEALS} d WHERE deal_stage = 'Closed Won' AND close_date IS NOT NULL GROUP BY 1, 2
) t
"""

ICP_VALIDATION_BY_SIZE = f"""
SELECT company_size_bracket, icp_band, CAST(c AS BIGINT) AS closed_deals, CAST(w AS BIGINT) AS won,
       {ratio('100 * w', 'c', 1, 4)} AS win_rate_pct, {ratio('w * tc', 'c * tw', 2, 6)} AS lift_vs_bracket
FROM (
  SELECT *, sum(c) OVER (PARTITION BY company_size_bracket) AS tc, sum(w) OVER (PARTITION BY company_size_bracket) AS tw
  FROM (
    SELECT {size_bracket('a.employee_count')} AS company_size_bracket, {icp_band('a.icp_score')} AS icp_band,
           count(*) AS c, count(*) FILTER (WHERE d.deal_stage = 'Closed Won') AS w
    FROM {DEALS} d JOIN (SELECT DISTINCT lead_id, employee_count, icp_score FROM accounts_and_leads) a
      ON d.account_id = a.lead_id
    WHERE d.deal_stage IN ('Closed Won', 'Closed Lost')
    GROUP BY 1, 2
  ) g
) h
"""

OPEN_PIPELINE_AGING = f"""
SELECT deal_stage,
       CAST(CASE deal_stage WHEN 'Discovery' THEN 1 WHEN 'Qualification' THEN 2 WHEN 'Proposal' THEN 3
            WHEN 'Negotiation' THEN 4 END AS INTEGER) AS stage_position,
       age_bucket, CAST(count(*) AS BIGINT) AS open_deals, CAST(sum(arr_value) AS DECIMAL(22,2)) AS open_arr
FROM (
  SELECT deal_stage, arr_value,
         CASE WHEN age < 0 THEN '0. created after snapshot' WHEN age <= 30 THEN '1. 0-30'
              WHEN age <= 60 THEN '2. 31-60' WHEN age <= 90 THEN '3. 61-90' WHEN age <= 180 THEN '4. 91-180'
              ELSE '5. 181+' END AS age_bucket
  FROM (SELECT *, {days(utc_date('created_at'), "DATE '2026-07-01'")} AS age FROM {DEALS} d
        WHERE deal_stage IN ('Discovery', 'Qualification', 'Proposal', 'Negotiation')) x
) y
GROUP BY deal_stage, age_bucket
"""
