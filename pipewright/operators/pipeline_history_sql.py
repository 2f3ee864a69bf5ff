"""DuckDB reference SQL for the stage log, forecasts, customers and merged accounts."""

from __future__ import annotations

from pipewright.operators.measures_sql import _HIGH
from pipewright.operators.quality_sql import REPLAY_DUPLICATE_ACCOUNTS
from pipewright.operators.sql_rounding import DEALS, cents, days, industry_key, ratio, size_bracket, utc_date

LOG = "(SELECT DISTINCT * FROM deal_stage_history)"

_STAGE_NAMES = """(VALUES ('Discovery'), ('Qualification'), ('Proposal'), ('Negotiation'), ('Closed Won'), ('Closed Lost'))"""

SYNC_DEAL_STAGES = f"""
WITH e AS (
  SELECT l.deal_id, n.name AS stage, l.entered_at, lag(n.name) OVER w IS DISTINCT FROM n.name AS starts
  FROM {LOG} l JOIN {_STAGE_NAMES} n(name) ON {industry_key('l.stage')} = lower(n.name)
  WINDOW w AS (PARTITION BY l.deal_id ORDER BY l.entered_at)
), c AS (
  SELECT deal_id, stage, {utc_date('entered_at')} AS entered FROM e WHERE starts
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY entered_at DESC) = 1
)
SELECT d.deal_id, coalesce(c.stage, d.deal_stage) AS deal_stage,
       CASE WHEN c.stage IS NULL OR c.stage = d.deal_stage THEN d.close_date
            WHEN c.stage LIKE 'Closed%' THEN c.entered END AS close_date,
       CAST(CASE WHEN c.stage IS NULL OR c.stage = d.deal_stage THEN d.win_probability
                 WHEN c.stage = 'Closed Won' THEN 1 WHEN c.stage = 'Closed Lost' THEN 0
                 ELSE d.win_probability END AS DECIMAL(4,3)) AS win_probability
FROM {DEALS} d LEFT JOIN c ON c.deal_id = d.deal_id
"""

ACCOUNT_DEDUP_MERGE = f"""
SELECT d.deal_id, coalesce(r.original_lead_id, d.account_id) AS account_id
FROM {DEALS} d LEFT JOIN ({REPLAY_DUPLICATE_ACCOUNTS}) r ON r.lead_id = d.account_id
"""

KPI_HISTORY = f"""
WITH s AS (
  SELECT CAST(x AS DATE) AS day FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) g(x)
), held AS (
  SELECT s.day, d.arr_value, d.created_at, l.stage
  FROM s JOIN {LOG} l ON epoch_us(l.entered_at) < epoch_us(CAST(s.day AS TIMESTAMP)) JOIN {DEALS} d ON d.deal_id = l.deal_id
  QUALIFY row_number() OVER (PARTITION BY s.day, l.deal_id ORDER BY l.entered_at DESC) = 1
), g AS (
  SELECT s.day, count(stage) FILTER (WHERE stage NOT IN ('Closed Won', 'Closed Lost')) AS o,
         sum(arr_value) FILTER (WHERE stage NOT IN ('Closed Won', 'Closed Lost')) AS open_arr,
         sum(arr_value) FILTER (WHERE stage = 'Closed Won') AS won_arr,
         count(*) FILTER (WHERE stage = 'Closed Won') AS w, count(*) FILTER (WHERE stage = 'Closed Lost') AS l,
         sum({days(utc_date('created_at'), 's.day')}) FILTER (WHERE stage NOT IN ('Closed Won', 'Closed Lost')) AS age
  FROM s LEFT JOIN held ON held.day = s.day GROUP BY s.day
)
SELECT day AS snapshot_date, o AS open_deals, CAST(open_arr AS DECIMAL(22,2)) AS open_arr,
       CAST(won_arr AS DECIMAL(22,2)) AS total_won_arr,
       coalesce({ratio('w', 'w + l', 6)}, 0) AS overall_win_rate, {ratio('age', 'o', 6)} AS avg_open_age_days
FROM g
"""

STAGE_CONVERSION_COHORTS = f"""
WITH f AS (SELECT * FROM (VALUES ('Discovery', 1), ('Qualification', 2), ('Proposal', 3), ('Negotiation', 4), ('Closed Won', 5)) v(stage, place)),
c AS (
  SELECT d.deal_id, date_trunc('quarter', {utc_date('d.created_at')})::DATE AS created_quarter,
         (SELECT max(f.place) FROM deal_stage_history l JOIN f ON f.stage = l.stage WHERE l.deal_id = d.deal_id) AS place
  FROM {DEALS} d
)
SELECT created_quarter, f.stage, count(*) AS cohort_deals, count(*) FILTER (WHERE c.place >= f.place) AS reached_deals,
       {ratio('100 * count(*) FILTER (WHERE c.place >= f.place)', 'count(*)', 1, 4)} AS reached_pct
FROM c CROSS JOIN f WHERE f.place > 1 GROUP BY 1, 2
"""

TIME_IN_STAGE = f"""
WITH e AS (
  SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY deal_id ORDER BY entered_at) AS stay
  FROM (SELECT *, lag(stage) OVER (PARTITION BY deal_id ORDER BY entered_at) IS DISTINCT FROM stage AS fresh
        FROM {LOG} l WHERE entered_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') z
), s AS (
  SELECT deal_id, stage, min(epoch_us(entered_at)) AS began,
         lead(min(epoch_us(entered_at))) OVER (PARTITION BY deal_id ORDER BY stay) AS ended
  FROM e GROUP BY deal_id, stage, stay
), g AS (
  SELECT {size_bracket('a.employee_count')} AS company_size_bracket, s.stage, count(ended) AS f, sum(ended - began) AS fd,
         count(*) - count(ended) AS r,
         sum(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - began) FILTER (WHERE ended IS NULL) AS rd
  FROM s JOIN {DEALS} d ON d.deal_id = s.deal_id
  JOIN (SELECT DISTINCT lead_id, employee_count FROM accounts_and_leads) a ON a.lead_id = d.account_id
  WHERE s.stage IN ('Discovery', 'Qualification', 'Proposal', 'Negotiation') GROUP BY 1, 2
)
SELECT company_size_bracket, stage, f AS finished_stays, {ratio('fd', 'f * 86400000000', 1, 10)} AS avg_finished_days,
       r AS running_stays, {ratio('rd', 'r * 86400000000', 1, 10)} AS avg_running_days
FROM g
"""

PIPELINE_COVERAGE = f"""
WITH f AS (
  SELECT deal_id, expected_close_date FROM deal_forecasts
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY recorded_at DESC) = 1
), q AS (
  SELECT date_trunc('quarter', f.expected_close_date)::DATE AS quarter_start, count(*) AS n,
         coalesce(sum(d.arr_value * d.win_probability), 0) AS w
  FROM {DEALS} d LEFT JOIN f ON f.deal_id = d.deal_id WHERE d.deal_stage NOT IN ('Closed Won', 'Closed Lost') GROUP BY 1
)
SELECT coalesce(q.quarter_start, t.quarter_start) AS quarter_start, coalesce(n, 0) AS open_deals,
       CAST(coalesce(w, 0) AS DECIMAL(27,5)) AS weighted_arr, t.target_arr,
       {ratio(cents('coalesce(w, 0)', 5), cents('t.target_arr', 5), 2)} AS coverage
FROM q FULL JOIN bookings_targets t ON t.quarter_start = q.quarter_start
"""

FORECAST_BACKTEST = f"""
WITH q AS (
  SELECT CAST(x AS DATE) AS day, CAST(x + INTERVAL 3 MONTH AS DATE) AS after
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-04-01', INTERVAL 3 MONTH) g(x)
), f AS (
  SELECT q.day, q.after, l.deal_id, l.expected_close_date
  FROM q JOIN deal_forecasts l ON epoch_us(l.recorded_at) < epoch_us(CAST(q.day AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY q.day, l.deal_id ORDER BY l.recorded_at DESC) = 1
), d AS (
  SELECT f.day, d.arr_value, coalesce(d.deal_stage = 'Closed Won' AND d.close_date < f.after, false) AS won
  FROM f JOIN {DEALS} d ON d.deal_id = f.deal_id
  WHERE f.expected_close_date >= f.day AND f.expected_close_date < f.after AND (d.close_date IS NULL OR d.close_date >= f.day)
), g AS (
  SELECT day, count(*) AS n, coalesce(sum(arr_value), 0) AS arr, count(*) FILTER (WHERE won) AS w,
         coalesce(sum(arr_value) FILTER (WHERE won), 0) AS won_arr FROM d GROUP BY day
)
SELECT day AS quarter_start, n AS forecast_deals, CAST(arr AS DECIMAL(22,2)) AS forecast_arr, w AS won_deals,
       CAST(won_arr AS DECIMAL(22,2)) AS won_arr, {ratio(f"100 * {cents('won_arr')}", cents('arr'), 1)} AS won_arr_pct
FROM g
"""

EXISTING_CUSTOMER_LEADS = f"""
WITH c AS (
  SELECT a.lead_id, {industry_key('a.company_name')} AS company, coalesce(sum(d.arr_value), 0) AS won_arr
  FROM (SELECT DISTINCT lead_id, company_name FROM accounts_and_leads) a JOIN {DEALS} d ON d.account_id = a.lead_id
  WHERE d.deal_stage = 'Closed Won' GROUP BY 1, 2
), l AS (
  SELECT id, {industry_key('properties.company')} AS company FROM contact_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, "occurredAt") = 1
)
SELECT l.id AS contact_id, count(*) OVER (PARTITION BY l.id) AS customers, c.lead_id, CAST(c.won_arr AS DECIMAL(22,2)) AS won_arr
FROM l JOIN c ON c.company = l.company WHERE l.company <> ''
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.won_arr DESC, c.lead_id) = 1
"""

WIN_RATE_BY_LEAD_SOURCE = f"""
WITH k AS (
  SELECT lead_id, contact_id FROM account_contacts
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY linked_at, contact_id) = 1
), g AS (
  SELECT c.properties.hs_object_source AS lead_source, count(*) FILTER (WHERE d.deal_stage IN ('Closed Won', 'Closed Lost')) AS n,
         count(*) FILTER (WHERE d.deal_stage = 'Closed Won') AS w, sum(d.arr_value) FILTER (WHERE d.deal_stage = 'Closed Won') AS arr
  FROM {DEALS} d LEFT JOIN k ON k.lead_id = d.account_id LEFT JOIN crm_contacts c ON c.id = k.contact_id GROUP BY 1
)
SELECT lead_source, n AS closed_deals, w AS won, {ratio('100 * w', 'n', 1, 4)} AS win_rate_pct, CAST(arr AS DECIMAL(22,2)) AS won_arr
FROM g
"""

MEASURES_BY_TIER_AND_STAGE = f"""
WITH r AS (
  SELECT contract_tier, deal_stage, sum(arr_value * win_probability) AS weighted,
         sum({days(utc_date('created_at'), 'close_date')}) AS cycle, count(close_date) AS dated,
         count(*) FILTER (WHERE deal_stage = 'Closed Won') AS w, count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS l
  FROM {DEALS} d GROUP BY 1, 2
), t AS (
  SELECT contract_tier, sum(arr_value) FILTER (WHERE deal_stage = 'Closed Won') AS won_arr,
         sum(arr_value) FILTER (WHERE deal_stage NOT IN ('Closed Won', 'Closed Lost')) AS open_arr,
         count(DISTINCT account_id) FILTER (WHERE deal_stage = 'Closed Won' AND account_id IN (SELECT lead_id FROM ({_HIGH}) h)) AS c,
         (SELECT count(*) FROM ({_HIGH}) h) AS h
  FROM {DEALS} d GROUP BY 1
)
SELECT r.contract_tier, r.deal_stage, CAST(weighted AS DECIMAL(27,5)) AS weighted_arr, {ratio('cycle', 'dated', 6)} AS avg_days_to_close,
       coalesce({ratio('w', 'w + l', 6)}, 0) AS overall_win_rate, CAST(won_arr AS DECIMAL(22,2)) AS total_won_arr,
       CAST(open_arr AS DECIMAL(22,2)) AS open_arr, coalesce({ratio('c', 'h', 6)}, 0) AS icp_conversion
FROM r JOIN t ON t.contract_tier = r.contract_tier
"""
