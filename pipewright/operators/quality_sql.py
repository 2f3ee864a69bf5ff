"""DuckDB reference SQL for the checks in ``quality`` and the account profiles."""

from __future__ import annotations

from pipewright.operators.sql_rounding import ACCOUNTS, DEALS, industry_key, utc_date


def _unpivot(table: str, key: str, tests: list[tuple[str, str]], value: bool) -> str:
    parts = []
    for cond, col in tests:
        val = f", CAST({col} AS VARCHAR) AS value" if value else ""
        parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, '{col}' AS column_name{val} "
                     f"FROM (SELECT DISTINCT * FROM {table}) t WHERE {cond}")
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ") u"


CHECK_REQUIRED = (
    "SELECT * FROM (" + _unpivot("accounts_and_leads", "lead_id", [
        (f"{c} IS NULL", c) for c in ("company_name", "industry", "employee_count", "icp_score", "created_at")],
        False)
    + ") a UNION ALL SELECT * FROM (" + _unpivot("commercial_deals", "deal_id", [
        (f"{c} IS NULL", c) for c in ("account_id", "deal_stage", "contract_tier", "arr_value", "win_probability",
                                      "expansion_signal_score", "created_at")], False) + ") d"
)

CHECK_RANGES = (
    "SELECT * FROM (" + _unpivot("accounts_and_leads", "lead_id", [
        ("employee_count <= 0", "employee_count"), ("icp_score < 0 OR icp_score > 100", "icp_score")], True)
    + ") a UNION ALL SELECT * FROM (" + _unpivot("commercial_deals", "deal_id", [
        ("arr_value < 0", "arr_value"), ("win_probability < 0 OR win_probability > 1", "win_probability"),
        ("expansion_signal_score < 0 OR expansion_signal_score > 100", "expansion_signal_score")], True) + ") d"
)

_STAGES = "('Discovery', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost')"
_TIERS = "('Starter', 'Growth', 'Scale', 'Enterprise')"

CHECK_DOMAINS = f"""
SELECT DISTINCT deal_id, 'deal_stage' AS column_name, deal_stage AS value FROM commercial_deals
WHERE deal_stage NOT IN {_STAGES}
UNION ALL
SELECT DISTINCT deal_id, 'contract_tier', contract_tier FROM commercial_deals WHERE contract_tier NOT IN {_TIERS}
"""

CONFORM_TYPES = """
SELECT DISTINCT lead_id, 'company_name' AS column_name, CAST(length(company_name) AS INTEGER) AS length
FROM accounts_and_leads WHERE length(company_name) > 120
UNION ALL
SELECT DISTINCT lead_id, 'industry', CAST(length(industry) AS INTEGER) FROM accounts_and_leads WHERE length(industry) > 60
"""

CHECK_KEYS = """
SELECT 'accounts_and_leads' AS table_name, lead_id AS row_key, CAST(count(*) AS BIGINT) AS copies,
       count(*) = max(k) AS identical
FROM (SELECT *, count(*) OVER (PARTITION BY lead_id, company_name, industry, employee_count, icp_score,
                               bdr_ai_snippet, created_at) AS k FROM accounts_and_leads) a
GROUP BY lead_id HAVING count(*) > 1
UNION ALL
SELECT 'commercial_deals', deal_id, CAST(count(*) AS BIGINT),
       count(*) = max(k)
FROM (SELECT *, count(*) OVER (PARTITION BY deal_id, account_id, deal_stage, contract_tier, arr_value,
                               win_probability, expansion_signal_score, close_date, created_at) AS k
      FROM commercial_deals) d
GROUP BY deal_id HAVING count(*) > 1
"""

CHECK_REFERENCES = """
SELECT DISTINCT deal_id, account_id FROM commercial_deals d
WHERE NOT EXISTS (SELECT 1 FROM accounts_and_leads a WHERE a.lead_id = d.account_id)
"""

_ACC_REASONS = """
list_sort(list_distinct(list_filter([
  CASE WHEN company_name IS NULL THEN 'null_company_name' END,
  CASE WHEN industry IS NULL THEN 'null_industry' END,
  CASE WHEN employee_count IS NULL THEN 'null_employee_count' END,
  CASE WHEN icp_score IS NULL THEN 'null_icp_score' END,
  CASE WHEN employee_count <= 0 THEN 'range_employee_count' END,
  CASE WHEN icp_score < 0 OR icp_score > 100 THEN 'range_icp_score' END,
  CASE WHEN length(company_name) > 120 THEN 'too_long_company_name' END,
  CASE WHEN length(industry) > 60 THEN 'too_long_industry' END,
  CASE WHEN dup THEN 'duplicate_key' END
], lambda x: x IS NOT NULL)))
"""

_ACC = f"""
SELECT *, {_ACC_REASONS} AS reasons
FROM (SELECT *, count(*) OVER (PARTITION BY lead_id) > 1 AS dup FROM {ACCOUNTS} a) t
"""

_DEAL_REASONS = f"""
list_sort(list_distinct(list_filter([
  CASE WHEN arr_value IS NULL THEN 'null_arr_value' END,
  CASE WHEN arr_value < 0 THEN 'range_arr_value' END,
  CASE WHEN win_probability < 0 OR win_probability > 1 THEN 'range_win_probability' END,
  CASE WHEN expansion_signal_score < 0 OR expansion_signal_score > 100 THEN 'range_expansion_signal_score' END,
  CASE WHEN deal_stage NOT IN {_STAGES} THEN 'domain_deal_stage' END,
  CASE WHEN contract_tier NOT IN {_TIERS} THEN 'domain_contract_tier' END,
  CASE WHEN dup THEN 'duplicate_key' END,
  CASE WHEN account_id NOT IN (SELECT lead_id FROM ({_ACC}) v WHERE len(reasons) = 0) THEN 'missing_account' END
], lambda x: x IS NOT NULL)))
"""

QUARANTINE_INVALID_ROWS = f"""
SELECT 'accounts_and_leads' AS table_name, lead_id AS row_key, reasons FROM ({_ACC}) a WHERE len(reasons) > 0
UNION ALL
SELECT 'commercial_deals', deal_id, reasons
FROM (SELECT *, {_DEAL_REASONS} AS reasons
      FROM (SELECT *, count(*) OVER (PARTITION BY deal_id) > 1 AS dup FROM {DEALS} d) t) x
WHERE len(reasons) > 0
"""

_PROB_BAD = """(
  (deal_stage = 'Discovery' AND (win_probability < 0.05 OR win_probability > 0.20)) OR
  (deal_stage = 'Qualification' AND (win_probability < 0.20 OR win_probability > 0.40)) OR
  (deal_stage = 'Proposal' AND (win_probability < 0.40 OR win_probability > 0.65)) OR
  (deal_stage = 'Negotiation' AND (win_probability < 0.60 OR win_probability > 0.85)) OR
  (deal_stage = 'Closed Won' AND win_probability <> 1) OR
  (deal_stage = 'Closed Lost' AND win_probability <> 0))"""

_UNUSUAL = f"""(employee_count IS NOT NULL AND contract_tier IN {_TIERS} AND (
  (employee_count <= 50 AND contract_tier NOT IN ('Starter', 'Growth')) OR
  (employee_count > 50 AND employee_count <= 200 AND contract_tier NOT IN ('Starter', 'Growth', 'Scale')) OR
  (employee_count > 200 AND employee_count <= 1000 AND contract_tier NOT IN ('Growth', 'Scale', 'Enterprise')) OR
  (employee_count > 1000 AND contract_tier NOT IN ('Scale', 'Enterprise'))))"""

_AUDIT_ROWS = f"""
SELECT d.*, t.arr_min, t.arr_max, a.employee_count
FROM {DEALS} d
LEFT JOIN contract_tiers t ON t.contract_tier = d.contract_tier
LEFT JOIN (SELECT DISTINCT lead_id, employee_count FROM accounts_and_leads) a ON a.lead_id = d.account_id
"""

AUDIT_DEALS = f"""
SELECT DISTINCT deal_id, warning FROM (
  SELECT deal_id, 'arr_outside_tier' AS warning FROM ({_AUDIT_ROWS}) x WHERE arr_value < arr_min OR arr_value > arr_max
  UNION ALL SELECT deal_id, 'probability_outside_stage' FROM ({_AUDIT_ROWS}) x WHERE {_PROB_BAD}
  UNION ALL SELECT deal_id, 'tier_unusual_for_size' FROM ({_AUDIT_ROWS}) x WHERE {_UNUSUAL}
  UNION ALL SELECT deal_id, 'closed_without_date' FROM ({_AUDIT_ROWS}) x
    WHERE deal_stage IN ('Closed Won', 'Closed Lost') AND close_date IS NULL
  UNION ALL SELECT deal_id, 'open_with_date' FROM ({_AUDIT_ROWS}) x
    WHERE deal_stage IN ('Discovery', 'Qualification', 'Proposal', 'Negotiation') AND close_date IS NOT NULL
  UNION ALL SELECT deal_id, 'close_before_creation' FROM ({_AUDIT_ROWS}) x
    WHERE close_date < {utc_date('created_at')}
) w
"""

INDUSTRY_VARIANTS = f"""
SELECT {industry_key('industry')} AS industry_key, list_sort(list_distinct(list(industry))) AS variants,
       CAST(count(*) AS BIGINT) AS accounts
FROM (SELECT DISTINCT lead_id, industry FROM accounts_and_leads WHERE industry IS NOT NULL) a
GROUP BY 1
"""

REPLAY_DUPLICATE_ACCOUNTS = """
WITH a AS (
  SELECT DISTINCT lead_id, company_name, industry, employee_count, created_at FROM accounts_and_leads
  WHERE company_name IS NOT NULL AND industry IS NOT NULL AND employee_count IS NOT NULL AND created_at IS NOT NULL
), s AS (
  SELECT *, epoch_us(created_at) AS us,
         epoch_us(created_at) - lag(epoch_us(created_at)) OVER w AS gap
  FROM a WINDOW w AS (PARTITION BY company_name, industry, employee_count ORDER BY created_at, lead_id)
), r AS (
  SELECT *, coalesce(gap <= 3600000000, false) AS replay,
         sum(CASE WHEN coalesce(gap <= 3600000000, false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY company_name, industry, employee_count ORDER BY created_at, lead_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
)
SELECT lead_id,
       first_value(lead_id) OVER (PARTITION BY company_name, industry, employee_count, run ORDER BY created_at, lead_id)
         AS original_lead_id,
       CAST(floor((us - first_value(us) OVER (PARTITION BY company_name, industry, employee_count, run
                                             ORDER BY created_at, lead_id)) / 1000000) AS BIGINT)
         AS seconds_after_original,
       replay
FROM r
QUALIFY replay
"""

REPLAY_DUPLICATE_ACCOUNTS = f"SELECT lead_id, original_lead_id, seconds_after_original FROM ({REPLAY_DUPLICATE_ACCOUNTS}) z"

TYPED_TABLE_SCAN = """
SELECT deal_id, account_id, deal_stage, contract_tier, arr_value, win_probability, expansion_signal_score,
       close_date, timezone('UTC', created_at) AS created_at
FROM commercial_deals
"""


def fill_created_defaults(now_utc: str) -> str:
    """Reference SQL for filling missing creation times with ``now_utc`` ('YYYY-MM-DD HH:MM:SS')."""
    return (f"SELECT lead_id, timezone('UTC', coalesce(created_at, TIMESTAMPTZ '{now_utc}+00')) AS created_at "
            "FROM accounts_and_leads")


def delete_accounts_cascade(ids: list[int]) -> str:
    """Reference SQL for the deals left after deleting the accounts ``ids``."""
    inlist = ", ".join(str(int(i)) for i in ids) or "NULL"
    return f"SELECT deal_id, account_id FROM commercial_deals WHERE account_id NOT IN ({inlist})"


def _fingerprint() -> str:
    from pipewright.operators import reports_sql as r

    def fig(name: str, expr: str, source: str) -> str:
        return f"SELECT '{name}' AS figure, coalesce(CAST(({expr}) AS VARCHAR), 'NULL') AS value FROM ({source}) s"

    top = (f"SELECT * FROM ({r._CANDIDATES}) c ORDER BY weighted_units DESC, deal_id LIMIT 1")
    top_value = r.ratio("weighted_units", "1000000", 0, 12)
    parts = [
        fig("accounts", "count(*)", "SELECT DISTINCT lead_id FROM accounts_and_leads"),
        fig("deals", "count(*)", "SELECT DISTINCT deal_id, arr_value, close_date FROM commercial_deals"),
        fig("total_arr", "CAST(sum(arr_value) AS DECIMAL(22,2))",
            "SELECT DISTINCT deal_id, arr_value, close_date FROM commercial_deals"),
        fig("open_deals", "count(*) FILTER (WHERE close_date IS NULL)",
            "SELECT DISTINCT deal_id, arr_value, close_date FROM commercial_deals"),
        fig("query_a_rows", "count(*)", r.VELOCITY_REPORT),
        fig("query_b_rows", "count(*)", r.EXPANSION_QUEUE),
        fig("query_b_top_company", "max(company_name)", top),
        fig("query_b_top_weighted_value", f"max({top_value})", top),
        fig("query_c_rows", "count(*)", r.WIN_RATE_ELASTICITY),
        fig("query_c_enterprise_win_rate", "arg_min(win_rate_pct, coalesce(deal_size_bracket, chr(65535)))",
            f"SELECT * FROM ({r.WIN_RATE_ELASTICITY}) c WHERE contract_tier = 'Enterprise'"),
        fig("query_d_rows", "count(*)", r.ICP_VALIDATION),
        fig("query_d_win_rates",
            "string_agg(CAST(win_rate_pct AS VARCHAR), ', ' ORDER BY coalesce(icp_band, chr(65535)))",
            r.ICP_VALIDATION),
    ]
    return "\nUNION ALL\n".join(parts)


DATASET_FINGERPRINT = _fingerprint()
