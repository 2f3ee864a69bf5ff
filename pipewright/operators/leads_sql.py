"""DuckDB reference SQL for the contact-feed operators in ``leads``."""

from __future__ import annotations

_PROPS = ("email", "firstname", "lastname", "company", "industry", "numemployees", "lifecyclestage",
          "hs_object_source")

FLATTEN_CONTACT_EVENTS = (
    "SELECT id, timezone('UTC', occurredAt) AS occurred_at, timezone('UTC', landed_at) AS landed_at, "
    + ", ".join(f"properties.{p} AS {p}" for p in _PROPS)
    + " FROM contact_events"
)

_FIRST = """
SELECT * FROM contact_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, occurredAt) = 1
"""

LATEST_CONTACT_STATE = """
SELECT id, timezone('UTC', occurredAt) AS occurred_at, properties.email AS email, properties.company AS company,
       properties.industry AS industry, properties.numemployees AS numemployees,
       properties.lifecyclestage AS lifecyclestage, properties.hs_object_source AS hs_object_source,
       CAST(versions AS BIGINT) AS versions, CAST(deliveries AS BIGINT) AS deliveries
FROM (
  SELECT *, count(DISTINCT occurredAt) OVER (PARTITION BY id) AS versions,
         count(*) OVER (PARTITION BY id) AS deliveries,
         row_number() OVER (PARTITION BY id ORDER BY occurredAt DESC, landed_at DESC) AS pos
  FROM contact_events
) t WHERE pos = 1
"""

BUILD_PROMPTS = f"""
SELECT id AS contact_id,
       'Company: ' || coalesce(properties.company, '') || ' | Industry: ' || coalesce(properties.industry, '')
       || ' | Employees: ' || coalesce(properties.numemployees, '') || ' | Source: '
       || coalesce(properties.hs_object_source, '') AS prompt
FROM ({_FIRST}) f
"""

_HEADCOUNT = f"""
SELECT id AS contact_id, properties.numemployees AS numemployees,
       trim(replace(split_part(properties.numemployees, '-', 1), '+', ''), ' ') AS part
FROM ({_FIRST}) f
"""

NORMALIZE_HEADCOUNT = f"""
SELECT contact_id, numemployees, n AS employee_count, coalesce(n > 0, false) AS valid
FROM (
  SELECT contact_id, numemployees,
         CASE WHEN numemployees IS NULL OR part = '' THEN 50
              WHEN regexp_full_match(part, '[0-9]+') THEN TRY_CAST(part AS INTEGER) END AS n
  FROM ({_HEADCOUNT}) h
) t
"""

BASELINE_SCORES = f"""
SELECT contact_id, employee_count, s AS baseline_score,
       CASE WHEN s >= 75 THEN 'BDR_PRIORITY' WHEN s >= 50 THEN 'NURTURE' WHEN s IS NOT NULL THEN 'DISQUALIFY' END
         AS lead_routing
FROM (
  SELECT contact_id, employee_count,
         CAST(CASE WHEN valid THEN CASE WHEN employee_count <= 50 THEN 50 WHEN employee_count <= 200 THEN 65
                                        ELSE 75 END END AS INTEGER) AS s
  FROM ({NORMALIZE_HEADCOUNT}) n
) t
"""

_WS = "[\\s\\p{Z}\\x0b\\x85]"

# Reply parsing: fences removed, outer white space trimmed, exactly one JSON object required.
_PARSED = f"""
WITH r AS (
  SELECT *, regexp_replace(regexp_replace(reply_text, '```(json)?', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS body
  FROM scorer_replies
), o AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj FROM r
), v AS (
  SELECT *, CASE WHEN is_obj THEN body END AS obj FROM o
), s AS (
  SELECT *, json_extract(obj, '$.icp_score') AS sj,
         TRY_CAST(json_extract_string(obj, '$.icp_score') AS DECIMAL(20,10)) AS score
  FROM v
)
SELECT reply_id, contact_id, attempt, replied_at, score,
       json_extract_string(obj, '$.bdr_snippet') AS snippet,
       CASE WHEN reply_text IS NULL THEN 'scorer_error'
            WHEN NOT is_obj THEN 'bad_json'
            WHEN sj IS NULL OR json_type(sj) = 'NULL' THEN 'missing_score'
            WHEN score IS NULL THEN 'bad_score'
            WHEN score < 0 OR score > 100 THEN 'score_out_of_range' END AS reason
FROM s
"""

PARSE_REPLIES = f"""
SELECT reply_id, contact_id, attempt, CASE WHEN reason IS NULL THEN score END AS icp_score,
       CASE WHEN reason IS NULL OR reason NOT IN ('scorer_error', 'bad_json') THEN snippet END AS bdr_snippet, reason
FROM ({_PARSED}) p
"""

ROUTE_LEADS = f"""
SELECT reply_id, contact_id,
       CASE WHEN score >= 75 THEN 'BDR_PRIORITY' WHEN score >= 50 THEN 'NURTURE' ELSE 'DISQUALIFY' END AS lead_routing,
       CAST(round(score, 2) AS DECIMAL(5,2)) AS stored_score
FROM ({_PARSED}) p WHERE reason IS NULL
"""

SCORER_ERROR_RATES = f"""
SELECT reply_day, CAST(calls AS BIGINT) AS calls, CAST(failed AS BIGINT) AS failed, CAST(unusable AS BIGINT) AS unusable,
       CAST(CAST(((2 * (calls - unusable) * 1000 + calls) // (2 * calls)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1))
         AS usable_pct
FROM (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(replied_at) / 86400000000) AS INTEGER) AS reply_day,
         CAST(count(*) AS HUGEINT) AS calls,
         count(*) FILTER (WHERE reason = 'scorer_error') AS failed,
         count(*) FILTER (WHERE reason IS NOT NULL) AS unusable
  FROM ({_PARSED}) p GROUP BY 1
) t
"""

RESCORE_VARIANCE = f"""
SELECT contact_id, CAST(count(*) AS BIGINT) AS usable_attempts, CAST(min(score) AS DECIMAL(20,10)) AS min_score,
       CAST(max(score) AS DECIMAL(20,10)) AS max_score, CAST(max(score) - min(score) AS DECIMAL(20,10)) AS spread,
       count(DISTINCT CASE WHEN score >= 75 THEN 'BDR_PRIORITY' WHEN score >= 50 THEN 'NURTURE'
                           ELSE 'DISQUALIFY' END) > 1 AS routing_changes
FROM ({_PARSED}) p WHERE reason IS NULL GROUP BY contact_id HAVING count(*) >= 2
"""

RESCORE_QUEUE = f"""
SELECT c.id AS contact_id, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts,
       coalesce(r.last_reason, 'no_reply') AS last_reason
FROM (SELECT DISTINCT id FROM contact_events) c
LEFT JOIN (
  SELECT contact_id, count(*) AS attempts, count(*) FILTER (WHERE reason IS NULL) AS usable,
         arg_max(reason, attempt) AS last_reason
  FROM ({_PARSED}) p GROUP BY contact_id
) r ON r.contact_id = c.id
WHERE coalesce(r.usable, 0) = 0
"""

_DECISIONS = f"""
WITH f AS ({_FIRST}),
h AS (
  SELECT id, occurredAt, properties.company AS company_name, properties.industry AS industry,
         properties.numemployees AS numemployees,
         trim(replace(split_part(properties.numemployees, '-', 1), '+', ''), ' ') AS part
  FROM f
), n AS (
  SELECT *, CASE WHEN numemployees IS NULL OR part = '' THEN 50
                 WHEN regexp_full_match(part, '[0-9]+') THEN TRY_CAST(part AS INTEGER) END AS employee_count
  FROM h
), last AS (
  SELECT * FROM ({_PARSED}) p QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY attempt DESC) = 1
)
SELECT n.id AS contact_id, n.occurredAt AS occurred_at,
       CASE WHEN last.contact_id IS NULL THEN 'no_reply' ELSE last.reason END AS reply_reason,
       last.score, n.company_name, n.industry, n.employee_count,
       (n.company_name IS NULL OR length(n.company_name) > 120 OR n.industry IS NULL OR length(n.industry) > 60
        OR n.employee_count IS NULL OR n.employee_count <= 0) AS bad_account
FROM n LEFT JOIN last ON last.contact_id = n.id
"""

LEAD_ENRICHMENT_BATCH = f"""
SELECT contact_id,
       CASE WHEN reply_reason IS NULL THEN CAST(round(score, 2) AS DECIMAL(5,2)) END AS icp_score,
       CASE WHEN reply_reason IS NULL THEN
         CASE WHEN score >= 75 THEN 'BDR_PRIORITY' WHEN score >= 50 THEN 'NURTURE' ELSE 'DISQUALIFY' END END
         AS lead_routing,
       CASE WHEN reply_reason IS NOT NULL THEN 'rejected' WHEN bad_account THEN 'logged_only' ELSE 'stored' END
         AS status,
       CASE WHEN reply_reason IS NOT NULL THEN reply_reason WHEN bad_account THEN 'invalid_account' END AS reason
FROM ({_DECISIONS}) d
"""

ROUTING_MIX_BY_DAY = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(occurred_at) / 86400000000) AS INTEGER) AS contact_day,
       CASE WHEN reply_reason IS NOT NULL THEN 'REJECTED'
            WHEN score >= 75 THEN 'BDR_PRIORITY' WHEN score >= 50 THEN 'NURTURE' ELSE 'DISQUALIFY' END AS outcome,
       CAST(count(*) AS BIGINT) AS leads
FROM ({_DECISIONS}) d GROUP BY 1, 2
"""

LEAD_FLOW_BALANCE = f"""
SELECT CAST((SELECT count(*) FROM contact_events) AS BIGINT) AS feed_rows,
       CAST((SELECT count(DISTINCT id) FROM contact_events) AS BIGINT) AS contacts,
       CAST(count(*) FILTER (WHERE status = 'stored') AS BIGINT) AS stored,
       CAST(count(*) FILTER (WHERE status = 'logged_only') AS BIGINT) AS logged_only,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
       count(*) = (SELECT count(DISTINCT id) FROM contact_events) AS balanced
FROM ({LEAD_ENRICHMENT_BATCH}) e
"""

WATCH_NEW_CONTACTS = (
    "SELECT id, timezone('UTC', occurredAt) AS occurred_at, timezone('UTC', landed_at) AS landed_at, "
    + ", ".join(f"properties.{p} AS {p}" for p in _PROPS)
    + f" FROM ({_FIRST}) f"
)

DAILY_LEAD_INTAKE_STREAM = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(occurredAt) / 86400000000) AS INTEGER) AS contact_day,
       CAST(count(DISTINCT id) AS BIGINT) AS contacts, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(occurredAt) > 21600000000) AS BIGINT)
         AS late_deliveries
FROM contact_events GROUP BY 1
"""

ASSIGN_SURROGATE_IDS = f"""
SELECT id AS contact_id,
       CAST(coalesce((SELECT max(lead_id) FROM accounts_and_leads), 0)
            + row_number() OVER (ORDER BY occurredAt, id) AS BIGINT) AS lead_id
FROM ({_FIRST}) f
"""

CRM_WRITEBACK_MERGE = f"""
SELECT c.id,
       CASE WHEN l.contact_id IS NOT NULL THEN CAST(l.icp_score AS VARCHAR) ELSE c.properties.icp_score END AS icp_score,
       CASE WHEN l.contact_id IS NOT NULL THEN l.bdr_snippet ELSE c.properties.bdr_outreach_hook END AS bdr_outreach_hook,
       CASE WHEN l.contact_id IS NOT NULL THEN l.lead_routing ELSE c.properties.lead_routing END AS lead_routing
FROM crm_contacts c
LEFT JOIN (
  SELECT d.contact_id, CAST(round(d.score, 2) AS DECIMAL(5,2)) AS icp_score,
         CASE WHEN d.score >= 75 THEN 'BDR_PRIORITY' WHEN d.score >= 50 THEN 'NURTURE' ELSE 'DISQUALIFY' END
           AS lead_routing,
         p.snippet AS bdr_snippet
  FROM ({_DECISIONS}) d
  JOIN (SELECT * FROM ({_PARSED}) q QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY attempt DESC) = 1) p
    ON p.contact_id = d.contact_id
  WHERE d.reply_reason IS NULL
) l ON l.contact_id = c.id
"""


def render_hooks(templates: list[str]) -> str:
    """Reference SQL for filling missing hooks from ``templates`` picked by lead_id mod their count."""
    n = len(templates)
    cases = " ".join(
        "WHEN {i} THEN '{t}'".format(i=i, t=t.replace("'", "''")) for i, t in enumerate(templates))
    pick = f"(CASE ((lead_id % {n}) + {n}) % {n} {cases} END)"
    filled = (f"replace(replace(replace({pick}, '{{company}}', coalesce(company_name, '')), "
              f"'{{industry}}', coalesce(industry, '')), '{{employees}}', coalesce(CAST(employee_count AS VARCHAR), ''))")
    return (f"SELECT lead_id, CASE WHEN bdr_ai_snippet IS NULL THEN {filled} ELSE bdr_ai_snippet END AS bdr_ai_snippet, "
            "bdr_ai_snippet IS NULL AS filled "
            "FROM (SELECT DISTINCT lead_id, company_name, industry, employee_count, bdr_ai_snippet "
            "FROM accounts_and_leads) a")
