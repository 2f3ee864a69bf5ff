"""Declared schemas of the stored tables, the contact feed and the sinks."""

from __future__ import annotations

from pyspark.sql import types as T

CONTACT_PROPERTIES = (
    "email", "firstname", "lastname", "company", "industry",
    "numemployees", "lifecyclestage", "hs_object_source",
)
SCORE_PROPERTIES = ("icp_score", "bdr_outreach_hook", "lead_routing")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _struct(
    ("lead_id", T.LongType()),
    ("company_name", T.StringType()),
    ("industry", T.StringType()),
    ("employee_count", T.IntegerType()),
    ("icp_score", T.DecimalType(5, 2)),
    ("bdr_ai_snippet", T.StringType()),
    ("created_at", T.TimestampType()),
)

DEALS = _struct(
    ("deal_id", T.LongType()),
    ("account_id", T.LongType()),
    ("deal_stage", T.StringType()),
    ("contract_tier", T.StringType()),
    ("arr_value", T.DecimalType(12, 2)),
    ("win_probability", T.DecimalType(4, 3)),
    ("expansion_signal_score", T.DecimalType(5, 2)),
    ("close_date", T.DateType()),
    ("created_at", T.TimestampType()),
)

CONTRACT_TIERS = _struct(
    ("contract_tier", T.StringType()),
    ("tier_rank", T.IntegerType()),
    ("arr_min", T.DecimalType(12, 2)),
    ("arr_max", T.DecimalType(12, 2)),
    ("next_tier_midpoint", T.DecimalType(12, 2)),
)

PROPERTIES = _struct(*[(p, T.StringType()) for p in CONTACT_PROPERTIES])

CONTACT_EVENTS = _struct(
    ("id", T.LongType()),
    ("occurredAt", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("properties", PROPERTIES),
)

SCORER_REPLIES = _struct(
    ("reply_id", T.LongType()),
    ("contact_id", T.LongType()),
    ("attempt", T.IntegerType()),
    ("replied_at", T.TimestampType()),
    ("reply_text", T.StringType()),
    ("error", T.StringType()),
)

CRM_PROPERTIES = _struct(*[(p, T.StringType()) for p in CONTACT_PROPERTIES + SCORE_PROPERTIES])

CRM_CONTACTS = _struct(
    ("id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("properties", CRM_PROPERTIES),
)

DEAL_STAGE_HISTORY = _struct(
    ("deal_id", T.LongType()),
    ("stage", T.StringType()),
    ("entered_at", T.TimestampType()),
)

DEAL_FORECASTS = _struct(
    ("deal_id", T.LongType()),
    ("recorded_at", T.TimestampType()),
    ("expected_close_date", T.DateType()),
)

ACCOUNT_CONTACTS = _struct(
    ("lead_id", T.LongType()),
    ("contact_id", T.LongType()),
    ("linked_at", T.TimestampType()),
)

BOOKINGS_TARGETS = _struct(
    ("quarter_start", T.DateType()),
    ("target_arr", T.DecimalType(16, 2)),
)

STAGING_LOG = _struct(
    ("logged_at", T.TimestampType()),
    ("contact_id", T.LongType()),
    ("company_name", T.StringType()),
    ("industry", T.StringType()),
    ("numemployees", T.StringType()),
    ("icp_score", T.DecimalType(5, 2)),
    ("bdr_ai_snippet", T.StringType()),
    ("lead_routing", T.StringType()),
)

# Column comments carried as field metadata on freshly initialised tables.
COMMENTS = {
    "accounts_and_leads": {
        "lead_id": "identity key, increasing with load order",
        "company_name": "company name, up to 120 characters",
        "industry": "industry, free text up to 60 characters",
        "employee_count": "headcount, greater than 0",
        "icp_score": "fit to the ideal customer profile, 0 to 100",
        "bdr_ai_snippet": "outreach hook",
        "created_at": "load time",
    },
    "commercial_deals": {
        "deal_id": "identity key",
        "account_id": "owning account, accounts_and_leads.lead_id",
        "deal_stage": "current stage only",
        "contract_tier": "Starter, Growth, Scale or Enterprise",
        "arr_value": "annual recurring revenue in EUR, 0 or more",
        "win_probability": "0 to 1",
        "expansion_signal_score": "upsell signal, 0 to 100",
        "close_date": "set when closed, null while open",
        "created_at": "deal creation",
    },
}

TABLES = {
    "accounts_and_leads": ACCOUNTS,
    "commercial_deals": DEALS,
    "contract_tiers": CONTRACT_TIERS,
    "contact_events": CONTACT_EVENTS,
    "scorer_replies": SCORER_REPLIES,
    "crm_contacts": CRM_CONTACTS,
    "deal_stage_history": DEAL_STAGE_HISTORY,
    "deal_forecasts": DEAL_FORECASTS,
    "account_contacts": ACCOUNT_CONTACTS,
    "bookings_targets": BOOKINGS_TARGETS,
}
