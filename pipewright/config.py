"""Business constants shared by every report, measure and lead rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Fixed reporting instant: reports never read the clock.
SNAPSHOT_DATE = dt.date(2026, 7, 1)
SNAPSHOT_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Deal stages in funnel order; the last two are the closed stages.
OPEN_STAGES = ("Discovery", "Qualification", "Proposal", "Negotiation")
WON = "Closed Won"
LOST = "Closed Lost"
STAGES = OPEN_STAGES + (WON, LOST)

# Contract tiers from the lowest to the highest.
TIERS = ("Starter", "Growth", "Scale", "Enterprise")
TOP_TIER = "Enterprise"

# Company size brackets by employee_count, upper bounds inclusive.
SIZE_BRACKETS = (
    (50, "1. SMB (≤50)"),
    (200, "2. Mid-Market (51-200)"),
    (1000, "3. Growth (201-1000)"),
)
SIZE_BRACKET_TOP = "4. Enterprise (1000+)"

# Deal size brackets by arr_value, upper bounds exclusive.
DEAL_BRACKETS = (
    (25000, "1. <€25K"),
    (75000, "2. €25K-€75K"),
    (150000, "3. €75K-€150K"),
)
DEAL_BRACKET_TOP = "4. €150K+"

# Fit-score bands by icp_score, upper bounds exclusive.
ICP_BANDS = (
    (50, "1. <50 (disqualify)"),
    (75, "2. 50-74 (nurture)"),
)
ICP_BAND_TOP = "3. 75+ (BDR priority)"

# Lead routing by score, lower bounds inclusive.
ROUTE_PRIORITY = "BDR_PRIORITY"
ROUTE_NURTURE = "NURTURE"
ROUTE_DISQUALIFY = "DISQUALIFY"
ROUTING = ((75, ROUTE_PRIORITY), (50, ROUTE_NURTURE))

# Win probability range expected per stage, inclusive.
STAGE_PROBABILITY = {
    "Discovery": (Decimal("0.05"), Decimal("0.20")),
    "Qualification": (Decimal("0.20"), Decimal("0.40")),
    "Proposal": (Decimal("0.40"), Decimal("0.65")),
    "Negotiation": (Decimal("0.60"), Decimal("0.85")),
    "Closed Won": (Decimal("1"), Decimal("1")),
    "Closed Lost": (Decimal("0"), Decimal("0")),
}

# Tiers usually sold per company size, by inclusive headcount upper bound (None: above the last bound).
TIERS_BY_SIZE = (
    (50, ("Starter", "Growth")),
    (200, ("Starter", "Growth", "Scale")),
    (1000, ("Growth", "Scale", "Enterprise")),
    (None, ("Scale", "Enterprise")),
)

# Upsell queue cut-offs.
EXPANSION_MIN_SIGNAL = 80
EXPANSION_LIMIT = 25
EXPANSION_PER_INDUSTRY = 10

# Dashboard targets and thresholds.
READINESS_TARGET = 60
HIGH_FIT_SCORE = 75

# Lead intake rules.
DEFAULT_HEADCOUNT = 50
MAX_COMPANY_CHARS = 120
MAX_INDUSTRY_CHARS = 60
LATE_DELIVERY_SECONDS = 6 * 3600
REPLAY_WINDOW_SECONDS = 3600

# Model-free fit score by headcount, inclusive upper bounds.
BASELINE_SCORES = ((50, 50), (200, 65))
BASELINE_SCORE_TOP = 75

# Declared numeric bounds, inclusive, per table and column: (low, high, low_exclusive).
ACCOUNT_REQUIRED = ("company_name", "industry", "employee_count", "icp_score", "created_at")
DEAL_REQUIRED = (
    "account_id", "deal_stage", "contract_tier", "arr_value",
    "win_probability", "expansion_signal_score", "created_at",
)
