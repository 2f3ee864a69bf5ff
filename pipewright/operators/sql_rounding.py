"""Pieces of DuckDB SQL shared by the reference queries beside each operator module.

The reference SQL restates each query independently of the DataFrame code,
so tests can compare the two. DuckDB's decimal division and ``avg`` return
doubles, so ratios are rounded with the same integer formula as
``functions.exact``, timestamps are reduced to UTC days through epoch
microseconds, and returned timestamps are naive UTC values, as Spark
returns them under a UTC session.
"""

from __future__ import annotations


def ratio(p: str, q: str, places: int, precision: int = 20) -> str:
    """``p / q`` (integral expressions) rounded half away from zero, as DECIMAL(precision, places)."""
    k = 10**places
    mag = f"((2 * abs(CAST({p} AS HUGEINT)) * {k} + abs(CAST({q} AS HUGEINT))) // (2 * abs(CAST({q} AS HUGEINT))))"
    signed = f"(CASE WHEN (CAST({p} AS HUGEINT) < 0) <> (CAST({q} AS HUGEINT) < 0) THEN -{mag} ELSE {mag} END)"
    scale = f" * CAST('{1 / k:.{places}f}' AS DECIMAL({places + 1},{places}))" if places else ""
    return (f"(CASE WHEN CAST({q} AS HUGEINT) = 0 THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)){scale} AS DECIMAL({precision},{places})) END)")


def cents(x: str, scale: int = 2) -> str:
    """An exact decimal with ``scale`` places as an integer count of its smallest unit."""
    return f"CAST({x} * {10**scale} AS HUGEINT)"


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def days(a_date: str, b_date: str) -> str:
    """Whole days from ``a_date`` to ``b_date``."""
    return f"datediff('day', {a_date}, {b_date})"


def size_bracket(n: str) -> str:
    return (f"CASE WHEN {n} <= 50 THEN '1. SMB (≤50)' WHEN {n} <= 200 THEN '2. Mid-Market (51-200)' "
            f"WHEN {n} <= 1000 THEN '3. Growth (201-1000)' WHEN {n} IS NOT NULL THEN '4. Enterprise (1000+)' END")


def deal_bracket(arr: str) -> str:
    return (f"CASE WHEN {arr} < 25000 THEN '1. <€25K' WHEN {arr} < 75000 THEN '2. €25K-€75K' "
            f"WHEN {arr} < 150000 THEN '3. €75K-€150K' WHEN {arr} IS NOT NULL THEN '4. €150K+' END")


def icp_band(score: str) -> str:
    return (f"CASE WHEN {score} < 50 THEN '1. <50 (disqualify)' WHEN {score} < 75 THEN '2. 50-74 (nurture)' "
            f"WHEN {score} IS NOT NULL THEN '3. 75+ (BDR priority)' END")


def routing(score: str) -> str:
    return (f"CASE WHEN {score} >= 75 THEN 'BDR_PRIORITY' WHEN {score} >= 50 THEN 'NURTURE' "
            f"WHEN {score} IS NOT NULL THEN 'DISQUALIFY' END")


def industry_key(x: str) -> str:
    return f"lower(regexp_replace({x}, '^[\\s\\p{{Z}}\\x0b\\x85]+|[\\s\\p{{Z}}\\x0b\\x85]+$', '', 'g'))"


DEALS = "(SELECT DISTINCT * FROM commercial_deals)"
ACCOUNTS = "(SELECT DISTINCT * FROM accounts_and_leads)"
