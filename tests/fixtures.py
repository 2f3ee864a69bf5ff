"""Small hand-built tables with boundary cases: brackets, ties, zero cycles, NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pipewright import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Made-up accounts and deals for the tests; names are tree names, not real companies.
ACCOUNT_ROWS = [
    (1, "Alder", "FinTech", 50, D("49.99"), None, ts("2025-01-01 00:00")),
    (2, "Birch", "FinTech", 51, D("50.00"), None, ts("2025-01-01 00:00")),
    (3, "Cedar", "FinTech", 200, D("75.00"), None, ts("2025-01-01 00:00")),
    (4, "Dogwood", "FinTech", 201, D("74.99"), None, ts("2025-01-01 00:00")),
    (5, "Elm", "FinTech", 1000, D("100.00"), None, ts("2025-01-01 00:00")),
    (6, "Fir", "FinTech", 1001, D("0.00"), None, ts("2025-01-01 00:00")),
    (7, "Gum", "FinTech", 10, D("90.00"), None, ts("2025-01-01 00:00")),
]

DEAL_ROWS = [
    (1, 1, "Closed Won", "Starter", D("9000.00"), D("1"), D("90"), day("2026-03-31"), ts("2026-03-31 10:00")),
    (2, 2, "Closed Won", "Growth", D("25000.00"), D("1"), D("80"), day("2026-03-25"), ts("2026-01-01 00:00")),
    (3, 2, "Closed Lost", "Growth", D("24999.99"), D("0"), D("95"), day("2026-03-24"), ts("2026-01-01 23:59")),
    (4, 3, "Closed Won", "Starter", D("12000.00"), D("1"), D("100"), day("2025-12-31"), ts("2025-11-01 12:00")),
    (5, 3, "Closed Won", "Starter", D("39000.00"), D("1"), D("99"), day("2026-02-01"), ts("2026-01-02 00:00")),
    (6, 3, "Proposal", "Scale", D("75000.00"), D("0.5"), D("50"), None, ts("2026-06-30 18:00")),
    (7, 3, "Discovery", "Growth", D("20000.00"), D("0.1"), D("40"), None, ts("2026-06-01 00:00")),
    (8, 4, "Closed Lost", "Scale", D("75000.00"), D("0"), D("10"), day("2026-05-01"), ts("2026-02-01 00:00")),
    (9, 5, "Closed Lost", "Enterprise", D("150000.00"), D("0"), D("85"), day("2026-06-30"), ts("2026-03-01 00:00")),
    (10, 6, "Negotiation", "Enterprise", D("400000.00"), D("0.8"), D("70"), None, ts("2026-05-01 06:00")),
    (11, 3, "Closed Won", "Growth", D("104000.00"), D("1"), D("80.01"), day("2026-04-15"), ts("2026-03-01 00:00")),
]

TIER_ROWS = [
    ("Starter", 1, D("6000.00"), D("18000.00"), D("39000.00")),
    ("Growth", 2, D("18000.00"), D("60000.00"), D("105000.00")),
    ("Scale", 3, D("60000.00"), D("150000.00"), D("315000.00")),
    ("Enterprise", 4, D("150000.00"), D("480000.00"), None),
]


def edge_tables(spark, repeat_rows: bool = False):
    """Accounts, deals and tiers of the edge fixture; ``repeat_rows`` adds full copies of some rows."""
    acc = list(ACCOUNT_ROWS)
    deals = list(DEAL_ROWS)
    if repeat_rows:
        acc += ACCOUNT_ROWS[:3]
        deals += DEAL_ROWS[::2]
    return (
        spark.createDataFrame(acc, schemas.ACCOUNTS),
        spark.createDataFrame(deals, schemas.DEALS),
        spark.createDataFrame(TIER_ROWS, schemas.CONTRACT_TIERS),
    )


def write_tables(spark, folder: str, repeat_rows: bool = False) -> str:
    """Write the edge fixture as ``<table>.parquet`` folders under ``folder``."""
    a, d, t = edge_tables(spark, repeat_rows)
    for name, df in (("accounts_and_leads", a), ("commercial_deals", d), ("contract_tiers", t)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
