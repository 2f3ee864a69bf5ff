"""Changes to stored tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pipewright import schemas
from pipewright.operators import accounts as account_ops
from pipewright.operators import measures, stage_log
from pipewright.plans import leads, quality_jobs
from pipewright.plans.store import TableStore


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def account(lead_id: int, created: dt.datetime | None, name: str = "Acme", score: int = 80):
    return (lead_id, name, "Retail", 10, Decimal(score), None, created)


def deal(deal_id: int, account_id: int, stage: str, close: dt.date | None = None, arr: int = 100, tier: str = "Growth",
         p: str = "0.5"):
    return (deal_id, account_id, stage, tier, Decimal(arr), Decimal(p), Decimal(50), close, at(1))


def test_replays_merge_into_the_first_account(spark):
    accounts = spark.createDataFrame([
        account(1, at(1, 0)), account(2, at(1, 0, 50)), account(3, at(1, 1, 40)),  # one chain of replays
        account(4, at(1, 3)), account(5, at(1, 0, 10), "acme"), account(5, at(1, 0, 10), "acme"),
    ], schemas.ACCOUNTS)
    deals = spark.createDataFrame([deal(10 + i, i, "Proposal") for i in range(1, 7)], schemas.DEALS)
    kept, moved = account_ops.merge_replays(accounts, deals, account_ops.replay_duplicates(accounts))
    assert sorted(r.lead_id for r in kept.collect()) == [1, 4, 5]
    assert {r.deal_id: r.account_id for r in moved.collect()} == {11: 1, 12: 1, 13: 1, 14: 4, 15: 5, 16: 6}
    assert account_ops.replay_duplicates(kept).count() == 0


def test_stages_follow_the_log(spark):
    deals = spark.createDataFrame([
        deal(1, 1, "Proposal"), deal(2, 1, "Closed Lost", dt.date(2026, 3, 2), p="0"), deal(3, 1, "Discovery"),
        deal(4, 1, "Closed Won", None, p="0.3"),
    ], schemas.DEALS)
    log = spark.createDataFrame([
        (1, "Closed Won", at(3)), (1, "Proposal", at(4)), (1, " closed won\n", at(5)), (1, "Closed Won", at(6)), (1, "Gone", at(9)),
        (2, "Closed Lost", at(2)), (2, "negotiation", at(7)), (4, "Closed Won", at(8)), (99, "Proposal", at(8)),
    ], schemas.DEAL_STAGE_HISTORY)
    synced = stage_log.sync_stages(deals, log)
    got = {r.deal_id: (r.deal_stage, r.close_date, r.win_probability) for r in synced.collect()}
    assert got == {
        1: ("Closed Won", dt.date(2026, 3, 5), 1), 2: ("Negotiation", None, 0), 3: ("Discovery", None, Decimal("0.5")),
        4: ("Closed Won", None, Decimal("0.3")),
    }
    again = stage_log.sync_stages(synced, log)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, synced.collect()))
    rejected = {(r.deal_id, r.reason) for r in stage_log.unusable_entries(deals, log).collect()}
    assert rejected == {(1, "unknown_stage"), (99, "unknown_deal")}


def test_stage_groups_repeat_what_looks_through_them(spark):
    accounts = spark.createDataFrame([account(1, at(1)), account(2, at(1)), account(3, at(1), score=10)], schemas.ACCOUNTS)
    deals = spark.createDataFrame([
        deal(1, 1, "Closed Won", arr=10), deal(2, 1, "Proposal", arr=20), deal(3, 3, "Closed Won", arr=40), deal(4, 2, "Closed Lost"),
    ], schemas.DEALS)
    rows = measures.measures(accounts, deals, ["total_won_arr", "open_arr", "icp_conversion", "overall_win_rate"], by=["deal_stage"])
    got = {r.deal_stage: tuple(r)[1:] for r in rows.collect()}
    half = Decimal("0.5")
    assert got == {"Closed Won": (50, 20, half, 1), "Proposal": (50, 20, half, 0), "Closed Lost": (50, 20, half, 0)}


def test_deleting_accounts_takes_their_deals_and_nothing_else(spark):
    accounts = spark.createDataFrame([account(1, at(1)), account(2, at(1)), account(2, at(1))], schemas.ACCOUNTS)
    deals = spark.createDataFrame([deal(1, 1, "Proposal"), deal(2, 2, "Proposal"), deal(2, 2, "Proposal"), deal(3, 9, "Proposal")],
                                  schemas.DEALS)
    left = quality_jobs.without_accounts(accounts, deals, [1, 77])
    assert sorted(r.lead_id for r in left["accounts_and_leads"].collect()) == [2, 2]
    assert sorted(r.deal_id for r in left["commercial_deals"].collect()) == [2, 2, 3]
    assert quality_jobs.without_accounts(accounts, deals, [])["commercial_deals"].count() == 4


def test_only_missing_creation_times_are_filled(spark, tmp_path):
    spark.createDataFrame([account(1, None), account(2, at(4))], schemas.ACCOUNTS).write.parquet(f"{tmp_path}/accounts_and_leads.parquet")
    filled = quality_jobs.fill_created_defaults(spark, str(tmp_path), at(9)).selectExpr("lead_id", "unix_seconds(created_at) s")
    assert {r.lead_id: r.s for r in filled.collect()} == {1: at(9).timestamp(), 2: at(4).timestamp()}


def test_the_latest_crm_update_of_a_contact_wins(spark, tmp_path):
    properties = tuple("abcdefgh") + ("1", "old hook", "NURTURE")
    contacts = spark.createDataFrame([(i, at(1), at(1), properties) for i in (1, 2)], schemas.CRM_CONTACTS)
    updates = spark.createDataFrame([(1, 5, "90", "new hook", "BDR_PRIORITY"), (1, 4, "20", "stale hook", "DISQUALIFY")],
                                    leads.UPDATE_SCHEMA)
    store = TableStore(spark, f"{tmp_path}/store")
    store.replace({leads.CRM: contacts, leads.CRM_UPDATES: updates})
    got = {r.id: tuple(r.properties) for r in leads.crm_view(store).collect()}
    assert got == {1: properties[:8] + ("90", "new hook", "BDR_PRIORITY"), 2: properties}
