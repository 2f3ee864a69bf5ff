"""Headcount parsing, reply parsing, routing and the lead decisions on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pipewright import schemas
from pipewright.functions.text import headcount
from pipewright.operators import leads

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 7, 2, 9, 0, tzinfo=UTC)


@pytest.mark.parametrize("text,count", [
    ("100-500", 100), ("1000+", 1000), ("240", 240), ("", 50), (None, 50), ("0-10", 0),
    ("100 - 500", 100), ("many", None), ("1,000+", None), ("５０", None), ("n/a", None),
])
def test_headcount(spark, text, count):
    got = spark.createDataFrame([(text,)], "t string").select(headcount(F.col("t")).alias("n")).collect()[0].n
    assert got == count


# Replies below are made up for the test, including broken ones.
REPLIES = [
    (1, '{"icp_score": 87, "bdr_snippet": "Ping O\'Brien"}', None, D("87"), None),
    (2, '{"icp_score": "87"}', None, D("87"), None),
    (3, '\n```json\n{"icp_score": 74.996, "bdr_snippet": "x"}\n```\n', None, D("74.996"), None),
    (4, '```\n{"icp_score": 75}\n```', None, D("75"), None),
    (5, '{"icp_score": 101}', None, None, "score_out_of_range"),
    (6, '{"icp_score": "high"}', None, None, "bad_score"),
    (7, "{}", None, None, "missing_score"),
    (8, "", None, None, "bad_json"),
    (9, "Sure! Here is the score: 80", None, None, "bad_json"),
    (10, '{"icp_score": 80, "bdr_sn', None, None, "bad_json"),
    (11, None, "timeout after 30 s", None, "scorer_error"),
    (12, '{"icp_score": -1}', None, None, "score_out_of_range"),
    (13, '{"bdr_snippet": "no score", "icp_score": null}', None, None, "missing_score"),
    (14, '{"icp_score": 80} Hope this helps!', None, None, "bad_json"),
    (15, '{"icp_score": 80}{"icp_score": 81}', None, None, "bad_json"),
    (16, '[{"icp_score": 80}]', None, None, "bad_json"),
]


def _replies(spark):
    rows = [(i, 100 + i, 1, T0, text, err) for i, text, err, _, _ in REPLIES]
    return spark.createDataFrame(rows, schemas.SCORER_REPLIES)


def test_parse_replies(spark):
    got = {r.reply_id: (r.icp_score, r.reason) for r in leads.parse_replies(_replies(spark)).collect()}
    for i, _, _, score, reason in REPLIES:
        assert got[i][1] == reason, i
        assert (got[i][0] is None and score is None) or got[i][0] == score, i


def test_snippet_kept_verbatim(spark):
    row = leads.parse_replies(_replies(spark)).where("reply_id = 1").collect()[0]
    assert row.bdr_snippet == "Ping O'Brien"


def test_routing_decided_before_rounding(spark):
    got = {r.reply_id: (r.lead_routing, r.stored_score)
           for r in leads.route_leads(leads.parse_replies(_replies(spark))).collect()}
    assert got[1] == ("BDR_PRIORITY", D("87.00"))
    assert got[3] == ("NURTURE", D("75.00"))
    assert got[4] == ("BDR_PRIORITY", D("75.00"))
    assert 5 not in got and 11 not in got


def _event(cid, landed_min, occurred_min, company="Acme", industry="Payments", size="100-500"):
    props = (f"{cid}@example.test", "Ada", "Test", company, industry, size, "lead", "FORM")
    return (cid, T0 + dt.timedelta(minutes=occurred_min), T0 + dt.timedelta(minutes=landed_min), props)


def test_decide_statuses(spark):
    events = spark.createDataFrame([
        _event(1, 0, 0),
        _event(1, 30, 20, size="5000+"),          # edited later: the first-landed event wins
        _event(2, 0, 0, company=None),
        _event(3, 0, 0, size="many"),
        _event(4, 0, 0),
        _event(5, 0, 0, industry="x" * 61),
        _event(6, 0, 0, size="0-10"),
    ], schemas.CONTACT_EVENTS)
    replies = spark.createDataFrame([
        (1, 1, 1, T0, '{"icp_score": 60}', None),
        (2, 1, 2, T0, '{"icp_score": 90}', None),
        (3, 2, 1, T0, '{"icp_score": 80}', None),
        (4, 3, 1, T0, '{"icp_score": 80}', None),
        (5, 5, 1, T0, '{"icp_score": 40}', None),
        (6, 6, 1, T0, '{"icp_score": 55}', None),
    ], schemas.SCORER_REPLIES)
    got = {r.contact_id: r for r in leads.decide(leads.first_landed(events), replies).collect()}
    assert (got[1].status, got[1].icp_score, got[1].lead_routing, got[1].employee_count) == \
        ("stored", D("90.00"), "BDR_PRIORITY", 100)
    assert (got[2].status, got[2].reason) == ("logged_only", "invalid_account")
    assert (got[3].status, got[3].reason) == ("logged_only", "invalid_account")
    assert (got[4].status, got[4].reason, got[4].icp_score, got[4].lead_routing) == ("rejected", "no_reply", None, None)
    assert (got[5].status, got[5].reason) == ("logged_only", "invalid_account")
    assert (got[6].status, got[6].reason) == ("logged_only", "invalid_account")


def test_outbox_payload_is_json(spark):
    import json

    events = spark.createDataFrame([_event(9, 0, 0)], schemas.CONTACT_EVENTS)
    replies = spark.createDataFrame([(1, 9, 1, T0, '{"icp_score": 87, "bdr_snippet": "It\'s \\u00e9"}', None)],
                                    schemas.SCORER_REPLIES)
    out = leads.outbox_json(leads.decide(leads.first_landed(events), replies)).collect()
    assert json.loads(out[0].payload) == {
        "id": 9, "properties": {"icp_score": "87.00", "bdr_outreach_hook": "It's é", "lead_routing": "BDR_PRIORITY"}}


def test_writeback_merge_is_idempotent_and_keeps_others(spark):
    crm_rows = [
        (9, T0, T0, ("a", "b", "c", "Acme", "Payments", "1", "lead", "FORM", "10.00", "old", "nurture")),
        (10, T0, T0, ("a", "b", "c", "Other", None, "1", "lead", "FORM", "55.00", "stale", "nurture")),
    ]
    crm = spark.createDataFrame(crm_rows, schemas.CRM_CONTACTS)
    events = spark.createDataFrame([_event(9, 0, 0), _event(11, 0, 0)], schemas.CONTACT_EVENTS)
    replies = spark.createDataFrame([(1, 9, 1, T0, '{"icp_score": 87}', None),
                                     (2, 11, 1, T0, '{"icp_score": 20}', None)], schemas.SCORER_REPLIES)
    decided = leads.decide(leads.first_landed(events), replies)
    once = leads.merge_writeback(crm, decided)
    twice = leads.merge_writeback(once, decided)
    view = {r.id: tuple(r) for r in leads.writeback_view(twice).collect()}
    assert view == {9: (9, "87.00", None, "BDR_PRIORITY"), 10: (10, "55.00", "stale", "nurture")}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_baseline_scores(spark):
    events = spark.createDataFrame([_event(1, 0, 0, size="40"), _event(2, 0, 0, size="51-200"),
                                    _event(3, 0, 0, size="1000+"), _event(4, 0, 0, size="0-10")],
                                   schemas.CONTACT_EVENTS)
    got = {r.contact_id: (r.baseline_score, r.lead_routing) for r in leads.baseline_scores(events).collect()}
    assert got == {1: (50, "NURTURE"), 2: (65, "NURTURE"), 3: (75, "BDR_PRIORITY"), 4: (None, None)}


def test_render_hooks(spark):
    acc = spark.createDataFrame([
        (1, "Acme", "Payments", 12, None, None, T0), (2, "Bolt", None, None, None, None, T0),
        (3, "Core", "X", 5, None, "kept", T0),
    ], schemas.ACCOUNTS)
    templates = ["A {company}/{industry}/{employees}", "B {company}/{industry}/{employees}"]
    got = {r.lead_id: (r.bdr_ai_snippet, r.filled) for r in leads.render_hooks(acc, templates).collect()}
    assert got == {1: ("B Acme/Payments/12", True), 2: ("A Bolt//", True), 3: ("kept", False)}


def test_parallel_calls_score_each_lead_once_and_retry(spark, tmp_path):
    folder = str(tmp_path)

    def slow(prompt: str) -> str:
        """A made-up model that takes its time and fails on its first call for every fourth prompt."""
        import uuid

        time.sleep(0.1)
        calls = os.path.join(folder, prompt)
        os.makedirs(calls, exist_ok=True)
        open(os.path.join(calls, uuid.uuid4().hex), "w").close()
        if int(prompt) % 4 == 0 and len(os.listdir(calls)) == 1:
            raise TimeoutError("made-up")
        return f"reply {prompt}"

    prompts = spark.range(80).selectExpr("id AS contact_id", "CAST(id AS string) AS prompt").coalesce(1)
    start = time.monotonic()
    got = leads.score_leads(prompts, slow, parallel=16, attempts=2, wait=0.01).collect()
    assert time.monotonic() - start < 4  # one after another, the calls take 10 seconds
    assert sorted((r.contact_id, r.reply_text, r.error) for r in got) == [(i, f"reply {i}", None) for i in range(80)]
    assert [len(os.listdir(tmp_path / str(i))) for i in range(80)] == [2 if i % 4 == 0 else 1 for i in range(80)]
