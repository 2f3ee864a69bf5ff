"""Surrogate ids, approximate summaries and learned views checked against exact brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pipewright import sources
from pipewright.functions.dates import cycle_days, utc_date
from pipewright.functions.labels import size_bracket
from pipewright.operators import approx, models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return sources.accounts(spark, folder), sources.deals(spark, folder), sources.contact_events(spark, folder)


def _within(values, p, got):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_cycle_percentiles_within_rank_bound(tables):
    a, d, _ = tables
    got = {r.company_size_bracket: r for r in approx.approx_cycle_percentiles(a, d).collect()}
    acc = a.select(F.col("lead_id").alias("account_id"), "employee_count").distinct()
    rows = d.distinct().where(F.col("close_date").isNotNull()).join(acc, "account_id").select(
        size_bracket(F.col("employee_count")).alias("b"), cycle_days(F.col("created_at"), F.col("close_date")).alias("c")
    ).collect()
    by = {}
    for r in rows:
        by.setdefault(r.b, []).append(r.c)
    assert set(by) == set(got)
    for b, values in by.items():
        assert got[b].dated_deals == len(values)
        assert _within(values, 0.5, got[b].p50_days) and _within(values, 0.9, got[b].p90_days)


def test_arr_quantiles_within_rank_bound(tables):
    _, d, _ = tables
    got = {r.contract_tier: r for r in approx.arr_quantiles_by_tier(d).collect()}
    rows = d.distinct().where(F.col("arr_value").isNotNull()).select("contract_tier", "arr_value").collect()
    by = {}
    for r in rows:
        by.setdefault(r.contract_tier, []).append(r.arr_value)
    for tier, values in by.items():
        g = got[tier]
        assert g.deals == len(values)
        for p, v in ((0.05, g.p05_arr), (0.5, g.p50_arr), (0.95, g.p95_arr)):
            assert _within(values, p, v), (tier, p)


def test_daily_unique_contacts_within_bound(tables):
    _, _, e = tables
    got = {r.contact_day: r for r in approx.approx_daily_unique_contacts(e).collect()}
    exact = e.groupBy(utc_date(F.col("occurredAt")).alias("d")).agg(
        F.count_distinct("id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    for r in exact:
        assert got[r.d].rows == r.rows
        assert abs(got[r.d].approx_contacts - r.n) <= 0.05 * r.n + 2


def test_calibration_is_monotone_and_preserves_wins(tables):
    a, d, _ = tables
    rows = sorted(models.icp_score_calibration(a, d).collect(), key=lambda r: r.icp_score)
    rates = [r.calibrated_win_rate for r in rows]
    assert all(x <= y + 1e-12 for x, y in zip(rates, rates[1:]))
    assert math.isclose(sum(r.closed_deals * r.calibrated_win_rate for r in rows), sum(r.won for r in rows),
                        rel_tol=1e-6)


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


def test_win_propensity_holds_out(tables):
    a, d, _ = tables
    train, held = models.split_closed(a, d)
    model = models.win_propensity_model(train).fit(train)
    scored = models.score_with(model, held).select("win_propensity", "label").collect()
    pairs = [(r.win_propensity, int(r.label)) for r in scored]
    assert _auc(pairs) >= 0.55
    mean = sum(p for p, _ in pairs) / len(pairs)
    rate = sum(y for _, y in pairs) / len(pairs)
    assert abs(mean - rate) <= 0.05
    out = models.win_propensity_scores(a, d)
    assert out.where((F.col("win_propensity") < 0) | (F.col("win_propensity") > 1)).count() == 0


def test_replays_in_one_huge_group_match_a_sequential_scan(spark):
    """A single company group of many accounts created seconds to hours apart, across many buckets."""
    import datetime as dt

    from pipewright import schemas
    from pipewright.operators.accounts import replay_duplicates

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    gaps = [((i * 7919) % 5400) for i in range(3000)]  # 0 to 90 minutes: some steps break the run
    rows, t = [], base
    for i, g in enumerate(gaps):
        t = t + dt.timedelta(seconds=g)
        rows.append((i + 1, "Acme", "Payments", 40, None, None, t))
    rows.append((9001, "Other", "Payments", 40, None, None, base))
    acc = spark.createDataFrame(rows, schemas.ACCOUNTS)
    got = {r.lead_id: (r.original_lead_id, r.seconds_after_original)
           for r in replay_duplicates(acc, bucket_seconds=600).collect()}
    want, orig, prev = {}, None, None
    for lead_id, *_, created in sorted(rows[:-1], key=lambda r: (r[6], r[0])):
        if prev is not None and (created - prev).total_seconds() <= 3600:
            want[lead_id] = (orig[0], int((created - orig[1]).total_seconds()))
        else:
            orig = (lead_id, created)
        prev = created
    assert got == want


def test_scored_replies_are_stored_once_and_reused(spark):
    import tempfile

    from pipewright.plans import leads as lead_jobs

    folder = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="scores-")

    def scorer(prompt: str) -> str:
        if "Company: " not in prompt:
            raise ValueError("unexpected prompt")
        return '{"icp_score": %d}' % (len(prompt) % 101)

    def must_not_run(prompt: str) -> str:
        raise AssertionError("the scorer was called again")

    first = sorted(map(tuple, lead_jobs.score_leads(spark, folder, scorer, root).collect()))
    again = sorted(map(tuple, lead_jobs.score_leads(spark, folder, must_not_run, root).collect()))
    assert first == again
    assert len(first) == sources.contact_events(spark, folder).select("id").distinct().count()
    assert all(r[2] is None for r in first)


def _pav(points):
    """Weighted pool-adjacent-violators over (x, y, w) sorted by x; returns the fitted value per x."""
    blocks = []
    for x, y, w in points:
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, w2, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w2
            blocks[-1][2] += xs
    return {x: s / w for s, w, xs in blocks for x in xs}


def test_calibration_equals_brute_force_isotonic_fit(tables):
    a, d, _ = tables
    got = {r.icp_score: r.calibrated_win_rate for r in models.icp_score_calibration(a, d).collect()}
    pts = sorted((r.icp_score, r.won / r.closed_deals, r.closed_deals) for r in models.score_points(a, d).collect())
    want = _pav([(float(x), y, w) for x, y, w in pts])
    assert set(got) == {x for x, _, _ in pts}
    for x, _, _ in pts:
        assert math.isclose(got[x], want[float(x)], rel_tol=1e-9, abs_tol=1e-12)


def test_fingerprint_reads_each_stored_table_once(spark):
    """The stored tables are read when their figures are taken; after that, three reports scan the copy of the deals."""
    from pipewright.plans import quality_jobs

    found = quality_jobs.dataset_fingerprint(spark, os.path.join(data_root(), "sf0.001"))
    assert not any(f.endswith("/sf0.001/commercial_deals.parquet") for f in found.inputFiles())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line and "deal_id#" in line]
    assert 1 <= len(scans) <= 3


def test_reconcile_reports_every_failure(spark):
    from pipewright.plans import quality_jobs

    folder = os.path.join(data_root(), "sf0.001")
    actual = {r.figure: r.value for r in quality_jobs.dataset_fingerprint(spark, folder).collect()}
    assert len(actual) == 12
    same = quality_jobs.reconcile_fingerprint(spark, folder, actual).collect()
    assert len(same) == 12 and all(r.passed for r in same)
    changed = dict(actual, accounts="0", extra_figure="1")
    del changed["deals"]
    rows = {r.figure: r for r in quality_jobs.reconcile_fingerprint(spark, folder, changed).collect()}
    assert not rows["accounts"].passed and rows["accounts"].actual == actual["accounts"]
    assert not rows["deals"].passed and rows["deals"].expected is None
    assert not rows["extra_figure"].passed and rows["extra_figure"].actual is None
    assert sum(1 for r in rows.values() if r.passed) == 10


def test_sinks_agree_with_the_decisions(spark):
    import json
    import tempfile

    from pipewright.plans import leads as lead_jobs

    folder = os.path.join(data_root(), "sf0.001")
    store = lead_jobs.run_batch(spark, folder, tempfile.mkdtemp(prefix="sinks-"))
    decided = {r.contact_id: r for r in store.read(lead_jobs.DECISIONS).collect()}
    parsed = {k for k, r in decided.items() if r.status in ("stored", "logged_only")}
    log = {r.contact_id: r for r in store.read(lead_jobs.LOG).collect()}
    assert set(log) == parsed
    assert all(log[k].icp_score == decided[k].icp_score and log[k].lead_routing == decided[k].lead_routing
               for k in parsed)
    outbox = {r.id: json.loads(r.payload) for r in store.read(lead_jobs.OUTBOX).collect()}
    assert set(outbox) == parsed
    assert all(outbox[k]["properties"]["icp_score"] == f"{decided[k].icp_score:.2f}" for k in parsed)
    mapped = {r.contact_id for r in store.read(lead_jobs.CONTACT_MAP).collect()}
    assert mapped == {k for k, r in decided.items() if r.status == "stored"}
    rejects = {r.contact_id for r in store.read(lead_jobs.REJECTS).collect()}
    assert rejects == {k for k, r in decided.items() if r.status == "rejected"}
