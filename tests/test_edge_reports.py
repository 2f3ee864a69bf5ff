"""Reports and measures on the hand-built edge fixture, against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from pipewright.operators import dashboard, measures, reports
from tests.fixtures import edge_tables

B1, B2, B3 = "1. SMB (≤50)", "2. Mid-Market (51-200)", "3. Growth (201-1000)"


@pytest.fixture(scope="module", params=[False, True], ids=["plain", "repeated-rows"])
def tables(spark, request):
    return edge_tables(spark, repeat_rows=request.param)


def test_velocity_report(tables):
    a, d, _ = tables
    got = {(r[0], r[4]): tuple(r) for r in reports.velocity_report(a, d).collect()}
    assert set(got) == {(B1, None), (B2, "Discovery"), (B2, "Proposal"), (B3, None)}
    assert got[(B1, None)][1:4] == (1, D("0.0"), None)
    assert got[(B2, "Discovery")][1:] == (5, D("60.0"), D("3000"), "Discovery", 1, D("30.0"))
    assert got[(B2, "Proposal")][5:] == (1, D("0.3"))
    assert got[(B3, None)][1:4] == (2, D("105.0"), None)


def test_velocity_report_order(tables):
    a, d, _ = tables
    stages = [r.open_stage for r in reports.velocity_report(a, d).collect() if r.company_size_bracket == B2]
    assert stages == ["Discovery", "Proposal"]


def test_expansion_queue_ranks_with_gaps(tables):
    a, d, t = tables
    rows = [tuple(r) for r in reports.expansion_queue(a, d, t).collect()]
    assert [(r[0], r[1], r[3], r[4], r[5], r[6], r[7]) for r in rows] == [
        (1, "Alder", "Starter", D("9000"), D("90.00"), D("30000"), D("27000")),
        (1, "Cedar", "Starter", D("12000"), D("100.00"), D("27000"), D("27000")),
        (3, "Cedar", "Growth", D("104000"), D("80.01"), D("1000"), D("800")),
    ]


def test_expansion_queue_limit_cuts_through_ties(tables):
    a, d, t = tables
    rows = reports.expansion_queue(a, d, t, limit=1).collect()
    assert [(r.expansion_rank, r.company_name) for r in rows] == [(1, "Alder")]


def test_win_rate_elasticity(tables):
    _, d, _ = tables
    got = {(r[0], r[1][:1]): tuple(r[2:]) for r in reports.win_rate_elasticity(d).collect()}
    assert got == {
        ("Enterprise", "4"): (1, 0, 1, D("0.0"), None, D("0.0")),
        ("Growth", "1"): (1, 0, 1, D("0.0"), None, D("-66.7")),
        ("Growth", "2"): (1, 1, 0, D("100.0"), D("25000"), D("33.3")),
        ("Growth", "3"): (1, 1, 0, D("100.0"), D("104000"), D("33.3")),
        ("Scale", "3"): (1, 0, 1, D("0.0"), None, D("0.0")),
        ("Starter", "1"): (2, 2, 0, D("100.0"), D("10500"), D("0.0")),
        ("Starter", "2"): (1, 1, 0, D("100.0"), D("39000"), D("0.0")),
    }


def test_icp_validation(tables):
    a, d, _ = tables
    got = {r[0][:1]: tuple(r[1:]) for r in reports.icp_validation(a, d).collect()}
    assert got == {
        "1": (1, 1, D("100.0"), D("1.60")),
        "2": (3, 1, D("33.3"), D("0.53")),
        "3": (4, 3, D("75.0"), D("1.20")),
    }


def test_measures(tables):
    a, d, _ = tables
    row = measures.measures(a, d).collect()[0].asDict()
    assert row["weighted_arr"] == D("548500")
    assert row["avg_days_to_close"] == D("63.750000")
    assert row["expansion_readiness_index"] == D("89.802000")
    assert row["icp_conversion"] == D("0.333333")
    assert row["avg_open_deal_age_days"] == D("30.666667")
    assert row["total_won_arr"] == D("189000")
    assert row["overall_win_rate"] == D("0.625000")
    assert row["open_arr"] == D("495000")


def test_stage_slicer_replaces_or_intersects(tables):
    a, d, _ = tables
    row = measures.measures_with_stage_slicer(a, d, ["Closed Lost"]).collect()[0].asDict()
    assert row["weighted_arr"] in (None, D(0))
    assert row["overall_win_rate"] == D(0)
    assert row["total_won_arr"] == D("189000")
    assert row["open_arr"] == D("495000")
    assert row["icp_conversion"] == D("0.333333")


def test_measures_agree_with_reports(tables):
    a, d, _ = tables
    rate = measures.overall_win_rate(d).collect()[0]
    cells = reports.win_rate_elasticity(d).collect()
    assert sum(r.won for r in cells) == rate.won
    assert sum(r.lost for r in cells) == rate.lost


def test_kpi_cards_one_row(tables):
    a, d, _ = tables
    rows = dashboard.kpi_cards(a, d).collect()
    assert len(rows) == 1 and str(rows[0].snapshot_date) == "2026-07-01"


def test_score_monotonicity(tables):
    a, d, _ = tables
    row = dashboard.score_monotonicity(a, d).collect()[0]
    assert row.monotonic is False
    assert row.top_to_bottom_ratio == D("0.75")


def test_quarter_end_concentration(tables):
    _, d, _ = tables
    rows = {r.quarter_start: r for r in dashboard.quarter_end_concentration(d).collect()}
    overall = rows[None]
    assert overall.closes == sum(r.closes for k, r in rows.items() if k is not None)
    q1 = [r for k, r in rows.items() if k is not None and str(k) == "2026-01-01"][0]
    # 2026-03-25 is the first day of the last week of Q1; 2026-03-24 is the day before it.
    assert q1.closes == 4 and q1.last_week_closes == 2


def test_slicers_follow_filter_context(tables):
    a, d, _ = tables
    # Tier slicer on Starter: every deal measure sees only Starter deals, including won ARR.
    row = measures.measures(a, d, filters={"contract_tier": ["Starter"]}).collect()[0].asDict()
    assert row["total_won_arr"] == D("60000")
    assert row["overall_win_rate"] == D("1.000000")
    assert row["open_arr"] is None
    # Conversion keeps its denominator (3 high-fit accounts); only Cedar has a won Starter deal.
    assert row["icp_conversion"] == D("0.333333")
    # Account slicer: only Cedar's deals and accounts count.
    row = measures.measures(a, d, filters={"company_name": ["Cedar"]}).collect()[0].asDict()
    assert row["total_won_arr"] == D("155000")
    assert row["open_arr"] == D("95000")
    assert row["icp_conversion"] == D("1.000000")
    # A stage slicer is replaced by won ARR and open ARR but honoured by the win rate.
    row = measures.measures(a, d, filters={"deal_stage": ["Closed Lost"], "contract_tier": ["Growth"]}) \
        .collect()[0].asDict()
    assert row["total_won_arr"] == D("129000")
    assert row["open_arr"] == D("20000")
    assert row["overall_win_rate"] == D("0")
