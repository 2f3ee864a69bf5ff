"""Readers, table initialisation, planted violations and the published band arithmetic."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

from pipewright import schemas, sources
from pipewright.operators import quality, reports
from pipewright.plans import quality_jobs
from pipewright.plans.store import TableStore
from tests.conftest import data_root, rows_of
from tests.fixtures import ACCOUNT_ROWS, DEAL_ROWS, edge_tables

UTC = dt.timezone.utc


LOADED = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_read_contacts_flattens_nested_json(spark):
    folder = tempfile.mkdtemp(prefix="contacts-")
    # Made-up contact records for the test.
    records = [
        {"id": 1, "occurredAt": "2026-07-02T09:00:00Z", "landed_at": "2026-07-02T10:00:00Z",
         "properties": {"email": "a@example.test", "company": " O'Hara Ltd ", "numemployees": "100-500"}},
        {"id": 2, "occurredAt": "2026-07-02T09:05:00Z", "landed_at": "2026-07-02T10:00:00Z",
         "properties": {"company": "", "industry": None}},
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    got = {r.id: r for r in sources.read_contacts(spark, folder).collect()}
    assert got[1].company == " O'Hara Ltd " and got[1].numemployees == "100-500" and got[1].industry is None
    assert got[2].company == "" and got[2].email is None
    assert got[1].occurred_at == dt.datetime(2026, 7, 2, 9, 0)


def test_typed_scan_keeps_rows_and_decimals(spark):
    folder = os.path.join(data_root(), "odd")
    df = sources.deals(spark, folder)
    assert df.schema == schemas.DEALS
    import pyarrow.parquet as pq
    assert df.count() == pq.ParquetFile(os.path.join(folder, "commercial_deals.parquet")).metadata.num_rows


def test_init_tables_are_empty_typed_and_commented(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="init-"))
    quality_jobs.init_tables(store)
    acc = store.read("accounts_and_leads")
    assert acc.count() == 0
    assert [f.dataType for f in acc.schema.fields] == [f.dataType for f in schemas.ACCOUNTS.fields]
    assert acc.schema["icp_score"].metadata["comment"].startswith("fit")
    assert store.read("commercial_deals").count() == 0


def test_planted_violations_are_reported(spark):
    acc_rows = list(ACCOUNT_ROWS)
    acc_rows[0] = (1, None, "FinTech", 50, None, None, acc_rows[0][6])                  # null company and score
    acc_rows[1] = (2, "Birch", "FinTech", 0, D("100.01"), None, acc_rows[1][6])          # headcount 0, score 100.01
    acc_rows[2] = (3, "C" * 121, "I" * 61, 200, D("75.00"), None, acc_rows[2][6])       # over-long texts
    acc_rows.append((4, "Dogwood", "FinTech", 999, D("74.99"), None, acc_rows[3][6]))   # conflicting copy of 4
    deal_rows = list(DEAL_ROWS)
    deal_rows[0] = (1, 1, "closed won", "Gold", None, D("1.001"), D("-1"), None, deal_rows[0][8])
    deal_rows[1] = (2, 999, "Closed Won", "Growth", D("-0.01"), D("1"), D("80"), None, deal_rows[1][8])
    a = spark.createDataFrame(acc_rows, schemas.ACCOUNTS)
    d = spark.createDataFrame(deal_rows, schemas.DEALS)
    q = {(r.table_name, r.row_key): r.reasons for r in quality.quarantine_invalid_rows(a, d).collect()}
    assert q[("accounts_and_leads", 1)] == ["null_company_name", "null_icp_score"]
    assert q[("accounts_and_leads", 2)] == ["range_employee_count", "range_icp_score"]
    assert q[("accounts_and_leads", 3)] == ["too_long_company_name", "too_long_industry"]
    assert q[("accounts_and_leads", 4)] == ["duplicate_key"]
    assert q[("commercial_deals", 1)] == ["domain_contract_tier", "domain_deal_stage", "missing_account",
                                          "null_arr_value", "range_expansion_signal_score",
                                          "range_win_probability"]
    assert q[("commercial_deals", 2)] == ["missing_account", "range_arr_value"]
    assert q[("commercial_deals", 8)] == ["missing_account"]  # its account (4) was rejected
    keys = {(r.table_name, r.row_key): r.identical for r in quality.check_keys(a, d).collect()}
    assert keys == {("accounts_and_leads", 4): False}
    refs = {r.deal_id for r in quality.check_references(a, d).collect()}
    assert refs == {2}


def test_published_band_arithmetic(spark):
    """Closed/won counts of 31/10, 84/50 and 59/39 give 32.3, 59.5, 66.1 and lifts 0.57, 1.05, 1.16."""
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    accounts = [(1, "A", "X", 10, D("40"), None, t0), (2, "B", "X", 10, D("60"), None, t0),
                (3, "C", "X", 10, D("80"), None, t0)]
    deals, k = [], 0
    for acc, closed, won in ((1, 31, 10), (2, 84, 50), (3, 59, 39)):
        for i in range(closed):
            k += 1
            stage = "Closed Won" if i < won else "Closed Lost"
            deals.append((k, acc, stage, "Starter", D("10000"), D(1 if i < won else 0), D("50"),
                          dt.date(2026, 3, 1), t0))
    a = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    d = spark.createDataFrame(deals, schemas.DEALS)
    got = [(r.win_rate_pct, r.lift_vs_overall) for r in reports.icp_validation(a, d).collect()]
    assert got == [(D("32.3"), D("0.57")), (D("59.5"), D("1.05")), (D("66.1"), D("1.16"))]


def test_measures_agree_with_reports_on_shared_tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = quality_jobs.measure_report_consistency(spark, folder).collect()
    assert rows and all(r.agrees for r in rows), [tuple(r) for r in rows if not r.agrees]


def test_edge_fixture_has_no_reference_gaps(spark):
    a, d, _ = edge_tables(spark)
    assert rows_of(quality.check_references(a, d)) == []


def test_strict_reload_stores_nothing(spark):
    import pytest

    a, d, _ = edge_tables(spark)
    bad = spark.createDataFrame([(99, 999, "Won", "Gold", D("1"), D("1"), D("1"), None,
                                  dt.datetime(2026, 1, 1, tzinfo=UTC))], schemas.DEALS)
    store = TableStore(spark, tempfile.mkdtemp(prefix="strict-"))
    with pytest.raises(quality_jobs.LoadRejected):
        quality_jobs.reload_tables(spark, a, d.unionByName(bad), store, LOADED, mode="fail")
    assert store.state() == {}
    counts = {r.table_name: r.rows_stored for r in quality_jobs.reload_tables(spark, a, d, store, LOADED, mode="fail").collect()}
    assert counts == {"accounts_and_leads": 7, "commercial_deals": 11}


def test_scorer_factory_runs_once_per_partition(spark):
    from pipewright.operators import leads

    prompts = spark.createDataFrame([(i, f"Company: c{i}") for i in range(40)], "contact_id long, prompt string") \
        .repartition(4)

    def make_scorer():
        import os
        token = os.getpid()  # stands for a per-task client handle

        def call(prompt):
            if prompt.endswith("7"):
                raise ConnectionError("made-up outage for the test")
            return '{"icp_score": 50, "bdr_snippet": "%s"}' % token
        return call

    rows = leads.score_leads(prompts, make_scorer=make_scorer).collect()
    assert len(rows) == 40
    failed = [r for r in rows if r.error is not None]
    assert {r.contact_id for r in failed} == {7, 17, 27, 37}
    assert all(r.reply_text is None for r in failed)


def test_command_line_runs_a_job(spark, capsys):
    from pipewright.__main__ import jobs, main

    assert {"velocity_report", "measures_with_stage_slicer", "lead_enrichment_batch"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="cli-")
    folder = os.path.join(data_root(), "sf0.001")
    assert main(["win_rate_elasticity", folder, "--out", f"{out}/c"]) == 0
    assert spark.read.parquet(f"{out}/c").count() == reports.win_rate_elasticity(sources.deals(spark, folder)).count()
    assert main(["measures_with_stage_slicer", folder, "--stages", "Closed Lost", "--show", "1"]) == 0
    assert "weighted_arr" in capsys.readouterr().out
