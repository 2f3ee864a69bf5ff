"""Streaming jobs equal their batch counterparts, survive restarts and replays; the store commits atomically."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pipewright import schemas, sources
from pipewright.operators import leads
from pipewright.plans import leads as lead_jobs
from pipewright.plans.store import TableStore
from pipewright.streaming import contacts as streams
from tests.conftest import data_root, rows_of


def _land(spark, events, landing: str, files: int) -> list[str]:
    """Write ``events`` as ``files`` Parquet files in landed_at order, returned oldest first."""
    staging = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(landing))
    (events.repartitionByRange(files, "landed_at", "occurredAt", "id")
     .sortWithinPartitions("landed_at").write.mode("overwrite").parquet(staging))
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.startswith("part-"))


def _publish(parts, landing, start, stop):
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        target = os.path.join(landing, f"feed-{i:04d}.parquet")
        os.replace(parts[i], target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def folder(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="streams-")


def _run_in_halves(spark, events, work, runner, files=6):
    landing = os.path.join(work, "landing")
    parts = _land(spark, events, landing, files)
    store = TableStore(spark, os.path.join(work, "store"))
    ck = os.path.join(work, "checkpoint")
    for start, stop in ((0, files // 2), (files // 2, files)):
        _publish(parts, landing, start, stop)
        runner(store, landing, ck).awaitTermination()
    return store


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_watch_equals_first_landed(spark, scale, work):
    events = sources.contact_events(spark, os.path.join(data_root(), scale))
    store = _run_in_halves(spark, events, work, lambda st, land, ck: streams.run_new_contacts(spark, land, st, ck))
    got = streams.new_contacts_table(store)
    assert got.count() == events.select("id").distinct().count()
    assert rows_of(got) == rows_of(leads.flat(leads.first_landed(events)))


def test_new_contacts_need_no_python_and_settle_ties_as_the_batch_does(spark, folder, work):
    events = sources.contact_events(spark, folder).limit(50).cache()
    twins = events.withColumn("properties", F.col("properties").withField("email", F.concat(F.lit("!"), "properties.email")))
    both = events.union(twins).coalesce(1)  # the smaller of two equally old rows comes last
    landing = os.path.join(work, "landing")
    both.write.parquet(landing)
    plan = streams.first_events(streams.watch_contacts(spark, landing))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "PySpark" not in plan
    store = TableStore(spark, os.path.join(work, "store"))
    streams.run_new_contacts(spark, landing, store, os.path.join(work, "checkpoint")).awaitTermination()
    assert rows_of(streams.new_contacts_table(store)) == rows_of(leads.flat(leads.first_landed(both)))


def test_state_has_few_parts_however_many_shuffle_partitions_there_are(spark, folder, work):
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    sources.contact_events(spark, folder).limit(50).write.parquet(landing)
    store, before = TableStore(spark, os.path.join(work, "store")), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.run_new_contacts(spark, landing, store, checkpoint).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(os.path.join(checkpoint, "state", "0")) if p.isdigit()]
    assert len(parts) == max(streams.STATE_PARTS, 2 * spark.sparkContext.defaultParallelism) < 40


def test_lead_stream_leaves_out_what_was_handled_before_it(spark, folder, work):
    events, replies = sources.contact_events(spark, folder), sources.scorer_replies(spark, folder)
    store = lead_jobs.open_store(spark, folder, os.path.join(work, "store"))
    lead_jobs.enrich(spark, events.where("id % 2 = 0"), replies, store, run_id="before")
    landing, ck = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    parts = _land(spark, events, landing, 2)
    for i in range(2):
        _publish(parts, landing, i, i + 1)
        streams.run_lead_stream(spark, landing, replies, store, ck).awaitTermination()
    decided = store.read(lead_jobs.DECISIONS)
    assert decided.count() == decided.select("contact_id").distinct().count() == events.select("id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_intake_equals_batch(spark, scale, work):
    events = sources.contact_events(spark, os.path.join(data_root(), scale))
    store = _run_in_halves(spark, events, work, lambda st, land, ck: streams.run_daily_intake(spark, land, st, ck))
    got = streams.daily_intake(store)
    late = (F.unix_micros("landed_at") - F.unix_micros("occurredAt")) > 6 * 3600 * 1_000_000
    from pipewright.functions.dates import utc_date
    want = events.groupBy(utc_date(F.col("occurredAt")).alias("contact_day")).agg(
        F.count_distinct("id").cast("bigint").alias("contacts"), F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if(late).cast("bigint").alias("late_deliveries"))
    assert rows_of(got) == rows_of(want)
    assert got.agg(F.sum("deliveries")).collect()[0][0] == events.count()


def test_lead_stream_equals_batch_and_survives_a_failed_commit(spark, folder, work, monkeypatch):
    events = sources.contact_events(spark, folder)
    replies = sources.scorer_replies(spark, folder)
    store_root = os.path.join(work, "store")
    seeded = TableStore(spark, store_root)
    lead_jobs.seed_store(seeded, sources.accounts(spark, folder), sources.crm_contacts(spark, folder))

    real_commit = TableStore.commit
    calls = {"n": 0}

    def flaky_commit(self, tables):
        calls["n"] += 1
        if calls["n"] == 1:  # the first batch's sinks are written, then the job dies before committing
            raise RuntimeError("injected failure between sinks and commit")
        return real_commit(self, tables)

    landing = os.path.join(work, "landing")
    parts = _land(spark, events, landing, 4)
    ck = os.path.join(work, "checkpoint")
    _publish(parts, landing, 0, 4)
    monkeypatch.setattr(TableStore, "commit", flaky_commit)
    with pytest.raises(Exception):
        streams.run_lead_stream(spark, landing, replies, seeded, ck, max_files=2).awaitTermination()
    monkeypatch.setattr(TableStore, "commit", real_commit)
    streams.run_lead_stream(spark, landing, replies, seeded, ck, max_files=2).awaitTermination()

    got = leads.decisions_view(seeded.read(lead_jobs.DECISIONS))
    want = leads.decisions_view(leads.decide(leads.first_landed(events), replies))
    assert rows_of(got) == rows_of(want)
    log = seeded.read(lead_jobs.LOG)
    assert log.count() == log.select("contact_id").distinct().count()
    mapped = seeded.read(lead_jobs.CONTACT_MAP)
    assert mapped.count() == mapped.select("contact_id").distinct().count() == mapped.select("lead_id").distinct().count()
    stored = seeded.read(lead_jobs.ACCOUNTS)
    assert stored.count() == sources.accounts(spark, folder).count() + mapped.count()


def test_batch_rerun_adds_nothing(spark, folder, work):
    root = os.path.join(work, "store")
    lead_jobs.run_batch(spark, folder, root)
    store = TableStore(spark, root)
    before = {t: store.read(t).count() for t in (lead_jobs.ACCOUNTS, lead_jobs.LOG, lead_jobs.OUTBOX)}
    lead_jobs.run_batch(spark, folder, root)
    after = {t: store.read(t).count() for t in (lead_jobs.ACCOUNTS, lead_jobs.LOG, lead_jobs.OUTBOX)}
    assert before == after


def test_new_lead_ids_are_fresh(spark, folder, work):
    root = os.path.join(work, "store")
    store = lead_jobs.run_batch(spark, folder, root)
    old = sources.accounts(spark, folder).select("lead_id")
    new = store.read(lead_jobs.CONTACT_MAP).select("lead_id")
    assert new.join(old, "lead_id").count() == 0
    assert new.distinct().count() == new.count()


def test_store_hides_uncommitted_segments(spark, work):
    store = TableStore(spark, os.path.join(work, "s"))
    df = spark.createDataFrame([(1,), (2,)], "x long")
    store.replace({"t": df})
    store.write_segment("t", spark.createDataFrame([(3,)], "x long"), "pending")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.append({"t": spark.createDataFrame([(3,)], "x long")}, "pending")
    store.append({"t": spark.createDataFrame([(3,)], "x long")}, "pending")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]


def test_a_repeated_batch_never_touches_committed_rows(spark, work):
    store = TableStore(spark, os.path.join(work, "s"))
    assert store.append({"t": spark.range(3)}, "b1")
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("bigint").alias("id"))
    assert not store.append({"t": broken}, "b1")
    with pytest.raises(Exception):
        store.append({"t": broken}, "b2")
    assert store.read("t").count() == 3


def test_folding_keeps_rows_and_the_latest_run(spark, work):
    store = TableStore(spark, os.path.join(work, "s"))
    for run in range(4):
        store.append({"t": spark.range(run, run + 1)}, f"b{run}")
    store.fold("t")
    assert len(store.segments("t")) == 2 and store.committed("t", "b3")
    store.fold("t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3]
    assert [r.id for r in store.read("t", only="b3").collect()] == [3]


def test_refresh_follows_its_snapshot(spark, folder, work):
    from pipewright.plans import refresh

    ages = []
    for day in (dt.date(2026, 7, 1), dt.date(2026, 8, 1)):
        root = os.path.join(work, str(day))
        refresh.refresh_dashboard(spark, folder, root, snapshot=day)
        row = TableStore(spark, root).read("measures").first()
        assert row.snapshot_date == day
        ages.append(row.avg_open_deal_age_days)
    assert ages[1] - ages[0] == 31


def test_reload_law_and_repeatability(spark, work):
    from pipewright.plans import quality_jobs
    from tests.fixtures import edge_tables

    a, d, _ = edge_tables(spark, repeat_rows=True)
    bad_deal = spark.createDataFrame(
        [(99, 999, "closed won", "Gold", None, None, None, None, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))],
        schemas.DEALS)
    d = d.unionByName(bad_deal)
    a = a.withColumn("created_at", F.when(F.col("lead_id") > 1, F.col("created_at")))
    now = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    names = ("accounts_and_leads", "commercial_deals", "quarantine")
    store = TableStore(spark, os.path.join(work, "crm"))
    first = {r.table_name: r for r in quality_jobs.reload_tables(spark, a, d, store, now).collect()}
    tables = [rows_of(store.read(n)) for n in names]
    assert store.read(names[0]).where(F.col("created_at") == F.lit(now)).count() > 0
    for r in first.values():
        assert r.rows_stored + r.rows_quarantined == r.rows_read
    assert first["commercial_deals"].rows_read == 12 and first["commercial_deals"].rows_quarantined == 1
    q = store.read("quarantine").where("row_key = 99").collect()[0]
    assert q.reasons == ["domain_contract_tier", "domain_deal_stage", "missing_account", "null_arr_value"]
    again = {r.table_name: tuple(r) for r in quality_jobs.reload_tables(spark, a, d, store, now).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    assert tables == [rows_of(store.read(n)) for n in names]


def test_crm_updates_merge_on_read_and_are_written_back(spark, folder, work):
    root = os.path.join(work, "store")
    store = lead_jobs.open_store(spark, folder, root)
    events = sources.contact_events(spark, folder)
    replies = sources.scorer_replies(spark, folder)
    lead_jobs.enrich(spark, events, replies, store, run_id="r1")
    merged = rows_of(lead_jobs.crm_view(store))
    lead_jobs.write_back(store)
    assert store.segments(lead_jobs.CRM_UPDATES) == []
    assert rows_of(lead_jobs.crm_view(store)) == merged
    crm = sources.crm_contacts(spark, folder)
    assert lead_jobs.crm_view(store).count() == crm.count()


def test_write_back_rewrites_only_the_parts_it_touches(spark, folder, work, monkeypatch):
    store = lead_jobs.open_store(spark, folder, os.path.join(work, "store"))
    ids = [r.id for r in sources.crm_contacts(spark, folder).orderBy("id").limit(3).collect()]

    def update(run: str, seq: int, contacts: list[int]) -> None:
        rows = [(i, seq, str(seq), "made-up hook", "NURTURE") for i in contacts]
        store.append({lead_jobs.CRM_UPDATES: spark.createDataFrame(rows, lead_jobs.UPDATE_SCHEMA)}, run)

    update("u1", 1, ids)
    lead_jobs.write_back(store)
    before, others = set(store.segments(lead_jobs.CRM)), rows_of(lead_jobs.crm_view(store).where(F.col("id") != ids[0]))
    assert len(before) == lead_jobs.CRM_PARTS

    update("u2", 2, ids[:1])
    with monkeypatch.context() as patch:  # the new parts are written, then the job dies
        patch.setattr(TableStore, "commit", lambda self, tables: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        with pytest.raises(RuntimeError):
            lead_jobs.write_back(store)
    assert set(store.segments(lead_jobs.CRM)) == before
    lead_jobs.write_back(store)
    after = set(store.segments(lead_jobs.CRM))
    assert len(after) == len(before) and len(before - after) == 1
    view = lead_jobs.crm_view(store)
    assert view.where(F.col("id") == ids[0]).first().properties.icp_score == "2"
    assert rows_of(view.where(F.col("id") != ids[0])) == others


def test_dashboard_refresh_publishes_all_tables_at_once(spark, folder, work):
    from pipewright.operators import reports
    from pipewright.plans import refresh

    store = TableStore(spark, os.path.join(work, "dash"))
    a, d, t = sources.accounts(spark, folder), sources.deals(spark, folder), sources.contract_tiers(spark, folder)
    counts = {r.table_name: r.rows for r in refresh.refresh(spark, a, d, t, store).collect()}
    assert store.last_commit() == 1
    assert set(counts) == set(refresh.dashboard_tables(a, d, t))
    assert rows_of(store.read("icp_validation")) == rows_of(reports.icp_validation(a, d))
    assert counts["kpi_cards"] == 1


def test_live_scorer_is_called_once_per_contact_despite_a_failure(spark, folder, work, monkeypatch):
    calls_dir = tempfile.mkdtemp(prefix="calls-", dir=work)

    def scorer(prompt: str) -> str:
        import uuid as _uuid
        open(os.path.join(calls_dir, _uuid.uuid4().hex), "w").close()  # one file per model call
        return '{"icp_score": %d, "bdr_snippet": "made-up hook"}' % (len(prompt) % 101)

    events = sources.contact_events(spark, folder)
    store = TableStore(spark, os.path.join(work, "store"))
    lead_jobs.seed_store(store, sources.accounts(spark, folder), sources.crm_contacts(spark, folder))
    landing = os.path.join(work, "landing")
    parts = _land(spark, events, landing, 4)
    _publish(parts, landing, 0, 4)
    ck = os.path.join(work, "checkpoint")

    real_commit = TableStore.commit
    calls = {"n": 0}

    def flaky_commit(self, tables):
        calls["n"] += 1
        if calls["n"] == 2:  # replies of the first batch are committed; its sinks are not
            raise RuntimeError("injected failure between the replies and the sinks")
        return real_commit(self, tables)

    monkeypatch.setattr(TableStore, "commit", flaky_commit)
    with pytest.raises(Exception):
        streams.run_lead_stream(spark, landing, None, store, ck, max_files=2, scorer=scorer).awaitTermination()
    monkeypatch.setattr(TableStore, "commit", real_commit)
    streams.run_lead_stream(spark, landing, None, store, ck, max_files=2, scorer=scorer).awaitTermination()

    contacts = events.select("id").distinct().count()
    assert len(os.listdir(calls_dir)) == contacts
    decided = store.read(lead_jobs.DECISIONS)
    assert decided.count() == contacts == decided.select("contact_id").distinct().count()
    assert decided.where("status = 'rejected' AND reason = 'no_reply'").count() == 0
