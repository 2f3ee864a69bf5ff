"""Lead enrichment jobs: contacts and stored model replies in, routed leads and sinks out.

One run:

1. take the first-landed event of each contact id not handled by an
   earlier run (the store's decision table);
2. decide every lead from its stored reply (no scorer is called) and
   write the decisions once; every sink below reads that stored copy;
3. append the staging log, the new accounts with fresh ids, the contact
   map, the rejects, the CRM property updates and their JSON outbox;
4. commit all of it together, so a failed run leaves nothing visible, and a
   repeated run id that is committed already only returns its decisions.

The work of a run grows with its own contacts, not with the store's
history: a stream knows the contacts it has handled from its state, new ids
continue from a one-row-per-run high-water mark, and the CRM store takes
per-run updates that readers merge (``crm_view``) and that ``write_back``
writes into the parts of the contact table that they touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright import schemas, sources
from pipewright.operators import leads
from pipewright.operators.common import broadcast_if_small
from pipewright.operators.ids import assign_ids
from pipewright.plans.store import OUTSIDE, TableStore
from pipewright.session import configure, scratch_path

DECISIONS = "lead_decisions"
LOG = "staging_log"
ACCOUNTS = "accounts_and_leads"
CONTACT_MAP = "contact_accounts"
REJECTS = "lead_rejects"
CRM = "crm_contacts"
CRM_UPDATES = "crm_updates"
OUTBOX = "writeback_outbox"
REPLIES = "scorer_replies"
ID_MARK = "lead_id_watermark"
# Tables that grow by one segment a run.
RUN_TABLES = (DECISIONS, LOG, ACCOUNTS, CONTACT_MAP, REJECTS, OUTBOX, ID_MARK, REPLIES)

# Parts of the CRM contact table, by a hash of the id; it has to stay the same for the life of a store.
CRM_PARTS = 16

# A run's contact ids are broadcast for the history lookup up to this many rows.
LOOKUP_BROADCAST_ROWS = 2_000_000

DECISION_SCHEMA = (
    "contact_id bigint, occurred_at timestamp, company_name string, industry string, numemployees string, "
    "employee_count int, score decimal(20,10), icp_score decimal(5,2), bdr_snippet string, "
    "lead_routing string, status string, reason string"
)
UPDATE_SCHEMA = "id bigint, seq bigint, icp_score string, bdr_outreach_hook string, lead_routing string"
MARK_SCHEMA = "max_lead_id bigint"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def open_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> TableStore:
    """A lead store seeded with the stored accounts and the CRM contacts of ``data_dir``."""
    store = TableStore(spark, store_root or scratch_path(spark, "lead-store"))
    if not store.exists(ACCOUNTS):
        # The stored tables stay where they are; runs only add to them.
        mark = store.write_segment(ID_MARK, _id_mark(sources.accounts(spark, data_dir)))
        store.commit({ID_MARK: [mark], **{t: [OUTSIDE + sources.table_path(data_dir, t)] for t in (ACCOUNTS, CRM)}})
    return store


def _id_mark(accounts: DataFrame) -> DataFrame:
    return accounts.agg(F.max("lead_id").cast("bigint").alias("max_lead_id"))


def seed_store(store: TableStore, accounts: DataFrame, crm: DataFrame) -> None:
    """Start a lead store from existing accounts and CRM contacts, with the id high-water mark."""
    store.replace({ACCOUNTS: accounts, CRM: crm, ID_MARK: _id_mark(accounts)})


def handled_ids(store: TableStore) -> DataFrame:
    """Contacts (column ``id``) that committed runs have handled."""
    return store.read(DECISIONS, _schema(DECISION_SCHEMA)).select(F.col("contact_id").alias("id"))


def next_lead_id(store: TableStore, run_id: str | None = None) -> F.Column:
    """One more than the highest lead_id stored before this run, as a constant column."""
    marks = store.read(ID_MARK, _schema(MARK_SCHEMA), exclude=run_id)
    return F.coalesce(marks.agg((F.max("max_lead_id") + 1).alias("s")).scalar(), F.lit(1))


def new_accounts(store: TableStore, decided: DataFrame, run_id: str | None = None) -> DataFrame:
    """Stored leads as account rows with fresh ids after the highest lead_id stored before this run."""
    stored = decided.where(F.col("status") == leads.STORED)
    numbered = assign_ids(stored, [F.col("occurred_at"), F.col("contact_id")], next_lead_id(store, run_id))
    return numbered.select(
        "contact_id", "lead_id", "company_name", "industry", "employee_count", "icp_score",
        F.col("bdr_snippet").alias("bdr_ai_snippet"),
    )


def _merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """CRM contacts with their latest update applied; contacts without one stay as they are."""
    latest = updates.groupBy("id").agg(
        F.max(F.struct("seq", "icp_score", "bdr_outreach_hook", "lead_routing")).alias("_u")
    ).select("id", "_u", F.lit(True).alias("_hit"))
    props = F.col("properties")
    merged = F.struct(*[
        (F.when(F.col("_hit"), F.col("_u").getField(f)).otherwise(props.getField(f))
         if f in schemas.SCORE_PROPERTIES else props.getField(f)).alias(f)
        for f in schemas.CONTACT_PROPERTIES + schemas.SCORE_PROPERTIES
    ])
    return base.join(latest, "id", "left").select("id", "created_at", "updated_at", merged.alias("properties"))


def _part(segment: str) -> int | None:
    """The part that a segment of the CRM contacts holds; None if it holds all."""
    found = segment.rpartition("/part=")
    return int(found[2]) if found[1] else None


def crm_view(store: TableStore) -> DataFrame:
    """The CRM contact store with every committed update applied (the latest per id wins)."""
    return _merge_updates(store.read(CRM, schemas.CRM_CONTACTS), store.read(CRM_UPDATES, _schema(UPDATE_SCHEMA)))


def write_back(store: TableStore) -> None:
    """Write the committed updates into the CRM contacts, and only into the parts that hold one of their ids.

    Contacts are partitioned by a hash of their id. The first call writes all
    parts; later ones read and write those that they touch, and one commit puts
    the new parts in the place of the old ones and clears the updates.
    """
    if not store.segments(CRM_UPDATES):
        return
    updates, held = store.read(CRM_UPDATES, _schema(UPDATE_SCHEMA)), store.segments(CRM)
    part = F.pmod(F.xxhash64("id"), F.lit(CRM_PARTS)).cast("int")
    touched = {r[0] for r in updates.select(part).distinct().collect()}  # CRM_PARTS numbers at most
    old = [s for s in held if _part(s) is None or _part(s) in touched]
    if not old:
        store.commit({CRM_UPDATES: []})  # no contact has one of the ids
        return
    base = store.spark.read.schema(schemas.CRM_CONTACTS).parquet(*[store.segment_path(CRM, s) for s in old])
    merged = _merge_updates(base, updates).withColumn("part", part).hint("rebalance", "part")
    new = store.write_parts(CRM, merged, "part")
    store.commit({CRM: [*(s for s in held if s not in old), *new], CRM_UPDATES: []})


def enrich(spark: SparkSession, events: DataFrame, replies: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Enrich the contacts of ``events`` that no earlier run has handled; return this run's stored decisions."""
    configure(spark)
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    if store.committed(DECISIONS, run_id):
        return store.read(DECISIONS, _schema(DECISION_SCHEMA), only=run_id)
    return _enrich(spark, leads.first_landed(events).join(handled_ids(store), "id", "left_anti"), replies, store, run_id)


def enrich_new(spark: SparkSession, contacts: DataFrame, replies: DataFrame, store: TableStore, run_id: str) -> DataFrame:
    """Enrich a small number of stored ``contacts`` that are known to be new; nothing that earlier runs wrote is read.

    Of a large table of replies, only those of the run's own contacts are looked up.
    """
    low, high = contacts.agg(F.min("id"), F.max("id")).first()
    ids = broadcast_if_small(contacts.select(F.col("id").alias("contact_id")), LOOKUP_BROADCAST_ROWS)
    own = replies.where(F.col("contact_id").between(low, high)).join(ids, "contact_id", "left_semi")
    return _enrich(spark, contacts, own, store, run_id)


def _enrich(spark: SparkSession, contacts: DataFrame, replies: DataFrame, store: TableStore, run_id: str) -> DataFrame:
    decided = leads.decide(contacts, replies)
    # Decisions are written once; every sink reads this copy.
    written = {DECISIONS: store.write_segment(DECISIONS, decided, run_id)}
    decided = spark.read.schema(_schema(DECISION_SCHEMA)).parquet(store.segment_path(DECISIONS, written[DECISIONS]))

    accounts = new_accounts(store, decided, run_id)
    written[CONTACT_MAP] = store.write_segment(CONTACT_MAP, accounts.select("contact_id", "lead_id"), run_id)
    mapped = spark.read.parquet(store.segment_path(CONTACT_MAP, written[CONTACT_MAP]))
    account_rows = decided.join(mapped, "contact_id").select(
        "lead_id", "company_name", "industry", "employee_count", "icp_score",
        F.col("bdr_snippet").alias("bdr_ai_snippet"), F.current_timestamp().alias("created_at"),
    )
    previous = next_lead_id(store, run_id) - 1
    mark = mapped.agg(F.greatest(F.max("lead_id"), previous).cast("bigint").alias("max_lead_id"))
    seq = store.last_commit() + 1  # later runs carry larger numbers, so their updates win
    updates = leads.writeback_properties(decided).select(
        "id", F.lit(seq).cast("bigint").alias("seq"), "icp_score", "bdr_outreach_hook", "lead_routing")
    sinks = {
        ACCOUNTS: account_rows,
        LOG: leads.staging_log_rows(decided, F.current_timestamp()),
        REJECTS: decided.where(F.col("status") == leads.REJECTED).select("contact_id", "reason"),
        CRM_UPDATES: updates,
        OUTBOX: leads.outbox_json(decided),
        ID_MARK: mark,
    }
    store.add(written | store.write_segments(sinks, run_id))
    return decided


def run_batch(spark: SparkSession, data_dir: str, store_root: str | None = None) -> TableStore:
    """Enrich the whole contact feed of ``data_dir`` with its stored replies, then write the results back to the CRM contacts."""
    configure(spark)
    store = open_store(spark, data_dir, store_root)
    enrich(spark, sources.contact_events(spark, data_dir), sources.scorer_replies(spark, data_dir), store)
    write_back(store)
    return store


# -- jobs returning one view each ----------------------------------------

def lead_enrichment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_batch(spark, data_dir)
    return leads.decisions_view(store.read(DECISIONS))


def append_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_batch(spark, data_dir)
    mapped = store.read(CONTACT_MAP)
    added = store.read(ACCOUNTS).join(mapped, "lead_id")
    return added.select("contact_id", "lead_id", "company_name", "industry", "employee_count", "icp_score",
                        "bdr_ai_snippet")


def append_staging_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batch(spark, data_dir).read(LOG)


def crm_writeback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return leads.writeback_view(crm_view(run_batch(spark, data_dir)))


def writeback_outbox_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batch(spark, data_dir).read(OUTBOX)


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    contacts = leads.first_landed(sources.contact_events(spark, data_dir))
    return leads.decide(contacts, sources.scorer_replies(spark, data_dir))


def routing_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return leads.routing_mix_by_day(_decided(spark, data_dir))


def lead_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.lead_flow_balance(sources.contact_events(spark, data_dir), _decided(spark, data_dir))


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New account ids for the feed's contacts, continuing after the highest stored lead_id."""
    configure(spark)
    first = leads.first_landed(sources.contact_events(spark, data_dir))
    top = sources.accounts(spark, data_dir).agg(F.max("lead_id").alias("m"))
    start = F.coalesce(top.select((F.col("m") + 1).alias("s")).scalar(), F.lit(1))
    numbered = assign_ids(first.select(F.col("id").alias("contact_id"), "occurredAt"),
                          [F.col("occurredAt"), F.col("contact_id")], start)
    return numbered.select("contact_id", "lead_id")


def latest_contact_state(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.latest_contact_state(sources.contact_events(spark, data_dir))


def flatten_contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return sources.flatten_contacts(sources.contact_events(spark, data_dir))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.build_prompts(leads.first_landed(sources.contact_events(spark, data_dir)))


def normalize_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.normalize_headcount(leads.first_landed(sources.contact_events(spark, data_dir)))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.baseline_scores(leads.first_landed(sources.contact_events(spark, data_dir)))


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.parse_replies(sources.scorer_replies(spark, data_dir))


def route_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.route_leads(leads.parse_replies(sources.scorer_replies(spark, data_dir)))


def rescore_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.rescore_queue(sources.contact_events(spark, data_dir),
                               leads.parse_replies(sources.scorer_replies(spark, data_dir)))


def scorer_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.scorer_error_rates(sources.scorer_replies(spark, data_dir))


def rescore_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return leads.rescore_variance(leads.parse_replies(sources.scorer_replies(spark, data_dir)))


def score_leads(spark: SparkSession, data_dir: str, scorer: Callable[[str], str],
                store_root: str | None = None) -> DataFrame:
    """Score every new contact's prompt once and store the replies; return the stored copy.

    A retry of the same ``store_root`` reuses the stored replies instead of
    calling the scorer again.
    """
    configure(spark)
    store = TableStore(spark, store_root or scratch_path(spark, "scores"))
    if not store.exists(REPLIES):
        prompts = leads.build_prompts(leads.first_landed(sources.contact_events(spark, data_dir)))
        store.replace({REPLIES: leads.score_leads(prompts, scorer)})
    return store.read(REPLIES)


def render_hooks(spark: SparkSession, data_dir: str, templates) -> DataFrame:
    configure(spark)
    return leads.render_hooks(sources.accounts(spark, data_dir), templates)
