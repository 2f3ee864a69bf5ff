"""Structured Streaming over the contact feed.

The feed is a landing folder of files, read with the declared nested
schema; the stream's checkpoint is the durable cursor. Contacts that have
been handled are kept as keyed state in the same checkpoint, so a micro-batch
never reads what earlier ones wrote. Every job uses ``foreachBatch`` and
writes each micro-batch as a store segment named by its batch id, committed
once all of the batch's sinks are written. Spark replays a batch whose commit
did not reach the checkpoint; if the store has the batch, the replay only
brings the state up to date, so no row is counted or written twice. Every
``fold_every`` batches, the segments of earlier ones are joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright import config, schemas
from pipewright.functions.dates import utc_date
from pipewright.operators import leads
from pipewright.plans import leads as lead_jobs
from pipewright.plans.store import TableStore
from pipewright.session import configure

NEW_CONTACTS = "new_contacts"
INTAKE = "intake_parts"
BATCH_CONTACTS = "batch_contacts"
HANDLED_BEFORE = "handled_before"
FOLD_EVERY = 12

# Keyed state is kept on disk, as it grows with the contacts. What the session sets stays.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Each micro-batch opens and commits every part of the state, however few rows it has. There are two for each core,
# or this many if that is more, and never more than the session's shuffle partitions.
STATE_PARTS = 16
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_NEW_CONTACT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("occurred_at", T.TimestampType()),
     T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(p, T.StringType()) for p in schemas.CONTACT_PROPERTIES])
_INTAKE_SCHEMA = T.StructType([
    T.StructField("contact_day", T.DateType()), T.StructField("id", T.LongType()),
    T.StructField("deliveries", T.LongType()), T.StructField("late_deliveries", T.LongType())])


def watch_contacts(spark: SparkSession, landing: str, max_files: int = 1, fmt: str = "parquet") -> DataFrame:
    """A stream of contact events landing in ``landing``, oldest files first."""
    return (spark.readStream.schema(schemas.CONTACT_EVENTS).format(fmt)
            .option("maxFilesPerTrigger", max_files).load(landing))


def first_events(events: DataFrame, handled: DataFrame | None = None) -> DataFrame:
    """Of a stream of contact events, each contact's first-landed one in the micro-batch that brings the contact first.

    A contact's state holds the times of the first and the last micro-batch
    with rows of it; it is new as long as they are one. The stream is to be
    written in update mode, which passes the contacts of a micro-batch only.
    ``handled`` names contacts (column ``id``) that shall not come.
    """
    conf = events.sparkSession.conf
    for key, value in STATE_DEFAULTS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    timed = events.withColumn("batch", F.current_timestamp())  # one time for each micro-batch, also when it is repeated
    seen = timed.groupBy("id").agg(
        F.min(F.struct("landed_at", "occurredAt", "properties")).alias("e"), F.min("batch").alias("since"), F.max("batch").alias("until"))
    first = seen.where("since = until").select("id", "e.occurredAt", "e.landed_at", "e.properties")
    return first if handled is None else first.join(handled.select("id"), "id", "left_anti")


def _segment(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _start(stream: DataFrame, handler, checkpoint: str, trigger: Mapping[str, object] | None,
           store: TableStore, tables: tuple[str, ...], fold_every: int = FOLD_EVERY):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.committed(tables[0], _segment(batch_id)):
            batch.write.format("noop").mode("overwrite").save()  # the state still has to take the batch in
        else:
            handler(batch, batch_id)
        if fold_every and (batch_id + 1) % fold_every == 0:
            store.fold(*tables)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # A stream takes its settings when it starts; its checkpoint keeps the number of parts.
    conf, cores = store.spark.conf, store.spark.sparkContext.defaultParallelism
    partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, str(min(int(partitions), max(STATE_PARTS, 2 * cores))))
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, partitions)


def run_new_contacts(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                     max_files: int = 1, trigger: Mapping[str, object] | None = None):
    """Emit each contact once, from its first-landed event; returns the running query."""
    configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append({NEW_CONTACTS: leads.flat(batch).sortWithinPartitions("id")}, _segment(batch_id))

    return _start(first_events(watch_contacts(spark, landing, max_files)), handle, checkpoint, trigger, store, (NEW_CONTACTS,))


def new_contacts_table(store: TableStore) -> DataFrame:
    return store.read(NEW_CONTACTS, _NEW_CONTACT_SCHEMA)


def run_daily_intake(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                     max_files: int = 1, trigger: Mapping[str, object] | None = None,
                     late_seconds: int = config.LATE_DELIVERY_SECONDS):
    """Per micro-batch, deliveries and late deliveries per (day, contact); returns the running query.

    No row is dropped for lateness: there is no watermark, and each batch's
    partial counts are kept as a segment, so the day table is always the
    sum over all batches (``daily_intake``).
    """
    configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = (F.unix_micros("landed_at") - F.unix_micros("occurredAt")) > late_seconds * 1_000_000
        parts = batch.groupBy(utc_date(F.col("occurredAt")).alias("contact_day"), "id").agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(late).alias("late_deliveries"))
        store.append({INTAKE: parts}, _segment(batch_id))

    return _start(watch_contacts(spark, landing, max_files), handle, checkpoint, trigger, store, (INTAKE,))


def daily_intake(store: TableStore) -> DataFrame:
    """Contacts, deliveries and late deliveries per day, over every committed batch."""
    parts = store.read(INTAKE, _INTAKE_SCHEMA)
    g = parts.groupBy("contact_day").agg(
        F.count_distinct("id").alias("contacts"), F.sum("deliveries").alias("deliveries"),
        F.sum("late_deliveries").alias("late_deliveries"))
    return g.select("contact_day", *[F.col(c).cast("bigint") for c in ("contacts", "deliveries", "late_deliveries")])


def run_lead_stream(spark: SparkSession, landing: str, replies: DataFrame | None, store: TableStore,
                    checkpoint: str, max_files: int = 1, trigger: Mapping[str, object] | None = None,
                    write_back_every: int = 12, scorer: leads.Scorer | None = None,
                    make_scorer=None, parallel: int = 1, attempts: int = 1):
    """Lead enrichment on each micro-batch; returns the running query.

    Replies come either from ``replies``, a fixed table of stored model
    replies, or from a live model (``scorer`` or a per-partition
    ``make_scorer``). A live model is called once per new contact: the
    batch's replies are committed to the store under the batch id before any
    other sink is written, and a replayed batch reuses them, so a failure
    between sinks never produces a second, different reply. ``parallel`` and
    ``attempts`` are those of ``score_leads``.

    Contacts that an earlier micro-batch handled are known from the stream's
    state, and those of runs before the stream started from a list that is
    stored when it starts. CRM updates are appended per batch and written into
    the CRM contacts every ``write_back_every`` batches.
    """
    if (replies is None) == (scorer is None and make_scorer is None):
        raise ValueError("pass stored replies or a scoring model, not both")
    configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seg = _segment(batch_id)
        # The stateful part of the plan runs once; every later step reads this copy.
        copy = store.write_segment(BATCH_CONTACTS, batch, seg)
        contacts = spark.read.schema(schemas.CONTACT_EVENTS).parquet(store.segment_path(BATCH_CONTACTS, copy))
        batch_replies = replies if replies is not None else _score_once(
            contacts, store, seg, scorer=scorer, make_scorer=make_scorer, parallel=parallel, attempts=attempts)
        lead_jobs.enrich_new(spark, contacts, batch_replies, store, seg)
        store.discard(BATCH_CONTACTS, copy)
        if write_back_every and (batch_id + 1) % write_back_every == 0:
            lead_jobs.write_back(store)

    # The list is made before the stream's first micro-batch is finished, and stays as it is.
    if not store.holds(f"{checkpoint}/commits/0") and store.segments(lead_jobs.DECISIONS):
        store.replace({HANDLED_BEFORE: lead_jobs.handled_ids(store)})
    handled = store.read(HANDLED_BEFORE) if store.segments(HANDLED_BEFORE) else None
    stream = first_events(watch_contacts(spark, landing, max_files), handled)
    return _start(stream, handle, checkpoint, trigger, store, lead_jobs.RUN_TABLES, write_back_every)


def _score_once(contacts: DataFrame, store: TableStore, seg: str, **calls) -> DataFrame:
    """The model replies for a batch's new contacts, stored once per batch id; ``calls`` go to ``score_leads``."""
    if not store.committed(lead_jobs.REPLIES, seg):
        scored = leads.score_leads(leads.build_prompts(contacts), **calls)
        stored = scored.select(
            F.col("contact_id").alias("reply_id"), "contact_id", F.lit(1).alias("attempt"),
            F.current_timestamp().alias("replied_at"), "reply_text", "error")
        store.append({lead_jobs.REPLIES: stored}, seg)
    return store.read(lead_jobs.REPLIES, schemas.SCORER_REPLIES, only=seg)
