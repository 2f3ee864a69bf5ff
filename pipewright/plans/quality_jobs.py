"""Data-quality jobs, the validated reload, account deletion and the regression fingerprint."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright import schemas, sources
from pipewright.functions.text import industry_key
from pipewright.operators import quality, reports
from pipewright.operators.common import SINGLE_ROWS
from pipewright.plans.store import OUTSIDE, TableStore
from pipewright.session import configure, ensure_checkpoint_dir, scratch_path

ACCOUNTS, DEALS = "accounts_and_leads", "commercial_deals"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "table_name string, row_key long, reasons array<string>, row string"


def _ad(spark: SparkSession, data_dir: str):
    configure(spark)
    return sources.accounts(spark, data_dir), sources.deals(spark, data_dir)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required(*_ad(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ranges(*_ad(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.check_domains(sources.deals(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.conform_types(sources.accounts(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_keys(*_ad(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_references(*_ad(spark, data_dir))


def _write_by_verdict(store: TableStore, name: str, key: str, judged: DataFrame, load_time=None) -> dict[bool, str]:
    """Write valid and rejected rows of a table in one pass; returns the segment of each verdict that has rows.

    Valid rows have the table's columns, with ``load_time`` for a missing
    creation time. Rejected ones also have those of the quarantine table.
    """
    valid = F.size("reasons") == 0
    created = F.when(valid, F.coalesce(F.col("created_at"), F.lit(load_time).cast("timestamp"))).otherwise(F.col("created_at"))
    rejected = {
        "table_name": F.lit(name), "row_key": F.col(key).cast("long"), "reasons": F.col("reasons"),
        "row": F.to_json(F.struct(*schemas.TABLES[name].fieldNames()))}
    rows = judged.select(
        *[(created if f.name == "created_at" else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields],
        *[F.when(~valid, c).alias(n) for n, c in rejected.items()], valid.alias("valid"))
    return {s.endswith("=true"): s for s in store.write_parts(name, rows, "valid")}


def _store_by_verdict(accounts: DataFrame, deals: DataFrame, store: TableStore, load_time=None, strict: bool = False) -> None:
    """Store valid accounts and deals and the quarantined rows of both, in one commit.

    Deals are judged by the stored copy of the valid accounts, so each table is
    checked and written once. ``strict`` stores nothing if a row is rejected.
    """
    parts = {ACCOUNTS: _write_by_verdict(store, ACCOUNTS, "lead_id", quality.judge_accounts(accounts), load_time)}
    good = store.read_segments(ACCOUNTS, [s for v, s in parts[ACCOUNTS].items() if v], schemas.ACCOUNTS)
    parts[DEALS] = _write_by_verdict(store, DEALS, "deal_id", quality.judge_deals(deals, good), load_time)
    if strict:
        bad = {name: store.read_segments(name, [own[False]], QUARANTINE_SCHEMA).count() for name, own in parts.items() if False in own}
        if bad:
            raise LoadRejected(f"invalid rows, nothing stored: {bad}")
    store.commit({
        **{name: [s for v, s in own.items() if v] for name, own in parts.items()},
        QUARANTINE: [OUTSIDE + store.segment_path(name, own[False]) for name, own in parts.items() if False in own]})


def quarantined(store: TableStore) -> DataFrame:
    """The rejected rows of the last load: table, key, reasons and the row as JSON."""
    return store.read(QUARANTINE, QUARANTINE_SCHEMA)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the valid rows and, apart from them, the rejected ones; return the rejected rows' keys and reasons."""
    store = TableStore(spark, store_root or scratch_path(spark, "quarantine"))
    _store_by_verdict(*_ad(spark, data_dir), store)
    return quarantined(store).select("table_name", "row_key", "reasons")


def audit_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    a, d = _ad(spark, data_dir)
    return quality.audit_deals(a, d, sources.contract_tiers(spark, data_dir))


def industry_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings per merged industry key, and the accounts under each key."""
    configure(spark)
    acc = sources.accounts(spark, data_dir).select("lead_id", "industry").distinct() \
        .where(F.col("industry").isNotNull())
    return acc.groupBy(industry_key(F.col("industry")).alias("industry_key")).agg(
        F.array_sort(F.collect_set("industry")).alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
    )


def replay_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    from pipewright.operators.accounts import replay_duplicates

    configure(spark)
    return replay_duplicates(sources.accounts(spark, data_dir))


def fill_created_defaults(spark: SparkSession, data_dir: str, now) -> DataFrame:
    """Each account row with a missing creation time set to ``now``."""
    configure(spark)
    acc = sources.accounts(spark, data_dir)
    return acc.select("lead_id", F.coalesce(F.col("created_at"), F.lit(now).cast("timestamp")).alias("created_at"))


def typed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return sources.deals(spark, data_dir)


def commented(schema_name: str):
    """The declared schema of a stored table with each column's comment as field metadata."""
    notes = schemas.COMMENTS.get(schema_name, {})
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable,
                                       {"comment": notes[f.name]} if f.name in notes else {})
                         for f in schemas.TABLES[schema_name].fields])


def init_tables(store: TableStore) -> None:
    """Replace both stored tables with empty, typed, commented ones, in one commit."""
    spark = store.spark
    store.replace({name: spark.createDataFrame([], commented(name))
                   for name in ("accounts_and_leads", "commercial_deals")})


class LoadRejected(ValueError):
    """A strict reload found invalid rows; nothing was written."""


def reload_tables(spark: SparkSession, accounts: DataFrame, deals: DataFrame, store: TableStore, now,
                  mode: str = "quarantine") -> DataFrame:
    """Validate both tables and switch both stored tables in one commit.

    ``mode="quarantine"`` stores the valid rows and writes the rejected ones,
    with their reasons, to a quarantine table. ``mode="fail"`` stores nothing
    if any row is invalid and raises ``LoadRejected`` with the counts.
    Rows keep their source ids; a missing ``created_at`` gets the load time
    ``now``, so a repeated load gives the same tables. Returns, per table, the
    distinct rows of the input and the rows that were written.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    configure(spark)
    _store_by_verdict(accounts, deals, store, now, strict=mode == "fail")
    q = quarantined(store)
    count = F.count(F.lit(1))
    rows = []
    for name, given in ((ACCOUNTS, accounts), (DEALS, deals)):
        read = given.distinct().agg(count.alias("rows_read"))
        stored = store.read(name, schemas.TABLES[name]).agg(count.alias("rows_stored"))
        rejected = q.where(F.col("table_name") == name).agg(count.alias("rows_quarantined"))
        rows.append(read.crossJoin(stored).crossJoin(rejected).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_stored", "rows_quarantined"))
    return rows[0].unionByName(rows[1])


def reload_crm_tables(spark: SparkSession, data_dir: str, now, store_root: str | None = None) -> DataFrame:
    """Load the tables of ``data_dir``, as of the time ``now``, into a store."""
    a, d = _ad(spark, data_dir)
    store = TableStore(spark, store_root or scratch_path(spark, "crm-store"))
    return reload_tables(spark, a, d, store, now)


def without_accounts(accounts: DataFrame, deals: DataFrame, ids: Iterable[int] | DataFrame) -> dict[str, DataFrame]:
    """Both tables without the given accounts and all their deals; every other row stays as it is.

    ``ids`` is a small collection of lead ids, or a DataFrame whose first
    column holds them (for large deletions, which then never pass through
    the Spark driver).
    """
    if isinstance(ids, DataFrame):
        gone = ids.select(ids.columns[0]).toDF("lead_id").distinct()
    else:
        gone = accounts.sparkSession.createDataFrame([(int(i),) for i in ids], "lead_id bigint").distinct()
    return {
        "accounts_and_leads": accounts.join(gone, "lead_id", "left_anti").select(*accounts.columns),
        "commercial_deals": deals.join(gone.withColumnRenamed("lead_id", "account_id"), "account_id", "left_anti")
        .select(*deals.columns),
    }


def delete_accounts(store: TableStore, ids: Iterable[int] | DataFrame) -> None:
    """Remove accounts and their deals from the stored tables, in one commit."""
    store.replace(without_accounts(store.read("accounts_and_leads", schemas.ACCOUNTS),
                                   store.read("commercial_deals", schemas.DEALS), ids))


def delete_accounts_cascade(spark: SparkSession, data_dir: str, ids: Iterable[int],
                            store_root: str | None = None) -> DataFrame:
    """Store the tables of ``data_dir`` without the accounts ``ids`` and their deals; return the remaining deals."""
    a, d = _ad(spark, data_dir)
    store = TableStore(spark, store_root or scratch_path(spark, "crm-store"))
    store.replace(without_accounts(a, d, ids))
    return store.read("commercial_deals").select("deal_id", "account_id")


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve regression figures of the stored tables and the four reports.

    Each table is read once: its rows are stored without repeats, its own
    figures are observed while they are written, and the reports read the copy.
    """
    ensure_checkpoint_dir(spark)
    copies, once, seen = TableStore(spark, scratch_path(spark, "fingerprint")), {}, {}
    watches = {ACCOUNTS: (Observation(), quality.ACCOUNT_FIGURES), DEALS: (Observation(), quality.DEAL_FIGURES)}
    single = {name: df.distinct().observe(watches[name][0], *(F.expr(e).alias(n) for n, e in watches[name][1].items()))
              for name, df in zip((ACCOUNTS, DEALS), _ad(spark, data_dir))}
    copies.replace(single)
    for name, (watch, _) in watches.items():
        seen |= watch.get
        once[name] = copies.read(name, schemas.TABLES[name]).withColumn(SINGLE_ROWS, F.lit(True))
    a, d = once[ACCOUNTS], once[DEALS]
    return quality.fingerprint(seen, {
        "a": reports.velocity_report(a, d),
        "b": reports.expansion_queue(a, d, sources.contract_tiers(spark, data_dir)).checkpoint(),
        "c": reports.win_rate_elasticity(d),
        "d": reports.icp_validation(a, d),
    })


def reconcile_fingerprint(spark: SparkSession, data_dir: str, expected: Mapping[str, str]) -> DataFrame:
    actual = dataset_fingerprint(spark, data_dir)
    return quality.reconcile(actual, quality.expected_figures(spark, expected))


def measure_report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_report_consistency(*_ad(spark, data_dir))
