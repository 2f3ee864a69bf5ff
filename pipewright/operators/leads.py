"""Lead intake: contact state, prompts, scoring, reply parsing, routing and the lead decisions.

All rules are column expressions, so the batch job and the streaming job
share them. The only Python on executors is the caller's scorer, run over
Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright import config, schemas
from pipewright.functions import exact
from pipewright.functions.dates import utc_date
from pipewright.functions.labels import routing
from pipewright.functions.replies import stored_score, with_parsed_reply
from pipewright.functions.text import fill_template, headcount, prompt

STORED = "stored"
LOGGED_ONLY = "logged_only"
REJECTED = "rejected"
NO_REPLY = "no_reply"
INVALID_ACCOUNT = "invalid_account"

Scorer = Callable[[str], str]


def first_landed(events: DataFrame) -> DataFrame:
    """One row per contact id: its first-landed event (lowest landed_at, then earliest occurredAt).

    Written as a ``min`` over a struct, a partial aggregate: a contact
    delivered many times collapses map-side before the shuffle.
    """
    first = F.min(F.struct("landed_at", "occurredAt", "properties")).alias("e")
    return events.groupBy("id").agg(first).select(
        "id", F.col("e.occurredAt").alias("occurredAt"), F.col("e.landed_at").alias("landed_at"),
        F.col("e.properties").alias("properties"),
    )


def flat(contacts: DataFrame) -> DataFrame:
    """Contact rows with their properties as top-level columns."""
    props = [F.col("properties").getField(p).alias(p) for p in schemas.CONTACT_PROPERTIES]
    return contacts.select("id", F.col("occurredAt").alias("occurred_at"), "landed_at", *props)


def latest_contact_state(events: DataFrame) -> DataFrame:
    """Current properties per contact: latest occurredAt, then latest landed_at; plus version counts."""
    latest = F.max(F.struct("occurredAt", "landed_at", "properties")).alias("e")
    grouped = events.groupBy("id").agg(
        latest,
        F.count_distinct("occurredAt").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    p = F.col("e.properties")
    return grouped.select(
        "id", F.col("e.occurredAt").alias("occurred_at"),
        *[p.getField(x).alias(x) for x in ("email", "company", "industry", "numemployees",
                                          "lifecyclestage", "hs_object_source")],
        F.col("versions").cast("bigint"), F.col("deliveries").cast("bigint"),
    )


def build_prompts(contacts: DataFrame) -> DataFrame:
    """One scoring prompt per contact from its raw company, industry, headcount and source."""
    p = F.col("properties")
    return contacts.select(
        F.col("id").alias("contact_id"),
        prompt(p.getField("company"), p.getField("industry"), p.getField("numemployees"),
               p.getField("hs_object_source")).alias("prompt"),
    )


def normalize_headcount(contacts: DataFrame) -> DataFrame:
    """Employee count parsed from each contact's headcount text, and whether it is usable."""
    raw = F.col("properties").getField("numemployees")
    n = headcount(raw)
    return contacts.select(
        F.col("id").alias("contact_id"), raw.alias("numemployees"), n.alias("employee_count"),
        (n.isNotNull() & (n > 0)).alias("valid"),
    )


def baseline_scores(contacts: DataFrame) -> DataFrame:
    """Model-free fit score from headcount, and the routing it would give."""
    hc = normalize_headcount(contacts)
    n = F.col("employee_count")
    score = None
    for bound, value in config.BASELINE_SCORES:
        score = F.when(n <= bound, value) if score is None else score.when(n <= bound, value)
    score = F.when(F.col("valid"), score.otherwise(config.BASELINE_SCORE_TOP))
    return hc.select(
        "contact_id", "employee_count", score.cast("int").alias("baseline_score"),
        routing(score).alias("lead_routing"),
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Score, snippet and reject reason of every stored reply."""
    parsed = with_parsed_reply(replies.select("reply_id", "contact_id", "attempt", "reply_text"), out="p")
    return parsed.select(
        "reply_id", "contact_id", F.col("attempt").cast("int"), "p.icp_score", "p.bdr_snippet", "p.reason",
    )


def route_leads(parsed: DataFrame) -> DataFrame:
    """Routing of each usable reply from its unrounded score, with the score narrowed for storage."""
    ok = parsed.where(F.col("reason").isNull())
    return ok.select(
        "reply_id", "contact_id", routing(F.col("icp_score")).alias("lead_routing"),
        stored_score(F.col("icp_score")).alias("stored_score"),
    )


def latest_reply(replies: DataFrame) -> DataFrame:
    """Each contact's reply with the highest attempt (a partial ``max`` over a struct)."""
    last = F.max(F.struct("attempt", "reply_id", "reply_text", "error")).alias("r")
    return replies.groupBy("contact_id").agg(last).select(
        "contact_id", F.col("r.attempt").alias("attempt"), F.col("r.reply_id").alias("reply_id"),
        F.col("r.reply_text").alias("reply_text"), F.col("r.error").alias("error"),
    )


def decide(contacts: DataFrame, replies: DataFrame) -> DataFrame:
    """The lead decision per contact, with every column the sinks need.

    ``contacts`` holds one first-landed event per id; ``replies`` the stored
    replies (any number of attempts). Columns: contact_id, occurred_at,
    company_name, industry, numemployees, employee_count, score (unrounded),
    icp_score (stored, 2 places), bdr_snippet, lead_routing, status, reason.
    """
    p = F.col("properties")
    base = contacts.select(
        F.col("id").alias("contact_id"), F.col("occurredAt").alias("occurred_at"),
        p.getField("company").alias("company_name"), p.getField("industry").alias("industry"),
        p.getField("numemployees").alias("numemployees"),
        headcount(p.getField("numemployees")).alias("employee_count"),
    )
    last = latest_reply(replies).select("contact_id", "reply_text", F.lit(True).alias("_has_reply"))
    joined = with_parsed_reply(base.join(last, "contact_id", "left"), out="_p")
    reply_reason = F.when(F.col("_has_reply").isNull(), F.lit(NO_REPLY)).otherwise(F.col("_p.reason"))
    bad_account = (
        F.col("company_name").isNull() | (F.char_length("company_name") > config.MAX_COMPANY_CHARS)
        | F.col("industry").isNull() | (F.char_length("industry") > config.MAX_INDUSTRY_CHARS)
        | F.col("employee_count").isNull() | (F.col("employee_count") <= 0)
    )
    parsed_ok = reply_reason.isNull()
    score = F.when(parsed_ok, F.col("_p.icp_score"))
    status = F.when(~parsed_ok, F.lit(REJECTED)).when(bad_account, F.lit(LOGGED_ONLY)).otherwise(F.lit(STORED))
    reason = F.when(~parsed_ok, reply_reason).when(bad_account, F.lit(INVALID_ACCOUNT))
    return joined.select(
        "contact_id", "occurred_at", "company_name", "industry", "numemployees", "employee_count",
        score.alias("score"),
        stored_score(score).alias("icp_score"),
        F.when(parsed_ok, F.col("_p.bdr_snippet")).alias("bdr_snippet"),
        routing(score).alias("lead_routing"),
        status.alias("status"),
        reason.alias("reason"),
    )


def decisions_view(decisions: DataFrame) -> DataFrame:
    """The public columns of the lead decisions."""
    return decisions.select("contact_id", "icp_score", "lead_routing", "status", "reason")


def parsed_leads(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("status").isin(STORED, LOGGED_ONLY))


def staging_log_rows(decisions: DataFrame, logged_at: Column) -> DataFrame:
    """Audit rows for every parsed lead, with the raw headcount text."""
    return parsed_leads(decisions).select(
        logged_at.cast("timestamp").alias("logged_at"), "contact_id", "company_name", "industry",
        "numemployees", "icp_score", F.col("bdr_snippet").alias("bdr_ai_snippet"), "lead_routing",
    )


def writeback_properties(decisions: DataFrame) -> DataFrame:
    """The three CRM properties each parsed lead sets, as text."""
    return parsed_leads(decisions).select(
        F.col("contact_id").alias("id"),
        F.col("icp_score").cast("string").alias("icp_score"),
        F.col("bdr_snippet").alias("bdr_outreach_hook"),
        "lead_routing",
    )


def outbox_json(decisions: DataFrame) -> DataFrame:
    """One JSON update message per parsed lead."""
    props = writeback_properties(decisions)
    payload = F.to_json(F.struct(
        F.col("id"),
        F.struct("icp_score", "bdr_outreach_hook", "lead_routing").alias("properties"),
    ), {"ignoreNullFields": "false"})
    return props.select("id", payload.alias("payload"))


def merge_writeback(crm: DataFrame, decisions: DataFrame) -> DataFrame:
    """The CRM store with each parsed lead's score, hook and routing replaced; all else unchanged.

    Only contacts already in the store are touched. Idempotent: merging the
    same decisions again gives the same rows.
    """
    upd = writeback_properties(decisions).select(
        "id", F.struct("icp_score", "bdr_outreach_hook", "lead_routing").alias("_u"), F.lit(True).alias("_hit"))
    joined = crm.join(upd, "id", "left")
    props = F.col("properties")
    new_props = F.struct(*[
        (F.when(F.col("_hit"), F.col("_u").getField(f)).otherwise(props.getField(f))
         if f in schemas.SCORE_PROPERTIES else props.getField(f)).alias(f)
        for f in schemas.CONTACT_PROPERTIES + schemas.SCORE_PROPERTIES
    ])
    return joined.select("id", "created_at", "updated_at", new_props.alias("properties"))


def writeback_view(crm: DataFrame) -> DataFrame:
    p = F.col("properties")
    return crm.select("id", *[p.getField(f).alias(f) for f in schemas.SCORE_PROPERTIES])


def score_leads(prompts: DataFrame, scorer: Scorer | None = None, make_scorer: Callable[[], Scorer] | None = None,
                parallel: int = 1, attempts: int = 1, wait: float = 1.0) -> DataFrame:
    """Call a scoring model on each prompt in Python workers; keep the reply or the error text.

    Pass either ``scorer`` (shipped once per task) or ``make_scorer``, called
    once per partition to build a client (for example one HTTP session per
    task). Each task has up to ``parallel`` calls under way at once, for which
    the scorer has to be thread-safe. A call that raises is repeated up to
    ``attempts`` times in all, after ``wait`` seconds that double each time;
    one that still fails only fails its own row. Callers must store the result
    before using it twice (see ``plans.leads``), since a second action would
    call the model again.
    """
    if (scorer is None) == (make_scorer is None):
        raise ValueError("pass exactly one of scorer and make_scorer")
    if parallel < 1 or attempts < 1:
        raise ValueError("parallel and attempts are at least 1")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = scorer if scorer is not None else make_scorer()

        def reply(text: str) -> tuple[str | None, str | None]:
            for attempt in range(1, attempts + 1):
                try:
                    out = call(text)
                    return (None, "empty reply") if out is None else (str(out), None)
                except Exception as exc:  # a failed call is data, not a job failure
                    error = f"{type(exc).__name__}: {exc}"
                if attempt < attempts:
                    time.sleep(wait * 2 ** (attempt - 1))
            return None, error

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for pdf in batches:
                found = list(pool.map(reply, pdf["prompt"]))
                yield pd.DataFrame({"contact_id": pdf["contact_id"], "reply_text": [r for r, _ in found], "error": [e for _, e in found]})

    return prompts.select("contact_id", "prompt").mapInPandas(
        run, "contact_id bigint, reply_text string, error string")


def render_hooks(accounts: DataFrame, templates: Sequence[str]) -> DataFrame:
    """Fill missing outreach hooks from ``templates``, picked by ``lead_id mod len(templates)``."""
    if not templates:
        raise ValueError("at least one template is needed")
    acc = accounts.select("lead_id", "company_name", "industry", "employee_count", "bdr_ai_snippet").distinct()
    pick = F.element_at(F.array(*[F.lit(t) for t in templates]),
                        (F.pmod(F.col("lead_id"), F.lit(len(templates))) + 1).cast("int"))
    rendered = fill_template(pick, {
        "company": F.col("company_name"), "industry": F.col("industry"),
        "employees": F.col("employee_count"),
    })
    missing = F.col("bdr_ai_snippet").isNull()
    return acc.select(
        "lead_id", F.when(missing, rendered).otherwise(F.col("bdr_ai_snippet")).alias("bdr_ai_snippet"),
        missing.alias("filled"),
    )


def rescore_queue(contacts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Contacts with no usable reply yet: attempts so far and the reason of the last one."""
    per = parsed.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.max_by("reason", "attempt").alias("last_reason"),
    )
    ids = contacts.select(F.col("id").alias("contact_id")).distinct()
    joined = ids.join(per, "contact_id", "left").where(F.coalesce(F.col("usable"), F.lit(0)) == 0)
    return joined.select(
        "contact_id", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.when(F.col("attempts").isNull(), F.lit(NO_REPLY)).otherwise(F.col("last_reason")).alias("last_reason"),
    )


def scorer_error_rates(replies: DataFrame) -> DataFrame:
    """Calls, failures, unusable replies and the usable share per reply day."""
    parsed = with_parsed_reply(replies.select("replied_at", "reply_text"), out="p")
    rows = parsed.select(utc_date(F.col("replied_at")).alias("reply_day"),
                         F.col("reply_text").isNull().alias("failed"),
                         F.col("p.reason").isNotNull().alias("unusable"))
    grouped = rows.groupBy("reply_day").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failed"),
        F.count_if("unusable").alias("unusable"),
    )
    return grouped.select(
        "reply_day", F.col("calls").cast("bigint"), F.col("failed").cast("bigint"),
        F.col("unusable").cast("bigint"),
        exact.percent(exact.wide(F.col("calls")) - exact.wide(F.col("unusable")), F.col("calls")).alias("usable_pct"),
    )


def rescore_variance(parsed: DataFrame) -> DataFrame:
    """Spread of the usable scores of contacts scored twice or more, and whether routing flips."""
    ok = parsed.where(F.col("reason").isNull()).withColumn("_route", routing(F.col("icp_score")))
    grouped = ok.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("usable_attempts"),
        F.min("icp_score").alias("min_score"), F.max("icp_score").alias("max_score"),
        F.min("_route").alias("_r0"), F.max("_route").alias("_r1"),
    ).where(F.col("usable_attempts") >= 2)
    return grouped.select(
        "contact_id", F.col("usable_attempts").cast("bigint"),
        F.col("min_score").cast("decimal(20,10)"), F.col("max_score").cast("decimal(20,10)"),
        (F.col("max_score") - F.col("min_score")).cast("decimal(20,10)").alias("spread"),
        (F.col("_r0") != F.col("_r1")).alias("routing_changes"),
    )


def routing_mix_by_day(decisions: DataFrame) -> DataFrame:
    """Leads per routing outcome (or REJECTED) per UTC day of contact creation."""
    outcome = F.when(F.col("status") == REJECTED, F.lit("REJECTED")).otherwise(F.col("lead_routing"))
    return decisions.groupBy(utc_date(F.col("occurred_at")).alias("contact_day"), outcome.alias("outcome")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("leads"))


def lead_flow_balance(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Feed rows and contacts against stored, logged-only and rejected leads."""
    feed = events.agg(F.count(F.lit(1)).alias("feed_rows"), F.count_distinct("id").alias("contacts"))
    counts = decisions.agg(*[F.count_if(F.col("status") == s).alias(s) for s in (STORED, LOGGED_ONLY, REJECTED)])
    row = feed.crossJoin(counts)
    return row.select(
        F.col("feed_rows").cast("bigint"), F.col("contacts").cast("bigint"),
        F.col(STORED).cast("bigint").alias("stored"), F.col(LOGGED_ONLY).cast("bigint").alias("logged_only"),
        F.col(REJECTED).cast("bigint").alias("rejected"),
        ((F.col(STORED) + F.col(LOGGED_ONLY) + F.col(REJECTED)) == F.col("contacts")).alias("balanced"),
    )
