"""Data-quality checks, the quarantine split and the regression fingerprint.

Parquet enforces no constraint, so the table rules are checked here:
required columns, numeric bounds, stage and tier domains, text lengths,
primary keys and the account reference. Each check is a narrow per-row
expression plus, for keys and references, one aggregate or join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright import config
from pipewright.functions.dates import utc_date
from pipewright.functions.labels import is_closed_stage, is_open_stage
from pipewright.operators.common import broadcast_if_small, join_accounts_split_hot

ACCOUNTS = "accounts_and_leads"
DEALS = "commercial_deals"

# Numeric bounds per table: column -> (low, high, low is exclusive).
BOUNDS = {
    ACCOUNTS: {"employee_count": (0, None, True), "icp_score": (0, 100, False)},
    DEALS: {
        "arr_value": (0, None, False),
        "win_probability": (0, 1, False),
        "expansion_signal_score": (0, 100, False),
    },
}
LENGTHS = {"company_name": config.MAX_COMPANY_CHARS, "industry": config.MAX_INDUSTRY_CHARS}
KEYS = {ACCOUNTS: "lead_id", DEALS: "deal_id"}


def _out_of_range(col: str, low, high, low_exclusive: bool) -> Column:
    c = F.col(col)
    bad = (c <= low) if low_exclusive else (c < low)
    if high is not None:
        bad = bad | (c > high)
    return bad


def _codes(pairs: list[tuple[Column, str]]) -> Column:
    """Sorted, de-duplicated array of the codes whose condition holds (NULL conditions do not)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(cond, F.lit(code)) for cond, code in pairs]))))


def _violations(df: DataFrame, table: str, pairs: list[tuple[Column, str]], name: str) -> DataFrame:
    key = KEYS[table]
    return (
        df.select(F.col(key).alias("row_key"), F.explode(_codes(pairs)).alias(name))
        .distinct()
        .select(F.lit(table).alias("table_name"), "row_key", name)
    )


def check_required(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """NULL values in required columns, one row per distinct offending row and column."""
    acc = _violations(accounts, ACCOUNTS, [(F.col(c).isNull(), c) for c in config.ACCOUNT_REQUIRED],
                      "column_name")
    dl = _violations(deals, DEALS, [(F.col(c).isNull(), c) for c in config.DEAL_REQUIRED], "column_name")
    return acc.unionByName(dl)


def check_ranges(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Values outside the declared numeric bounds, with the stored value as text."""
    out = []
    for table, df in ((ACCOUNTS, accounts), (DEALS, deals)):
        key = KEYS[table]
        cols = list(BOUNDS[table])
        rows = df.select(key, *cols)
        pairs = F.array(*[
            F.when(_out_of_range(c, *BOUNDS[table][c]), F.struct(F.lit(c).alias("column_name"),
                                                               F.col(c).cast("string").alias("value")))
            for c in cols
        ])
        out.append(
            rows.select(F.col(key).alias("row_key"), F.explode(F.array_compact(pairs)).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.value")
            .distinct()
        )
    return out[0].unionByName(out[1])


def check_domains(deals: DataFrame) -> DataFrame:
    """Stages and tiers that are not exactly one of the allowed names."""
    rows = deals.select("deal_id", "deal_stage", "contract_tier")
    pairs = F.array(
        F.when(~F.col("deal_stage").isin(*config.STAGES),
               F.struct(F.lit("deal_stage").alias("column_name"), F.col("deal_stage").alias("value"))),
        F.when(~F.col("contract_tier").isin(*config.TIERS),
               F.struct(F.lit("contract_tier").alias("column_name"), F.col("contract_tier").alias("value"))),
    )
    return rows.select("deal_id", F.explode(F.array_compact(pairs)).alias("v")) \
        .select("deal_id", "v.column_name", "v.value").distinct()


def conform_types(accounts: DataFrame) -> DataFrame:
    """Text longer than its declared length, counted in code points."""
    rows = accounts.select("lead_id", *LENGTHS)
    pairs = F.array(*[
        F.when(F.char_length(c) > limit,
               F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length")))
        for c, limit in LENGTHS.items()
    ])
    return rows.select("lead_id", F.explode(F.array_compact(pairs)).alias("v")) \
        .select("lead_id", "v.column_name", "v.length").distinct()


def check_keys(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Keys held by two or more rows, and whether those rows are identical (NULLs equal).

    Rows are counted per key on the key column alone (a hash aggregate);
    only rows of repeated keys are then de-duplicated in full, so the
    whole-row comparison never touches the unique keys.
    """
    out = []
    for table, df in ((ACCOUNTS, accounts), (DEALS, deals)):
        key = KEYS[table]
        copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        repeated = df.join(copies.select(key), key, "left_semi").distinct()
        variants = repeated.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
        out.append(
            copies.join(variants, key)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                    F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical"))
        )
    return out[0].unionByName(out[1])


def check_references(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals whose account_id matches no lead_id (a left join with hot accounts split, then a filter)."""
    known = accounts.select("lead_id").withColumn("_known", F.lit(True))
    rows = deals.select("deal_id", "account_id").distinct()
    return join_accounts_split_hot(rows, known, "_known", keys=deals, how="left") \
        .where(F.col("_known").isNull()).select("deal_id", "account_id")


def _account_reasons() -> list[tuple[Column, str]]:
    pairs = [(F.col(c).isNull(), f"null_{c}") for c in ("company_name", "industry", "employee_count", "icp_score")]
    pairs += [(_out_of_range(c, *b), f"range_{c}") for c, b in BOUNDS[ACCOUNTS].items()]
    pairs += [(F.char_length(c) > n, f"too_long_{c}") for c, n in LENGTHS.items()]
    return pairs


def _deal_reasons() -> list[tuple[Column, str]]:
    pairs = [(F.col("arr_value").isNull(), "null_arr_value")]
    pairs += [(_out_of_range(c, *b), f"range_{c}") for c, b in BOUNDS[DEALS].items()]
    pairs += [
        (~F.col("deal_stage").isin(*config.STAGES), "domain_deal_stage"),
        (~F.col("contract_tier").isin(*config.TIERS), "domain_contract_tier"),
    ]
    return pairs


def _with_duplicate_flag(rows: DataFrame, key: str) -> DataFrame:
    dup = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select(key, F.lit(True).alias("_dup"))
    return rows.join(dup, key, "left")


def judge_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct accounts, each with its sorted array of reject ``reasons``; a row is valid when the array is empty."""
    rows = _with_duplicate_flag(accounts.distinct(), "lead_id")
    return rows.withColumn("reasons", _codes(_account_reasons() + [(F.col("_dup"), "duplicate_key")])).drop("_dup")


def judge_deals(deals: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Distinct deals with their reject ``reasons``; ``valid_ids`` has the ``lead_id`` of each valid account.

    Deals whose account is missing or rejected get ``missing_account``.
    """
    good = valid_ids.select("lead_id").withColumn("_known", F.lit(True))
    rows = join_accounts_split_hot(_with_duplicate_flag(deals.distinct(), "deal_id"), good, "_known", keys=deals, how="left")
    return rows.withColumn("reasons", _codes(
        _deal_reasons() + [(F.col("_dup"), "duplicate_key"), (F.col("_known").isNull(), "missing_account")]
    )).select(*deals.columns, "reasons")


def split_valid(accounts: DataFrame, deals: DataFrame) -> dict[str, DataFrame]:
    """Distinct rows of both tables with their reject ``reasons``."""
    acc = judge_accounts(accounts)
    return {"accounts": acc, "deals": judge_deals(deals, acc.where(F.size("reasons") == 0))}


def quarantine_invalid_rows(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Every rejected distinct row with all its reasons."""
    parts = split_valid(accounts, deals)
    acc = parts["accounts"].where(F.size("reasons") > 0) \
        .select(F.lit(ACCOUNTS).alias("table_name"), F.col("lead_id").alias("row_key"), "reasons")
    dl = parts["deals"].where(F.size("reasons") > 0) \
        .select(F.lit(DEALS).alias("table_name"), F.col("deal_id").alias("row_key"), "reasons")
    return acc.unionByName(dl)


def audit_deals(accounts: DataFrame, deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Warnings for deals that break the usual business patterns, one row per deal and code."""
    d = deals.select("deal_id", "account_id", "deal_stage", "contract_tier", "arr_value",
                     "win_probability", "close_date", "created_at").distinct()
    ranges = broadcast_if_small(
        tiers.select("contract_tier", F.col("arr_min").alias("_lo"), F.col("arr_max").alias("_hi")))
    d = join_accounts_split_hot(d.join(ranges, "contract_tier", "left"), accounts, "employee_count", keys=deals, how="left")

    stage, tier, p = F.col("deal_stage"), F.col("contract_tier"), F.col("win_probability")
    prob_bad = None
    for name, (lo, hi) in config.STAGE_PROBABILITY.items():
        test = (stage == name) & ((p < lo) | (p > hi))
        prob_bad = test if prob_bad is None else prob_bad | test

    n = F.col("employee_count")
    unusual = None
    lower = None
    for bound, allowed in config.TIERS_BY_SIZE:
        in_size = (n <= bound) if bound is not None else F.lit(True)
        if lower is not None:
            in_size = in_size & (n > lower)
        test = in_size & ~tier.isin(*allowed)
        unusual = test if unusual is None else unusual | test
        lower = bound
    unusual = n.isNotNull() & tier.isin(*config.TIERS) & unusual

    arr = F.col("arr_value")
    codes = [
        ((arr < F.col("_lo")) | (arr > F.col("_hi")), "arr_outside_tier"),
        (prob_bad, "probability_outside_stage"),
        (unusual, "tier_unusual_for_size"),
        (is_closed_stage(stage) & F.col("close_date").isNull(), "closed_without_date"),
        (is_open_stage(stage) & F.col("close_date").isNotNull(), "open_with_date"),
        (F.col("close_date") < utc_date(F.col("created_at")), "close_before_creation"),
    ]
    return d.select("deal_id", F.explode(_codes(codes)).alias("warning")).distinct()


#: Figures of the two stored tables, each counted once without repeated rows.
ACCOUNT_FIGURES = {"accounts": "count(1)"}
DEAL_FIGURES = {
    "deals": "count(1)", "total_arr": "CAST(sum(arr_value) AS decimal(22,2))", "open_deals": "count_if(close_date IS NULL)"}


def fingerprint(tables: Mapping[str, object], reports: Mapping[str, DataFrame]) -> DataFrame:
    """The twelve regression figures as ``(figure, value)`` text rows.

    ``tables`` has the values of ``ACCOUNT_FIGURES`` and ``DEAL_FIGURES``, and
    ``reports`` maps ``a``, ``b``, ``c`` and ``d`` to the four report frames, of
    which ``b`` is read twice. Figures of the same report come from one
    aggregate; NULL prints as 'NULL'.
    """
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("NULL"))

    def figures(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Several figures from one pass over ``df``."""
        each = [F.struct(F.lit(name).alias("figure"), text(value).alias("value")) for name, value in values.items()]
        return df.agg(F.array(*each).alias("figures")).select(F.inline("figures"))

    count = F.count(F.lit(1))
    bracket_order = F.coalesce(F.col("deal_size_bracket"), F.lit("\uffff"))
    band_order = F.coalesce(F.col("icp_band"), F.lit("\uffff"))
    enterprise = F.when(F.col("contract_tier") == config.TOP_TIER, bracket_order)
    rates = F.transform(F.array_sort(F.collect_list(F.struct(band_order.alias("o"), F.col("win_rate_pct").alias("r")))),
                        lambda s: s.getField("r").cast("string"))
    parts = [
        expected_figures(reports["a"].sparkSession, {k: "NULL" if v is None else str(v) for k, v in tables.items()}),
        figures(reports["a"], {"query_a_rows": count}),
        figures(reports["b"], {"query_b_rows": count}),
        figures(reports["b"].limit(1), {
            "query_b_top_company": F.first("company_name"), "query_b_top_weighted_value": F.first("weighted_expansion_value")}),
        figures(reports["c"], {
            "query_c_rows": count, "query_c_enterprise_win_rate": F.min_by("win_rate_pct", enterprise)}),
        figures(reports["d"], {"query_d_rows": count, "query_d_win_rates": F.array_join(rates, ", ")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Pass or fail per figure, for every figure on either side; all failures are reported."""
    a = actual.select("figure", F.col("value").alias("actual"))
    e = expected.select("figure", F.col("value").alias("expected"))
    joined = e.join(a, "figure", "full")
    passed = F.coalesce(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                        & (F.col("expected") == F.col("actual")), F.lit(False))
    return joined.select("figure", "expected", "actual", passed.alias("passed"))


def expected_figures(spark: SparkSession, expected: Mapping[str, str]) -> DataFrame:
    """A figure table from a name-to-text mapping."""
    return spark.createDataFrame([(k, v) for k, v in expected.items()], "figure string, value string")


def measure_report_consistency(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Checks that the dashboard measures agree with the reports built from the same tables.

    One row per check: name, the measure side, the report side (as text) and
    whether they agree. Each side is a one-row aggregate, so the check costs
    a handful of small jobs and reports every disagreement.
    """
    from pipewright.operators import dashboard, measures, reports

    def pair(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select(F.col("v").cast("string").alias("measure")).crossJoin(
            right.select(F.col("v").cast("string").alias("report"))
        ).select(F.lit(name).alias("check"), "measure", "report",
                 F.col("measure").eqNullSafe(F.col("report")).alias("agrees"))

    rate = measures.overall_win_rate(deals)
    cells = reports.win_rate_elasticity(deals)
    funnel = dashboard.stage_funnel(deals)
    checks = [
        pair("won_deals", rate.select(F.col("won").alias("v")), cells.agg(F.sum("won").alias("v"))),
        pair("lost_deals", rate.select(F.col("lost").alias("v")), cells.agg(F.sum("lost").alias("v"))),
        pair("total_won_arr", measures.total_won_arr(deals).select(F.col("total_won_arr").alias("v")),
             funnel.where(F.col("deal_stage") == config.WON).agg(F.sum("arr").alias("v"))),
        pair("open_arr", measures.open_arr_total(deals).select(F.col("open_arr").alias("v")),
             funnel.where(~F.col("deal_stage").isin(config.WON, config.LOST)).agg(F.sum("arr").alias("v"))),
        pair("closed_deals_with_account",
             reports.icp_validation(accounts, deals).agg(F.sum("closed_deals").alias("v")),
             reports.win_rate_elasticity(deals.join(
                 accounts.select(F.col("lead_id").alias("account_id")).distinct(), "account_id", "left_semi"))
             .agg(F.sum("closed_deals").alias("v"))),
        pair("dated_deals", measures.avg_days_to_close(deals.join(
                 accounts.select(F.col("lead_id").alias("account_id")).distinct(), "account_id", "left_semi"))
             .select(F.col("dated_deals").alias("v")),
             dashboard.cycle_by_size(accounts, deals).agg(F.sum("dated_deals").alias("v"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
