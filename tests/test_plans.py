"""Physical-plan properties: scans prune and push down, reports stay in the JVM, the queue limits first."""

from __future__ import annotations

import os

from pipewright import sources
from pipewright.operators import measures, quality, reports
from tests.conftest import data_root


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return (sources.accounts(spark, folder), sources.deals(spark, folder), sources.contract_tiers(spark, folder))


def test_reports_run_without_python(spark):
    a, d, t = _tables(spark)
    for df in (reports.velocity_report(a, d), reports.expansion_queue(a, d, t), reports.win_rate_elasticity(d),
               reports.icp_validation(a, d)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    a, d, _ = _tables(spark)
    plan = _plan(reports.closed_velocity(a, d))
    assert "PushedFilters: [IsNotNull(close_date)" in plan
    assert "ReadSchema: struct<deal_id:bigint,account_id:bigint,deal_stage:string,arr_value:decimal(12,2)," \
           "close_date:date,created_at:timestamp>" in plan
    assert "ReadSchema: struct<lead_id:bigint,employee_count:int>" in plan


def test_expansion_queue_limits_before_ranking(spark):
    a, d, t = _tables(spark)
    plan = _plan(reports.expansion_queue(a, d, t))
    tree = plan.split("\n\n")[0]
    # The window (rank) sits above the bounded top-k, so it ranks at most ``limit`` rows.
    assert "TakeOrderedAndProject" in tree
    assert tree.index("Window") < tree.index("TakeOrderedAndProject")


def test_results_ignore_partitioning(spark):
    a, d, t = _tables(spark)
    base = sorted(map(tuple, reports.win_rate_elasticity(d).collect()), key=repr)
    spread = sorted(map(tuple, reports.win_rate_elasticity(d.repartition(13)).collect()), key=repr)
    assert base == spread
    q1 = sorted(map(tuple, reports.expansion_queue(a, d, t).collect()), key=repr)
    q2 = sorted(map(tuple, reports.expansion_queue(a.repartition(5), d.repartition(17), t).collect()), key=repr)
    assert q1 == q2


def test_hot_account_is_split_across_tasks(spark):
    """One account holding a third of all deals: the deal-to-account join is split by skew handling."""
    from pyspark.sql import functions as F

    a, d, t = _tables(spark)
    hot = d.withColumn("account_id", F.when(F.col("deal_id") % 3 == 0, F.lit(7)).otherwise(F.col("account_id")))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = quality.audit_deals(a, hot, t)
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_accounts_are_dealt_into_parts(spark):
    """With a hot account forced, its deals are dealt into parts; results are unchanged."""
    from pyspark.sql import functions as F

    from pipewright.operators.common import join_accounts_split_hot, with_account

    a, d, _ = _tables(spark)
    hot = d.withColumn("account_id", F.when(F.col("deal_id") % 3 == 0, F.lit(7)).otherwise(F.col("account_id"))) \
        .select("deal_id", "account_id", "deal_stage").distinct()
    split = join_accounts_split_hot(hot, a, "employee_count", keys=hot, how="left", max_hot=100, min_rows=100)
    plain = with_account(hot, a, "employee_count", how="left")
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    sizes = [r["count"] for r in hot.where("account_id = 7").groupBy(F.pmod(F.xxhash64("deal_id"), F.lit(256))).count().collect()]
    assert len(sizes) > 200 and max(sizes) < sum(sizes) / 50


def _scans(df) -> list[str]:
    """The columns each scan of the deals reads, without adaptive execution's copies of the plan."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return [block for block in plan.split("\n\n") if "commercial_deals" in block and "ReadSchema" in block]


def test_references_read_deals_twice_and_once_by_account_alone(spark):
    a, d, _ = _tables(spark)
    scans = _scans(quality.check_references(a, d))
    assert len({s.split("ReadSchema")[1] for s in scans}) == 2
    assert any(s.rstrip().endswith("struct<account_id:bigint>") for s in scans)


def test_measures_read_only_their_columns(spark):
    _, d, _ = _tables(spark)
    (scan,) = _scans(measures.total_won_arr(d))
    assert "struct<deal_id:bigint,deal_stage:string,arr_value:decimal(12,2)>" in scan
    assert "EqualTo(deal_stage,Closed Won)" in scan
