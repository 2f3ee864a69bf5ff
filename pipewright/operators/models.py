"""Learned views of the pipeline: score calibration and deal win propensity.

Both train with Spark ML on distributed data. The calibration first reduces
the closed deals to one weighted point per distinct fit score (a bounded
set), then fits a weighted isotonic regression: with weight = closed deals
and label = won/closed it minimises the same squared error as a fit on the
individual deals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.dates import utc_date
from pipewright.functions.labels import is_closed_stage, is_open_stage, is_won
from pipewright.functions.text import industry_key
from pipewright.operators.common import distinct_deals, join_accounts_split_hot, with_account

HOLDOUT_MODULUS = 5
# Slots that industries and tiers are hashed into.
TEXT_FEATURES = 1024


def score_points(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Closed and won deal counts per distinct account fit score."""
    closed = distinct_deals(deals, "account_id", "deal_stage").where(is_closed_stage(F.col("deal_stage")))
    per_account = closed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(is_won(F.col("deal_stage"))).alias("w"))
    joined = with_account(per_account, accounts, "icp_score").where(F.col("icp_score").isNotNull())
    return joined.groupBy("icp_score").agg(F.sum("c").alias("closed_deals"), F.sum("w").alias("won"))


def icp_score_calibration(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Non-decreasing least-squares win probability per distinct fit score."""
    points = score_points(accounts, deals).select(
        "icp_score", F.col("closed_deals").cast("bigint"), F.col("won").cast("bigint"),
        F.col("icp_score").cast("double").alias("x"),
        (F.col("won") / F.col("closed_deals")).cast("double").alias("y"),
        F.col("closed_deals").cast("double").alias("wt"),
    ).persist()  # one row per score, read by the fit and by the prediction
    model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="wt", isotonic=True).fit(points)
    fitted = model.transform(points)
    return fitted.select(
        F.col("icp_score").cast("decimal(5,2)"), "closed_deals", "won",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("calibrated_win_rate"),
    )


def _features(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Deal rows joined to their account, with the model's input columns."""
    d = distinct_deals(deals, "account_id", "deal_stage", "contract_tier", "arr_value", "created_at")
    joined = join_accounts_split_hot(d, accounts, "icp_score", "employee_count", "industry", keys=deals)
    return joined.select(
        "deal_id", "deal_stage",
        F.coalesce(F.col("icp_score").cast("double"), F.lit(50.0)).alias("f_score"),
        F.col("icp_score").isNull().cast("double").alias("f_score_missing"),
        F.log1p(F.greatest(F.coalesce(F.col("employee_count"), F.lit(0)), F.lit(0)).cast("double")).alias("f_size"),
        F.log1p(F.greatest(F.coalesce(F.col("arr_value"), F.lit(0)), F.lit(0)).cast("double")).alias("f_arr"),
        F.month(utc_date(F.col("created_at"))).cast("double").alias("f_month"),
        F.coalesce(industry_key(F.col("industry")), F.lit("(unknown)")).alias("c_industry"),
        F.col("contract_tier").alias("c_tier"),
    )


def win_propensity_model(train: DataFrame) -> Pipeline:
    stages = [
        # Industries are free text; hashing keeps the model's width fixed and their names off the Spark driver.
        FeatureHasher(inputCols=["c_industry", "c_tier"], outputCol="texts", numFeatures=TEXT_FEATURES),
        VectorAssembler(inputCols=["f_score", "f_score_missing", "f_size", "f_arr", "f_month", "texts"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30, tol=1e-5),
    ]
    return Pipeline(stages=stages)


def split_closed(accounts: DataFrame, deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out closed deals (held out: ``deal_id mod 5 = 0``), labelled won = 1."""
    feats = _features(accounts, deals).where(is_closed_stage(F.col("deal_stage"))) \
        .withColumn("label", is_won(F.col("deal_stage")).cast("double"))
    held = (F.col("deal_id") % HOLDOUT_MODULUS) == 0
    return feats.where(~held), feats.where(held)


def score_with(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("win_propensity", vector_to_array("probability")[1])


def win_propensity_scores(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Chance that each open deal (with an account) is won, learned from closed deals.

    The feature rows of all deals are built once and checkpointed to the
    shared checkpoint folder; training (several passes) and scoring both read
    that copy, and a lost executor does not force the join to be redone.
    """
    from pipewright.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(deals.sparkSession)
    feats = _features(accounts, deals).checkpoint(eager=True)
    closed = feats.where(is_closed_stage(F.col("deal_stage"))) \
        .withColumn("label", is_won(F.col("deal_stage")).cast("double"))
    train = closed.where((F.col("deal_id") % HOLDOUT_MODULUS) != 0)
    model = win_propensity_model(train).fit(train)
    open_rows = feats.where(is_open_stage(F.col("deal_stage")))
    return score_with(model, open_rows).select("deal_id", F.col("win_propensity").cast("double"))
