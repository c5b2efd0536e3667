"""A learned fraud-probability model trained on reviewers' confirmed outcomes.

Labels are the last admin FAILED (1) or COMPLETED (0) per transfer.
Features are the look-back signal measurements, which by construction only
read transfers, payees and accounts dated at or before the transfer; money
loops are left out because owner resolution reads the whole user table.
Training and scoring run in Spark ML, distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.functions.money import valid_number
from transferlens.operators import signals as S
from transferlens.operators.windows import busy_keys

FEATURES = (
    "f_log_amount", "f_hour", "count_24h", "accounts_24h", "new_in_24h", "under_count", "near_limit_count",
    "prior_count", "f_spike_ratio", "f_first_time", "f_fresh_payee", "probe_count", "senders_7d", "names_by_t",
    "f_log_signup_minutes", "f_even_spacing", "f_cross_currency",
)
from transferlens.session import staged


def outcome_labels(updates: DataFrame) -> DataFrame:
    """(txn_id, label): the last admin FAILED (1) or COMPLETED (0) per transfer."""
    s = F.upper(F.trim("status_value"))
    final = updates.filter((F.col("actor") == "admin") & s.isin("FAILED", "COMPLETED")).groupBy("txn_id").agg(
        F.max(F.struct("at", "seq", "update_id", s.alias("s"))).alias("_last")
    )
    return final.select("txn_id", F.when(F.col("_last.s") == "FAILED", 1.0).otherwise(0.0).alias("label"))


def feature_table(transfers: DataFrame, recipients: DataFrame, users: DataFrame) -> DataFrame:
    """Look-back features per transfer (no status, verdict or review columns)."""
    base = S.transfer_base(transfers)
    known = S.with_recipient(base, recipients)
    df = S.with_first_time(S.with_recipient(S.with_signup(base, users), recipients), base)
    df = S.sender_frames(df, source=base)
    df = S.with_counts(df, S.accounts_table(known, busy_keys(base, ["sender_id"])), "accounts_24h")
    df = S.with_counts(df, S.impersonation_table(known), "senders_7d")
    cur = transfers.select(F.col("id").alias("txn_id"), (F.col("source_currency") != F.col("target_currency")).alias("_x"))
    df = df.join(cur, "txn_id", "left")
    amt = F.when(valid_number(F.col("source_amount")), F.col("source_amount")).otherwise(0.0)
    ratio = F.when(F.col("prior_cents") > 0, F.col("cents") * F.col("prior_count") / F.col("prior_cents")).otherwise(0.0)
    mins = F.when(F.col("minutes_since_signup") >= 0, F.col("minutes_since_signup")).otherwise(1e7)
    return df.select(
        "txn_id", "created_at",
        F.log1p(F.greatest(amt, F.lit(0.0))).alias("f_log_amount"), F.hour("created_at").cast("double").alias("f_hour"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in (
            "count_24h", "accounts_24h", "new_in_24h", "under_count", "near_limit_count", "prior_count",
            "probe_count", "senders_7d", "names_by_t")],
        ratio.cast("double").alias("f_spike_ratio"),
        F.col("first_time").cast("double").alias("f_first_time"),
        S.fresh_payee().cast("double").alias("f_fresh_payee"),
        F.log1p(F.coalesce(mins, F.lit(1e7))).alias("f_log_signup_minutes"),
        F.col("even_spacing").cast("double").alias("f_even_spacing"),
        F.coalesce(F.col("_x").cast("double"), F.lit(0.0)).alias("f_cross_currency"),
    )


def learned_fraud_classifier(
    transfers: DataFrame, recipients: DataFrame, users: DataFrame, updates: DataFrame,
    split_at: str = "2025-03-17 00:00:00", seed: int = 7,
) -> tuple[DataFrame, PipelineModel, float]:
    """Fit on labelled transfers before ``split_at``; return (scores, model, evaluation AUC)."""
    feats = feature_table(transfers, recipients, users)
    # Features are worked out once. Training passes many times over those of labelled transfers, and only over those.
    feats = staged(feats, "classifier-features")
    labelled = staged(feats.join(outcome_labels(updates), "txn_id", "inner"), "classifier-labelled")
    cut = F.lit(split_at).cast("timestamp_ntz")
    train = labelled.filter(F.col("created_at") < cut)
    test = labelled.filter(F.col("created_at") >= cut)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed),
    ])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(
        model.transform(test)
    ) if not test.isEmpty() else float("nan")
    scored = model.transform(feats).select("txn_id", vector_to_array("probability")[1].alias("fraud_probability"))
    return scored, model, auc
