"""Monitoring reports: daily volumes, outcome summaries, sender profiles and sketches.

All of them are grouped aggregations, which Spark combines map-side before
the shuffle, so a hot sender or corridor only sends partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens.functions.money import cents
from transferlens.functions.text import account_number_key
from transferlens.operators.scoring import risk_tier_col


def corridor_daily_volume(transfers: DataFrame) -> DataFrame:
    """Per day, corridor and status: count and money moved in whole cents."""
    return transfers.groupBy(
        F.to_date("created_at").alias("day"), "source_currency", "target_currency", "status"
    ).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum(cents(F.col("source_amount"))).alias("source_cents"),
        F.sum(cents(F.col("fee"))).alias("fee_cents"),
        F.sum(cents(F.col("target_amount"))).alias("target_cents"),
    )


def decision_daily_summary(log: DataFrame) -> DataFrame:
    """Per analysis day, decision and tier: analyses, distinct transfers, fraud count, mean score."""
    score_ok = F.when(~F.isnan("anomaly_score"), F.col("anomaly_score"))
    return log.groupBy(
        F.to_date("analyzed_at").alias("day"), "decision", risk_tier_col(F.col("anomaly_score")).alias("risk_tier")
    ).agg(
        F.count(F.lit(1)).alias("analyses"),
        F.count_distinct("txn_id").alias("transfers"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
        F.avg(score_ok).alias("mean_score"),
    )


def sender_risk_profile(transfers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per sender: activity, money in cents and the rule verdicts over all their transfers."""
    v = verdicts.select("txn_id", "is_fraud", "anomaly_score", "fraud_type")
    t = transfers.select(F.col("id").alias("txn_id"), "sender_id", "recipient_id", "source_amount", "created_at")
    j = t.join(v, "txn_id", "left")
    base = j.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count_distinct("recipient_id").alias("n_recipients"),
        F.sum(cents(F.col("source_amount"))).alias("total_cents"),
        F.count_if(F.col("is_fraud")).alias("n_fraud"),
        F.max("anomaly_score").alias("max_score"),
        F.max("created_at").alias("last_transfer_at"),
    )
    types = (
        j.filter(F.col("fraud_type").isNotNull() & (F.col("fraud_type") != "None"))
        .groupBy("sender_id", "fraud_type").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("sender_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("fraud_type"))).alias("_top"))
        .select("sender_id", F.col("_top.fraud_type").alias("top_fraud_type"))
    )
    return base.join(types, "sender_id", "left").select(
        "sender_id", "n_transfers", "n_recipients", "total_cents", "n_fraud", "max_score", "top_fraud_type",
        "last_transfer_at",
    )


def approx_account_fan_in(transfers: DataFrame, recipients: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per paid account: estimated distinct senders and the exact transfer count.

    The sketches are short lists until an account has many senders, so the
    many accounts with few cost little; the standard error is below 1 %.
    """
    r = recipients.select(
        F.col("id").alias("recipient_id"), "bank_name", account_number_key(F.col("account_number")).alias("account_number")
    )
    j = transfers.select("sender_id", "recipient_id").join(r, "recipient_id", "inner")
    return j.groupBy("bank_name", "account_number").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sender_id", log_registers)).cast("double").alias("est_senders"),
        F.count(F.lit(1)).alias("est_transfers"),
    )


def approx_amount_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per corridor: exact count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across partitions; its rank error is at most 1/accuracy of n.
    """
    ok = transfers.filter(~F.isnan("source_amount") & F.col("source_amount").isNotNull())
    q = ok.groupBy("source_currency", "target_currency").agg(
        F.percentile_approx("source_amount", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    n = transfers.groupBy("source_currency", "target_currency").agg(F.count(F.lit(1)).alias("n"))
    return n.join(q, ["source_currency", "target_currency"], "left").select(
        "source_currency", "target_currency", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_daily_active_senders(transfers: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day: exact transfer count and estimated distinct senders and payees."""
    return transfers.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("est_senders"),
        F.approx_count_distinct("recipient_id", rsd).cast("double").alias("est_recipients"),
    )


def corridor_pricing_drift(priced: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per day and stored corridor: transfers whose stored price differs from a reprice at current rates.

    ``priced`` is the output of ``price_transfers``. Differences are summed
    in whole cents so the report does not depend on partitioning.
    """
    t = transfers.select(
        F.col("id").alias("txn_id"), F.to_date("created_at").alias("day"), F.col("source_currency").alias("stored_source"),
        F.col("target_currency").alias("stored_target"), F.col("fee").alias("stored_fee"),
        F.col("target_amount").alias("stored_target_amount"),
    )
    p = priced.select("txn_id", "fee", "target_amount", "matches_stored")
    j = t.join(p, "txn_id", "left")
    fee_diff = F.abs(cents(F.col("fee")) - cents(F.col("stored_fee")))
    return j.groupBy("day", F.col("stored_source").alias("source_currency"), F.col("stored_target").alias("target_currency")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count_if(F.col("matches_stored").isNull()).alias("unpriced"),
        F.count_if(~F.col("matches_stored")).alias("drifted"),
        F.coalesce(F.sum(F.when(~F.col("matches_stored"), fee_diff)), F.lit(0)).cast("long").alias("fee_drift_cents"),
    )


def weekly_signal_counts(signals: DataFrame) -> DataFrame:
    """Per sender and week (Monday start): transfers and how many hit each of the twelve signals."""
    hits = [c for c in signals.columns if c.startswith("hit_")]
    return signals.groupBy("sender_id", F.date_trunc("week", F.col("created_at")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        *[F.count_if(F.col(c)).alias(c[4:] + "_hits") for c in hits],
    )
