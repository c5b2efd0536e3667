"""Investigation: the case view, stock investigator questions and analyst SQL.

Stock questions take ``as_of`` instead of reading the clock, so they are
reproducible. Top-k questions use ``orderBy().limit()``, which Spark runs as
a per-partition top-k merged at the end (no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.functions.money import valid_number
from transferlens.operators.lookups import ranked
from transferlens.operators.scoring import risk_tier_col

PRIORITY_ORDER = ("URGENT", "HIGH", "NORMAL")


def _ts(s: str):
    return F.lit(s).cast("timestamp_ntz")


def _names(users: DataFrame, key: str, name: str) -> DataFrame:
    return users.select(F.col("id").alias(key), F.col("full_name").alias(name))


def case_view(transfers: DataFrame, users: DataFrame, recipients: DataFrame, log: DataFrame, freezes: DataFrame) -> DataFrame:
    """One row per transfer with both parties, its latest analysis and tier, and the sender's latest freeze.

    Each log is first reduced to its latest row per key (a grouped max), so
    no join multiplies transfers.
    """
    latest = log.groupBy("txn_id").agg(
        F.max(F.struct("analyzed_at", "id", "is_fraud", "anomaly_score", "decision")).alias("_a")
    )
    freeze = freezes.groupBy(F.col("user_id").alias("sender_id")).agg(
        F.max(F.struct("frozen_at", "analysis_id", "status")).alias("_f")
    )
    t = transfers.select(F.col("id").alias("txn_id"), "reference_number", "sender_id", "recipient_id")
    r = recipients.select(F.col("id").alias("recipient_id"), F.col("name").alias("recipient_name"))
    j = (
        t.join(_names(users, "sender_id", "sender_name"), "sender_id", "left")
        .join(r, "recipient_id", "left")
        .join(latest, "txn_id", "left")
        .join(freeze, "sender_id", "left")
    )
    return j.select(
        "txn_id", "reference_number", "sender_name", "recipient_name", F.col("_a.id").alias("analysis_id"),
        F.col("_a.is_fraud").alias("is_fraud"), F.col("_a.anomaly_score").alias("anomaly_score"),
        F.col("_a.decision").alias("decision"),
        F.when(F.col("_a").isNotNull(), risk_tier_col(F.col("_a.anomaly_score"))).alias("risk_tier"),
        F.col("_f.status").alias("freeze_status"),
    )


def recent_high_scores(transfers: DataFrame, users: DataFrame, as_of: str, hours: int = 24, score: float = 80.0) -> DataFrame:
    """Transfers of the last ``hours`` scoring strictly above ``score``, newest first."""
    end = _ts(as_of)
    t = transfers.filter(
        (F.col("created_at") > end - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("created_at") <= end)
        & valid_number(F.col("anomaly_score")) & (F.col("anomaly_score") > score)
    )
    j = t.join(_names(users, "sender_id", "sender_name"), "sender_id", "left").select(
        F.col("id").alias("txn_id"), "reference_number", "sender_name", "anomaly_score", "status", "created_at"
    )
    return ranked(j, [F.col("created_at").desc(), F.col("txn_id").desc()]).select(
        "rank", "txn_id", "reference_number", "sender_name", "anomaly_score", "status", "created_at"
    )


def frozen_wallets(users: DataFrame, cmds: DataFrame, freezes: DataFrame) -> DataFrame:
    """Wallets frozen now with the reason of their latest freeze (a command wins a tie)."""
    c = cmds.filter(F.col("command") == "WALLET_FREEZE").dropDuplicates(["command_id"]).select(
        "user_id", F.col("at").alias("t"), F.lit(1).alias("_pri"), F.col("command_id").alias("_id"), "reason"
    )
    f = freezes.select("user_id", F.col("frozen_at").alias("t"), F.lit(0).alias("_pri"), F.col("analysis_id").alias("_id"), "reason")
    ev = c.unionByName(f).groupBy("user_id").agg(F.max(F.struct("t", "_pri", "_id", "reason")).alias("_e"))
    fz = users.filter(F.col("wallet_frozen") == "FROZEN").select(F.col("id").alias("user_id"), "full_name", "kyc_status")
    return fz.join(ev, "user_id", "left").select(
        "user_id", "full_name", "kyc_status", F.col("_e.reason").alias("latest_reason"), F.col("_e.t").alias("latest_freeze_at")
    )


def repeat_offenders(log: DataFrame, users: DataFrame) -> DataFrame:
    """Senders judged fraudulent on more than one distinct transfer."""
    g = log.filter(F.col("is_fraud")).groupBy("sender_id").agg(
        F.count_distinct("txn_id").alias("fraud_count"), F.max("analyzed_at").alias("last_flagged_at")
    ).filter(F.col("fraud_count") > 1)
    return g.join(_names(users, "sender_id", "full_name"), "sender_id", "left").select(
        "sender_id", "full_name", "fraud_count", "last_flagged_at"
    )


def reverification_by_priority(queue: DataFrame, users: DataFrame) -> DataFrame:
    """Re-verification entries by urgency (URGENT, HIGH, NORMAL), then oldest first."""
    pri = F.when(F.col("priority") == "URGENT", 0).when(F.col("priority") == "HIGH", 1).otherwise(2)
    j = queue.join(_names(users, "user_id", "full_name"), "user_id", "left").withColumn("_p", pri)
    return ranked(j, [F.col("_p"), F.col("queued_at"), F.col("source"), F.col("source_id")]).select(
        "rank", "source", "source_id", "user_id", "full_name", "priority", "status", "queued_at"
    )


def top_scores_this_week(transfers: DataFrame, users: DataFrame, as_of: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring transfers since Monday 00:00 of ``as_of``'s week."""
    end = _ts(as_of)
    start = F.date_trunc("week", end).cast("timestamp_ntz")
    t = transfers.filter(
        (F.col("created_at") >= start) & (F.col("created_at") <= end) & valid_number(F.col("anomaly_score"))
    )
    top = t.orderBy(F.col("anomaly_score").desc(), F.col("id").desc()).limit(k)
    j = top.join(_names(users, "sender_id", "sender_name"), "sender_id", "left")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("anomaly_score").desc(), F.col("id").desc())
    return j.select(
        F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("txn_id"), "sender_name",
        "anomaly_score", "status", "created_at",
    )


def recent_remediations(actions: DataFrame, users: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Remediation actions of the last ``days`` days, newest first."""
    end = _ts(as_of)
    a = actions.filter((F.col("executed_at") > end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("executed_at") <= end))
    j = a.join(_names(users, "sender_id", "sender_name"), "sender_id", "left").select(
        "analysis_id", "txn_id", "sender_name", "action_type", "risk_tier", "executed_at"
    )
    return ranked(j, [F.col("executed_at").desc(), F.col("analysis_id").desc()]).select(
        "rank", "analysis_id", "txn_id", "sender_name", "action_type", "risk_tier", "executed_at"
    )


def recent_analyses(log: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` most recent analyses, newest first (ties by higher id)."""
    from pyspark.sql import Window

    top = log.orderBy(F.col("analyzed_at").desc(), F.col("id").desc()).limit(limit)
    w = Window.orderBy(F.col("analyzed_at").desc(), F.col("id").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "txn_id", "is_fraud", "fraud_type", "anomaly_score",
        "decision", "analyzed_at",
    )


def high_risk_cases(log: DataFrame) -> DataFrame:
    """Analyses scoring 80 or more, judged fraud, or in the CRITICAL tier."""
    tier = risk_tier_col(F.col("anomaly_score"))
    keep = (valid_number(F.col("anomaly_score")) & (F.col("anomaly_score") >= 80)) | F.coalesce(F.col("is_fraud"), F.lit(False)) | (tier == "CRITICAL")
    return log.filter(keep).select("id", "txn_id", "sender_id", "is_fraud", "anomaly_score", tier.alias("risk_tier"), "analyzed_at")


def investigate(spark: SparkSession, views: dict[str, DataFrame], sql: str, limit: int = 100, args: dict | None = None) -> DataFrame:
    """Run an analyst's Spark SQL over the service tables and the case view, capped at ``limit`` rows.

    The tables are registered as temporary views under their own names; the
    statement is planned by Catalyst like any other query. This is not a
    security boundary: the caller chooses who may run it.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {}).limit(limit)


# A stock question for investigators: senders whose transfers were most often judged fraud.
DEFAULT_INVESTIGATION = """
SELECT c.sender_name, count(*) AS fraud_cases, max(c.anomaly_score) AS top_score
FROM case_view c
WHERE c.is_fraud
GROUP BY c.sender_name
ORDER BY fraud_cases DESC, top_score DESC, c.sender_name
"""
