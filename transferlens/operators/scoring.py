"""Verdicts: the amount fallback, typed scorer replies, decisions, tiers and plans.

A verdict is (is_fraud, fraud_type, explanation, anomaly_score,
velocity_flags, evidence). Everything here is a column expression or a
keyed aggregation, so it runs map-side where it can and never gathers a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.config import NO_FLAG, NO_FRAUD_TYPE
from transferlens.functions.money import fmt1, valid_number
from transferlens.functions.verdicts import typed_verdict

# Amount rule used when the model cannot give a verdict:
# (minimum amount, is_fraud, fraud_type, score, flags), checked top down.
FALLBACK_RULES = (
    (1000.0, True, "Account Take Over", 92.5, ("AMOUNT_SPIKE", "NEW_RECIPIENT_BURST")),
    (500.0, False, NO_FRAUD_TYPE, 68.0, ("UNUSUAL_HOURS", "AMOUNT_SPIKE")),
)
FALLBACK_DEFAULT = (False, NO_FRAUD_TYPE, 12.5, (NO_FLAG,))

# Tier actions added after the status action, per risk tier.
TIER_ACTIONS = {
    "CRITICAL": ("WALLET_FROZEN", "KYC_REVERIFICATION_DISPATCHED"),
    "HIGH": ("FLAGGED_MANUAL_REVIEW",),
    "MEDIUM": ("MONITORING_ACTIVE",),
    "LOW": ("AUTO_APPROVED",),
}


def _verdict_struct(is_fraud, fraud_type, score, flags, explanation, evidence) -> Column:
    return F.struct(
        F.lit(is_fraud).alias("is_fraud"),
        F.lit(fraud_type).alias("fraud_type"),
        F.lit(score).cast("double").alias("anomaly_score"),
        F.array(*[F.lit(f) for f in flags]).alias("velocity_flags"),
        explanation.alias("explanation"),
        evidence.alias("evidence"),
    )


def fallback_verdict(amount: Column) -> Column:
    """The amount-only verdict as a struct column. Null and NaN amounts take the lowest band."""
    amount_text = F.coalesce(F.format_string("%.2f", amount), F.lit("unknown"))
    out = None
    for floor, is_fraud, ftype, score, flags in FALLBACK_RULES:
        words = F.concat(
            F.lit("Scored by amount alone: "), amount_text,
            F.lit(f" is at least {floor:.0f}."),
        )
        v = _verdict_struct(is_fraud, ftype, score, flags, words, F.array(words))
        cond = valid_number(amount) & (amount >= floor)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    is_fraud, ftype, score, flags = FALLBACK_DEFAULT
    low_words = F.concat(F.lit("Scored by amount alone: "), amount_text, F.lit(" is below 500."))
    return out.otherwise(_verdict_struct(is_fraud, ftype, score, flags, low_words, F.array(low_words)))


def fallback_score(transfers: DataFrame) -> DataFrame:
    """Amount-based verdict for every transfer, as used when the scorer fails three times."""
    v = fallback_verdict(F.col("source_amount"))
    return transfers.select(F.col("id").alias("txn_id"), v.alias("v")).select(
        "txn_id", "v.is_fraud", "v.fraud_type", "v.anomaly_score", "v.velocity_flags",
        "v.explanation", "v.evidence",
    )


def parse_verdicts(replies: DataFrame) -> DataFrame:
    """Type each raw reply into a verdict or an error code, one row per reply."""
    return replies.select(
        "reply_id", "txn_id", "attempt", typed_verdict(F.col("reply")).alias("v")
    ).select(
        "reply_id", "txn_id", "attempt", "v.error", "v.is_fraud", "v.fraud_type",
        "v.explanation", "v.anomaly_score", "v.velocity_flags", "v.evidence",
    )


def replay_model_verdicts(replies: DataFrame, transfers: DataFrame, unasked: bool = False) -> DataFrame:
    """Each transfer's verdict: first valid reply of attempts 1-3, else the amount fallback.

    Transfers without any reply are left out, or with ``unasked`` get the fallback too.

    The choice is a grouped ``min`` over (attempt, reply_id, verdict), which
    Spark combines map-side, so a transfer with many replies never lands in
    one task as a whole group.
    """
    parsed = parse_verdicts(replies)
    usable = F.when(
        F.col("error").isNull() & F.col("attempt").between(1, 3),
        F.struct(
            "attempt", "reply_id", "is_fraud", "fraud_type", "explanation",
            "anomaly_score", "velocity_flags", "evidence",
        ),
    )
    chosen = parsed.groupBy("txn_id").agg(F.min(usable).alias("m"))
    t = transfers.select(F.col("id").alias("txn_id"), "source_amount")
    joined = t.join(chosen, "txn_id", "left" if unasked else "inner")
    fb = fallback_verdict(F.col("source_amount"))
    has = F.col("m").isNotNull()

    def pick(name: str) -> Column:
        return F.when(has, F.col(f"m.{name}")).otherwise(fb[name]).alias(name)

    return joined.select(
        "txn_id",
        F.when(has, F.lit("MODEL")).otherwise(F.lit("FALLBACK")).alias("source"),
        pick("is_fraud"), pick("fraud_type"), pick("explanation"), pick("anomaly_score"),
        pick("velocity_flags"), pick("evidence"),
    )


def decision_col(is_fraud: Column, score: Column) -> Column:
    """FAILED for fraud, SUSPICIOUS at a score of 50 or more, else FUNDED; NaN and null count low."""
    return (
        F.when(F.coalesce(is_fraud, F.lit(False)), F.lit("FAILED"))
        .when(valid_number(score) & (score >= 50), F.lit("SUSPICIOUS"))
        .otherwise(F.lit("FUNDED"))
    )


def risk_tier_col(score: Column) -> Column:
    """CRITICAL at 85 or more, HIGH at 65, MEDIUM at 50, else LOW; NaN and null are LOW."""
    ok = valid_number(score)
    return (
        F.when(ok & (score >= 85), F.lit("CRITICAL"))
        .when(ok & (score >= 65), F.lit("HIGH"))
        .when(ok & (score >= 50), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def actions_col(decision: Column, tier: Column) -> Column:
    """The remediation actions a decision and tier call for, status action first."""
    tier_part = F.when(tier == "CRITICAL", F.array(*[F.lit(a) for a in TIER_ACTIONS["CRITICAL"]]))
    for name in ("HIGH", "MEDIUM", "LOW"):
        tier_part = tier_part.when(tier == name, F.array(*[F.lit(a) for a in TIER_ACTIONS[name]]))
    return F.concat(F.array(F.concat(F.lit("TXN_STATUS_SET:"), decision)), tier_part.otherwise(F.array().cast("array<string>")))


def freeze_reason_col(fraud_type: Column, score: Column) -> Column:
    """Reason text stored with an automatic freeze."""
    return F.concat(F.lit("Auto-frozen: "), fraud_type, F.lit(" detected (score: "), fmt1(score), F.lit(")"))


def decide(verdicts: DataFrame) -> DataFrame:
    """Add the transfer decision to each verdict."""
    return verdicts.select(
        "txn_id", "is_fraud", "anomaly_score",
        decision_col(F.col("is_fraud"), F.col("anomaly_score")).alias("decision"),
    )


def risk_tier(verdicts: DataFrame) -> DataFrame:
    """Add the risk tier of each verdict's score."""
    return verdicts.select("txn_id", "anomaly_score", risk_tier_col(F.col("anomaly_score")).alias("risk_tier"))


def with_outcome(verdicts: DataFrame) -> DataFrame:
    """Verdict columns plus decision, risk_tier, remediation actions and freeze reason."""
    d = decision_col(F.col("is_fraud"), F.col("anomaly_score"))
    t = risk_tier_col(F.col("anomaly_score"))
    return (
        verdicts.withColumn("decision", d)
        .withColumn("risk_tier", t)
        .withColumn("actions", actions_col(F.col("decision"), F.col("risk_tier")))
        .withColumn(
            "freeze_reason",
            F.when(F.col("risk_tier") == "CRITICAL", freeze_reason_col(F.col("fraud_type"), F.col("anomaly_score"))),
        )
    )


def plan_remediation(verdicts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Remediation plan per verdict: actions in order and, for CRITICAL, the freeze reason."""
    t = transfers.select(F.col("id").alias("txn_id"), "sender_id")
    return with_outcome(verdicts).join(t, "txn_id", "left").select(
        "txn_id", "sender_id", "decision", "risk_tier", "actions", "freeze_reason"
    )
