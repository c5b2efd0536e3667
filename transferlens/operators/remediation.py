"""Outcomes of screening: logs, archives, remediation and the freeze and re-verification logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.functions.money import fmt1, valid_number
from transferlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, iso_text, micros
from transferlens.operators.scoring import actions_col, decision_col, freeze_reason_col, risk_tier_col
from transferlens.operators.windows import running_latest

FREEZE_HOURS = 72


JSON_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def json_character(c: Column) -> Column:
    """One character as it stands in JSON text of ASCII only."""
    short = F.coalesce(*(F.when(c == k, F.lit(v)) for k, v in JSON_ESCAPES.items()))
    units = F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1")
    return F.coalesce(short, F.when(c.rlike("^[ -~]$"), c), units)


def json_list_text(arr: Column) -> Column:
    """A string list as JSON array text with ', ' between items: '["A", "B"]'.

    Everything outside printable ASCII is written as an escape: the short ones
    where JSON has them, else \\u and four digits for each UTF-16 unit.
    """
    item = lambda x: F.concat(F.lit('"'), F.when(x.rlike(r"^[ !#-\[\]-~]*$"), x).otherwise(F.array_join(F.transform(F.split(x, ""), json_character), "")), F.lit('"'))
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(arr, item), ", "), F.lit("]")))


def analysis_log_rows(verdicts: DataFrame, transfers: DataFrame | None = None) -> DataFrame:
    """One log row per verdict: transfer keys, verdict, decision and analysis time.

    Without ``transfers``, the verdicts carry the keys and the amount themselves.
    """
    if transfers is not None:
        t = transfers.select(F.col("id").alias("txn_id"), "reference_number", "sender_id", "recipient_id", "source_amount")
        verdicts = verdicts.join(t, "txn_id", "inner")
    return verdicts.select(
        "txn_id", "reference_number", "sender_id", "recipient_id", "source_amount", "is_fraud", "fraud_type",
        "explanation", "anomaly_score", "velocity_flags", "evidence",
        decision_col(F.col("is_fraud"), F.col("anomaly_score")).alias("decision"), "analyzed_at",
    )


def archive_rows(verdicts: DataFrame, transfers: DataFrame) -> DataFrame:
    """One archive row per verdict: the whole transfer as it stood before the decision, lists as JSON text."""
    t = transfers.withColumnRenamed("id", "txn_id").drop("anomaly_score", "velocity_flags", "fraud_explanation", "fraud_evidence")
    j = verdicts.join(t, "txn_id", "inner")
    return j.select(
        "txn_id", "reference_number", "sender_id", "recipient_id", "source_currency", "target_currency",
        "source_amount", "target_amount", "exchange_rate", "fee", "status", "created_at", "updated_at", "is_fraud", "fraud_type",
        "explanation", "anomaly_score", json_list_text(F.col("velocity_flags")).alias("velocity_flags"),
        json_list_text(F.col("evidence")).alias("evidence"),
        decision_col(F.col("is_fraud"), F.col("anomaly_score")).alias("decision"), "analyzed_at",
    )


def remediation_log(log: DataFrame) -> DataFrame:
    """One audit row per analysis, low risk included, with the actions its decision and tier call for."""
    tier = risk_tier_col(F.col("anomaly_score"))
    return log.select(
        F.col("id").alias("analysis_id"), "txn_id", "reference_number", "sender_id",
        F.concat(F.lit("REMEDIATION_"), tier).alias("action_type"), tier.alias("risk_tier"), "anomaly_score",
        "fraud_type",
        F.struct(
            F.col("decision").alias("decision"), actions_col(F.col("decision"), tier).alias("actions_taken"),
            F.col("velocity_flags").alias("velocity_flags"), F.col("evidence").alias("evidence"),
        ).alias("details"),
        F.lit("EXECUTED").alias("status"), F.col("analyzed_at").alias("executed_at"),
    )


def _next_event(entries: DataFrame, events: DataFrame, at_col: str, inclusive: bool) -> DataFrame:
    """Add ``_next``: the time of the user's first event at (or strictly after) the entry's time.

    Entries and events are merged on the user and scanned newest-first with a
    bucketed running maximum, so a user's history is never one task's group.
    """
    e = entries.withColumn("_k", F.lit(1 if inclusive else 0))
    v = events.select("user_id", F.col("at").alias(at_col), F.lit(0 if inclusive else 1).alias("_k"), F.lit(True).alias("_event"))
    cols = [c for c in e.columns]
    for c in cols:
        if c not in v.columns:
            v = v.withColumn(c, F.lit(None).cast(e.schema[c].dataType))
    e = e.withColumn("_event", F.lit(False))
    u = e.unionByName(v.select(*e.columns))
    u = u.withColumn("_neg", -micros(F.col(at_col)))
    value = F.when(F.col("_event"), F.struct(F.col("_neg").alias("n"), F.col(at_col).alias("t")))
    bucket = F.floor(F.col("_neg") / F.lit(MICROS_PER_DAY)).cast("long")
    scanned = running_latest(u, "user_id", ["_neg", "_k"], value, bucket, name="_nx")
    return scanned.filter(~F.col("_event")).withColumn("_next", F.col("_nx.t")).drop("_nx", "_neg", "_k", "_event")


def freeze_log(log: DataFrame, cmds: DataFrame, as_of: str) -> DataFrame:
    """A 72-hour freeze per critical analysis; REVERSED by an unfreeze inside it, else EXPIRED or ACTIVE."""
    crit = log.filter(valid_number(F.col("anomaly_score")) & (F.col("anomaly_score") >= 85)).select(
        F.col("id").alias("analysis_id"), F.col("sender_id").alias("user_id"), "txn_id",
        freeze_reason_col(F.col("fraud_type"), F.col("anomaly_score")).alias("reason"), "fraud_type", "anomaly_score",
        F.col("analyzed_at").alias("frozen_at"),
    )
    unfreezes = cmds.filter(F.col("command") == "WALLET_UNFREEZE").dropDuplicates(["command_id"]).filter(F.col("user_id").isNotNull())
    j = _next_event(crit, unfreezes, "frozen_at", inclusive=True)
    expires = F.col("frozen_at") + F.expr(f"INTERVAL {FREEZE_HOURS} HOURS")
    j = j.withColumn("expires_at", expires)
    un = F.when(F.col("_next") < F.col("expires_at"), F.col("_next"))
    j = j.withColumn("unfrozen_at", un)
    return j.select(
        "analysis_id", "user_id", "txn_id", "reason", "fraud_type", "anomaly_score", "frozen_at",
        F.lit(FREEZE_HOURS).alias("freeze_duration_hours"), "expires_at", "unfrozen_at",
        F.when(F.col("unfrozen_at").isNotNull(), F.lit("admin")).alias("unfrozen_by"),
        F.when(F.col("unfrozen_at").isNotNull(), F.lit("REVERSED"))
        .when(F.col("expires_at") <= F.lit(as_of).cast("timestamp_ntz"), F.lit("EXPIRED"))
        .otherwise(F.lit("ACTIVE")).alias("status"),
    )


def reverification_queue(log: DataFrame, cmds: DataFrame, as_of: str) -> DataFrame:
    """Re-verification entries from critical verdicts and resets, with priority and resubmission."""
    verdicts = log.filter(valid_number(F.col("anomaly_score")) & (F.col("anomaly_score") >= 85)).select(
        F.lit("VERDICT").alias("source"), F.col("id").alias("source_id"), F.col("sender_id").alias("user_id"),
        "anomaly_score", F.col("analyzed_at").alias("queued_at"),
    )
    resets = cmds.filter((F.col("command") == "KYC_RESET") & F.col("user_id").isNotNull()).dropDuplicates(["command_id"]).select(
        F.lit("RESET").alias("source"), F.col("command_id").alias("source_id"), "user_id",
        F.lit(None).cast("double").alias("anomaly_score"), F.col("at").alias("queued_at"),
    )
    entries = verdicts.unionByName(resets)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    submits = cmds.filter((F.col("command") == "KYC_SUBMIT") & F.col("user_id").isNotNull() & (F.col("at") <= cutoff)).dropDuplicates(["command_id"])
    j = _next_event(entries, submits, "queued_at", inclusive=False)
    s = F.col("anomaly_score")
    ok = valid_number(s)
    return j.select(
        "source", "source_id", "user_id", "anomaly_score",
        F.when(ok & (s >= 95), "URGENT").when(ok & (s >= 85), "HIGH").otherwise("NORMAL").alias("priority"),
        "queued_at", F.col("_next").alias("processed_at"),
        F.when(F.col("_next").isNotNull(), "PROCESSED").otherwise("PENDING").alias("status"),
    )


def remediation_apply(plans: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry critical plans into account state.

    For each sender, the first critical plan in txn_id order freezes the
    wallet unless it is frozen already; every later freeze is refused; every
    critical plan resets the identity check. Returns (per-sender summary,
    new users snapshot, refused freezes).
    """
    crit = plans.filter(F.col("risk_tier") == "CRITICAL")
    u = users.select(F.col("id").alias("user_id"), F.coalesce("wallet_frozen", F.lit("ACTIVE")).alias("_wallet"))
    per = crit.groupBy(F.col("sender_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("critical_plans"), F.min("txn_id").alias("_first_txn")
    ).join(u, "user_id", "inner")
    first_freezes = F.when(F.col("_wallet") != "FROZEN", 1).otherwise(0)
    summary = per.select(
        "user_id", "critical_plans", (F.col("critical_plans") - first_freezes).cast("long").alias("refused_freezes"),
        F.lit("FROZEN").alias("wallet_frozen"), F.lit("PENDING_SUBMISSION").alias("kyc_status"),
        F.lit(None).cast("string").alias("kyc_document_type"),
    )
    refused = crit.join(per.select(F.col("user_id").alias("sender_id"), "_first_txn", "_wallet"), "sender_id", "inner").filter(
        (F.col("txn_id") != F.col("_first_txn")) | (F.col("_wallet") == "FROZEN")
    ).select("txn_id", "sender_id", F.lit("WALLET_FROZEN").alias("action"), F.lit("ALREADY_FROZEN").alias("error"))
    hit = per.select(F.col("user_id").alias("id"), F.lit(True).alias("_hit"))
    j = users.join(hit, "id", "left")
    h = F.col("_hit").isNotNull()
    snapshot = j.select(
        "id", "email", "full_name", "role",
        F.when(h, F.lit("PENDING_SUBMISSION")).otherwise(F.col("kyc_status")).alias("kyc_status"),
        F.when(h, F.lit(None)).otherwise(F.col("kyc_document_type")).alias("kyc_document_type"),
        F.when(h, F.lit(None)).otherwise(F.col("kyc_document_number")).alias("kyc_document_number"),
        "wallet_balance",
        F.when(h, F.lit("FROZEN")).otherwise(F.col("wallet_frozen")).alias("wallet_frozen"),
        "base_currency", "created_at", "updated_at",
    )
    return summary, snapshot, refused


def apply_verdicts_to_transfers(transfers: DataFrame, decided: DataFrame, at: Column | None = None) -> DataFrame:
    """Set each decided transfer's status and verdict columns (lists as JSON text)."""
    d = decided.select(
        F.col("txn_id").alias("id"), F.col("decision").alias("_d"), F.col("anomaly_score").alias("_s"),
        json_list_text(F.col("velocity_flags")).alias("_f"), F.col("explanation").alias("_e"),
        json_list_text(F.col("evidence")).alias("_v"), F.lit(True).alias("_hit"),
        *([at.alias("_at")] if at is not None else []),
    )
    j = transfers.join(d, "id", "left")
    h = F.col("_hit").isNotNull()
    cols = []
    for c in transfers.columns:
        repl = {"status": "_d", "anomaly_score": "_s", "velocity_flags": "_f", "fraud_explanation": "_e", "fraud_evidence": "_v"}
        if c in repl:
            cols.append(F.when(h, F.col(repl[c])).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and at is not None:
            cols.append(F.when(h, F.col("_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def result_export(df: DataFrame) -> DataFrame:
    """JSON record per row: times as ISO text, bytes as UTF-8 with replacement, nulls kept."""
    conv = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f.name)
        if t in ("timestamp", "timestamp_ntz"):
            conv.append(iso_text(c).alias(f.name))
        elif t == "binary":
            conv.append(F.make_valid_utf8(c.cast("string")).alias(f.name))
        else:
            conv.append(c.alias(f.name))
    flat = df.select(*conv)
    return flat.withColumn("record", F.to_json(F.struct(*[F.col(f.name) for f in df.schema.fields]), {"ignoreNullFields": "false"}))
