"""What customers lose when critical transfers freeze their sender at once.

Whether a request would be critical, and whether anything but the sender's
identity speaks against it, does not depend on other requests. So both are
worked out for all requests at once. Requests then go through the replay of the
account commands, in which a critical one acts like a command that freezes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.functions.money import positive_amount
from transferlens.functions.timecols import MICROS_PER_DAY, micros
from transferlens.operators.live import with_currencies
from transferlens.operators.pricing import with_pricing
from transferlens.operators.replay import ORDER, READS, State, after, judged_events
from transferlens.operators.scoring import decision_col, fallback_verdict
from transferlens.operators.windows import running_latest
from transferlens.session import staged

# At equal times commands come first.
COMMAND, REQUEST = 0, 1
#: Scores from here on freeze the sender.
CRITICAL = 85


def serve(state: State, event: dict) -> tuple[str | None, State]:
    """Error and next state when a command or request meets ``state``; requests with ``value`` freeze their sender if they pass."""
    if event["kind"] == COMMAND:
        return after(state, event)
    if state[0] != "APPROVED":
        return "KYC_NOT_APPROVED", state
    return None, ("PENDING_SUBMISSION", "FROZEN", state[2]) if event["value"] else state


def freeze_impact(requests: DataFrame, cmds: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame) -> DataFrame:
    """Each request's error or decision, and the earlier request whose freeze blocked it.

    Every accepted request is scored by its amount. ``blocked_by`` is null if
    the sender's identity was approved again after the last freeze, or was never approved.
    """
    cmds = cmds.filter("command <> 'SIGNUP'").dropDuplicates(["command_id"])
    asked = with_pricing(with_currencies(requests, cmds, users, recipients), rates)
    verdict = fallback_verdict(F.col("source_amount"))
    early = F.when(~positive_amount(F.col("source_amount")), F.lit("AMOUNT_NOT_POSITIVE"))
    late = F.when(~F.col("_own"), F.lit("RECIPIENT_NOT_FOUND")).when(F.col("_rate_p").isNull(), F.lit("PAIR_NOT_SUPPORTED"))
    asked = staged(asked.select(
        F.col("eid").alias("request_id"), "sender_id", "at", "seq", early.alias("early"), late.alias("late"),
        verdict["anomaly_score"].alias("score"), decision_col(verdict["is_fraud"], verdict["anomaly_score"]).alias("decision"),
    ), "scored-requests")

    freezes = F.col("early").isNull() & F.col("late").isNull() & (F.col("score") >= CRITICAL)
    events = asked.select(
        F.col("request_id").alias("command_id"), F.col("sender_id").alias("user_id"), "at", "seq", F.lit(REQUEST).alias("kind"), F.when(freezes, F.lit("FREEZE")).alias("value"),
    ).unionByName(cmds.select(*READS, "at", "seq", F.lit(COMMAND).alias("kind")), allowMissingColumns=True)
    judged = staged(judged_events(users, events.select(*READS, "at", "kind", "seq"), serve), "served-events")

    # The latest event that froze the sender or left it approved tells what a refused request goes back to.
    froze = (F.col("kind") == REQUEST) & F.col("value").isNotNull() & F.col("error").isNull()
    order = F.struct(*ORDER[1:])
    turn = F.when(froze | (F.col("kyc_after") == "APPROVED"), F.struct(order.alias("o"), F.when(froze, F.col("command_id")).alias("by")))
    day = F.floor(micros(F.col("at")) / F.lit(MICROS_PER_DAY)).cast("long")
    served = running_latest(judged, "user_id", ORDER[1:], turn, day).filter(F.col("kind") == REQUEST)
    served = served.select(F.col("command_id").alias("request_id"), F.col("error").isNotNull().alias("refused"), F.col("_latest.by").alias("by"))

    j = asked.join(served, "request_id")
    error = F.coalesce("early", F.when(F.col("refused"), F.lit("KYC_NOT_APPROVED")), "late")
    return j.withColumn("error", error).select(
        "request_id", "sender_id", "error", F.when(F.col("error").isNull(), F.col("decision")).alias("decision"),
        F.when(F.col("error") == "KYC_NOT_APPROVED", F.col("by")).alias("blocked_by"),
    )
