"""Serves logged commands, rate changes and transfer requests in the order in which they happened.

What a request costs depends on the rate and the sender's currency at its
moment, and neither depends on how other requests went. So both are looked up
for all requests at once; only identity checks and balances need a fold.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferlens.config import SAME_CURRENCY_FEE, SAME_CURRENCY_RATE, SUPPORTED_CURRENCIES
from transferlens.functions.money import cents, positive_amount, round2
from transferlens.functions.timecols import MICROS_PER_DAY, micros
from transferlens.operators.accounts import REPLAY_STATE, replay_state, replay_step, with_replayed_state
from transferlens.operators.folds import fold_by_period
from transferlens.operators.pricing import rate_error
from transferlens.operators.windows import running_latest
from transferlens.session import staged

# At equal times commands come first, then rate changes, then requests.
COMMAND, RATE, REQUEST = 0, 1, 2
ORDER = ["at", "kind", "seq", "eid"]

SERVED = T.StructType([
    T.StructField("kind", T.IntegerType()), T.StructField("eid", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("command", T.StringType()), T.StructField("error", T.StringType()), T.StructField("balance_after", T.DoubleType()),
])


def _latest_before(requests: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """Requests with ``value`` as the latest change of the same ``key`` left it, null before the first one."""
    both = requests.unionByName(changes, allowMissingColumns=True)
    change = F.when(F.col("kind") != REQUEST, F.struct(F.struct(*ORDER).alias("o"), F.col(value).alias("v")))
    day = F.floor(micros(F.col("at")) / F.lit(MICROS_PER_DAY)).cast("long")
    found = running_latest(both, key, ORDER, change, day, name="_found").filter(F.col("kind") == REQUEST)
    return found.withColumn(value, F.col("_found.v")).select(*requests.columns, value)


def with_currencies(requests: DataFrame, cmds: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Requests with the currencies of their moment, whether the payee is the sender's own (``_own``) and when it was saved (``_saved``)."""
    r = requests.withColumnRenamed("request_id", "eid").withColumn("kind", F.lit(REQUEST))
    currency = F.upper("value")
    set_to = cmds.filter((F.col("command") == "SET_CURRENCY") & currency.isin(*SUPPORTED_CURRENCIES)).select(
        F.col("user_id").alias("sender_id"), "at", F.lit(COMMAND).alias("kind"), "seq", F.col("command_id").alias("eid"), currency.alias("_set")
    )
    r = _latest_before(r, set_to, "sender_id", "_set")
    stored = users.select(F.col("id").alias("sender_id"), F.col("base_currency").alias("_base"))
    payees = recipients.select(
        F.col("id").alias("recipient_id"), F.col("sender_id").alias("_owner"), F.col("currency").alias("_cur"), F.col("created_at").alias("_saved")
    )
    return r.join(stored, "sender_id", "left").join(payees, "recipient_id", "left").select(
        *requests.drop("request_id").columns, "eid", "kind", F.upper(F.coalesce("_set", "_base", F.lit("USD"))).alias("source_currency"),
        F.upper("_cur").alias("target_currency"), F.coalesce(F.col("_owner") == F.col("sender_id"), F.lit(False)).alias("_own"), "_saved",
    )


def priced_at_their_time(requests: DataFrame, cmds: DataFrame, updates: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame) -> DataFrame:
    """Requests with the currencies, price and payee of their moment.

    ``early`` and ``late`` are the errors that come before and after the check of the sender's identity.
    """
    r = with_currencies(requests, cmds, users, recipients)
    r = r.withColumn("_payee", F.coalesce(F.col("_own") & (F.col("_saved") <= F.col("at")), F.lit(False))).drop("_own", "_saved")
    pair = lambda: F.concat_ws(">", F.upper("source_currency"), F.upper("target_currency")).alias("_pair")
    price = F.struct("rate", "fee_percentage")
    valid = updates.filter(rate_error(F.col("rate"), F.col("fee_percentage")).isNull()).select(
        pair(), "at", F.lit(RATE).alias("kind"), "seq", F.col("update_id").alias("eid"), price.alias("_new")
    )
    r = _latest_before(r.select("*", pair()), valid, "_pair", "_new").join(rates.select(pair(), price.alias("_old")), "_pair", "left")
    same, at_time, amount = F.col("source_currency") == F.col("target_currency"), F.coalesce("_new", "_old"), F.col("source_amount")
    r = r.withColumn("exchange_rate", F.when(same, F.lit(SAME_CURRENCY_RATE)).otherwise(at_time["rate"]))
    r = r.withColumn("fee", round2(amount * F.when(same, F.lit(SAME_CURRENCY_FEE)).otherwise(at_time["fee_percentage"])))
    late = F.when(~F.col("_payee"), F.lit("RECIPIENT_NOT_FOUND")).when(F.col("exchange_rate").isNull(), F.lit("PAIR_NOT_SUPPORTED"))
    return r.select(
        F.col("eid").alias("request_id"), "sender_id", "recipient_id", "source_amount", "at", "seq", "source_currency", "target_currency",
        "exchange_rate", "fee", round2(amount * F.col("exchange_rate")).alias("target_amount"), cents(round2(amount + F.col("fee"))).alias("cost_cents"),
        F.when(~positive_amount(amount), F.lit("AMOUNT_NOT_POSITIVE")).alias("early"), late.alias("late"),
    )


def serve_step(state: dict | None, events: Iterator[dict]) -> Generator[tuple, None, dict | None]:
    """Serve one user's commands and requests of one period; ``deposit_cents`` is what the wallet gained or lost since the start."""
    for e in events:
        if e["kind"] == COMMAND:
            state, refused = replay_step(state, [e | {"command_id": e["eid"]}])
            yield from ((COMMAND, *r, None) for r in refused)
            continue
        error = e["early"] or ("KYC_NOT_APPROVED" if state is None or state["kyc_status"] != "APPROVED" else e["late"])
        left = None if state is None else state["opening_cents"] + state["deposit_cents"]
        if not error and (e["cost_cents"] is None or left < e["cost_cents"]):
            error = "INSUFFICIENT_FUNDS"
        elif not error:
            left -= e["cost_cents"]
            state = state | {"deposit_cents": state["deposit_cents"] - e["cost_cents"]}
        yield REQUEST, e["eid"], e["user_id"], None, error, None if left is None else left / 100.0
    return state


def serve_requests(
    requests: DataFrame, cmds: DataFrame, updates: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame, period_days: int = 28,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each request against the state of its own moment; returns (requests, users afterwards, refused commands).

    Requests come with ``error``, their price (null if they were rejected) and
    ``balance_after``. Those with INSUFFICIENT_FUNDS are accepted but not paid.
    """
    cmds = cmds.filter(F.col("command") != "SIGNUP").dropDuplicates(["command_id"])
    priced = staged(priced_at_their_time(requests, cmds, updates, users, recipients, rates), "priced-requests")
    asked = priced.select("sender_id", "at", "seq", "request_id", "cost_cents", "early", "late").withColumnsRenamed({"sender_id": "user_id", "request_id": "eid"})
    told = cmds.select("user_id", "at", "seq", F.col("command_id").alias("eid"), "command", "amount", "document_type", "document_number", "value")
    events = told.withColumn("kind", F.lit(COMMAND)).unionByName(asked.withColumn("kind", F.lit(REQUEST)), allowMissingColumns=True)
    state = replay_state(users).withColumn("opening_cents", F.coalesce(cents(F.col("wallet_balance")), F.lit(0)).cast("long"))
    period = F.floor(micros(F.col("at")) / F.lit(period_days * MICROS_PER_DAY)).cast("long")
    final, served = fold_by_period(state, events, "user_id", period, serve_step, SERVED, order=ORDER)
    results = served.filter(F.col("kind") == REQUEST).select(F.col("eid").alias("request_id"), "error", "balance_after")
    accepted = F.col("error").isNull() | (F.col("error") == "INSUFFICIENT_FUNDS")
    prices = [F.when(accepted, F.col(c)).alias(c) for c in ("exchange_rate", "fee", "target_amount")]
    rows = priced.drop("early", "late", "cost_cents", "seq").join(results, "request_id")
    refused = served.filter(F.col("kind") == COMMAND).select(F.col("eid").alias("command_id"), "user_id", "command", "error")
    others = [c for c in rows.columns if c not in ("exchange_rate", "fee", "target_amount")]
    return rows.select(*others, *prices), with_replayed_state(users, final.select(*REPLAY_STATE.names)), refused
