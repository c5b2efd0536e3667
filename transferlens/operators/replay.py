"""Replays account commands in order, with any number of them for one user.

Whether a command passes depends only on its user's identity status and wallet
state, of which there are few. A stretch of the log is thus a function from few
states to few states, and stretches compose. Commands are sorted by user and
time over all tasks. For users whose commands fill several tasks, each task's
function is worked out first, and from these the state in which each one begins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferlens.config import KYC_STATUSES
from transferlens.functions.money import cents
from transferlens.functions.timecols import MICROS_PER_DAY, micros
from transferlens.operators.accounts import replay_step
from transferlens.operators.windows import running_latest
from transferlens.session import checkpoint_root, ship_package, staged

ORDER = ("user_id", "at", "kind", "seq", "command_id")
READS = ("command_id", "user_id", "command", "amount", "document_type", "document_number", "value")
WALLETS = ("ACTIVE", "FROZEN")

State = tuple[str | None, str | None, str | None]  # identity status, wallet state, currency
Step = Callable[[State, dict], tuple[str | None, State]]


def after(state: State, command: dict) -> tuple[str | None, State]:
    """Error and next state when ``command`` meets ``state``."""
    new, refused = replay_step({"kyc_status": state[0], "wallet_frozen": state[1], "base_currency": state[2], "deposit_cents": 0}, [command])
    return (refused[0][3] if refused else None), (new["kyc_status"], new["wallet_frozen"], new["base_currency"])


def stretches(batches: Iterator[pa.RecordBatch], step: Step) -> Iterator[pa.RecordBatch]:
    """For each user of a task, the state that its commands lead to from each one they may begin in."""
    ends: dict[int, dict[tuple, State]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["user_id"] not in ends:
                kyc, wallets = {*KYC_STATUSES, row["stored_kyc"]}, {*WALLETS, row["stored_wallet"]}
                ends[row["user_id"]] = {start: (*start, None) for start in product(kyc, wallets)}
            reached = ends[row["user_id"]]
            moved = {state: step(state, row)[1] for state in set(reached.values())}
            ends[row["user_id"]] = {start: moved[state] for start, state in reached.items()}
    task = TaskContext.get().partitionId()
    rows = [(task, user, *start, *end) for user, reached in ends.items() for start, end in reached.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    kinds = [pa.int32(), pa.int64(), *[pa.string()] * 5]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["task", "user_id", "k", "w", "kyc", "wallet", "currency"])


def beginnings(ordered: DataFrame, step: Step) -> dict[tuple[int, int], State]:
    """The state in which each task begins for the users whose commands started in an earlier one."""
    # One row per task.
    edges = ordered.groupBy(F.spark_partition_id().alias("task")).agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).collect()
    tasks = defaultdict(set)
    for e in edges:
        tasks[e.first].add(e.task)
        tasks[e.last].add(e.task)
    spread = sorted(user for user, held in tasks.items() if len(held) > 1)
    if not spread:
        return {}
    wanted = ordered.filter(F.col("user_id").isin(spread))
    stored = {r.user_id: (r.stored_kyc, r.stored_wallet, r.stored_currency) for r in wanted.select("user_id", "stored_kyc", "stored_wallet", "stored_currency").distinct().collect()}
    leads = defaultdict(dict)
    for r in wanted.mapInArrow(partial(stretches, step=step), "task int, user_id long, k string, w string, kyc string, wallet string, currency string").collect():
        leads[r.user_id, r.task][r.k, r.w] = (r.kyc, r.wallet, r.currency)
    out, state = {}, dict(stored)
    for user, task in sorted(leads):
        out[task, user] = state[user]
        kyc, wallet, currency = leads[user, task][state[user][:2]]
        state[user] = (kyc, wallet, currency or state[user][2])
    return out


def judged_commands(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Every command but sign-ups, once each, with its ``error`` and the user's ``kyc_after``, ``wallet_after`` and ``currency_after``."""
    rows = cmds.filter("command <> 'SIGNUP'").dropDuplicates(["command_id"]).select(*READS, "at", F.lit(0).alias("kind"), "seq")
    return judged_events(users, rows, after)


def judged_events(users: DataFrame, rows: DataFrame, step: Step) -> DataFrame:
    """Any events of users, shaped like commands and put in order by ``ORDER``, with the outcome and states that ``step`` gives them.

    ``step`` may only look at the event and at the user's identity status and wallet state.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    stored = users.select(
        F.col("id").alias("user_id"), F.col("kyc_status").alias("stored_kyc"), F.col("wallet_frozen").alias("stored_wallet"), F.col("base_currency").alias("stored_currency"),
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = rows.join(stored, "user_id").repartitionByRange(tasks, *ORDER).sortWithinPartitions(*ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = known.checkpoint()  # keeps each task's rows together
    known.unpersist()
    begin = beginnings(ordered, step)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, user, state = TaskContext.get().partitionId(), None, None
        for batch in batches:
            found = []
            for row in batch.select([*READS, "kind", "stored_kyc", "stored_wallet", "stored_currency"]).to_pylist():
                if row["user_id"] != user:
                    user = row["user_id"]
                    state = begin.get((task, user), (row["stored_kyc"], row["stored_wallet"], row["stored_currency"]))
                error, state = step(state, row)
                found.append((error, *state))
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in columns)], names=schema.names)

    schema = T.StructType([*ordered.schema, *(T.StructField(c, T.StringType()) for c in ("error", "kyc_after", "wallet_after", "currency_after"))])
    unknown = rows.join(stored.select("user_id"), "user_id", "left_anti").withColumn("error", F.lit("USER_NOT_FOUND"))
    return ordered.mapInArrow(judge, schema).unionByName(unknown, allowMissingColumns=True)


def account_replay(users: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users after all commands, and the rejected commands with their errors."""
    judged = staged(judged_commands(users, cmds), "judged-commands")
    done = judged.filter("error IS NULL")
    order = F.struct(*ORDER[1:])
    among = lambda *kinds: F.when(F.col("command").isin(*kinds), order)
    submitted = F.col("command") == "KYC_SUBMIT"
    documents = F.struct(F.when(submitted, F.lower("document_type")).alias("type"), F.when(submitted, F.col("document_number")).alias("number"))
    last = done.groupBy(F.col("user_id").alias("id")).agg(
        F.max_by(F.struct("kyc_after", "wallet_after", "currency_after"), order).alias("s"), F.max_by(documents, among("KYC_SUBMIT", "KYC_RESET")).alias("d"),
        F.sum(F.when(F.col("command") == "DEPOSIT", cents(F.col("amount")))).alias("paid"),
    )
    new = {
        "kyc_status": F.when(F.col("s").isNotNull(), F.col("s.kyc_after")), "wallet_frozen": F.when(F.col("s").isNotNull(), F.col("s.wallet_after")),
        "base_currency": F.when(F.col("s").isNotNull(), F.col("s.currency_after")), "wallet_balance": F.when(F.col("paid") != 0, F.col("wallet_balance") + F.col("paid") / 100.0),
        "kyc_document_type": F.when(F.col("d").isNotNull(), F.col("d.type")), "kyc_document_number": F.when(F.col("d").isNotNull(), F.col("d.number")),
    }
    changed = {"kyc_document_type": "d", "kyc_document_number": "d", "wallet_balance": "paid"}
    value = lambda c: F.when(F.col(changed.get(c, "s")).isNotNull() & ((F.col("paid") != 0) if c == "wallet_balance" else F.lit(True)), new[c]).otherwise(F.col(c)).alias(c)
    snapshot = users.join(last, "id", "left").select(*(value(c) if c in new else F.col(c) for c in users.columns))
    return snapshot, judged.filter("error IS NOT NULL").select("command_id", "user_id", "command", "error")


def account_states(judged: DataFrame) -> DataFrame:
    """Each state that commands left an account in, with the period it held: from ``since`` until before ``until``, null for the last.

    Where several commands came at the same time, only the last one's state held.
    """
    month = F.floor(micros(F.col("since")) / F.lit(30 * MICROS_PER_DAY)).cast("long")
    states = judged.filter("error IS NULL").groupBy("user_id", F.col("at").alias("since")).agg(
        F.max_by(F.struct(F.col("kyc_after").alias("kyc_status"), F.col("wallet_after").alias("wallet_frozen"), F.col("currency_after").alias("base_currency")), F.struct("seq", "command_id")).alias("s")
    ).select("user_id", "since", "s.*", month.alias("month"))
    # The next state lies in the same month or is the first one of a later month, so no task holds a user's whole past.
    firsts = states.groupBy("user_id", "month").agg(F.min("since").alias("first"))
    firsts = firsts.select("user_id", "month", F.lead("first").over(Window.partitionBy("user_id").orderBy("month")).alias("later"))
    inside = Window.partitionBy("user_id", "month").orderBy("since")
    return states.join(firsts, ["user_id", "month"]).withColumn("until", F.coalesce(F.lead("since").over(inside), "later")).drop("month", "later")


def states_at_transfer(transfers: DataFrame, users: DataFrame, states: DataFrame) -> DataFrame:
    """Each transfer with its sender's state at that moment, and whether that state allows sending."""
    sent = transfers.select(F.col("id").alias("txn_id"), "sender_id", F.col("created_at").alias("at"))
    held = states.select(F.col("user_id").alias("sender_id"), F.col("since").alias("at"), F.struct("kyc_status", "wallet_frozen", "base_currency").alias("new"))
    both = sent.unionByName(held, allowMissingColumns=True).withColumn("sent", F.col("txn_id").isNotNull())
    change = F.when(~F.col("sent"), F.struct("at", "new"))
    found = running_latest(both, "sender_id", ["at", "sent", "txn_id"], change, F.floor(micros(F.col("at")) / F.lit(MICROS_PER_DAY)).cast("long"), name="latest")
    stored = users.select(F.col("id").alias("sender_id"), F.struct("kyc_status", "wallet_frozen", "base_currency").alias("stored"))
    out = found.filter("sent").join(stored, "sender_id", "left").withColumn("now", F.when(F.col("stored").isNotNull(), F.coalesce("latest.new", "stored")))
    known = F.col("now").isNotNull()
    frozen = F.when(known, F.coalesce("now.wallet_frozen", F.lit("ACTIVE")))
    return out.select(
        "txn_id", "sender_id", "now.kyc_status", frozen.alias("wallet_frozen"), F.when(known, F.coalesce("now.base_currency", F.lit("USD"))).alias("base_currency"),
        F.coalesce((F.col("now.kyc_status") == "APPROVED") & (frozen == "ACTIVE"), F.lit(False)).alias("allowed"),
    )
