"""Account state: signups, deposits, identity checks, freezes, currency and funding.

Commands carry (at, seq) and command_id; rows equal in command_id are
copies and count once. Most rules here need no sequential fold: a guard
that only the first command of a user can pass (an approval, a freeze)
becomes "first command per user", a grouped ``min``; a rule whose last
accepted command wins becomes a grouped ``max``; per-command state is a
bucketed running maximum. Only wallet funding is a true fold, run per period
in :mod:`transferlens.operators.folds`; the mixed command log is replayed by
:mod:`transferlens.operators.replay`.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferlens.config import KYC_DOCUMENT_TYPES, KYC_STATUSES, SUPPORTED_CURRENCIES, TRANSFER_STATUSES
from transferlens.functions.money import cents, positive_amount
from transferlens.functions.timecols import MICROS_PER_DAY, micros
from transferlens.operators.folds import fold_by_period
from transferlens.operators.windows import running_latest

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
ORDER = ("at", "seq", "command_id")
WEEK = 7 * MICROS_PER_DAY


def commands(cmds: DataFrame, *kinds: str) -> DataFrame:
    """Commands of the given kinds, one row per command_id."""
    return cmds.filter(F.col("command").isin(*kinds)).dropDuplicates(["command_id"])


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _known(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))


def _day_bucket() -> Column:
    return F.floor(micros(F.col("at")) / F.lit(MICROS_PER_DAY)).cast("long")


def register_users(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """One row per signup: accepted ones get a new user id and the starting account state.

    The first valid signup of an address wins unless the address is already
    a user's; ids are the current maximum plus the command id, so they are
    unique, new and independent of partitioning.
    """
    s = commands(cmds, "SIGNUP").select("command_id", "email", "full_name", "at", "seq")
    valid = F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    s = s.withColumn("_valid", valid)
    first = (
        s.filter("_valid").groupBy("email").agg(F.min(F.struct("at", "seq", "command_id")).alias("_first"))
        .select("email", F.col("_first.command_id").alias("_first_id"))
    )
    taken = users.select("email").distinct().withColumn("_taken", F.lit(True))
    j = s.join(first, "email", "left").join(taken, "email", "left")
    err = (
        F.when(~F.col("_valid"), F.lit("INVALID_EMAIL"))
        .when(F.col("_taken").isNotNull() | (F.col("_first_id") != F.col("command_id")), F.lit("EMAIL_TAKEN"))
    )
    from transferlens.functions.ids import max_id

    base = max_id(users, "id")
    j = j.withColumn("error", err)
    ok = F.col("error").isNull()
    return j.select(
        "command_id", "email", "error",
        F.when(ok, F.lit(base) + F.col("command_id")).alias("user_id"),
        F.when(ok, F.lit("user")).alias("role"),
        F.when(ok, F.lit("PENDING_SUBMISSION")).alias("kyc_status"),
        F.when(ok, F.lit(0.0)).alias("wallet_balance"),
        F.when(ok, F.lit("ACTIVE")).alias("wallet_frozen"),
        F.when(ok, F.col("full_name")).alias("full_name"),
        F.when(ok, F.col("at")).alias("created_at"),
    )


def new_user_rows(registered: DataFrame) -> DataFrame:
    """Accepted signups in the users table's shape, ready to append."""
    return registered.filter(F.col("error").isNull()).select(
        F.col("user_id").alias("id"), "email", "full_name", "role", "kyc_status",
        F.lit(None).cast("string").alias("kyc_document_type"), F.lit(None).cast("string").alias("kyc_document_number"),
        "wallet_balance", "wallet_frozen", F.lit("USD").alias("base_currency"), "created_at",
        F.col("created_at").alias("updated_at"),
    )


def apply_deposits(users: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add accepted deposits to balances (summed in cents). Returns (balances, rejected deposits)."""
    d = commands(cmds, "DEPOSIT").join(_known(users), "user_id", "left")
    err = F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND")).when(
        ~positive_amount(F.col("amount")), F.lit("AMOUNT_NOT_POSITIVE")
    )
    d = d.withColumn("error", err)
    sums = d.filter(F.col("error").isNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("deposits"), F.sum(cents(F.col("amount"))).alias("_cents")
    )
    out = users.select("id", "wallet_balance").join(sums, "id", "left").select(
        "id", F.coalesce("deposits", F.lit(0)).cast("long").alias("deposits"),
        F.when(F.col("_cents").isNotNull(), F.col("wallet_balance") + F.col("_cents") / 100.0)
        .otherwise(F.col("wallet_balance")).alias("wallet_balance"),
    )
    rejects = d.filter(F.col("error").isNotNull()).select("command_id", "user_id", "command", "amount", "error")
    return out, rejects


def kyc_submit(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Per submission: the first error, and the user's identity state after it.

    Whether a submission passes never depends on earlier submissions (none
    can make a user APPROVED), so errors are row-wise; the state after each
    command is the latest accepted submission so far (a bucketed running max).
    """
    u = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("_known"), F.col("kyc_status").alias("_kyc"),
        F.col("kyc_document_type").alias("_dt"), F.col("kyc_document_number").alias("_dn"),
    )
    c = commands(cmds, "KYC_SUBMIT").join(u, "user_id", "left")
    err = (
        F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND"))
        .when(F.col("document_number").isNull() | (F.length("document_number") < 4), F.lit("DOCUMENT_TOO_SHORT"))
        .when(F.col("_kyc") == "APPROVED", F.lit("ALREADY_APPROVED"))
        .when(~F.coalesce(F.lower("document_type").isin(*KYC_DOCUMENT_TYPES), F.lit(False)), F.lit("BAD_DOCUMENT_TYPE"))
    )
    c = c.withColumn("error", err)
    accepted = F.when(
        F.col("error").isNull(),
        F.struct(_order().alias("o"), F.lower("document_type").alias("dt"), F.col("document_number").alias("dn")),
    )
    c = running_latest(c, "user_id", ORDER, accepted, _day_bucket())
    has = F.col("_latest").isNotNull()
    known = F.col("_known").isNotNull()
    return c.select(
        "command_id", "user_id", "error",
        F.when(has, F.lit("PENDING_APPROVAL")).when(known, F.col("_kyc")).alias("kyc_status"),
        F.when(has, F.col("_latest.dt")).when(known, F.col("_dt")).alias("kyc_document_type"),
        F.when(has, F.col("_latest.dn")).when(known, F.col("_dn")).alias("kyc_document_number"),
    )


def _first_per_user(c: DataFrame) -> DataFrame:
    return c.groupBy("user_id").agg(F.min(_order()).alias("_first"))


def kyc_review(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Approvals and rejections: only the user's first review can pass, and only from PENDING_APPROVAL."""
    u = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"), F.col("kyc_status").alias("_kyc"))
    c = commands(cmds, "KYC_APPROVE", "KYC_REJECT").join(u, "user_id", "left")
    c = c.join(_first_per_user(c), "user_id", "left")
    first_ok = F.col("_kyc") == "PENDING_APPROVAL"
    is_first = F.col("command_id") == F.col("_first.command_id")
    after_first = _order() >= F.col("_first")
    # The first command's new status, known on every row of the user through its id.
    firsts = c.filter(is_first).select("user_id", F.when(F.col("command") == "KYC_APPROVE", "APPROVED").otherwise("REJECTED").alias("_new"))
    c = c.join(firsts, "user_id", "left")
    err = (
        F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND"))
        .when(~(is_first & F.coalesce(first_ok, F.lit(False))), F.lit("NOT_PENDING_APPROVAL"))
    )
    status = F.when(F.col("_known").isNull(), F.lit(None)).when(
        F.coalesce(first_ok, F.lit(False)) & after_first, F.col("_new")
    ).otherwise(F.col("_kyc"))
    return c.select("command_id", "user_id", err.alias("error"), status.alias("kyc_status"))


def kyc_override(users: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin status overrides; the last accepted one wins. Returns (statuses, rejects)."""
    c = commands(cmds, "KYC_SET_STATUS").join(_known(users), "user_id", "left")
    err = F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND")).when(
        ~F.coalesce(F.upper("value").isin(*KYC_STATUSES), F.lit(False)), F.lit("INVALID_STATUS")
    )
    c = c.withColumn("error", err)
    last = c.filter(F.col("error").isNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.max(F.struct(_order().alias("o"), F.upper("value").alias("v"))).alias("_last")
    )
    out = users.select("id", "kyc_status").join(last, "id", "left").select(
        "id", F.coalesce(F.col("_last.v"), F.col("kyc_status")).alias("kyc_status")
    )
    return out, c.filter(F.col("error").isNotNull()).select("command_id", "user_id", "command", "value", "error")


def kyc_reset(users: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users with an accepted reset go back to PENDING_SUBMISSION without documents."""
    c = commands(cmds, "KYC_RESET").join(_known(users), "user_id", "left")
    c = c.withColumn("error", F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND")))
    hit = c.filter(F.col("error").isNull()).select(F.col("user_id").alias("id")).distinct().withColumn("_reset", F.lit(True))
    j = users.join(hit, "id", "left")
    r = F.col("_reset").isNotNull()
    out = j.select(
        "id",
        F.when(r, F.lit("PENDING_SUBMISSION")).otherwise(F.col("kyc_status")).alias("kyc_status"),
        F.when(r, F.lit(None)).otherwise(F.col("kyc_document_type")).alias("kyc_document_type"),
        F.when(r, F.lit(None)).otherwise(F.col("kyc_document_number")).alias("kyc_document_number"),
        "wallet_frozen",
    )
    return out, c.filter(F.col("error").isNotNull()).select("command_id", "user_id", "command", "error")


def wallet_freeze(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Freeze requests: only the first can pass, and only if the wallet is not frozen already."""
    u = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("_known"), F.col("kyc_status").alias("_kyc"),
        F.coalesce(F.col("wallet_frozen"), F.lit("ACTIVE")).alias("_wallet"), F.col("wallet_frozen").alias("_wallet_raw"),
    )
    c = commands(cmds, "WALLET_FREEZE").join(u, "user_id", "left")
    c = c.join(_first_per_user(c), "user_id", "left")
    known = F.col("_known").isNotNull()
    can = F.col("_wallet") != "FROZEN"
    is_first = F.col("command_id") == F.col("_first.command_id")
    err = F.when(~known, F.lit("USER_NOT_FOUND")).when(~(is_first & can), F.lit("ALREADY_FROZEN"))
    return c.select(
        "command_id", "user_id", err.alias("error"), "reason",
        F.when(known, F.lit("FROZEN")).alias("wallet_frozen"),
        F.when(known & can, F.lit("FROZEN")).when(known, F.col("_kyc")).alias("kyc_status"),
    )


def wallet_unfreeze(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Unfreeze requests: only the first can pass, and only if the wallet is frozen."""
    u = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("_known"), F.col("kyc_status").alias("_kyc"),
        F.col("wallet_frozen").alias("_wallet"),
    )
    c = commands(cmds, "WALLET_UNFREEZE").join(u, "user_id", "left")
    c = c.join(_first_per_user(c), "user_id", "left")
    known = F.col("_known").isNotNull()
    can = F.coalesce(F.col("_wallet") == "FROZEN", F.lit(False))
    is_first = F.col("command_id") == F.col("_first.command_id")
    after = _order() >= F.col("_first")
    err = F.when(~known, F.lit("USER_NOT_FOUND")).when(~(is_first & can), F.lit("NOT_FROZEN"))
    moved = can & after
    new_kyc = F.when(F.col("_kyc") == "FROZEN", F.lit("PENDING_SUBMISSION")).otherwise(F.col("_kyc"))
    return c.select(
        "command_id", "user_id", err.alias("error"),
        F.when(known & moved, F.lit("ACTIVE")).when(known, F.col("_wallet")).alias("wallet_frozen"),
        F.when(known & moved, new_kyc).when(known, F.col("_kyc")).alias("kyc_status"),
    )


def set_base_currency(users: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Last accepted currency change per user; balances are not converted. Returns (users, rejects)."""
    c = commands(cmds, "SET_CURRENCY").join(_known(users), "user_id", "left")
    err = F.when(F.col("_known").isNull(), F.lit("USER_NOT_FOUND")).when(
        ~F.coalesce(F.upper("value").isin(*SUPPORTED_CURRENCIES), F.lit(False)), F.lit("UNSUPPORTED_CURRENCY")
    )
    c = c.withColumn("error", err)
    last = c.filter(F.col("error").isNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.max(F.struct(_order().alias("o"), F.upper("value").alias("v"))).alias("_last")
    )
    out = users.select("id", "base_currency", "wallet_balance").join(last, "id", "left").select(
        "id", F.coalesce(F.col("_last.v"), F.col("base_currency")).alias("base_currency"), "wallet_balance"
    )
    return out, c.filter(F.col("error").isNotNull()).select("command_id", "user_id", "command", "value", "error")


# ---------------------------------------------------------------------------
# Sequential folds

REPLAY_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("kyc_status", T.StringType()),
    T.StructField("kyc_document_type", T.StringType()), T.StructField("kyc_document_number", T.StringType()),
    T.StructField("wallet_balance", T.DoubleType()), T.StructField("deposit_cents", T.LongType()),
    T.StructField("wallet_frozen", T.StringType()), T.StructField("base_currency", T.StringType()),
])

def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def replay_step(state: dict | None, events: list[dict]) -> tuple[dict | None, list[tuple]]:
    """Apply one user's commands of one period, in order, to the user's state."""
    if state is None:
        return None, [(e["command_id"], e["user_id"], e["command"], "USER_NOT_FOUND") for e in events]
    s = dict(state)
    out = []
    for r in events:
        err = None
        cmd = r["command"]
        wallet = s["wallet_frozen"] if s["wallet_frozen"] is not None else "ACTIVE"
        if cmd == "DEPOSIT":
            amt = _none(r["amount"])
            if amt is None or not 0 < amt < math.inf:
                err = "AMOUNT_NOT_POSITIVE"
            else:
                s["deposit_cents"] = int(s["deposit_cents"] or 0) + int(math.floor(abs(amt) * 100 + 0.5))
        elif cmd == "KYC_SUBMIT":
            num, dtype = _none(r["document_number"]), _none(r["document_type"])
            if num is None or len(num) < 4:
                err = "DOCUMENT_TOO_SHORT"
            elif s["kyc_status"] == "APPROVED":
                err = "ALREADY_APPROVED"
            elif dtype is None or dtype.lower() not in KYC_DOCUMENT_TYPES:
                err = "BAD_DOCUMENT_TYPE"
            else:
                s["kyc_document_type"], s["kyc_document_number"] = dtype.lower(), num
                s["kyc_status"] = "PENDING_APPROVAL"
        elif cmd in ("KYC_APPROVE", "KYC_REJECT"):
            if s["kyc_status"] != "PENDING_APPROVAL":
                err = "NOT_PENDING_APPROVAL"
            else:
                s["kyc_status"] = "APPROVED" if cmd == "KYC_APPROVE" else "REJECTED"
        elif cmd == "KYC_SET_STATUS":
            v = _none(r["value"])
            if v is None or v.upper() not in KYC_STATUSES:
                err = "INVALID_STATUS"
            else:
                s["kyc_status"] = v.upper()
        elif cmd == "KYC_RESET":
            s["kyc_status"] = "PENDING_SUBMISSION"
            s["kyc_document_type"] = s["kyc_document_number"] = None
        elif cmd == "WALLET_FREEZE":
            if wallet == "FROZEN":
                err = "ALREADY_FROZEN"
            else:
                s["wallet_frozen"] = s["kyc_status"] = "FROZEN"
        elif cmd == "WALLET_UNFREEZE":
            if wallet != "FROZEN":
                err = "NOT_FROZEN"
            else:
                s["wallet_frozen"] = "ACTIVE"
                if s["kyc_status"] == "FROZEN":
                    s["kyc_status"] = "PENDING_SUBMISSION"
        elif cmd == "SET_CURRENCY":
            v = _none(r["value"])
            if v is None or v.upper() not in SUPPORTED_CURRENCIES:
                err = "UNSUPPORTED_CURRENCY"
            else:
                s["base_currency"] = v.upper()
        else:
            err = "UNKNOWN_COMMAND"
        if err:
            out.append((r["command_id"], r["user_id"], cmd, err))
    return s, out


def replay_state(users: DataFrame) -> DataFrame:
    """What a replay changes about each user, before the first command."""
    return users.select(
        F.col("id").alias("user_id"), "kyc_status", "kyc_document_type", "kyc_document_number", "wallet_balance",
        F.lit(0).cast("long").alias("deposit_cents"), "wallet_frozen", "base_currency",
    )


def with_replayed_state(users: DataFrame, final: DataFrame) -> DataFrame:
    """The users table after a replay that left the users it touched in the state ``final``."""
    j = users.join(final.select(
        F.col("user_id").alias("id"), F.col("kyc_status").alias("_k"), F.col("kyc_document_type").alias("_dt"),
        F.col("kyc_document_number").alias("_dn"), F.col("deposit_cents").alias("_dc"),
        F.col("wallet_frozen").alias("_w"), F.col("base_currency").alias("_c"), F.lit(True).alias("_seen"),
    ), "id", "left")
    seen = F.col("_seen").isNotNull()
    return j.select(
        "id", "email", "full_name", "role",
        F.when(seen, F.col("_k")).otherwise(F.col("kyc_status")).alias("kyc_status"),
        F.when(seen, F.col("_dt")).otherwise(F.col("kyc_document_type")).alias("kyc_document_type"),
        F.when(seen, F.col("_dn")).otherwise(F.col("kyc_document_number")).alias("kyc_document_number"),
        F.when(seen & (F.col("_dc") != 0), F.col("wallet_balance") + F.col("_dc") / 100.0).otherwise(F.col("wallet_balance")).alias("wallet_balance"),
        F.when(seen, F.col("_w")).otherwise(F.col("wallet_frozen")).alias("wallet_frozen"),
        F.when(seen, F.col("_c")).otherwise(F.col("base_currency")).alias("base_currency"),
        "created_at", "updated_at",
    )


FUND_OUT = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("sender_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("balance_after", T.DoubleType()),
])


def funding_step(state: dict | None, events: Iterator[dict]) -> Generator[tuple, None, dict | None]:
    """Apply one user's deposits and funding requests of one period in time order."""
    user, bal = (state or {}).get("user_id"), int((state or {}).get("balance_cents") or 0)
    # Funded transfers that are asked for again later, as text: ids joined by commas.
    funded = {int(x) for x in ((state or {}).get("funded") or "").split(",") if x}
    for r in events:
        user = int(r["user_id"])
        if r["kind"] == 0:
            bal += int(r["cents"] or 0)
            continue
        eid = int(r["eid"])
        if eid in funded:
            outcome = "NOT_PENDING"
        elif r["cents"] is None or bal < r["cents"]:
            outcome = "INSUFFICIENT_FUNDS"
        else:
            outcome, bal = "FUNDED", bal - int(r["cents"])
            if r["again"]:
                funded.add(eid)
        yield eid, user, outcome, bal / 100.0
    return {"user_id": user, "balance_cents": bal, "funded": ",".join(map(str, sorted(funded)))}


def wallet_funding(users: DataFrame, requests: DataFrame, cmds: DataFrame, period_days: int = 28) -> tuple[DataFrame, DataFrame]:
    """Fund requests (txn_id, sender_id, at, cost in cents) against deposits, in time order per user.

    Deposits come first at equal times, then ids break ties. Returns
    (one outcome row per request, final balances per user).
    """
    state = users.select(F.col("id").alias("user_id"), cents(F.col("wallet_balance")).alias("balance_cents"))
    state = state.withColumn("balance_cents", F.coalesce("balance_cents", F.lit(0)).cast("long"))
    state = state.withColumn("funded", F.lit("").cast("string"))
    deps = commands(cmds, "DEPOSIT").filter(positive_amount(F.col("amount")) & F.col("user_id").isNotNull()).select(
        "user_id", micros(F.col("at")).alias("at_us"), F.lit(0).alias("kind"), F.col("command_id").alias("eid"),
        cents(F.col("amount")).alias("cents"), F.lit(False).alias("again"),
    )
    # Whether the same transfer is asked for again later on.
    same = Window.partitionBy("txn_id").orderBy("at")
    reqs = requests.withColumn("again", F.lead("at").over(same).isNotNull()).select(
        F.col("sender_id").alias("user_id"), micros(F.col("at")).alias("at_us"), F.lit(1).alias("kind"),
        F.col("txn_id").alias("eid"), F.col("cost_cents").alias("cents"), "again",
    )
    ev = deps.unionByName(reqs)
    period = F.floor(F.col("at_us") / F.lit(period_days * MICROS_PER_DAY)).cast("long")
    final, out = fold_by_period(state, ev, "user_id", period, funding_step, FUND_OUT, order=["at_us", "kind", "eid"])
    return out, final.select(F.col("user_id").alias("id"), (F.col("balance_cents") / 100.0).alias("wallet_balance"))


# ---------------------------------------------------------------------------
# Transfer status updates

def _valid_updates(transfers: DataFrame, updates: DataFrame) -> DataFrame:
    known = transfers.select(F.col("id").alias("txn_id"), F.lit(True).alias("_known"))
    u = updates.join(known, "txn_id", "left")
    err = F.when(F.col("_known").isNull(), F.lit("TXN_NOT_FOUND")).when(
        ~F.coalesce(F.upper("status_value").isin(*TRANSFER_STATUSES), F.lit(False)), F.lit("INVALID_STATUS")
    )
    return u.withColumn("error", err).drop("_known")


def transfer_status_updates(transfers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid updates per transfer in (at, seq) order; verdict fields change only when given.

    Each column's new value is a grouped max of (order, value) over the
    updates that set it, so no transfer's updates are folded one by one.
    Returns (new transfer snapshot, rejected updates).
    """
    checked = _valid_updates(transfers, updates)
    v = checked.filter(F.col("error").isNull())
    o = F.struct("at", "seq", "update_id")

    def last_set(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(o.alias("o"), F.col(c).alias("v"))))

    agg = v.groupBy(F.col("txn_id").alias("id")).agg(
        F.max(F.struct(o.alias("o"), F.upper("status_value").alias("v"))).alias("_status"),
        *[last_set(c).alias(f"_{c}") for c in ("anomaly_score", "velocity_flags", "fraud_explanation", "fraud_evidence")],
    )
    j = transfers.join(agg, "id", "left")
    cols = []
    for f in transfers.columns:
        if f == "status":
            cols.append(F.coalesce(F.col("_status.v"), F.col("status")).alias("status"))
        elif f == "updated_at":
            cols.append(F.coalesce(F.col("_status.o.at"), F.col("updated_at")).alias("updated_at"))
        elif f in ("anomaly_score", "velocity_flags", "fraud_explanation", "fraud_evidence"):
            cols.append(F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    rejects = checked.filter(F.col("error").isNotNull()).select("update_id", "txn_id", "status_value", "error")
    return j.select(*cols), rejects


def status_history(transfers: DataFrame, updates: DataFrame) -> DataFrame:
    """Timeline of valid status updates per transfer with the status each replaced.

    The step is a bucketed running count and the replaced status the previous
    row of a bucketed row window, both split by day so that a transfer with
    very many updates is never a single task's group.
    """
    from transferlens.operators.windows import rows_lookback, running_count

    v = _valid_updates(transfers, updates).filter(F.col("error").isNull()).select(
        "update_id", "txn_id", F.upper("status_value").alias("new_status"), "actor", "at", "seq",
        micros(F.col("at")).alias("_us"),
    )
    # (at, seq) is a total order; seq breaks ties between equal times.
    v = running_count(v, "txn_id", ["at", "seq", "update_id"], _day_bucket(), name="_step")
    prev = rows_lookback(
        v.withColumn("_ord", F.col("seq")), "txn_id", "_us", "_ord", 1,
        {"old_status": lambda w: F.lag("new_status", 1).over(w)}, bucket=MICROS_PER_DAY, context_cols=["new_status"],
    )
    return prev.select(
        "update_id", "txn_id", F.col("_step").cast("int").alias("step"), "old_status", "new_status", "actor", "at",
        F.when(F.col("old_status").isNotNull(), F.col("old_status") != F.col("new_status")).alias("changed"),
    )


def register_recipients(recipients: DataFrame, requests: DataFrame) -> DataFrame:
    """New payee rows from requests: currency upper-cased, duplicates kept, new unique ids."""
    from transferlens.functions.ids import max_id

    base = max_id(recipients, "id")
    return requests.select(
        (F.lit(base) + F.col("request_seq")).alias("id"), "sender_id", "name", "bank_name", "account_number",
        "routing_number", "country", F.upper("currency").alias("currency"), F.col("at").alias("created_at"), "source_id",
    )
