"""Sequential account rules: small hand-made cases and a brute-force replay of the real tables."""

import datetime as dt
import math
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from transferlens.operators import accounts as A
from transferlens.operators import replay as RP
from transferlens.plans import jobs as J
from transferlens.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 2, 3, 9, 0)


def _users(spark, rows):
    cols = [f.name for f in SCHEMAS["users"].fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["users"])


def _cmds(spark, rows):
    cols = [f.name for f in SCHEMAS["account_commands"].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS["account_commands"])


def _user(i, **kw):
    # Made-up account for the test.
    base = dict(id=i, email=f"person{i}@example.test", full_name=f"Person {i}", role="user", kyc_status="APPROVED",
                wallet_balance=0.0, wallet_frozen=None, base_currency=None, created_at=T0, updated_at=T0)
    base.update(kw)
    return base


def test_funding_refusal_leaves_balance_for_smaller_transfer(spark):
    users = _users(spark, [_user(1, wallet_balance=1000.0)])
    reqs = spark.createDataFrame(
        [(11, 1, T0 + dt.timedelta(minutes=1), 50600), (12, 1, T0 + dt.timedelta(minutes=2), 60000),
         (13, 1, T0 + dt.timedelta(minutes=3), 49400), (11, 1, T0 + dt.timedelta(minutes=4), 50600)],
        "txn_id long, sender_id long, at timestamp_ntz, cost_cents long",
    )
    out, bal = A.wallet_funding(users, reqs, _cmds(spark, []))
    got = [(r.txn_id, r.outcome, r.balance_after) for r in out.orderBy("balance_after", "txn_id").collect()]
    assert sorted(got) == sorted([(11, "FUNDED", 494.0), (12, "INSUFFICIENT_FUNDS", 494.0), (13, "FUNDED", 0.0), (11, "NOT_PENDING", 0.0)])
    assert bal.collect()[0].wallet_balance == 0.0


def test_replay_freeze_submit_approve_unfreeze(spark):
    users = _users(spark, [_user(1, kyc_status="PENDING_SUBMISSION")])
    at = lambda m: T0 + dt.timedelta(minutes=m)
    cmds = _cmds(spark, [
        dict(command_id=1, user_id=1, command="WALLET_FREEZE", reason="made-up reason", at=at(1), seq=1),
        dict(command_id=2, user_id=1, command="KYC_SUBMIT", document_type="Passport", document_number="X1234", at=at(2), seq=2),
        dict(command_id=3, user_id=1, command="KYC_APPROVE", at=at(3), seq=3),
        dict(command_id=4, user_id=1, command="WALLET_UNFREEZE", at=at(4), seq=4),
        dict(command_id=4, user_id=1, command="WALLET_UNFREEZE", at=at(4), seq=4),
        dict(command_id=5, user_id=99, command="DEPOSIT", amount=5.0, at=at(5), seq=5),
        dict(command_id=6, user_id=1, command="DEPOSIT", amount=float("nan"), at=at(6), seq=6),
    ])
    snap, rejects = RP.account_replay(users, cmds)
    row = snap.collect()[0]
    assert (row.wallet_frozen, row.kyc_status, row.kyc_document_type) == ("ACTIVE", "APPROVED", "passport")
    assert sorted((r.command_id, r.error) for r in rejects.collect()) == [(5, "USER_NOT_FOUND"), (6, "AMOUNT_NOT_POSITIVE")]


def _py_replay(users: pd.DataFrame, cmds: pd.DataFrame) -> dict:
    """Independent, plain-Python statement of the replay rules."""
    state = {}
    for r in users.itertuples(index=False):
        state[r.id] = dict(k=r.kyc_status, dt=r.kyc_document_type, dn=r.kyc_document_number, b=r.wallet_balance, c=0,
                           w=r.wallet_frozen, cur=r.base_currency)
    cmds = cmds[cmds.command != "SIGNUP"].drop_duplicates("command_id").sort_values(["at", "seq", "command_id"])
    none = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    for r in cmds.itertuples(index=False):
        s = state.get(r.user_id)
        if s is None:
            continue
        w = s["w"] or "ACTIVE"
        if r.command == "DEPOSIT":
            a = none(r.amount)
            if a is not None and a > 0:
                s["c"] += int(math.floor(a * 100 + 0.5))
        elif r.command == "KYC_SUBMIT":
            n, t = none(r.document_number), none(r.document_type)
            if n is not None and len(n) >= 4 and s["k"] != "APPROVED" and t is not None and t.lower() in ("passport", "national_id", "drivers_license"):
                s.update(k="PENDING_APPROVAL", dt=t.lower(), dn=n)
        elif r.command in ("KYC_APPROVE", "KYC_REJECT"):
            if s["k"] == "PENDING_APPROVAL":
                s["k"] = "APPROVED" if r.command == "KYC_APPROVE" else "REJECTED"
        elif r.command == "KYC_SET_STATUS":
            v = none(r.value)
            if v is not None and v.upper() in ("APPROVED", "PENDING_SUBMISSION", "PENDING_APPROVAL", "REJECTED", "FROZEN"):
                s["k"] = v.upper()
        elif r.command == "KYC_RESET":
            s.update(k="PENDING_SUBMISSION", dt=None, dn=None)
        elif r.command == "WALLET_FREEZE":
            if w != "FROZEN":
                s.update(w="FROZEN", k="FROZEN")
        elif r.command == "WALLET_UNFREEZE":
            if w == "FROZEN":
                s["w"] = "ACTIVE"
                if s["k"] == "FROZEN":
                    s["k"] = "PENDING_SUBMISSION"
        elif r.command == "SET_CURRENCY":
            v = none(r.value)
            if v is not None and v.upper() in ("USD", "EUR", "GBP", "KES", "INR", "PHP", "MXN"):
                s["cur"] = v.upper()
    return state


def test_replay_matches_plain_python_fold(spark, sf001):
    t = Tables(spark, sf001)
    users = pd.read_parquet(os.path.join(sf001, "users.parquet"))
    cmds = pd.read_parquet(os.path.join(sf001, "account_commands.parquet"))
    want = _py_replay(users, cmds)
    snap, _ = RP.account_replay(t.users, t.account_commands)
    for r in snap.collect():
        s = want[r.id]
        assert (r.kyc_status, r.kyc_document_type, r.kyc_document_number, r.wallet_frozen, r.base_currency) == (
            s["k"], s["dt"], s["dn"], s["w"], s["cur"]), r.id
        expect_balance = s["b"] + s["c"] / 100.0 if s["c"] else s["b"]
        assert abs(r.wallet_balance - expect_balance) < 1e-9


def test_one_users_commands_spread_over_tasks(spark):
    # Made up: nearly all commands are one user's, so they fill several tasks, whose states depend on one another.
    draw = random.Random(2)
    kinds = ["DEPOSIT", "KYC_SUBMIT", "KYC_APPROVE", "KYC_REJECT", "KYC_SET_STATUS", "KYC_RESET", "WALLET_FREEZE", "WALLET_UNFREEZE", "SET_CURRENCY"]
    command = lambda i: dict(
        command_id=i, user_id=5 if i % 50 else draw.randrange(9), command=draw.choice(kinds), at=T0 + dt.timedelta(hours=draw.randrange(900)), seq=i,
        amount=float(draw.randrange(-5, 50)), document_type="Passport", document_number=f"N{i}", value=draw.choice(["usd", "KES", "REJECTED", "frozen", "?"]),
    )
    rows, people = [command(i) for i in range(4000)], [_user(i, kyc_status="PENDING_SUBMISSION", kyc_document_type=None, kyc_document_number=None) for i in range(1, 8)]
    users, cmds = _users(spark, people), _cmds(spark, rows)
    want = _py_replay(pd.DataFrame(people).astype(object).where(lambda d: d.notna(), None), pd.DataFrame(rows))
    ordered = RP.judged_commands(users, cmds)
    assert ordered.filter("user_id = 5").select(F.spark_partition_id()).distinct().count() > 3
    snap, rejects = RP.account_replay(users, cmds)
    got = {r.id: (r.kyc_status, r.kyc_document_type, r.kyc_document_number, r.wallet_frozen, r.base_currency, r.wallet_balance) for r in snap.collect()}
    assert got == {i: (s["k"], s["dt"], s["dn"], s["w"], s["cur"], s["c"] / 100.0) for i, s in want.items()}
    assert {r.user_id for r in rejects.filter("error = 'USER_NOT_FOUND'").collect()} == {0, 8}


def test_transfers_meet_the_state_of_their_moment(spark, sf0001):
    t = Tables(spark, sf0001)
    got = {r.txn_id: tuple(r[2:]) for r in J.sender_state_audit_job(spark, sf0001).collect()}
    users = pd.read_parquet(os.path.join(sf0001, "users.parquet"))
    cmds = pd.read_parquet(os.path.join(sf0001, "account_commands.parquet"))
    sent = sorted((r.sender_id, r.created_at, r.id) for r in t.transfers.collect())
    assert len(got) == len(sent)
    draw = random.Random(1)
    for sender, at, i in draw.sample(sent, 150):
        s = _py_replay(users[users.id == sender], cmds[(cmds.user_id == sender) & (cmds["at"] <= at)]).get(sender)
        state = (s["k"], s["w"] or "ACTIVE", s["cur"] or "USD") if s else (None, None, None)
        assert got[i] == (*state, state[:2] == ("APPROVED", "ACTIVE"))


def test_funding_matches_plain_python_fold(spark, sf001):
    t = Tables(spark, sf001)
    tr = pd.read_parquet(os.path.join(sf001, "transfers.parquet"))
    users = pd.read_parquet(os.path.join(sf001, "users.parquet")).set_index("id")
    cmds = pd.read_parquet(os.path.join(sf001, "account_commands.parquet")).drop_duplicates("command_id")
    pend = tr[tr.status == "PENDING"]
    events = []
    for r in cmds[cmds.command == "DEPOSIT"].itertuples():
        if r.amount is not None and not math.isnan(r.amount) and r.amount > 0:
            events.append((r.user_id, r.at, 0, r.command_id, int(math.floor(r.amount * 100 + 0.5))))
    for r in pend.itertuples():
        cost = r.source_amount + r.fee
        events.append((r.sender_id, r.created_at + pd.Timedelta(seconds=60), 1, r.id, int(math.floor(cost * 100 + 0.5))))
    events.sort(key=lambda e: (e[0], e[1], e[2], e[3]))
    bal, want = {}, {}
    for user, _at, kind, eid, c in events:
        if user not in bal:
            b = users.loc[user, "wallet_balance"] if user in users.index else 0.0
            bal[user] = int(math.floor(b * 100 + 0.5))
        if kind == 0:
            bal[user] += c
        elif bal[user] >= c:
            bal[user] -= c
            want[eid] = ("FUNDED", bal[user] / 100.0)
        else:
            want[eid] = ("INSUFFICIENT_FUNDS", bal[user] / 100.0)
    from transferlens.functions.money import cents

    reqs = t.transfers.filter(F.col("status") == "PENDING").select(
        F.col("id").alias("txn_id"), "sender_id", (F.col("created_at") + F.expr("INTERVAL 60 SECONDS")).alias("at"),
        cents(F.col("source_amount") + F.col("fee")).alias("cost_cents"),
    )
    out, _ = A.wallet_funding(t.users, reqs, t.account_commands)
    got = {r.txn_id: (r.outcome, r.balance_after) for r in out.collect()}
    assert got == want


def test_folds_keep_large_ids_and_refuse_endless_deposits(spark):
    # Made-up accounts; ids above 2**53 don't fit a floating-point number.
    big = 2**60 + 1
    users = spark.createDataFrame([(big, 10.0)], "id long, wallet_balance double")
    at = "2025-03-0{} 10:00:00".format
    requests = spark.createDataFrame([(big + 2, big, at(2), 500), (big + 4, big, at(3), 900)], "txn_id long, sender_id long, at string, cost_cents long")
    deposits = spark.createDataFrame(
        [(1, big, "DEPOSIT", float("inf"), at(1), 1), (2, None, "DEPOSIT", 5.0, at(1), 2), (3, big, "DEPOSIT", 1.5, at(2), 3)],
        "command_id long, user_id long, command string, amount double, at string, seq long",
    )
    timed = lambda df: df.withColumn("at", F.col("at").cast("timestamp_ntz"))
    outcomes, balances = A.wallet_funding(users, timed(requests), timed(deposits))
    assert sorted(map(tuple, outcomes.collect())) == [(big + 2, big, "FUNDED", 6.5), (big + 4, big, "INSUFFICIENT_FUNDS", 6.5)]
    assert [tuple(r) for r in balances.collect()] == [(big, 6.5)]
