"""Requests under automatic freezes, against a plain fold over all events in order."""

import math
import os

import pytest

from tests.conftest import data_root
from transferlens.operators.accounts import replay_step
from transferlens.operators.scoring import fallback_score
from transferlens.plans import jobs as J
from transferlens.sources.tables import Tables


def by_folding(t: Tables) -> dict[int, tuple]:
    rows = lambda df: [r.asDict() for r in df.collect()]
    users = {u["id"]: u | {"deposit_cents": 0} for u in rows(t.users)}
    payees = {r["id"]: r for r in rows(t.recipients)}
    pairs = {(r["source_currency"].upper(), r["target_currency"].upper()) for r in rows(t.exchange_rates)}
    scores = {r.txn_id: r for r in fallback_score(t.transfer_requests.withColumnRenamed("request_id", "id")).collect()}
    cmds = {c["command_id"]: c for c in rows(t.account_commands) if c["command"] != "SIGNUP"}
    events = [((c["at"], 0, c["seq"], c["command_id"]), c) for c in cmds.values()]
    events += [((r["at"], 1, r["seq"], r["request_id"]), r) for r in rows(t.transfer_requests)]
    frozen_by: dict[int, int | None] = {}
    out = {}
    for (_, kind, _, key), e in sorted(events, key=lambda x: x[0]):
        who = e["user_id"] if kind == 0 else e["sender_id"]
        user = users.get(who)
        if kind == 0:
            if user is not None:
                users[who] = user = user | replay_step(user, [e])[0]
        else:
            amount, payee = e["source_amount"], payees.get(e["recipient_id"])
            error = decision = None
            if amount is None or not 0 < amount < math.inf:
                error = "AMOUNT_NOT_POSITIVE"
            elif user is None or user["kyc_status"] != "APPROVED":
                error = "KYC_NOT_APPROVED"
            elif payee is None or payee["sender_id"] != who:
                error = "RECIPIENT_NOT_FOUND"
            else:
                source, target = (user["base_currency"] or "USD").upper(), payee["currency"].upper()
                error = None if source == target or (source, target) in pairs else "PAIR_NOT_SUPPORTED"
            out[key] = (who, error, None, frozen_by.get(who) if error == "KYC_NOT_APPROVED" else None)
            if error is None:
                v = scores[key]
                decision = "FAILED" if v.is_fraud else "SUSPICIOUS" if v.anomaly_score >= 50 else "FUNDED"
                out[key] = (who, None, decision, None)
                if v.anomaly_score >= 85:
                    users[who] = user = user | {"kyc_status": "PENDING_SUBMISSION", "wallet_frozen": "FROZEN"}
                    frozen_by[who] = key
        if user is not None and user["kyc_status"] == "APPROVED":
            frozen_by[who] = None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freezes_equal_a_plain_fold(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.request_id: tuple(r)[1:] for r in J.freeze_impact_replay_job(spark, data_dir).collect()}
    want = by_folding(Tables(spark, data_dir))
    assert got == want
    if folder == "sf0.01":
        assert any(row[3] is not None for row in want.values())
