"""Reply typing, verdict choice, decisions, tiers, plans and list parsing against plain-Python statements."""

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from transferlens.operators import lookups as L
from transferlens.operators import scoring as SC
from transferlens.sources.tables import Tables

BOOL_WORDS = {"true": True, "yes": True, "on": True, "t": True, "y": True, "1": True,
              "false": False, "no": False, "off": False, "f": False, "n": False, "0": False}
FIELDS = ["is_fraud", "fraud_type", "explanation", "anomaly_score", "velocity_flags", "evidence"]


def py_parse(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return "NOT_JSON", None
    if not isinstance(obj, dict):
        return "NOT_JSON", None
    if any(k not in obj for k in FIELDS):
        return "MISSING_FIELD", None
    f = obj["is_fraud"]
    if isinstance(f, bool):
        fraud = f
    elif isinstance(f, (int, float)) and f in (0, 1):
        fraud = bool(f)
    elif isinstance(f, str) and f.lower() in BOOL_WORDS:
        fraud = BOOL_WORDS[f.lower()]
    else:
        return "BAD_TYPE", None
    s = obj["anomaly_score"]
    if isinstance(s, bool):
        return "BAD_TYPE", None
    if isinstance(s, (int, float)):
        score = float(s)
    elif isinstance(s, str):
        try:
            score = float(s)
        except ValueError:
            return "BAD_TYPE", None
        if s.strip().lower() in ("nan", "inf", "-inf", "+inf", "infinity", "-infinity") or "_" in s:
            return "BAD_TYPE", None
    else:
        return "BAD_TYPE", None
    if not isinstance(obj["fraud_type"], str) or not isinstance(obj["explanation"], str):
        return "BAD_TYPE", None
    for k in ("velocity_flags", "evidence"):
        if not isinstance(obj[k], list) or not all(isinstance(x, str) for x in obj[k]):
            return "BAD_TYPE", None
    return None, (fraud, obj["fraud_type"], obj["explanation"], score, tuple(obj["velocity_flags"]), tuple(obj["evidence"]))


def py_tier(s):
    if s is None or math.isnan(s):
        return "LOW"
    return "CRITICAL" if s >= 85 else "HIGH" if s >= 65 else "MEDIUM" if s >= 50 else "LOW"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_and_replay_match_python(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    replies = pd.read_parquet(os.path.join(d, "model_replies.parquet"))
    transfers = pd.read_parquet(os.path.join(d, "transfers.parquet")).set_index("id")
    t = Tables(spark, d)
    got = {r.reply_id: r for r in SC.parse_verdicts(t.model_replies).collect()}
    best = {}
    for r in replies.itertuples(index=False):
        err, v = py_parse(r.reply)
        g = got[r.reply_id]
        assert g.error == err, (r.reply_id, r.reply, g.error, err)
        if v:
            assert (g.is_fraud, g.fraud_type, g.explanation, g.anomaly_score, tuple(g.velocity_flags), tuple(g.evidence)) == v
            if 1 <= r.attempt <= 3:
                cur = best.get(r.txn_id)
                if cur is None or (r.attempt, r.reply_id) < cur[0]:
                    best[r.txn_id] = ((r.attempt, r.reply_id), v)
    chosen = {r.txn_id: r for r in SC.replay_model_verdicts(t.model_replies, t.transfers).collect()}
    expected_ids = set(replies.txn_id) & set(transfers.index)
    assert set(chosen) == expected_ids
    for txn, r in chosen.items():
        if txn in best:
            v = best[txn][1]
            assert r.source == "MODEL" and (r.is_fraud, r.anomaly_score, tuple(r.velocity_flags)) == (v[0], v[3], v[4])
        else:
            a = transfers.loc[txn, "source_amount"]
            want = 92.5 if a >= 1000 else 68.0 if a >= 500 else 12.5
            assert r.source == "FALLBACK" and r.anomaly_score == want
    plans = {r.txn_id: r for r in SC.plan_remediation(SC.replay_model_verdicts(t.model_replies, t.transfers), t.transfers).collect()}
    for txn, r in chosen.items():
        p = plans[txn]
        s = r.anomaly_score
        decision = "FAILED" if r.is_fraud else "SUSPICIOUS" if (s is not None and not math.isnan(s) and s >= 50) else "FUNDED"
        tier = py_tier(s)
        extra = {"CRITICAL": ["WALLET_FROZEN", "KYC_REVERIFICATION_DISPATCHED"], "HIGH": ["FLAGGED_MANUAL_REVIEW"],
                 "MEDIUM": ["MONITORING_ACTIVE"], "LOW": ["AUTO_APPROVED"]}[tier]
        assert (p.decision, p.risk_tier, list(p.actions)) == (decision, tier, [f"TXN_STATUS_SET:{decision}"] + extra)
        if tier == "CRITICAL":
            assert p.freeze_reason == f"Auto-frozen: {r.fraud_type} detected (score: {s:.1f})"
        else:
            assert p.freeze_reason is None


def py_list(text):
    if text is None or text == "":
        return []
    try:
        v = json.loads(text)
    except ValueError:
        return [p.strip() for p in text.split(",") if p.strip() != ""]
    if isinstance(v, list):
        return [x if isinstance(x, str) else json.dumps(x, separators=(",", ":")) for x in v]
    return [v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_lists_match_python(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    tr = pd.read_parquet(os.path.join(d, "transfers.parquet"))
    t = Tables(spark, d)
    got = {r.txn_id: r for r in L.normalize_risk_lists(t.transfers).collect()}
    bands = {r.txn_id: r for r in L.risk_breakdown(t.transfers).collect()}
    for r in tr.itertuples(index=False):
        flags = [x for x in py_list(r.velocity_flags) if x not in ("NONE", "none")]
        assert list(got[r.id].flags) == flags, (r.velocity_flags, got[r.id].flags)
        assert list(got[r.id].evidence) == py_list(r.fraud_evidence)
        assert list(bands[r.id].labels) == [x.replace("_", " ") for x in flags]
        s = 0.0 if r.anomaly_score is None or (isinstance(r.anomaly_score, float) and pd.isna(r.anomaly_score) and not math.isnan(r.anomaly_score)) else r.anomaly_score
        if s is not None and not math.isnan(s):
            band = "HIGH RISK" if s >= 75 else "MEDIUM RISK" if s >= 50 else "LOW RISK"
            assert bands[r.id].band == band


def test_fixture_edges(spark):
    amounts = spark.createDataFrame([(1, 499.99), (2, 500.0), (3, 999.99), (4, 1000.0), (5, float("nan"))], "id long, source_amount double")
    got = {r.txn_id: r.anomaly_score for r in SC.fallback_score(amounts).collect()}
    assert got == {1: 12.5, 2: 68.0, 3: 68.0, 4: 92.5, 5: 12.5}
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([49.9, 50.0, 64.9, 65.0, 84.9, 85.0, float("nan"), None, 140.0])],
                                   "txn_id long, anomaly_score double")
    tiers = [r.risk_tier for r in SC.risk_tier(scores).orderBy("txn_id").collect()]
    assert tiers == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "LOW", "LOW", "CRITICAL"]
    # Made-up flag texts in the loose forms the service stored.
    texts = spark.createDataFrame([(1, None, None), (2, '["NONE"]', "[]"), (3, "A", '"x"'), (4, "A, ,B", "a;b"), (5, "", '{"k": 1}')],
                                  "id long, velocity_flags string, fraud_evidence string")
    lists = {r.txn_id: (list(r.flags), list(r.evidence)) for r in L.normalize_risk_lists(texts).collect()}
    assert lists == {1: ([], []), 2: ([], []), 3: (["A"], ["x"]), 4: (["A", "B"], ["a;b"]), 5: ([], ['{"k":1}'])}
