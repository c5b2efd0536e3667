"""Screening outputs, logs and remediation: laws and plain-Python statements."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from transferlens.operators import remediation as R
from transferlens.operators import scoring as SC
from transferlens.operators.signals import all_signals
from transferlens.plans import jobs as J
from transferlens.sources.tables import Tables


def test_batch_screening_writes_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="tl-screen-")
    res = J.fraud_screening_batch_job(spark, sf001, out_dir=out)
    n = res.count()
    t = Tables(spark, sf001)
    pending = t.transfer_queue.filter(~F.col("processed"))
    known = pending.join(t.transfers.select(F.col("id").alias("txn_id")), "txn_id", "left_semi")
    assert n == known.select("txn_id").distinct().count() == res.select("txn_id").distinct().count()
    J.fraud_screening_batch_job(spark, sf001, out_dir=out)
    for name in ("analysis_log", "analysis_archive", "remediation_log"):
        assert spark.read.parquet(os.path.join(out, name)).count() == n
    log = spark.read.parquet(os.path.join(out, "analysis_log"))
    newest = t.analysis_log.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in log.select("id").collect()) == list(range(newest + 1, newest + 1 + n))
    audit = spark.read.parquet(os.path.join(out, "remediation_log"))
    assert audit.join(log.withColumnRenamed("id", "analysis_id"), ["analysis_id", "txn_id"]).count() == n
    after = Tables(spark, [sf001, out])
    assert after.transfer_queue.filter(~F.col("processed")).count() == 0 and after.transfer_queue.count() == t.transfer_queue.count()
    want = {r.txn_id: (r.decision, r.anomaly_score) for r in res.collect()}
    before = {r.id: (r.status, r.anomaly_score) for r in t.transfers.collect()}
    same = lambda x: tuple(repr(v) for v in x)  # NaN equals itself
    assert {r.id: same((r.status, r.anomaly_score)) for r in after.transfers.collect()} == {i: same(v) for i, v in (before | want).items()}
    critical = {r.sender_id for r in res.filter("risk_tier = 'CRITICAL'").collect()}
    frozen = {r.id: (r.wallet_frozen, r.kyc_status) for r in after.users.collect()}
    assert len(frozen) == t.users.count() and all(frozen.get(u, ("FROZEN", "PENDING_SUBMISSION")) == ("FROZEN", "PENDING_SUBMISSION") for u in critical)
    rejects = pending.count() - known.count()
    assert spark.read.parquet(os.path.join(out, "rejected_queue_rows")).count() == rejects if rejects else True


def test_remediation_apply_matches_python(spark, sf001):
    t = Tables(spark, sf001)
    v = SC.replay_model_verdicts(t.model_replies, t.transfers)
    plans = SC.plan_remediation(v, t.transfers)
    summary, users_new, refused = R.remediation_apply(plans, t.users)
    users = pd.read_parquet(os.path.join(sf001, "users.parquet")).set_index("id")
    crit = pd.DataFrame([r.asDict() for r in plans.filter(F.col("risk_tier") == "CRITICAL").collect()])
    got = {r.user_id: r for r in summary.collect()}
    expect = {}
    for sender, g in crit.groupby("sender_id"):
        if sender not in users.index:
            continue
        frozen = (users.loc[sender, "wallet_frozen"] or "ACTIVE") == "FROZEN"
        refusals = 0
        for _ in g.sort_values("txn_id").itertuples():
            if frozen:
                refusals += 1
            frozen = True
        expect[sender] = (len(g), refusals)
    assert {k: (r.critical_plans, r.refused_freezes) for k, r in got.items()} == expect
    assert refused.count() == sum(x[1] for x in expect.values())
    snap = {r.id: r for r in users_new.collect()}
    for u in expect:
        assert (snap[u].wallet_frozen, snap[u].kyc_status, snap[u].kyc_document_type) == ("FROZEN", "PENDING_SUBMISSION", None)


def test_export_records(spark):
    # Made-up uploads, one with an invalid UTF-8 byte and one with nulls.
    rows = [(1, 5, "a.csv", dt.datetime(2025, 3, 1, 10, 0, 0), b"ok\xff"),
            (2, 6, None, dt.datetime(2025, 3, 1, 10, 0, 0, 250), None)]
    df = spark.createDataFrame(rows, "upload_id long, sender_id long, file_name string, uploaded_at timestamp_ntz, content binary")
    got = {r.upload_id: r for r in R.result_export(df).collect()}
    assert got[1].uploaded_at == "2025-03-01T10:00:00" and got[2].uploaded_at == "2025-03-01T10:00:00.000250"
    assert got[1].content == "ok�"
    rec = json.loads(got[2].record)
    assert rec == {"upload_id": 2, "sender_id": 6, "file_name": None, "uploaded_at": "2025-03-01T10:00:00.000250", "content": None}


def test_log_writers_rerun_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="tl-logs-")
    a = J.analysis_log_write_job(spark, sf001, out_dir=out).count()
    b = J.analysis_log_write_job(spark, sf001, out_dir=out).count()
    c = J.analysis_archive_write_job(spark, sf001, out_dir=out).count()
    d = J.analysis_archive_write_job(spark, sf001, out_dir=out).count()
    e = J.remediation_log_job(spark, sf001, out_dir=out).count()
    f = J.remediation_log_job(spark, sf001, out_dir=out).count()
    assert a == b == c == d and e == f == Tables(spark, sf001).analysis_log.count()
    arch = spark.read.parquet(os.path.join(out, "analysis_archive"))
    sample = arch.filter(F.col("velocity_flags").contains(",")).select("velocity_flags").first()
    if sample:
        assert sample.velocity_flags.startswith('["') and '", "' in sample.velocity_flags
