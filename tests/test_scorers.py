"""Screening with any scorer, in batch and as a stream, and replies that are asked for once."""

import json
import os
import uuid

import pandas as pd

from tests.compare import spark_rows
from transferlens.operators.scoring import fallback_score, parse_verdicts
from transferlens.plans import jobs as J
from transferlens.sources.tables import Tables

VERDICT = ["txn_id", "source", "is_fraud", "fraud_type", "anomaly_score", "velocity_flags"]


def first_usable(t):
    """Source and verdict of each transfer, picked reply by reply."""
    out = {r.txn_id: ("FALLBACK", r.is_fraud, r.fraud_type, r.anomaly_score, tuple(r.velocity_flags)) for r in fallback_score(t.transfers).collect()}
    replies = parse_verdicts(t.model_replies).filter("error IS NULL AND attempt BETWEEN 1 AND 3").collect()
    for r in sorted(replies, key=lambda r: (r.attempt, r.reply_id), reverse=True):
        if r.txn_id in out:
            out[r.txn_id] = ("MODEL", r.is_fraud, r.fraud_type, r.anomaly_score, tuple(r.velocity_flags))
    return out


def test_model_first_screening(spark, sf001, scratch):
    t = Tables(spark, sf001)
    want = first_usable(t)
    queued = {r.txn_id for r in t.transfer_queue.filter("NOT processed").collect()}
    got = J.model_first_screening_job(spark, sf001, out_dir=scratch)
    assert {r[0]: r[1:] for r in map(tuple, spark_rows(got, VERDICT))} == {i: v for i, v in want.items() if i in queued}
    assert {r.source for r in got.select("source").distinct().collect()} == {"MODEL", "FALLBACK"}
    J.model_first_screening_job(spark, sf001, out_dir=scratch)
    assert spark.read.parquet(os.path.join(scratch, "analysis_log")).count() == got.count()


def logging_model(folder, answer):
    """A made-up model that notes each question as a file and fails every third transfer's first attempt."""

    def model(batch: pd.DataFrame, attempt: int) -> pd.Series:
        for i in batch["txn_id"]:
            open(f"{folder}/{i}-{attempt}-{uuid.uuid4().hex}", "w").close()
        return pd.Series([None if i % 3 == 0 and attempt == 1 else answer for i in batch["txn_id"]])

    return model
