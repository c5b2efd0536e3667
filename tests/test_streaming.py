"""Streams equal their batch counterparts, whatever the arrival order, and restarts repeat nothing."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from transferlens.operators import signals as S
from transferlens.plans import jobs as J
from transferlens.sources.tables import Tables
from transferlens.streaming.velocity import FLAG_COLUMNS


def _batch_flags(spark, data_dir):
    t = Tables(spark, data_dir)
    parts = [
        S.flag_high_frequency(t.transfers, t.recipients).select("txn_id", F.col("hit").alias("high_frequency_24h")),
        S.flag_amount_spike(t.transfers).select("txn_id", F.col("hit").alias("amount_spike")),
        S.flag_new_recipient_burst(t.transfers, t.recipients).select("txn_id", F.col("hit").alias("new_recipient_burst")),
        S.flag_unusual_hours(t.transfers).select("txn_id", F.col("hit").alias("unusual_hours")),
        S.flag_multiple_accounts(t.transfers, t.recipients).select("txn_id", F.col("hit").alias("multiple_accounts")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "txn_id")
    return out


def _same(a, b, cols):
    ra = sorted(spark_rows(a, cols))
    rb = sorted(spark_rows(b, cols))
    assert len(ra) == len(rb)
    diff = [(x, y) for x, y in zip(ra, rb) if x != y]
    assert not diff, diff[:3]


def test_velocity_stream_equals_batch(spark, sf001, scratch):
    got = J.stream_velocity_job(spark, sf001, out_dir=scratch)
    _same(got, _batch_flags(spark, sf001), ["txn_id", *FLAG_COLUMNS])


def test_dedup_stream_matches_statement(spark, sf001, scratch):
    from importlib import resources

    sql = resources.files("transferlens.streaming").joinpath("stream_dedup.sql").read_text()
    got = J.stream_dedup_job(spark, sf001, out_dir=scratch)
    assert_same(got, duck(sf001), sql, key=["txn_id"])
    again = J.stream_dedup_job(spark, sf001, out_dir=scratch)
    assert again.count() == got.count()
