"""Audit reports on rows made up for the tests, and laws that hold on any tables."""

import os

import pytest
from pyspark.sql import functions as F
from transferlens.operators.graph import trace_fraud_money
from transferlens.plans import jobs as J
from transferlens.sources.tables import Tables


def test_long_chains_are_traced_whole_and_equal_times_never_link(spark):
    # User i pays user i + 1 on day i; the last two transfers share their time.
    n = 20
    people = spark.range(1, n + 2).select("id", F.concat(F.lit("Person "), "id").alias("full_name"))
    payees = spark.range(1, n + 1).select("id", F.concat(F.lit("Person "), F.col("id") + 1).alias("name"))
    day = F.least("id", F.lit(n - 1)).cast("int")
    sent = payees.select("id", F.col("id").alias("sender_id"), F.col("id").alias("recipient_id"), F.lit("FUNDED").alias("status"),
                         F.date_add(F.lit("2025-01-01").cast("date"), day).cast("timestamp_ntz").alias("created_at"))
    judged = spark.createDataFrame([(1, True), (1, True), (5, False)], "txn_id long, is_fraud boolean")
    rows = trace_fraud_money(sent, payees, people, judged).collect()
    assert sorted((r.txn_id, r.paid_user_id, r.hops) for r in rows) == [(i, i + 1, i - 1) for i in range(1, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cohorts_hold_every_transfer_and_user(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, data)
    weeks = J.sender_first_seen_cohorts_job(spark, data).cache()
    total = weeks.agg(F.sum("n_transfers"), F.sum("n_users"), F.sum("n_senders"), F.sum("n_fraud")).first()
    assert tuple(total) == (t.transfers.count(), t.users.count(), t.transfers.select("sender_id").distinct().count(),
                            J.rule_score_job(spark, data).filter("is_fraud").count())
    assert weeks.filter("dayofweek(signup_week) <> 2").isEmpty() and weeks.count() == weeks.select("signup_week").distinct().count()


def test_backtest_covers_each_reviewed_transfer(spark, sf0001):
    rows = J.screening_backtest_job(spark, sf0001).collect()
    assert len(rows) == 303
    for scorer in ("RULE", "AMOUNT", "LOG"):
        assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows if r.scorer == scorer}) == 1
