"""Intake: payout files, references, queueing and rerun safety."""

import datetime as dt
import os
import re
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from transferlens.operators import intake as IN
from transferlens.plans import jobs as J
from transferlens.sources import bulk_csv
from transferlens.sources.bulk_csv import bulk_csv_read, parse_upload
from transferlens.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 3, 1, 10, 0)


def test_parse_upload_rules():
    assert parse_upload("pay.txt", b"recipient_id,source_amount\n1,2\n") == ("NOT_CSV", [])
    assert parse_upload("pay.CSV", b"recipient_id,source_amount\n1,2\n") == ("NOT_CSV", [])
    assert parse_upload("pay.csv", "recipient_id,source_amount\n1,caf\xe9\n".encode("latin-1")) == ("NOT_UTF8", [])
    assert parse_upload("pay.csv", "﻿recipient_id,source_amount\n1,2\n".encode()) == ("MISSING_HEADERS", [])
    assert parse_upload("pay.csv", b"") == ("MISSING_HEADERS", [])
    assert parse_upload("pay.csv", b"Recipient_id,source_amount\n1,2\n") == ("MISSING_HEADERS", [])
    err, rows = parse_upload("pay.csv", b"note,source_amount,recipient_id\r\nx, 12.5 ,7\r\n\r\n\"a,b\",\"1,0\",8\r\n,,\r\n9\r\n")
    assert err is None
    assert list(rows) == [(1, "7", " 12.5 "), (2, "8", "1,0"), (3, "", ""), (4, None, None)]


def test_rows_of_large_files_leave_in_batches(monkeypatch):
    monkeypatch.setattr(bulk_csv, "ROWS_PER_BATCH", 4)
    content = b"recipient_id,source_amount\n" + b"".join(b"%d,5\n" % k for k in range(9))
    files = pd.DataFrame({"upload_id": [1, 2, 3], "sender_id": 7, "file_name": ["a.csv", "b.txt", "c.csv"], "content": [content] * 3})
    parts = list(bulk_csv._parse_partition(iter([files])))
    assert [len(p) for p in parts] == [4, 4, 4, 4, 3]
    rows = pd.concat(parts)
    assert [*zip(rows.upload_id, rows.row, strict=True)] == [(1, k) for k in range(1, 10)] + [(2, 0)] + [(3, k) for k in range(1, 10)]


def test_bulk_rows_and_summary(spark):
    users = spark.createDataFrame(
        [(1, "APPROVED", None), (2, "PENDING_APPROVAL", None)], "id long, kyc_status string, base_currency string"
    )
    recips = spark.createDataFrame(
        [(10, 1, "inr"), (11, 1, "usd"), (12, 2, "usd"), (13, 1, "KES")], "id long, sender_id long, currency string"
    )
    rates = spark.createDataFrame([("USD", "INR", 83.4, 0.012)], "source_currency string, target_currency string, rate double, fee_percentage double")
    # Made-up payout files.
    files = [
        (1, 1, "a.csv", T0, b"recipient_id,source_amount\n10,500\nx,10\n1,\n1.0,10\n1,nan\n999,-5\n12,5\n13,5\n11, 200 \n"),
        (2, 2, "b.csv", T0, b"recipient_id,source_amount\n10,5\n"),
        (3, 1, "c.txt", T0, b"recipient_id,source_amount\n10,5\n"),
    ]
    uploads = spark.createDataFrame(files, SCHEMAS["bulk_uploads"])
    res = {(r.upload_id, r.row): r for r in IN.bulk_transfer_intake(uploads, users, recips, rates).collect()}
    assert res[(1, 1)].error is None and (res[(1, 1)].fee, res[(1, 1)].target_amount, res[(1, 1)].status) == (6.0, 41700.0, "PENDING")
    assert [res[(1, i)].error for i in range(2, 10)] == [
        "PARSE_ERROR", "PARSE_ERROR", "PARSE_ERROR", "PARSE_ERROR", "AMOUNT_NOT_POSITIVE", "RECIPIENT_NOT_FOUND",
        "PAIR_NOT_SUPPORTED", None]
    assert res[(1, 2)].recipient_id is None and res[(1, 2)].source_amount is None
    assert (res[(1, 9)].exchange_rate, res[(1, 9)].fee) == (1.0, 1.0)
    assert res[(2, 0)].error == "KYC_NOT_APPROVED" and res[(3, 0)].error == "NOT_CSV"
    summary = {r.upload_id: r for r in IN.bulk_summary(IN.bulk_transfer_intake(uploads, users, recips, rates), uploads).collect()}
    s = summary[1]
    assert (s.total_rows, s.accepted, s.rejected) == (9, 2, 7) and s.errors[0] == "2:PARSE_ERROR" and s.errors[-1] == "8:PAIR_NOT_SUPPORTED"
    assert (summary[2].file_error, summary[2].total_rows, list(summary[2].errors)) == ("KYC_NOT_APPROVED", 0, [])


def test_references_are_distinct_new_and_stable(spark, sf001):
    t = Tables(spark, sf001)
    a = {r.request_id: r.reference_number for r in IN.assign_references(t.transfer_requests, t.transfers).collect()}
    b = {r.request_id: r.reference_number for r in IN.assign_references(t.transfer_requests.repartition(3), t.transfers).collect()}
    existing = {r.reference_number for r in t.transfers.select("reference_number").collect()}
    assert a == b and len(set(a.values())) == len(a) == t.transfer_requests.count()
    assert not (set(a.values()) & existing)
    assert all(re.fullmatch(r"REMIT-[0-9]{8}", v) for v in a.values())


def test_intakes_share_a_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="tl-shared-")
    single = J.transfer_intake_job(spark, sf001, out_dir=out).filter("error IS NULL").count()
    bulk = J.bulk_transfer_intake_job(spark, sf001, out_dir=out).filter("error IS NULL AND row > 0").count()
    J.bulk_transfer_intake_job(spark, sf001, out_dir=out)
    new = spark.read.parquet(os.path.join(out, "transfers"))
    assert new.count() == single + bulk == new.select("id").distinct().count() == new.select("reference_number").distinct().count()


def test_odd_files_of_payouts(spark):
    # Made-up uploads: a header alone from a sender who may not send, and an unclosed quote before much text.
    users = spark.createDataFrame([(1, "REJECTED", "USD"), (2, "APPROVED", "USD")], "id long, kyc_status string, base_currency string")
    recipients = spark.createDataFrame([(5, 2, "USD")], "id long, sender_id long, currency string")
    rates = spark.createDataFrame([], "source_currency string, target_currency string, rate double, fee_percentage double")
    content = [b"recipient_id,source_amount\n", b'recipient_id,source_amount\n5,"' + b"x" * 200_000]
    uploads = spark.createDataFrame([(k + 1, k + 1, "a.csv", c) for k, c in enumerate(content)], "upload_id long, sender_id long, file_name string, content binary")
    got = {(r.upload_id, r.row, r.error) for r in IN.bulk_transfer_intake(uploads, users, recipients, rates).collect()}
    assert got == {(1, 0, "KYC_NOT_APPROVED"), (2, 1, "PARSE_ERROR")}


def test_intake_rerun_adds_nothing_and_queues_each_transfer(spark, sf001):
    out = tempfile.mkdtemp(prefix="tl-intake-")
    res = J.transfer_intake_job(spark, sf001, out_dir=out)
    accepted = res.filter(F.col("error").isNull()).count()
    J.transfer_intake_job(spark, sf001, out_dir=out)
    written = spark.read.parquet(os.path.join(out, "transfers"))
    queue = spark.read.parquet(os.path.join(out, "transfer_queue"))
    assert written.count() == accepted == queue.count() == queue.select("txn_id").distinct().count()
    assert queue.filter(F.col("processed") | (F.col("status") != "PENDING")).count() == 0
    existing = spark.read.parquet(os.path.join(sf001, "transfers.parquet"))
    assert written.join(existing, "id", "left_semi").count() == 0
    assert written.join(existing, "reference_number", "left_semi").count() == 0


def test_queue_enqueue_adds_each_missing_transfer_once(spark, sf001):
    t = Tables(spark, sf001)
    rows = IN.queue_enqueue(t.transfers, t.transfer_queue)
    missing = t.transfers.join(t.transfer_queue.select("reference_number"), "reference_number", "left_anti")
    assert rows.count() == missing.count() == rows.select("id").distinct().count()
    assert rows.join(t.transfer_queue.select("id"), "id", "left_semi").count() == 0
    assert IN.queue_enqueue(t.transfers, t.transfer_queue.unionByName(rows)).count() == 0


def test_bulk_job_appends_unique_transfers(spark, sf001):
    out = tempfile.mkdtemp(prefix="tl-bulk-")
    res = J.bulk_transfer_intake_job(spark, sf001, out_dir=out)
    ok = res.filter(F.col("error").isNull() & (F.col("row") > 0)).count()
    new = spark.read.parquet(os.path.join(out, "transfers"))
    assert new.count() == ok == new.select("id").distinct().count() == new.select("reference_number").distinct().count()
    t = Tables(spark, sf001)
    approved = t.users.filter(F.col("kyc_status") == "APPROVED").select(F.col("id").alias("sender_id"))
    raw = bulk_csv_read(t.bulk_uploads).join(approved, "sender_id", "left_semi")
    assert raw.filter(F.col("row") > 0).count() == res.filter(F.col("row") > 0).count()
