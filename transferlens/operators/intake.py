"""Transfer intake: single requests and payout files become priced PENDING transfers.

Validation is a chain of left joins and an ordered ``when``; pricing uses
the broadcast rate table; new ids are the current maximum plus a key of the
input row and references come from a one-to-one map of those keys, so a
rerun over the same input produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.functions.ids import assign_reference_numbers, max_id
from transferlens.functions.money import positive_amount, round2
from transferlens.operators.pricing import validated_requests, with_pricing
from transferlens.sources.bulk_csv import bulk_csv_read

ID_TEXT = r"^[+-]?[0-9]+$"
AMOUNT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TRANSFER_COLUMNS = (
    "id", "reference_number", "sender_id", "recipient_id", "source_currency", "target_currency",
    "source_amount", "target_amount", "exchange_rate", "fee", "status", "created_at", "updated_at",
    "anomaly_score", "velocity_flags", "fraud_explanation", "fraud_evidence",
)


def assign_references(requests: DataFrame, transfers: DataFrame, key: str = "request_id") -> DataFrame:
    """A REMIT- reference per request, distinct and unused by existing transfers."""
    return assign_reference_numbers(requests.select(key), key, transfers).select(key, "reference_number")


def with_new_keys(accepted: DataFrame, transfers: DataFrame) -> DataFrame:
    """Accepted requests with a new transfer id (``txn_id``) and reference each."""
    new = accepted.withColumn("txn_id", F.lit(max_id(transfers, "id")) + F.col("request_id"))
    return new.join(assign_references(accepted, transfers), "request_id")


def transfer_intake(requests: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame, transfers: DataFrame) -> DataFrame:
    """Validate and price single requests; accepted ones get ids, references and PENDING."""
    v = validated_requests(requests, users, recipients, rates)
    base = max_id(transfers, "id")
    ok = F.col("error").isNull()
    fee = round2(F.col("source_amount") * F.col("_fee_p"))
    target = round2(F.col("source_amount") * F.col("_rate_p"))
    priced = v.select(
        "request_id", "error", F.when(ok, F.lit(base) + F.col("request_id")).alias("txn_id"),
        "sender_id", "recipient_id", "source_currency", "target_currency", "source_amount",
        F.when(ok, F.col("_rate_p")).alias("exchange_rate"), F.when(ok, fee).alias("fee"),
        F.when(ok, target).alias("target_amount"), F.when(ok, F.lit("PENDING")).alias("status"), "at",
    )
    refs = assign_references(priced.filter(ok), transfers)
    return priced.join(refs, "request_id", "left").select(
        "request_id", "error", "txn_id", "reference_number", "sender_id", "recipient_id",
        "source_currency", "target_currency", "source_amount", "exchange_rate", "fee", "target_amount", "status", "at",
    )


def new_transfer_rows(accepted: DataFrame, created_col: str) -> DataFrame:
    """Accepted intake rows in the transfers table's shape."""
    return accepted.select(
        F.col("txn_id").alias("id"), "reference_number", "sender_id", "recipient_id", "source_currency",
        "target_currency", "source_amount", "target_amount", "exchange_rate", "fee", "status",
        F.col(created_col).alias("created_at"), F.col(created_col).alias("updated_at"),
        F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("string").alias("velocity_flags"),
        F.lit(None).cast("string").alias("fraud_explanation"), F.lit(None).cast("string").alias("fraud_evidence"),
    )


def queue_enqueue(transfers: DataFrame, queue: DataFrame) -> DataFrame:
    """Queue copies of transfers whose reference is not yet queued: PENDING and unprocessed."""
    missing = transfers.join(queue.select("reference_number"), "reference_number", "left_anti")
    base = max_id(queue, "id")
    return missing.select(
        (F.lit(base) + F.col("id")).alias("id"), F.col("id").alias("txn_id"), "reference_number", "sender_id",
        "recipient_id", "source_currency", "target_currency", "source_amount", "target_amount", "exchange_rate",
        "fee", F.lit("PENDING").alias("status"), "created_at", F.lit(False).alias("processed"),
    )


def validate_bulk_rows(raw: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame) -> DataFrame:
    """Parse and check readable payout rows; the first failing rule is the error."""
    rows = raw.filter(F.col("error").isNull() & (F.col("row") > 0))
    rid_t = F.trim(F.col("recipient_id_text"))
    amt_t = F.trim(F.col("source_amount_text"))
    rid = F.when(rid_t.rlike(ID_TEXT), rid_t.try_cast("long"))
    amt = F.when(amt_t.rlike(AMOUNT_TEXT), amt_t.try_cast("double"))
    amt = F.when(~F.isnan(amt) & (F.abs(amt) != F.lit(float("inf"))), amt)
    parsed = rows.select("upload_id", "sender_id", "row", rid.alias("_rid"), amt.alias("_amt"))
    good = F.col("_rid").isNotNull() & F.col("_amt").isNotNull()
    parsed = parsed.select(
        "upload_id", "sender_id", "row", F.when(good, F.col("_rid")).alias("recipient_id"),
        F.when(good, F.col("_amt")).alias("source_amount"), (~good).alias("_parse_error"),
    )
    u = users.select(F.col("id").alias("sender_id"), F.col("kyc_status").alias("_kyc"), F.col("base_currency").alias("_base"))
    r = recipients.select(F.col("id").alias("recipient_id"), F.col("sender_id").alias("_owner"), F.col("currency").alias("_cur"))
    j = parsed.join(u, "sender_id", "left").join(r, "recipient_id", "left").select(
        "*", F.upper(F.coalesce(F.col("_base"), F.lit("USD"))).alias("source_currency"),
        F.upper(F.col("_cur")).alias("target_currency"),
    )
    p = with_pricing(j, rates)
    err = (
        F.when(~F.coalesce(F.col("_kyc") == "APPROVED", F.lit(False)), F.lit("KYC_NOT_APPROVED"))
        .when(F.col("_parse_error"), F.lit("PARSE_ERROR"))
        .when(~positive_amount(F.col("source_amount")), F.lit("AMOUNT_NOT_POSITIVE"))
        .when(F.col("_owner").isNull() | (F.col("_owner") != F.col("sender_id")), F.lit("RECIPIENT_NOT_FOUND"))
        .when(F.col("_rate_p").isNull(), F.lit("PAIR_NOT_SUPPORTED"))
    )
    return p.withColumn("error", err)


def bulk_transfer_intake(uploads: DataFrame, users: DataFrame, recipients: DataFrame, rates: DataFrame) -> DataFrame:
    """Payout files to priced rows: file errors give one row 0; bad rows are rejected one by one."""
    raw = bulk_csv_read(uploads)
    approved = users.filter(F.col("kyc_status") == "APPROVED").select(F.col("id").alias("sender_id"))
    # Files of senders who may not send are refused whole, whatever they hold.
    refused = uploads.join(approved, "sender_id", "left_anti").select("upload_id", F.lit("KYC_NOT_APPROVED").alias("error"))
    unreadable = raw.filter(F.col("row") == 0).join(approved, "sender_id", "left_semi").select("upload_id", "error")
    files = refused.unionByName(unreadable).select(
        "upload_id", F.lit(0).cast("long").alias("row"), F.lit(None).cast("long").alias("recipient_id"),
        F.lit(None).cast("double").alias("source_amount"), "error",
        F.lit(None).cast("double").alias("exchange_rate"), F.lit(None).cast("double").alias("fee"),
        F.lit(None).cast("double").alias("target_amount"), F.lit(None).cast("string").alias("status"),
    )
    readable = raw.filter(F.col("row") > 0)
    checked = validate_bulk_rows(readable, users, recipients, rates).filter(
        F.col("error").isNull() | (F.col("error") != "KYC_NOT_APPROVED")
    )
    ok = F.col("error").isNull()
    rows = checked.select(
        "upload_id", "row", "recipient_id", "source_amount", "error",
        F.when(ok, F.col("_rate_p")).alias("exchange_rate"),
        F.when(ok, round2(F.col("source_amount") * F.col("_fee_p"))).alias("fee"),
        F.when(ok, round2(F.col("source_amount") * F.col("_rate_p"))).alias("target_amount"),
        F.when(ok, F.lit("PENDING")).alias("status"),
    )
    return files.unionByName(rows)


def bulk_summary(intake: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: file error or row counts, and 'row:code' errors in row order."""
    file_err = intake.filter(F.col("row") == 0).select("upload_id", F.col("error").alias("file_error"))
    rows = intake.filter(F.col("row") > 0)
    counts = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("error").isNull()).alias("accepted"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(), F.struct("row", "error")))).alias("_errs"),
    )
    out = uploads.select("upload_id", "sender_id").join(file_err, "upload_id", "left").join(counts, "upload_id", "left")
    return out.select(
        "upload_id", "sender_id", "file_error",
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce(
            F.transform("_errs", lambda e: F.concat(e["row"].cast("string"), F.lit(":"), e["error"])),
            F.array().cast("array<string>"),
        ).alias("errors"),
    )


def bulk_new_transfers(intake: DataFrame, uploads: DataFrame, users: DataFrame, recipients: DataFrame, transfers: DataFrame) -> DataFrame:
    """Accepted payout rows with the ids (``txn_id``) and references of their new transfers.

    Ids follow the existing maximum: each upload gets an offset from the
    running total of accepted rows of earlier uploads (computed over the small
    one-row-per-upload table), and a row's id is that offset plus its row
    number's rank within the file.
    """
    from pyspark.sql import Window

    ok = intake.filter(F.col("error").isNull() & (F.col("row") > 0))
    per_upload = ok.groupBy("upload_id").agg(F.max("row").alias("_span"))
    offsets = per_upload.withColumn(
        "_off", F.coalesce(F.sum("_span").over(Window.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("upload_id", "_off")
    base = max_id(transfers, "id")
    u = uploads.select("upload_id", "sender_id", "uploaded_at")
    cur = users.select(F.col("id").alias("sender_id"), F.col("base_currency").alias("_base"))
    rc = recipients.select(F.col("id").alias("recipient_id"), F.col("currency").alias("_cur"))
    rows = ok.join(offsets, "upload_id").join(u, "upload_id").join(cur, "sender_id", "left").join(rc, "recipient_id", "left")
    rows = rows.withColumn("_seq", F.col("_off") + F.col("row")).withColumn("txn_id", F.lit(base) + F.col("_seq"))
    rows = rows.withColumn("source_currency", F.upper(F.coalesce("_base", F.lit("USD")))).withColumn("target_currency", F.upper("_cur"))
    refs = assign_reference_numbers(rows.select("_seq"), "_seq", transfers)
    return rows.join(refs, "_seq")
