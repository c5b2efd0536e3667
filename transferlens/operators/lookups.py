"""Key lookups, listings, top-n histories and display rules.

Lookups are semi-joins against a batch of keys, so a key asked for many
times still returns its row once. Listings are global sorts that Spark
range-partitions; the reported rank is computed by a distributed
sort-then-index (no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlens.functions.lists import normalize_list
from transferlens.session import staged

# Status moves offered on the admin review screen, per current status.
NEXT_STATUSES = {
    "FUNDED": ("PROCESSING", "COMPLETED"),
    "PROCESSING": ("COMPLETED", "FAILED"),
    "SUSPICIOUS": ("PROCESSING", "FAILED"),
}
RISK_STATUSES = ("FAILED", "SUSPICIOUS")
PAYEE_COLUMNS = ("id", "name", "account_number", "currency")


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """The rows in ``order``, with their 1-based position as :func:`with_position` finds it."""
    return with_position(df, order, name).orderBy(name)


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based position in ``order`` without pulling all rows into one partition.

    The sorted rows are written once with their partition and index, so that
    the partitions' sizes and the rows themselves come from the same split. A
    row's rank is the size of the partitions before its own plus its index.
    Rows that tie in ``order`` are ranked in any order.
    """
    rows = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    rows = staged(rows, "ranked")
    # One row per partition.
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    out = rows.join(offsets, "_pid").withColumn(name, (F.col("_mid") + F.col("_shift")).cast("long"))
    return out.drop("_pid", "_mid", "_shift")


def user_lookup(users: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """Users whose id is among ``ids.id`` or whose email equals one of ``emails.email`` exactly."""
    by_id = users.join(ids.select(F.col("id")).distinct(), "id", "left_semi")
    by_email = users.join(emails.select("email").distinct(), "email", "left_semi")
    return by_id.unionByName(by_email).dropDuplicates(["id"]).select("id", "email", "full_name", "kyc_status")


def recipient_lookup(recipients: DataFrame, ids: DataFrame) -> DataFrame:
    """Recipients whose id is among ``ids.id``, once each."""
    return recipients.join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", "sender_id", "name", "bank_name", "account_number", "currency"
    )


def transaction_lookup(transfers: DataFrame, ids: DataFrame, refs: DataFrame) -> DataFrame:
    """Transfers matched by id or by exact reference number, once each."""
    by_id = transfers.join(ids.select("id").distinct(), "id", "left_semi")
    by_ref = transfers.join(refs.select("reference_number").distinct(), "reference_number", "left_semi")
    return by_id.unionByName(by_ref).dropDuplicates(["id"]).select(
        "id", "reference_number", "sender_id", "source_amount", "status"
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """Public profile columns; absent wallet state reads ACTIVE and absent currency USD."""
    return users.select(
        "id", "email", "full_name", "role", "kyc_status", "kyc_document_type", "kyc_document_number",
        "wallet_balance", F.coalesce("wallet_frozen", F.lit("ACTIVE")).alias("wallet_frozen"),
        F.coalesce("base_currency", F.lit("USD")).alias("base_currency"), "created_at",
    )


def pending_kyc(users: DataFrame) -> DataFrame:
    """Users whose identity check awaits approval."""
    return users.filter(F.col("kyc_status") == "PENDING_APPROVAL").select(
        "id", "email", "full_name", "kyc_document_type", "kyc_document_number"
    )


def list_users(users: DataFrame) -> DataFrame:
    """All users by id, with their position."""
    return ranked(users.select("id", "email", "role", "kyc_status"), [F.col("id")]).select(
        "rank", "id", "email", "role", "kyc_status"
    )


def list_rates(rates: DataFrame) -> DataFrame:
    """Rates ordered by source then target code point."""
    r = rates.select("source_currency", "target_currency", "rate", "fee_percentage")
    return ranked(r, [F.col("source_currency"), F.col("target_currency")]).select(
        "rank", "source_currency", "target_currency", "rate", "fee_percentage"
    )


def list_transactions(transfers: DataFrame, sender_id: int | None = None) -> DataFrame:
    """All transfers, or one sender's, newest first, with their position."""
    t = transfers if sender_id is None else transfers.filter(F.col("sender_id") == sender_id)
    t = t.select("id", "reference_number", "sender_id", "source_amount", "status", "created_at")
    return ranked(t, [F.col("created_at").desc(), F.col("id").desc()]).select(
        "rank", "id", "reference_number", "sender_id", "source_amount", "status", "created_at"
    )


def list_recipients(recipients: DataFrame, bucket_size: int = 100_000, columns: tuple[str, ...] = PAYEE_COLUMNS) -> DataFrame:
    """Each sender's payees in id order with a per-sender rank and their ``columns``.

    The rank is a running count split by id ranges, so a sender with a very
    large payee book is spread over several tasks.
    """
    from transferlens.operators.windows import running_count

    r = recipients.select("sender_id", *columns)
    out = running_count(r, "sender_id", ["id"], F.floor(F.col("id") / F.lit(bucket_size)), name="rank")
    return out.select("sender_id", "rank", *columns)


def latest_recipient(recipients: DataFrame) -> DataFrame:
    """Per (sender, account number as stored), the payee row with the highest id."""
    r = recipients.groupBy("sender_id", "account_number").agg(
        F.max(F.struct("id", "name", "bank_name", "currency", "created_at")).alias("m")
    )
    return r.select("sender_id", "account_number", "m.id", "m.name", "m.bank_name", "m.currency", "m.created_at")


def _newest(df: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` rows per key, newest first. Spark pre-limits each group map-side."""
    w = Window.partitionBy(key).orderBy(F.col("created_at").desc(), F.col("id").desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def sender_history(transfers: DataFrame, recipients: DataFrame, n: int = 20) -> DataFrame:
    """Each sender's ``n`` newest transfers, any status, with the payee's name (null if gone)."""
    top = _newest(transfers.select("id", "sender_id", "recipient_id", "source_amount", "status", "created_at"), "sender_id", n)
    names = recipients.select(F.col("id").alias("recipient_id"), F.col("name").alias("recipient_name"))
    return top.join(names, "recipient_id", "left").select(
        "sender_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("txn_id"), "recipient_id",
        "recipient_name", "source_amount", "status", "created_at",
    )


def recipient_history(transfers: DataFrame, users: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest transfers to each recipient id, with the sender's name."""
    top = _newest(transfers.select("id", "sender_id", "recipient_id", "source_amount", "status", "created_at"), "recipient_id", n)
    names = users.select(F.col("id").alias("sender_id"), F.col("full_name").alias("sender_name"))
    return top.join(names, "sender_id", "left").select(
        "recipient_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("txn_id"), "sender_id",
        "sender_name", "source_amount", "status", "created_at",
    )


def sender_statement(transfers: DataFrame, recipients: DataFrame) -> DataFrame:
    """Statement line per transfer: payee label, unrounded total cost and a risk marker."""
    r = recipients.select(
        F.col("id").alias("recipient_id"), F.col("sender_id").alias("_owner"), F.col("name").alias("_name"),
        F.col("bank_name").alias("_bank"),
    )
    j = transfers.join(r, "recipient_id", "left")
    own = F.col("_owner").isNotNull() & (F.col("_owner") == F.col("sender_id"))
    label = F.when(own, F.concat(F.col("_name"), F.lit(" ("), F.col("_bank"), F.lit(")"))).otherwise(
        F.concat(F.lit("Recipient ID: "), F.col("recipient_id").cast("string"))
    )
    return j.select(
        F.col("id").alias("txn_id"), "sender_id", "reference_number", label.alias("label"), "source_amount", "fee",
        (F.col("source_amount") + F.col("fee")).alias("total_cost"), "target_amount", "target_currency",
        F.col("status").isin(*RISK_STATUSES).alias("is_risk"),
    )


def review_worklist(transfers: DataFrame) -> DataFrame:
    """Admin review rows: a risk marker and the status moves offered."""
    nxt = F.lit(None).cast("array<string>")
    expr = None
    for status, moves in NEXT_STATUSES.items():
        arr = F.array(*[F.lit(m) for m in moves])
        expr = F.when(F.col("status") == status, arr) if expr is None else expr.when(F.col("status") == status, arr)
    nxt = expr.otherwise(F.array().cast("array<string>"))
    return transfers.select(
        F.col("id").alias("txn_id"), "status", F.coalesce(F.col("status").isin(*RISK_STATUSES), F.lit(False)).alias("is_risk"),
        nxt.alias("next_statuses"),
    )


def normalize_risk_lists(transfers: DataFrame) -> DataFrame:
    """Clean flag and evidence lists from whatever text form they were stored in."""
    flags = F.filter(normalize_list(F.col("velocity_flags")), lambda x: ~x.isin("NONE", "none"))
    return transfers.select(
        F.col("id").alias("txn_id"), flags.alias("flags"), normalize_list(F.col("fraud_evidence")).alias("evidence")
    )


def risk_breakdown(transfers: DataFrame) -> DataFrame:
    """Displayed risk band, severity and readable flag labels per transfer."""
    score = F.coalesce(F.col("anomaly_score"), F.lit(0.0))
    ok = ~F.isnan(score)
    band = F.when(ok & (score >= 75), "HIGH RISK").when(ok & (score >= 50), "MEDIUM RISK").otherwise("LOW RISK")
    sev = (
        F.when((F.col("status") == "FAILED") | (ok & (score >= 75)), "danger")
        .when((F.col("status") == "SUSPICIOUS") | (ok & (score >= 50)), "warning")
        .otherwise("success")
    )
    flags = F.filter(normalize_list(F.col("velocity_flags")), lambda x: ~x.isin("NONE", "none"))
    labels = F.transform(flags, lambda x: F.regexp_replace(x, "_", " "))
    return transfers.select(
        F.col("id").alias("txn_id"), score.alias("score"), band.alias("band"), sev.alias("severity"), labels.alias("labels")
    )


def unqueued_transfers(transfers: DataFrame, queue: DataFrame) -> DataFrame:
    """Transfers whose reference number is in no queue row."""
    return transfers.join(queue.select("reference_number"), "reference_number", "left_anti").select(
        F.col("id").alias("txn_id"), "reference_number", "sender_id", "source_amount", "status", "created_at"
    )


def pending_backlog(queue: DataFrame) -> DataFrame:
    """Unprocessed queue rows in the transfer's shape, oldest first."""
    return (
        queue.filter(~F.col("processed"))
        .select(
            F.col("id").alias("queue_id"), F.col("txn_id").alias("id"), "reference_number", "sender_id", "recipient_id",
            "source_currency", "target_currency", "source_amount", "target_amount", "exchange_rate", "fee", "status",
            "created_at",
        )
        .orderBy("created_at", "queue_id")
    )


def payees_of(recipients: DataFrame, senders: DataFrame) -> DataFrame:
    """The saved payees of ``senders`` (``sender_id``, repeats allowed) with their bank details, ranked by id within each sender."""
    columns = ("id", "name", "bank_name", "account_number", "routing_number", "country", "currency")
    return list_recipients(recipients.join(senders.select("sender_id"), "sender_id", "left_semi"), columns=columns)
