"""Mule rings (senders tied by accounts they both paid) and the onward path of stolen money.

Components are found in a few rounds of joins and grouped minima; the loop on
the driver reads one count and one checksum per round. Each round's edges are
written, so an executor loss replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.functions.text import account_number_key
from transferlens.operators.signals import recipient_owners
from transferlens.session import staged, work_dir

CARRIES_MONEY = ("FUNDED", "PROCESSING", "COMPLETED")


def sender_account_edges(transfers: DataFrame, recipients: DataFrame) -> DataFrame:
    """Distinct (sender_id, account) pairs over transfers to known recipients."""
    r = recipients.select(
        F.col("id").alias("recipient_id"),
        F.struct(F.col("bank_name").alias("bank"), account_number_key(F.col("account_number")).alias("acct")).alias("account"),
    )
    return transfers.select("sender_id", "recipient_id").join(r, "recipient_id", "inner").select("sender_id", "account").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node on an edge between ``a`` and ``b``.

    Alternating star steps: each node's larger neighbours, then its smaller
    ones, are tied to the smallest node next to it, until only stars are left.
    Distances shrink by a constant factor, so long chains take few rounds; the
    number of edges never grows. Rows with a null end are left out.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges, before = staged(edges.distinct(), "components"), None
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges = edges.filter("u != v")
    while True:
        # Smallest neighbours are written before they are joined, so that a node with very many neighbours can be spread over tasks.
        both = edges.union(edges.select("v", "u"))
        low = staged(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
        large = staged(both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components")
        low = staged(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = staged(small.select("e.u", "e.v").filter("u != v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def fraud_ring_components(transfers: DataFrame, recipients: DataFrame) -> DataFrame:
    """Connected components of senders linked through accounts they both paid.

    Each account ties its senders to the smallest of them; a ring is named
    after the smallest sender id it holds.
    """
    edges = staged(sender_account_edges(transfers, recipients), "ring-edges")
    first = edges.groupBy("account").agg(F.min("sender_id").alias("first_sender"))
    labels = connected_components(edges.join(first, "account"), "sender_id", "first_sender")
    labels = staged(labels.select(F.col("node").alias("sender_id"), F.col("component").alias("label")), "ring-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    accts = edges.join(labels, "sender_id").select("label", "account").distinct().groupBy("label").agg(
        F.count(F.lit(1)).alias("ring_accounts")
    )
    return labels.join(sizes, "label").join(accts, "label").select(
        "sender_id", F.col("label").alias("ring_id"), "ring_size", "ring_accounts"
    )


def trace_fraud_money(transfers: DataFrame, recipients: DataFrame, users: DataFrame, log: DataFrame) -> DataFrame:
    """Transfers judged fraudulent and every later transfer of the people their money reached, with the fewest hops to each.

    Each round looks at the users whom money reached earlier than in any round
    before, and traces what they sent between the two times. So every transfer
    is traced once, and a round costs what it adds, however long the chains.
    """
    spark = transfers.sparkSession
    judged = log.filter("is_fraud").select(F.col("txn_id").alias("id")).distinct().withColumn("fraud", F.lit(True))
    paid = recipient_owners(recipients, users).withColumnRenamed("owner_id", "paid_user_id")
    moves = transfers.filter(F.col("status").isin(*CARRIES_MONEY)).join(judged, "id", "left").join(paid, "recipient_id", "left")
    moves = staged(moves.select(F.col("id").alias("txn_id"), "sender_id", "paid_user_id", "created_at", "fraud"), "money-moves")
    others = moves.filter("fraud IS NULL").drop("fraud")
    found, folder = moves.filter("fraud").drop("fraud"), work_dir(spark, "traced-money")
    reached, hops = None, 0
    while True:
        path = f"{folder}/hops={hops}"
        found.write.parquet(path)
        found = spark.read.schema(others.schema).parquet(path)
        if found.isEmpty():
            break
        # A payment to oneself moves no money on.
        now = found.filter("paid_user_id <> sender_id").groupBy(F.col("paid_user_id").alias("sender_id")).agg(F.min("created_at").alias("since"))
        if reached is None:
            reached = now.withColumn("until", F.lit(None).cast("timestamp_ntz"))
        else:
            before = reached.select("sender_id", F.col("since").alias("until"))
            reached = before.join(now, "sender_id", "full").select("sender_id", F.least("since", "until").alias("since"), "until")
        reached = staged(reached, "reached-users")
        new = reached.filter("until IS NULL OR since < until")
        found = others.join(new, "sender_id").filter("created_at > since AND (until IS NULL OR created_at <= until)").select(*others.columns)
        hops += 1
    return spark.read.schema("txn_id long, sender_id long, paid_user_id long, hops int").parquet(folder)
