"""Velocity flags on a transfer stream, right for rows however late they arrive.

Each sender's transfers are keyed state (:mod:`transferlens.streaming.history`).
A late transfer can change the flags of later ones, so those are emitted again;
the flags of a transfer are those of the last batch that emitted it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.config import DEFAULTS, Thresholds
from transferlens.functions.timecols import MICROS_PER_DAY
from transferlens.operators import signals as S
from transferlens.session import ship_package, staged
from transferlens.streaming.history import FLAG_COLUMNS, SenderHistory

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def numbered_accounts(recipients: DataFrame) -> DataFrame:
    """Each payee's save time and bank account, which is named by the smallest recipient id that has it."""
    r = S.recipient_accounts(recipients)
    numbers = r.groupBy("account").agg(F.min("recipient_id").alias("number"))
    return r.join(numbers, "account").select("recipient_id", "recipient_created_at", "number")


def flag_changes(transfers: DataFrame, recipients: DataFrame, keep_days: int | None = None, th: Thresholds = DEFAULTS) -> DataFrame:
    """``txn_id``, ``step`` and the five flags of every transfer whose flags a batch sets or changes.

    ``recipients`` comes from :func:`numbered_accounts`. State is kept for
    good, so that no transfer is too late. With ``keep_days``, what hasn't
    changed for so many days is forgotten, and later transfers are flagged by
    what is left.
    """
    rows = S.transfer_base(transfers).join(recipients, "recipient_id", "left").select(
        "sender_id", "ts", F.col("txn_id").alias("id"), F.coalesce("recipient_id", F.lit(-1)).alias("recipient"),
        F.coalesce("number", F.lit(-1)).alias("account"), F.coalesce("cents", F.lit(0)).cast("long").alias("cents"), F.col("cents").isNotNull().alias("valued"),
        S.fresh_payee(th).alias("fresh"), S.hit_unusual_hours(th).alias("unusual"),
    )
    keep_ms = keep_days * MICROS_PER_DAY // 1000 if keep_days else None
    schema = "txn_id long, step int, " + ", ".join(f"{c} boolean" for c in FLAG_COLUMNS)
    return rows.groupBy("sender_id").transformWithStateInPandas(
        SenderHistory(th, keep_ms), schema, "Update", "ProcessingTime" if keep_ms else "None",
    )


def start_velocity_stream(
    spark: SparkSession, transfers_stream: DataFrame, recipients: DataFrame, out_dir: str,
    available_now: bool = True, keep_days: int | None = None, th: Thresholds = DEFAULTS,
):
    """Start the stream; each batch writes the flags it emits under its batch id, so one that runs again only repeats its own."""
    results = os.path.join(out_dir, "results")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(results, f"batch_id={batch_id}"))

    ship_package(spark)
    changes = flag_changes(transfers_stream, staged(numbered_accounts(recipients), "numbered-accounts"), keep_days, th)
    w = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # a query keeps the settings it is started with
    try:
        return w.start()
    finally:
        spark.conf.set(PROVIDER, before)


def velocity_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flags per transfer, as last emitted."""
    r = spark.read.parquet(os.path.join(out_dir, "results"))
    # The batch and its flags in one number, which Spark can keep the largest of without sorting.
    flags = sum((F.col(c).cast("long") * (1 << k) for k, c in enumerate(FLAG_COLUMNS)), F.col("batch_id").cast("long") * (1 << len(FLAG_COLUMNS)))
    best = r.groupBy("txn_id").agg(F.max(flags).alias("_b"))
    return best.select("txn_id", *[(F.col("_b").bitwiseAND(F.lit(1 << k)) != 0).alias(c) for k, c in enumerate(FLAG_COLUMNS)])
