"""Merging the pushed and the polled deliveries of new transfers into one stream.

Both paths are file streams. Each micro-batch reduces its deliveries to one
row per transfer, with the earliest delivery and a count, and writes them to a
folder named by batch id, so a batch that runs again only rewrites its own
folder. Earliest and count can be merged in any order, which readers do, so the
stream holds no state, however many transfers it has seen and however late
a delivery comes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def deliveries(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Union of both paths: the transfer, and the delivery's place in time (pushed first on a tie) with its reference."""
    p = pushed.select(
        F.col("id").alias("txn_id"),
        F.struct(F.col("created_at").alias("at"), F.lit(0).alias("path"), F.lit(0).cast("long").alias("seq"), "reference_number").alias("delivery"),
    )
    q = polled.select(
        "txn_id", F.struct(F.col("created_at").alias("at"), F.lit(1).alias("path"), F.col("id").alias("seq"), "reference_number").alias("delivery"),
    )
    return p.unionByName(q)


def start_dedup_stream(spark: SparkSession, pushed: DataFrame, polled: DataFrame, out_dir: str, available_now: bool = True):
    """Start the merged stream; each batch writes what it adds to its transfers under ``results/batch_id=N``."""
    results = os.path.join(out_dir, "results")

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("txn_id").agg(F.min("delivery").alias("first"), F.count(F.lit(1)).alias("deliveries"))
        added.write.mode("overwrite").parquet(os.path.join(results, f"batch_id={batch_id}"))

    w = deliveries(pushed, polled).writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def dedup_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per transfer delivered so far: its first delivery and the number of deliveries on both paths."""
    merged = spark.read.parquet(os.path.join(out_dir, "results")).groupBy("txn_id").agg(
        F.min("first").alias("first"), F.sum("deliveries").alias("deliveries")
    )
    return merged.select("txn_id", "first.reference_number", F.col("first.at").alias("first_seen"), "deliveries")
