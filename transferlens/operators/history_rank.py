"""Where a transfer's amount lies within everything its sender sent before.

Transfers are numbered by their place in the sender's history. The first ones
are compared with all earlier amounts. Later ones are compared with a sketch of
the history up to shortly before them: sketches are taken at places that lie a
fixed share of the history apart, so a sender has some thousands of them at
most, and what a sketch leaves out is a bounded share of the past. Amounts go
into sketches through grouped aggregation, so no task holds a busy sender.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens.functions.money import valid_number
from transferlens.functions.timecols import MICROS_PER_HOUR, micros
from transferlens.session import staged

#: Transfers that are compared with every earlier amount.
EXACT = 512
#: A sketch leaves out at most this share of the past.
LEFT_OUT = 0.003
#: Amounts taken from a sketch, at even distances in rank; one less than a power of two for the search below.
POINTS = 255
#: Size of a sketch, for a standard error in rank of about 0.0005.
SKETCH_SIZE = 4096


def with_past_count(transfers: DataFrame) -> DataFrame:
    """Each transfer's sender, time, amount, whether the amount is a number, and how many such the sender sent before."""
    at = micros(F.col("created_at"))
    rows = transfers.select(
        F.col("id").alias("txn_id"), "sender_id", at.alias("at"), F.floor(at / F.lit(MICROS_PER_HOUR)).cast("long").alias("hour"),
        F.col("source_amount").alias("amount"), valid_number(F.col("source_amount")).alias("known"),
    )
    earlier = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = rows.groupBy("sender_id", "hour").agg(F.count_if("known").alias("sent"))
    hours = hours.select("sender_id", "hour", earlier(Window.partitionBy("sender_id").orderBy("hour"), "sent").alias("before"))
    inside = earlier(Window.partitionBy("sender_id", "hour").orderBy("at", "txn_id"), F.col("known").cast("long"))
    return rows.withColumn("inside", inside).join(hours, ["sender_id", "hour"]).withColumn("past_count", F.col("before") + F.col("inside")).drop("before", "inside", "hour")


def sketched_history(rows: DataFrame) -> DataFrame:
    """For each sender and ``part`` of its history, amounts at even distances in rank among all earlier parts."""
    parts = rows.groupBy("sender_id", "part").agg(F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch"))
    before = Window.partitionBy("sender_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    past = parts.withColumn("past", F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(before)).filter("part >= 0")
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    return past.select("sender_id", "part", F.kll_sketch_get_quantile_double("past", ranks).alias("points"))


def amount_against_history(transfers: DataFrame) -> DataFrame:
    """Per transfer, the number of earlier ones of its sender and the share of them with a smaller amount.

    The share is exact for a sender's first transfers and within 0.01 for all
    others. It is null without a past or an amount. Transfers without an amount are in nobody's past.
    """
    rows = staged(with_past_count(transfers), "amount-history")
    n = F.col("past_count")
    part = F.when(n < EXACT, -1).otherwise(F.floor(F.log(n / F.lit(EXACT)) / F.lit(math.log1p(LEFT_OUT)))).cast("int")
    known = rows.filter("known").withColumn("part", part)

    before = Window.partitionBy("sender_id").orderBy("at", "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    first, later = known.filter("part < 0"), known.filter("part >= 0")
    smaller = F.size(F.filter("past", lambda x: x < F.col("amount")))
    exact = first.withColumn("past", F.collect_list("amount").over(before)).select("txn_id", "past_count", F.when(n > 0, smaller / n).alias("smaller_share"))

    # Only first transfers, of which each sender has few, are brought together by sender.
    # The sketches are written, so that a busy sender's transfers can be split over tasks in the join.
    sketched = later.unionByName(first.join(later.select("sender_id").distinct(), "sender_id", "left_semi").select(*later.columns))
    points = staged(sketched_history(sketched), "amount-history-points")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(POINTS.bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.element_at("points", found + step) < F.col("amount"), found + step).otherwise(found))
    estimated = later.join(points, ["sender_id", "part"]).select("txn_id", "past_count", (below / F.lit(POINTS)).alias("smaller_share"))

    without = rows.filter("NOT known").select("txn_id", "past_count", F.lit(None).cast("double").alias("smaller_share"))
    return exact.unionByName(estimated).unionByName(without)
