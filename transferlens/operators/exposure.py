"""Money owed to payees over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens.functions.money import cents, round2
from transferlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE, micros


def payout_exposure(transfers: DataFrame) -> DataFrame:
    """Per payout currency and day, the most that was owed at any moment and what was owed at the day's end, in cents.

    A transfer owes its target amount from its creation until it is completed;
    funded and processing ones still owe it. Amounts that are no finite number count as nothing.

    Every transfer adds its amount at one moment and takes it off at another.
    Running totals are made within minutes and then over one row per minute,
    so a currency that most transfers use is spread over many tasks.
    """
    created, updated = micros(F.col("created_at")), micros(F.col("updated_at"))
    completed = F.col("status") == "COMPLETED"
    owing = transfers.filter(F.col("status").isin("FUNDED", "PROCESSING") | (completed & (F.col("updated_at") > F.col("created_at"))))
    amount = F.coalesce(cents(round2(F.col("target_amount"))), F.lit(0))
    change = lambda at, by: F.struct(at.alias("at"), by.alias("change"))
    changes = owing.select("target_currency", F.inline(F.array_compact(F.array(change(created, amount), F.when(completed, change(updated, -amount))))))

    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY)).cast("long")
    first, last = transfers.agg(day(F.min(created)), day(F.max(created))).first()
    if first is None:  # no transfers
        first, last = 0, -1
    # A change of nothing at each midnight gives every day a row, and the total that it begins with.
    midnights = owing.select("target_currency").distinct().select(
        "target_currency", F.explode(F.expr(f"transform(filter(sequence({first}L, {last + 1}L), d -> d <= {last}), d -> d * {MICROS_PER_DAY})")).alias("at"), F.lit(0).cast("long").alias("change"),
    )
    moments = changes.filter(day(F.col("at")) <= last).unionByName(midnights).groupBy("target_currency", "at").agg(F.sum("change").alias("change"))

    minute = F.floor(F.col("at") / F.lit(MICROS_PER_MINUTE)).cast("long")
    inside = Window.partitionBy("target_currency", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = moments.withColumn("minute", minute).withColumn("total", F.sum("change").over(inside)).groupBy("target_currency", "minute").agg(
        F.max("total").alias("peak"), F.sum("change").alias("change")
    )
    upto = F.sum("change").over(Window.partitionBy("target_currency").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    totals = minutes.withColumn("closing", upto).withColumn("peak", F.col("closing") - F.col("change") + F.col("peak"))
    date = F.date_from_unix_date(day(F.col("minute") * F.lit(MICROS_PER_MINUTE)).cast("int"))
    return totals.groupBy("target_currency", date.alias("day")).agg(
        F.max("peak").cast("long").alias("peak_cents"), F.max_by("closing", "minute").cast("long").alias("closing_cents")
    )
