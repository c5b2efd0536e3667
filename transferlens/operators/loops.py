"""Money that comes back to whoever sent it, through any number of other people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, micros
from transferlens.operators.signals import recipient_owners
from transferlens.operators.windows import running_latest
from transferlens.session import staged


def _day(time: str) -> F.Column:
    return F.floor(F.col(time) / F.lit(MICROS_PER_DAY)).cast("long")


def _latest_opening(arrivals: DataFrame, rows: DataFrame, at_once: bool) -> DataFrame:
    """``rows`` with ``latest``: the latest ``opened`` among ``arrivals`` of the same ``start`` and ``holder`` before their ``ts``, or at it too."""
    both = rows.withColumn("asks", F.lit(True)).unionByName(arrivals.select("start", "holder", "ts", F.col("opened").alias("came")), allowMissingColumns=True)
    both = both.withColumn("way", F.struct("start", "holder")).withColumn("turn", F.coalesce("asks", F.lit(False)) != F.lit(not at_once))
    found = running_latest(both, "way", ["ts", "turn"], F.when(F.col("came").isNotNull(), F.struct("came")), _day("ts"), name="best")
    return found.filter("asks").select(*rows.columns, F.col("best.came").alias("latest"))


def within_circles(moves: DataFrame) -> DataFrame:
    """``moves`` without those of people who only pay or are only paid, again and again until all others do both."""
    count = moves.count()
    while True:
        both = moves.select(F.col("sender").alias("user")).distinct().intersect(moves.select("paid").distinct())
        both = staged(both, "loop-users")
        moves = staged(moves.join(both.withColumnRenamed("user", "sender"), "sender", "left_semi").join(both.withColumnRenamed("user", "paid"), "paid", "left_semi"), "loop-moves")
        before, count = count, moves.count()
        if count == before:
            return moves


def money_loops(transfers: DataFrame, recipients: DataFrame, users: DataFrame, hours: int = 72) -> DataFrame:
    """``txn_id``, ``user_id``, ``loop_users`` and ``opened_at`` of each transfer that closes a loop.

    A loop is a chain of transfers, each sent by whom the one before paid and
    later than it, that ends at the user who sent the first one at most
    ``hours`` earlier. Of a transfer's loops the shortest counts, and of these
    the one that opened last.

    Money is followed one transfer at a time, from all senders at once. Of all
    chains of one length from one sender to one transfer, only the one that
    opened last is kept, and none that a shorter one does as well as. So two
    people who pay each other very often cost as much as their transfers.
    """
    width = hours * MICROS_PER_HOUR
    owners = recipient_owners(recipients, users)
    moves = transfers.join(owners, "recipient_id").filter("sender_id <> owner_id").select(
        F.col("id").alias("txn_id"), F.col("sender_id").alias("sender"), F.col("owner_id").alias("paid"), micros(F.col("created_at")).alias("ts"),
    )
    moves = within_circles(staged(moves, "loop-moves"))
    sent = moves.select("txn_id", F.col("sender").alias("holder"), "paid", "ts", _day("ts").alias("day"))
    chains = moves.select(F.col("sender").alias("start"), F.col("paid").alias("holder"), "ts", F.col("ts").alias("opened"))
    seen, loops, length = chains, None, 1
    while True:
        length += 1
        days = F.sequence(_day("ts"), F.floor((F.col("opened") + width) / F.lit(MICROS_PER_DAY)).cast("long"))
        followed = chains.select("start", "holder", F.explode(days).alias("day")).distinct()
        onward = _latest_opening(chains, sent.join(followed, ["holder", "day"]).drop("day"), at_once=False)
        onward = staged(onward.filter(F.col("ts") - F.col("latest") <= width), "loop-chains")
        closed = onward.filter("paid = start").select("txn_id", F.col("start").alias("user_id"), F.lit(length).alias("loop_users"), F.col("latest").alias("opened"))
        loops = closed if loops is None else loops.unionByName(closed)
        new = onward.filter("paid <> start").select("start", F.col("paid").alias("holder"), "ts", F.col("latest").alias("opened"))
        chains = staged(_latest_opening(seen, new, at_once=True).filter("latest IS NULL OR latest < opened").drop("latest"), "loop-chains")
        if chains.isEmpty():
            break
        seen = seen.unionByName(chains)
    best = loops.groupBy("txn_id", "user_id").agg(F.min(F.struct("loop_users", (-F.col("opened")).alias("o"))).alias("b"))
    return best.select("txn_id", "user_id", "b.loop_users", F.timestamp_micros(-F.col("b.o")).cast("timestamp_ntz").alias("opened_at"))
