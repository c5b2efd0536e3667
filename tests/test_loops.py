"""Money loops against a search through all chains."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from transferlens.operators.loops import money_loops
from transferlens.operators.signals import recipient_owners
from transferlens.sources.tables import Tables

T0 = dt.datetime(2025, 3, 1)


def plainly(moves, hours=72):
    """Each closing transfer's shortest and then latest-opened loop; ``moves`` are (txn_id, sender, paid, time)."""
    by_sender = defaultdict(list)
    for m in moves:
        by_sender[m[1]].append(m)
    best = {}
    for first in moves:
        # All transfers that money from the first one reaches, by the fewest steps.
        level, length, seen = {first[0]: first}, 1, set()
        while level:
            length, following = length + 1, {}
            for _, _, holder, at in level.values():
                for m in by_sender[holder]:
                    if at < m[3] <= first[3] + dt.timedelta(hours=hours) and m[0] not in seen:
                        following[m[0]] = m
            seen |= set(following)
            for i, _, paid, _ in following.values():
                if paid == first[1]:
                    best[i] = min(best.get(i, (99, None, None)), (length, -first[3].timestamp(), (i, paid, length, first[3])), key=lambda x: x[:2])
            level = following
    return sorted(b[2] for b in best.values())


def tables(spark, moves, people):
    users = spark.createDataFrame([(i, f"Person {i}") for i in range(people)], "id long, full_name string")
    payees = spark.createDataFrame([(i, f"person  {i}") for i in range(people)], "id long, name string")
    sent = spark.createDataFrame(moves, "id long, sender_id long, recipient_id long, created_at timestamp_ntz")
    return sent, payees, users


@pytest.mark.parametrize("people, hours", [(9, 3), (4, 1), (40, 2)])
def test_random_payments(spark, people, hours):
    draw = random.Random(people)
    moves = [(i, draw.randrange(people), draw.randrange(people), T0 + dt.timedelta(hours=hours * draw.randrange(100))) for i in range(110)]
    want = plainly([m for m in moves if m[1] != m[2]])
    assert sorted(map(tuple, money_loops(*tables(spark, moves, people)).collect())) == want and want


def test_long_loop_and_busy_pair(spark):
    # Made up: a ring of seven, and two people who pay each other 3000 times within a day.
    at = lambda m: T0 + dt.timedelta(minutes=m)
    ring = [(i, i, (i + 1) % 7, at(60 * i)) for i in range(7)]
    pair = [(100 + i, 10 + i % 2, 11 - i % 2, at(0) + dt.timedelta(seconds=20 * i)) for i in range(3000)]
    found = {r.txn_id: tuple(r[1:]) for r in money_loops(*tables(spark, ring + pair, 12)).collect()}
    assert found.pop(6) == (0, 7, at(0))
    assert len(found) == 2999 and all(f[1] == 2 for f in found.values())


def test_whole_table(spark, sf001):
    t = Tables(spark, sf001)
    moves = t.transfers.join(recipient_owners(t.recipients, t.users), "recipient_id").filter("sender_id <> owner_id")
    want = plainly([tuple(r) for r in moves.select("id", "sender_id", "owner_id", F.col("created_at")).collect()])
    got = sorted(map(tuple, money_loops(t.transfers, t.recipients, t.users).collect()))
    assert got == want and want
