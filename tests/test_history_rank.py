"""Amounts within senders' histories, against a plain count of all earlier transfers."""

import math
import random

from transferlens.operators.history_rank import EXACT, amount_against_history

SCHEMA = "id long, sender_id long, created_at timestamp_ntz, source_amount double"


def made_up(spark, amounts: dict[int, list[float]]):
    """Transfers of the given amounts, in this order, some at the same time."""
    import datetime as dt

    start, rows = dt.datetime(2025, 1, 1), []
    for sender, sent in amounts.items():
        rows += [(len(rows) + k, sender, start + dt.timedelta(minutes=k // 3), x) for k, x in enumerate(sent, 1)]
    random.Random(3).shuffle(rows)
    return rows, spark.createDataFrame(rows, SCHEMA)


def by_counting(rows) -> dict[int, tuple[int, float | None]]:
    out = {}
    for sender in {r[1] for r in rows}:
        past: list[float] = []
        for txn, _, _, x in sorted((r for r in rows if r[1] == sender), key=lambda r: (r[2], r[0])):
            share = sum(p < x for p in past) / len(past) if past and not math.isnan(x) else None
            out[txn] = (len(past), share)
            past += [] if math.isnan(x) else [x]
    return out


def test_known_example_and_missing_amounts(spark):
    nan = float("nan")
    rows, df = made_up(spark, {1: [10.0, 20.0, 20.0, 50.0, 20.0], 2: [10.0, 20.0, 20.0, 50.0, 60.0], 3: [nan, 5.0, nan, 5.0, 6.0], 4: [7.0]})
    got = {r.txn_id: (r.past_count, r.smaller_share) for r in amount_against_history(df).collect()}
    assert got == by_counting(rows)
    assert amount_against_history(df.limit(0)).count() == 0


def test_long_histories_stay_within_the_error(spark):
    # Amounts that rise over time, many equal ones, and a few without a number.
    rng = random.Random(5)
    rising = [float(k // 7 + rng.randrange(400)) for k in range(6 * EXACT)]
    tied = [rng.choice([1.0, 1.0, 1.0, 2.0, 90.0, float("nan")]) for _ in range(4 * EXACT)]
    rows, df = made_up(spark, {1: rising, 2: tied, 3: [3.0, 1.0, 2.0]})
    want = by_counting(rows)
    got = {r.txn_id: (r.past_count, r.smaller_share) for r in amount_against_history(df).collect()}
    assert got.keys() == want.keys()
    for txn, (count, share) in want.items():
        assert got[txn][0] == count and (got[txn][1] is None) == (share is None)
        if share is not None:
            assert abs(got[txn][1] - share) <= (0.01 if count >= EXACT else 1e-12)
