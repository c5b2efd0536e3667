"""Money owed to payees, worked out by hand."""

import datetime as dt

from transferlens.operators.exposure import payout_exposure

SCHEMA = "id long, target_currency string, target_amount double, status string, created_at timestamp_ntz, updated_at timestamp_ntz"


def test_peaks_and_closings_by_hand(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    nan = float("nan")
    rows = [
        (1, "EUR", 10.0, "COMPLETED", at(1, 5), at(3)),  # no longer owed at midnight of the third
        (2, "EUR", 5.0, "COMPLETED", at(1, 6), at(1, 7)),
        (3, "EUR", 2.0, "FUNDED", at(3, 1), at(3, 1)),
        (4, "EUR", 99.0, "PENDING", at(4), at(4)),
        (5, "INR", nan, "PROCESSING", at(2), at(2)),
        (6, "GBP", 7.0, "COMPLETED", at(2), at(2)),
        (7, "INR", 1.0, "COMPLETED", at(4, 23), at(9)),
    ]
    got = {(r.target_currency, r.day.day): (r.peak_cents, r.closing_cents) for r in payout_exposure(spark.createDataFrame(rows, SCHEMA)).collect()}
    eur = {1: (1500, 1000), 2: (1000, 1000), 3: (200, 200), 4: (200, 200)}
    inr = {1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (100, 100)}
    assert got == {("EUR", d): v for d, v in eur.items()} | {("INR", d): v for d, v in inr.items()}
    assert payout_exposure(spark.createDataFrame([], SCHEMA)).count() == 0
