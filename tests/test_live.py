"""Requests meet the state of their own moment; people and amounts are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F
from transferlens.sources.tables import Tables


def test_later_requests_change_nothing_earlier(spark, sf0001):
    from transferlens.operators.live import serve_requests

    t = Tables(spark, sf0001)
    tables = lambda cut: [df.filter(F.col("at") < cut) for df in (t.transfer_requests, t.account_commands, t.rate_updates)]
    serve = lambda cut: {r.request_id: r for r in serve_requests(*tables(cut), t.users, t.recipients, t.exchange_rates)[0].collect()}
    first, last = t.transfer_requests.agg(F.min("at"), F.max("at")).first()
    some, every = serve(F.lit(first + (last - first) / 2)), serve(F.lit(last + dt.timedelta(days=1)))
    assert 0 < len(some) < len(every) == t.transfer_requests.count()
    assert all(every[i] == row for i, row in some.items())
