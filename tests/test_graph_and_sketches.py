"""Graph jobs against plain-Python graph searches; sketches within their error bounds."""

import os
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from transferlens.operators.graph import connected_components
from transferlens.plans import jobs as J


def _norm(s):
    return re.sub(r"\s+", " ", s).strip().lower()


def _tables(d):
    return (pd.read_parquet(os.path.join(d, f"{n}.parquet")) for n in ("transfers", "recipients", "users"))


def test_rings_are_connected_components(spark, sf001):
    tr, rc, _ = _tables(sf001)
    acct = {r.id: (r.bank_name, re.sub(r"\s", "", r.account_number)) for r in rc.itertuples()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    payers = defaultdict(set)
    for r in tr.itertuples():
        if r.recipient_id in acct:
            payers[acct[r.recipient_id]].add(r.sender_id)
    senders = set()
    for a, ss in payers.items():
        ss = sorted(ss)
        senders.update(ss)
        for s in ss[1:]:
            ra, rb = find(ss[0]), find(s)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for s in senders:
        comp[find(s)].append(s)
    got = {r.sender_id: r for r in J.fraud_ring_components_job(spark, sf001).collect()}
    assert set(got) == senders
    for root, members in comp.items():
        accts = {a for a, ss in payers.items() if ss & set(members)}
        for s in members:
            assert (got[s].ring_id, got[s].ring_size, got[s].ring_accounts) == (min(members), len(members), len(accts))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001), (1001, 1000), (2000, 2000), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long").repartition(7), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 301)} | {1000: 1000, 1001: 1000, 2000: 2000}


def test_sketches_within_bounds(spark, sf001):
    tr, rc, _ = _tables(sf001)
    fan = {(r.bank_name, r.account_number): r for r in J.approx_account_fan_in_job(spark, sf001).collect()}
    rc = rc.assign(acct=rc.account_number.str.replace(r"\s", "", regex=True))
    j = tr.merge(rc[["id", "bank_name", "acct"]], left_on="recipient_id", right_on="id")
    exact = j.groupby(["bank_name", "acct"]).agg(s=("sender_id", "nunique"), n=("sender_id", "size"))
    assert len(fan) == len(exact)
    for (b, a), r in exact.iterrows():
        g = fan[(b, a)]
        assert g.est_transfers == r.n and abs(g.est_senders - r.s) <= 0.05 * r.s
    days = {r.day: r for r in J.approx_daily_active_senders_job(spark, sf001).collect()}
    tr["day"] = tr.created_at.dt.date
    for day, g in tr.groupby("day"):
        r = days[day]
        assert r.n_transfers == len(g)
        assert abs(r.est_senders - g.sender_id.nunique()) <= 0.02 * g.sender_id.nunique()
        assert abs(r.est_recipients - g.recipient_id.nunique()) <= 0.02 * g.recipient_id.nunique()
    qs = {(r.source_currency, r.target_currency): r for r in J.approx_amount_quantiles_job(spark, sf001).collect()}
    for key, g in tr.groupby(["source_currency", "target_currency"]):
        r = qs[key]
        vals = sorted(v for v in g.source_amount if v == v)
        n = len(g)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
