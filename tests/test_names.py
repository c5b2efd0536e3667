"""People per bank account against a comparison of all pairs of its names."""

import os
import random
import re

import pytest

from transferlens.operators import names
from transferlens.operators.names import account_name_mismatches
from transferlens.sources.tables import Tables


def edits(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    cut = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[cut + (len(a) >= len(b)) :] == b[cut + (len(b) >= len(a)) :]


def match(a, b):
    return edits(a, b) or any(x.endswith(".") and y.startswith(x[:-1]) for x, y in ((a, b), (b, a)))


def variants(a, b):
    few, many = sorted((a.split(" "), b.split(" ")), key=len)
    if not few:
        return True
    reach = {0}
    for word in many:
        reach |= {k + 1 for k in reach if k < len(few) and match(few[k], word)}
    return len(few) in reach


def persons(names):
    groups = []
    for n in names:
        near = [g for g in groups if any(variants(n, m) for m in g)]
        groups = [g for g in groups if g not in near] + [[n, *(m for g in near for m in g)]]
    return len(groups)


def plainly(recipients, transfers):
    names, payers, account = {}, {}, {}
    for i, name, bank, number in recipients:
        key = account[i] = (bank, re.sub(r"\s", "", number))
        name = re.sub(r"\s+", " ", name).strip().lower()
        names.setdefault(key, set()).update([name] if name else [])
    for sender, recipient in transfers:
        if recipient in account:
            payers.setdefault(account[recipient], set()).add(sender)
    return sorted((*k, len(n), persons(sorted(n)), len(payers.get(k, ()))) for k, n in names.items())


def test_made_up_names(spark):
    # Made up: short names from few letters, so that many are variants, some cut short, blank or repeated.
    draw = random.Random(4)
    word = lambda: draw.choice(["jon", "john", "j.", "joan", "smith", "smyth", "smit", "s.", "mr", "ana", "anna", "é", "e.", ".", "li", "lee"])
    rows = [(i, " ".join(word() for _ in range(draw.randrange(4))).title() + " " * (i % 2), "B", f"{draw.randrange(60)} 1") for i in range(400)]
    rows += [(900 + i, n, "C", "1") for i, n in enumerate(["Jon Smith", "Mr John  Smith", "John S.", "Jane Smith"])]
    recipients = spark.createDataFrame([(*r, None) for r in rows], "id long, name string, bank_name string, account_number string, created_at timestamp_ntz")
    sent = [(draw.randrange(30), draw.randrange(500)) for _ in range(900)]
    got = sorted(map(tuple, account_name_mismatches(recipients, spark.createDataFrame(sent, "sender_id long, recipient_id long")).collect()))
    assert got == plainly(rows, sent)
    assert ("C", "1", 4, 2, 0) in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, sf001, folder):
    t = Tables(spark, os.path.join(os.path.dirname(sf001), folder))
    rows = [tuple(r) for r in t.recipients.select("id", "name", "bank_name", "account_number").collect()]
    sent = [tuple(r) for r in t.transfers.select("sender_id", "recipient_id").collect()]
    assert sorted(map(tuple, account_name_mismatches(t.recipients, t.transfers).collect())) == plainly(rows, sent)


def test_accounts_with_one_name_are_not_compared(spark, monkeypatch):
    # Made-up payees of two accounts, each saved under one name.
    kept, staged = {}, names.staged
    monkeypatch.setattr(names, "staged", lambda df, job: kept.setdefault(job, staged(df, job)))
    payees = spark.sql("SELECT id, 'Bank' bank_name, string(id % 2) account_number, concat('Ann Lee ', id % 2) name, timestamp_ntz'2025-03-03' created_at FROM range(6)")
    sent = spark.range(6).selectExpr("id recipient_id", "id sender_id")
    found = names.account_name_mismatches(payees, sent).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("0", 1, 1, 3), ("1", 1, 1, 3)]
    assert kept["account-name-keys"].isEmpty()
