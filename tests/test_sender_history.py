"""Keyed state of the velocity stream against a plain count, and payments to unknown recipients."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from transferlens.config import DEFAULTS
from transferlens.functions.timecols import MICROS_PER_DAY as DAY
from transferlens.streaming import history


class Held:
    """State kept in a dict, with the calls of Spark's value and map state that the processor makes."""

    def __init__(self):
        self.rows = {}

    exists = lambda self: () in self.rows
    get = lambda self: self.rows[()]
    update = lambda self, value: self.rows.update({(): value})
    containsKey = lambda self, key: key in self.rows
    getValue = lambda self, key: self.rows[key]
    updateValue = lambda self, key, value: self.rows.update({key: value})


class Handle:
    def getValueState(self, *_):
        return Held()

    getMapState = getValueState


def plainly(rows):
    """The flags of one sender's (ts, id, recipient, account, cents, fresh) rows, by looking through all of them for each."""
    rows, first = sorted(rows), {}
    for ts, i, recipient, *_ in rows:
        first.setdefault(recipient, i)
    out = {}
    for k, (ts, i, recipient, _, cents, fresh) in enumerate(rows):
        day = [r for r in rows if ts - DAY <= r[0] <= ts]
        prior = [r[4] for r in rows[max(0, k - 19) : k]]
        known = [c for c in prior if c is not None]
        spike = cents is not None and len(prior) >= 3 and bool(known) and cents * len(prior) >= 3 * sum(known)
        new = sum(first[r[2]] == r[1] for r in day)
        out[i] = (len(day) >= 6, spike, fresh or (first[recipient] == i and new >= 2), False, len({r[3] for r in day if r[3] >= 0}) >= 4)
    return out


@pytest.mark.parametrize("leaf_rows, days", [(2048, 30), (3, 30), (8, 3)])
def test_any_order_gives_the_same_flags(monkeypatch, leaf_rows, days):
    # Made up: transfers on a coarse grid of times, so that many are at once, some without an amount or a known recipient.
    monkeypatch.setattr(history, "LEAF_ROWS", leaf_rows)
    for seed in range(12):
        draw = random.Random(seed)
        rows = [
            (draw.randrange(days * 8) * DAY // 8, i, r := draw.randrange(12), r % 7 - 1, draw.choice([None, 100, 900, 5000]), draw.random() < 0.05) for i in range(150)
        ]
        arriving = rows if seed % 3 else sorted(rows, reverse=bool(seed % 2))
        sender, found = history.SenderHistory(DEFAULTS, None), {}
        sender.init(Handle())
        while arriving:
            n = draw.choice([1, 5, 60])
            part = pd.DataFrame(arriving[:n], columns=["ts", "id", "recipient", "account", "cents", "fresh"])
            part = pd.concat([part, part[:1]])  # a row that comes twice counts once
            part["valued"], part["unusual"], part["cents"] = part["cents"].notna(), False, part["cents"].astype(float).fillna(0)
            for out in sender.handleInputRows((1,), iter([part]), None):
                found |= {r[0]: tuple(map(bool, r[2:])) for r in out.itertuples(index=False)}
            arriving = arriving[n:]
        assert found == plainly(rows)


def test_only_leaves_around_new_rows_are_read():
    sender = history.SenderHistory(DEFAULTS, None)
    sender.init(Handle())
    rows = lambda ids: pd.DataFrame({"ts": np.array(ids) * DAY // 100, "id": ids, "recipient": 1, "account": 1, "cents": 5, "valued": True, "fresh": False, "unusual": False})
    sender.add(rows(range(100_000)))
    assert len(sender.add(rows([100_000]))) == 1 and len(sender.held) <= 2
    late = rows([50_000]).assign(id=200_000)
    assert 100 <= len(sender.add(late)) <= 103 and len(sender.held) <= 4


def test_a_batch_emits_each_transfer_once():
    # Made up: one sender's transfers, which reach the state in many small frames and no order.
    times = random.Random(1).sample(range(400), 400)
    rows = pd.DataFrame({"ts": [t * DAY // 20 for t in times], "id": times, "recipient": 1, "account": 1, "cents": 100, "fresh": False, "valued": True, "unusual": False})
    sender = history.SenderHistory(DEFAULTS, None)
    sender.init(Handle())
    out = pd.concat(sender.handleInputRows((1,), iter([rows[k : k + 20] for k in range(0, 400, 20)]), None))
    assert sorted(out["txn_id"]) == list(range(400))
