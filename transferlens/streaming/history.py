"""One sender's transfers as keyed state, which flags only what new transfers can change.

The transfers lie in leaves of bounded size, in order of time and id, so a
batch reads and writes the leaves around its own rows however long the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from transferlens.config import Thresholds
from transferlens.functions.timecols import MICROS_PER_DAY

FLAG_COLUMNS = ("high_frequency_24h", "amount_spike", "new_recipient_burst", "unusual_hours", "multiple_accounts")
#: A stored transfer. ``account`` numbers the payee's bank account, -1 if unknown; ``first`` marks the first payment to a recipient.
ROW = np.dtype([
    ("ts", "i8"), ("id", "i8"), ("recipient", "i8"), ("account", "i8"), ("cents", "i8"), ("valued", "?"), ("fresh", "?"), ("unusual", "?"), ("first", "?"),
])
#: A leaf: its number, its first row's time and id, its last row's time, and its rows.
LEAF = np.dtype([("leaf", "i8"), ("ts", "i8"), ("id", "i8"), ("last", "i8"), ("rows", "i8")])
#: What names a stored transfer.
PLACE = np.dtype([("ts", "i8"), ("id", "i8")])
#: Rows that are put into their leaves at once, and flagged at once besides those around them.
CHUNK_ROWS = 1 << 18
#: A leaf is split when it holds more than twice as many rows.
LEAF_ROWS = 2048


def position(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the last of ``starts`` that is not after it in (ts, id) order, or -1."""
    ts, ids = np.concatenate([starts["ts"], rows["ts"]]), np.concatenate([starts["id"], rows["id"]])
    is_row = np.arange(len(ts)) >= len(starts)
    order = np.lexsort((is_row, ids, ts))
    before = np.empty(len(ts), "i8")
    before[order] = np.cumsum(~is_row[order]) - 1
    return before[len(starts):]


def velocity_flags(rows: np.ndarray, th: Thresholds) -> np.ndarray:
    """The five flags of each row, given all rows of a sender around it in (ts, id) order."""
    ts = rows["ts"]
    begin, end = np.searchsorted(ts, ts - MICROS_PER_DAY), np.searchsorted(ts, ts, "right")
    within = lambda values: (sums := np.concatenate([[0], np.cumsum(values)]))[end] - sums[begin]

    # An account counts from a payment until the next one to it, or for a day.
    paid = rows[rows["account"] >= 0]
    by_account = np.lexsort((paid["id"], paid["ts"], paid["account"]))
    at, account = paid["ts"][by_account], paid["account"][by_account]
    leaves = at + MICROS_PER_DAY + 1
    again = account[1:] == account[:-1]
    leaves[:-1][again] = np.minimum(leaves[:-1], at[1:])[again]
    accounts = np.searchsorted(np.sort(at), ts, "right") - np.searchsorted(np.sort(leaves), ts, "right")

    here = np.arange(len(rows))
    count = np.minimum(here, th.prior_rows)
    sums = np.concatenate([[0], np.cumsum(rows["cents"])])  # nothing for rows without an amount
    known = np.concatenate([[0], np.cumsum(rows["valued"])])
    spike = rows["valued"] & (count >= th.spike_min_prior) & (known[here] > known[here - count])
    spike &= rows["cents"] * count >= th.spike_ratio * (sums[here] - sums[here - count])
    burst = rows["fresh"] | (rows["first"] & (within(rows["first"]) >= th.new_recipient_min))
    return np.stack([end - begin >= th.high_frequency_min_count, spike, burst, rows["unusual"], accounts >= th.multiple_accounts_min], axis=1)


class SenderHistory(StatefulProcessor):
    """Adds a batch of a sender's transfers to its state and emits the flags that they set or change.

    A late transfer can change flags of later ones: those of the day after it,
    of the ``prior_rows`` next ones, and those that follow what used to be the
    first payment to its recipient. They are emitted again. All new rows are
    stored before the first is flagged, so a batch emits a transfer once at most
    in whatever order they come. ``step`` numbers the parts of what it emits.
    """

    def __init__(self, th: Thresholds, keep_ms: int | None) -> None:
        self.th, self.keep_ms = th, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.index = handle.getValueState("index", "leaves binary", self.keep_ms)
        self.leaves = handle.getMapState("leaves", "leaf long", "rows binary", self.keep_ms)
        self.firsts = handle.getMapState("firsts", "recipient long", "ts long, id long", self.keep_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        for step, flags in enumerate(self.added(rows)):
            yield flags.assign(step=step)[["txn_id", "step", *FLAG_COLUMNS]]

    def add(self, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(self.added(iter([frame])), ignore_index=True)

    def added(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stores the rows of all frames, and then gives the flags that they set or change."""
        changed = [self.store(chunk) for chunk in self.chunks(frames)]
        if changed:
            yield from self.flags(np.concatenate(changed))

    @staticmethod
    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        """The rows of all frames in arrays of about ``CHUNK_ROWS``."""
        held: list[np.ndarray] = []
        for frame in frames:
            new = np.zeros(len(frame), ROW)
            for name in ROW.names[:-1]:
                new[name] = frame[name].to_numpy()
            held.append(new)
            if sum(map(len, held)) >= CHUNK_ROWS:
                yield np.concatenate(held)
                held = []
        if sum(map(len, held)):
            yield np.concatenate(held)

    def close(self) -> None:
        pass

    def leaf(self, number: int) -> np.ndarray:
        if number not in self.held:
            stored = self.leaves.getValue((number,)) if self.leaves.containsKey((number,)) else None
            self.held[number] = np.frombuffer(stored[0], ROW) if stored else np.zeros(0, ROW)
        return self.held[number]

    def mark_first(self, new: np.ndarray) -> np.ndarray:
        """Marks first payments among the sorted ``new`` rows; returns those that no longer are."""
        late = []
        for k in np.unique(new["recipient"], return_index=True)[1].tolist():
            recipient, mine = int(new["recipient"][k]), (int(new["ts"][k]), int(new["id"][k]))
            old = self.firsts.getValue((recipient,)) if self.firsts.containsKey((recipient,)) else None
            if old is None or mine < tuple(old):
                new["first"][k] = True
                self.firsts.updateValue((recipient,), mine)
                if old is not None:
                    late.append(tuple(old))
        out = np.zeros(len(late), ROW)
        out["ts"], out["id"] = [x[0] for x in late], [x[1] for x in late]
        return out[np.lexsort((out["id"], out["ts"]))]

    def store(self, new: np.ndarray) -> np.ndarray:
        """Stores ``new`` rows; returns the places of those that the state didn't hold and of those that lose their first mark."""
        self.held: dict[int, np.ndarray] = {}
        new = new[np.lexsort((new["id"], new["ts"]))]
        index = self.stored_index()
        if len(index):  # rows that the state holds already
            at = np.maximum(position(index, new), 0)
            cuts = np.flatnonzero(np.diff(at)) + 1
            held = [np.isin(part["id"], self.leaf(int(index["leaf"][k[0]]))["id"]) for k, part in zip(np.split(at, cuts), np.split(new, cuts), strict=True)]
            new = new[~np.concatenate(held)]
        new = new[np.sort(np.unique(new["id"], return_index=True)[1])]
        if not len(new):
            return np.zeros(0, PLACE)
        late = self.mark_first(new)
        self.index.update((self.merged(index, new, late).tobytes(),))
        changed = np.zeros(len(new) + len(late), PLACE)
        for name in PLACE.names:
            changed[name] = np.concatenate([new[name], late[name]])
        return changed

    def stored_index(self) -> np.ndarray:
        return np.frombuffer(self.index.get()[0], LEAF) if self.index.exists() else np.zeros(0, LEAF)

    def flags(self, changed: np.ndarray) -> Iterator[pd.DataFrame]:
        """The flags of all rows that the ``changed`` ones can affect, some leaves at a time."""
        changed, index = changed[np.lexsort((changed["id"], changed["ts"]))], self.stored_index()
        if not len(changed):
            return
        for start, last in self.around(index, changed):
            first = start
            while first < last:
                self.held = {}
                end = first + 1
                while end < last and index["rows"][first : end + 1].sum() <= CHUNK_ROWS:
                    end += 1
                # A row's flags need the day before it, the rows before it, and all rows of its own instant.
                begin = max(start, min(first, int(np.searchsorted(index["last"], index["ts"][first] - MICROS_PER_DAY))))
                while begin > start and index["rows"][begin:first].sum() < self.th.prior_rows:
                    begin -= 1
                beyond = end
                while beyond < last and index["ts"][beyond] == index["last"][end - 1]:
                    beyond += 1
                rows = np.concatenate([self.leaf(int(n)) for n in index["leaf"][begin:beyond]])
                after, times = position(changed, rows), np.searchsorted(changed["ts"], rows["ts"], "right") - 1
                place = position(rows, changed)  # the changed rows' own places, -1 if they lie in earlier leaves
                affected = (times >= 0) & (rows["ts"] - changed["ts"][times] <= MICROS_PER_DAY)
                affected |= (after >= 0) & (place[after] >= 0) & (np.arange(len(rows)) - place[after] <= self.th.prior_rows)
                skipped, wanted = index["rows"][begin:first].sum(), index["rows"][first:end].sum()
                affected[:skipped] = affected[skipped + wanted :] = False
                yield pd.DataFrame(velocity_flags(rows, self.th)[affected], columns=FLAG_COLUMNS).assign(txn_id=rows["id"][affected])
                first = end

    def merged(self, index: np.ndarray, new: np.ndarray, late: np.ndarray) -> np.ndarray:
        """Puts ``new`` rows into their leaves, takes the first mark off ``late`` ones, and returns the new index."""
        if not len(index):
            index = np.zeros(1, LEAF)
        into, marked = np.maximum(position(index, new), 0), np.maximum(position(index, late), 0)
        entries, free = [], int(index["leaf"].max()) + 1
        touched = set(into.tolist()) | set(marked.tolist())
        for k, entry in enumerate(index):
            if k not in touched:
                entries.append(entry)
                continue
            mine, unmarked = (part[slice(*np.searchsorted(at, [k, k + 1]))] for part, at in ((new, into), (late, marked)))
            rows = np.concatenate([self.leaf(int(entry["leaf"])), mine])
            rows = rows[np.lexsort((rows["id"], rows["ts"]))]
            rows["first"] &= ~np.isin(rows["id"], unmarked["id"])
            pieces = np.array_split(rows, len(rows) // LEAF_ROWS) if len(rows) > 2 * LEAF_ROWS else [rows]
            for piece in pieces:
                number = int(entry["leaf"]) if piece is pieces[0] else free
                free += piece is not pieces[0]
                self.held[number] = piece
                self.leaves.updateValue((number,), (piece.tobytes(),))
                entries.append(np.array((number, piece["ts"][0], piece["id"][0], piece["ts"][-1], len(piece)), LEAF))
        return np.array(entries, LEAF)

    def around(self, index: np.ndarray, changed: np.ndarray) -> list[tuple[int, int]]:
        """Runs of leaves that hold a day and ``prior_rows`` rows on both sides of each changed row."""
        reach = lambda edge, side: np.searchsorted(changed["ts"], edge, side)
        wanted = reach(index["last"] + MICROS_PER_DAY, "right") > reach(index["ts"] - MICROS_PER_DAY, "left")
        for k in set(np.maximum(position(index, changed), 0).tolist()):
            for way in (-1, 1):
                rows, at = 0, k + way
                while rows < self.th.prior_rows and 0 <= at < len(index):
                    wanted[at] = True
                    rows, at = rows + int(index["rows"][at]), at + way
        # A row's day ends with the last row of its own instant.
        for k in np.flatnonzero(index["ts"][1:] == index["last"][:-1]).tolist():
            wanted[k + 1] |= wanted[k]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], wanted.astype("i1"), [0]])))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
