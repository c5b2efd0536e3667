"""Packs tokenised documents whole into as few sequences as it can, and proves how few are needed.

Only documents longer than a sequence are cut. Pieces are dealt to groups at
random, and each group places its longest pieces first, each into the fullest
sequence with room for it (best-fit decreasing). Dual feasible functions give
the number of sequences that a group needs at least. A group that uses no more
is settled but for its emptiest sequence. Groups with a gap keep their full
sequences only. All other pieces meet those of other groups in the next round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.tokens import encoder
from transferlens.session import staged

#: So many values of k are tried for the functions that round lengths down to k-ths of a sequence.
STEPS = 64


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length and its offset there, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    by_room: dict[int, list[int]] = {}
    rooms, used = 0, 0  # bit r of rooms is set while a sequence has room for r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s, used = capacity, used, used + 1
        sequence[i], offset[i] = s, capacity - room
        if room > length:
            by_room.setdefault(room - length, []).append(s)
            rooms |= 1 << room - length
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    A dual feasible function maps lengths to shares of a sequence so that
    lengths that fit together never have shares above one; the sum of the
    shares is a lower bound. Two families are tried. One counts lengths that
    leave less than ``e`` as whole sequences and those below ``e`` as nothing;
    the other rounds ``k + 1`` times a length down to whole sequences.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype("i8")
    size = np.arange(capacity + 1)
    up_to, ids_up_to = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    sums = capacity * (up_to[-1] - up_to[capacity - e]) + ids_up_to[capacity - e] - ids_up_to[e - 1]
    best = int(-(-sums.max(initial=0) // capacity))
    for k in range(1, STEPS + 1):
        whole, rest = np.divmod((k + 1) * size, capacity)
        shares = np.where(rest == 0, k * size, capacity * whole)  # in units of 1 / (k * capacity)
        best = max(best, int(-(-(count * shares).sum() // (k * capacity))))
    return best


def cut(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """One row per piece of a document, with its ids and their checksum."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = code.encode(text.as_py(), end)
                for piece, at in enumerate(range(0, len(ids), capacity * code.width)):
                    part = ids[at : at + capacity * code.width]
                    crc = zlib.crc32(np.frombuffer(part, f"<u{code.width}").astype("<u4"))
                    rows.append((doc_id.as_py(), piece, piece * capacity, len(part) // code.width, crc, part))
                if len(rows) >= 512:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def settle(pieces: pd.DataFrame, capacity: int, last: bool) -> pd.DataFrame:
    """Places a group's pieces. ``settled`` ones stay where they are; ``certified`` sequences are proven to be needed."""
    pieces = pieces.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    sequence, offset = best_fit(lengths, capacity)
    filled = np.bincount(sequence, weights=lengths).astype("i8")
    proven = len(filled) == least_sequences(lengths, capacity)
    stays = np.arange(len(filled)) != filled.argmin() if proven else np.zeros(len(filled), bool)
    stays |= (filled == capacity) | last
    first = np.zeros(len(filled), "i8")
    first[sequence[offset == 0]] = pieces["row"].to_numpy()[offset == 0]
    return pieces.assign(
        sequence_id=first[sequence], offset=offset, settled=stays[sequence], certified=proven | (filled == capacity)[sequence],
    )[["row", "length", "sequence_id", "offset", "settled", "certified"]]


def places(pieces: DataFrame, capacity: int, group_pieces: int, rounds: int) -> DataFrame:
    """``sequence_id``, ``offset`` and ``certified`` for each ``row`` of ``pieces`` with a ``length`` below the capacity."""
    left, done = pieces, []
    for level in range(rounds):
        groups = left.count() // group_pieces + 1
        last = groups == 1 or level == rounds - 1
        dealt = left.select("row", "length", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(groups)).alias("part"))
        fitted = dealt.groupBy("part").applyInPandas(
            lambda group: settle(group, capacity, last),
            "row long, length long, sequence_id long, offset long, settled boolean, certified boolean",
        )
        fitted = staged(fitted, f"certified-packing-{level}")
        done.append(fitted.filter("settled"))
        left = fitted.filter("NOT settled")
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("row", "sequence_id", "offset", "certified")


def fewest_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, group_pieces: int = 1 << 14, rounds: int = 6,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, ``certified``, ``ids``.

    ``ids`` holds the piece's ids as little-endian unsigned integers, two
    bytes each for vocabularies of up to 65,536, else four; the checksum is
    taken over four bytes each. ``end`` follows each document. A sequence is
    ``certified`` if it is full, or if its group was proven to need as many.

    * A null or empty text is its end id alone.
    * Rows that repeat an id are packed one by one.
    * An empty table gives no pieces.
    """
    pieces = staged(cut(docs, tokenizer, capacity, end).withColumn("row", F.monotonically_increasing_id()), "certified-packing-ids")
    found = places(pieces.filter(F.col("length") < capacity), capacity, group_pieces, rounds)
    # Only what the caller selects travels with the row numbers; the ids stay in the files if they aren't asked for.
    return pieces.join(found, "row", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("sequence_id", "row").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"), F.coalesce("certified", F.lit(True)).alias("certified"), "ids",
    )
