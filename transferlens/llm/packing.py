"""Packs tokenised documents into sequences of one length.

Documents longer than a sequence fill whole sequences first. What is left of
each document is counted by length, and the packing is worked out on that
histogram alone: lengths are placed longest first, each into the sequences that
are shortest so far, and whole groups of equal sequences (patterns) are filled
at once. A document finds its places by its rank among those of its length.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlens.llm.tokens import encoder
from transferlens.session import staged


class Place(NamedTuple):
    """Where ``count`` remainders of one length go, from rank ``first`` on: ids ``start`` to ``start + length`` of each,
    to ``offset`` in sequences ``sequence``, ``sequence + 1``, and so on."""

    first: int
    count: int
    start: int
    length: int
    sequence: int
    offset: int


def place_lengths(histogram: dict[int, int], capacity: int) -> tuple[dict[int, list[Place]], int]:
    """Places for each length, sorted by rank, and the number of sequences.

    There are as many full sequences as the ids fill, and the rest goes to
    sequences of descending powers of two, so none is padded. A remainder that
    fits nowhere whole is cut. Each step uses up a group of remainders or of
    sequences, so the work depends on the number of lengths, not of documents.
    """
    total = sum(length * count for length, count in histogram.items())
    full, rest = divmod(total, capacity)
    open_groups = [(-capacity, 0, full, 0)] if full else []  # room, first sequence, count, ids so far
    for power in range(rest.bit_length() - 1, -1, -1):
        if rest >> power & 1:
            open_groups.append((-(1 << power), full, 1, 0))
            full += 1
    heapq.heapify(open_groups)
    left = [(-length, length, 0, count, 0) for length, count in histogram.items() if count]  # length, whole length, rank, count, start
    heapq.heapify(left)
    places: dict[int, list[Place]] = {length: [] for length in histogram}
    while left:
        length, whole, rank, count, start = heapq.heappop(left)
        room, sequence, free, used = heapq.heappop(open_groups)
        n, put = min(count, free), min(-length, -room)
        places[whole].append(Place(rank, n, start, put, sequence, used))
        if count > n:
            heapq.heappush(left, (length, whole, rank + n, count - n, start))
        if free > n:
            heapq.heappush(open_groups, (room, sequence + n, free - n, used))
        if put < -length:
            heapq.heappush(left, (length + put, whole, rank, n, start + put))
        if put < -room:
            heapq.heappush(open_groups, (room + put, sequence, n, used + put))
    return {length: sorted(p) for length, p in places.items()}, full


def tokenised(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """Each row's ids with the length left after whole sequences, and its rank among such rows of its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task = encoder(tokenizer), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        whole = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = code.encode(text.as_py(), end)
                n = len(ids) // code.width
                rows.append((doc_id.as_py(), ids, n, n % capacity, seen[n % capacity], task, whole))
                seen[n % capacity] += 1
                whole += n // capacity
                if len(rows) == 512:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=NAMES)

    schema = "doc_id long, ids binary, n long, tail int, rank long, task int, whole long"
    NAMES = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def packed(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``ids`` holds the piece's ids as little-endian unsigned integers, two
    bytes each for vocabularies of up to 65,536, else four; the checksum is
    taken over four bytes each. ``end`` follows each document.

    * A null or empty text is its end id alone.
    * Rows that repeat an id are packed one by one.
    * An empty table gives no pieces.
    """
    rows = staged(tokenised(docs, tokenizer, capacity, end), "packing-ids")
    # One row per task and length: ranks of a task follow those of the tasks before it.
    counts = rows.filter("tail > 0").groupBy("tail", "task").agg(F.count("*").alias("count"))
    before = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("tail", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    # Fewer lengths than a sequence has ids.
    histogram = {r.tail: r.total for r in counts.groupBy("tail").agg(F.sum("count").alias("total")).collect()}
    places, sequences = place_lengths(histogram, capacity)
    firsts = {length: [p.first for p in group] for length, group in places.items()}
    longest = {length: max((p.count for p in group), default=0) for length, group in places.items()}
    width = encoder(tokenizer).width

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                spans = [(i * capacity, capacity, sequences + (row["task"] << 36) + row["whole"] + i, 0) for i in range(row["n"] // capacity)]
                tail, done = row["tail"], row["n"] - row["tail"]
                if tail:
                    rank = row["base"] + row["rank"]
                    spans += [(done + p.start, p.length, p.sequence + rank - p.first, p.offset) for p in holding(places[tail], firsts[tail], longest[tail], rank)]
                for start, length, sequence, offset in spans:
                    ids = row["ids"][start * width : (start + length) * width]
                    crc = zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4"))
                    out.append((row["doc_id"], start, length, crc, row["n"], sequence, offset, ids))
            kinds = [pa.int64()] * 7 + [pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.join(bases, ["tail", "task"], "left").mapInArrow(pieces, schema)


def holding(places: list[Place], firsts: list[int], longest: int, rank: int) -> Iterator[Place]:
    """The places whose ranks hold ``rank``."""
    at = bisect_right(firsts, rank)
    while at and firsts[at - 1] > rank - longest:
        at -= 1
        if places[at].first + places[at].count > rank:
            yield places[at]
