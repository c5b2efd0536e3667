"""Near-duplicates by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in at least one of several equal
blocks of bits. For each block, fingerprints are turned so that the block
leads, dealt out by it and sorted by Gray rank, which puts similar patterns
side by side. Over each such run stands a hierarchy: a node holds the bits that
all fingerprints below it share, and two nodes whose shared bits already differ
too often are pruned with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.operators.graph import connected_components
from transferlens.session import staged

BLOCK_BITS = 16
#: Children of a node of the hierarchy, and pairs of nodes looked at in one step.
FAN, STEP = 16, 1 << 13
#: A run of more fingerprints than this is split into cells that each hold two of its parts.
RUN_ROWS = 50_000
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in more than half of their hashes."""
    words = (text or "").encode().lower().split()  # of bytes: only A to Z and ASCII white space
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    digest, join, seed = xxhash.xxh64_intdigest, b" ".join, HASH_SEED
    hashes = np.array([digest(join(s), seed) for s in shingles], dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` for each row; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits)], ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def shared_bits(mask: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask and value of the nodes over the runs that begin at ``starts``: the bits on which all below agree."""
    ones, zeros = np.bitwise_and.reduceat(value & mask, starts), np.bitwise_and.reduceat(~value & mask, starts)
    return ones | zeros, ones


class GrayIndex:
    """The hierarchy over runs of sorted fingerprints, and the groups that the search has linked so far."""

    def __init__(self, prints: np.ndarray, run: np.ndarray) -> None:
        """``run`` numbers the run of each fingerprint, ascending; only fingerprints of one run are compared."""
        self.levels = [(np.full(len(prints), ~np.uint64(0)), prints, np.arange(len(prints) + 1))]
        self.group = np.arange(len(prints))
        while len(run) > len(np.unique(run)):
            first = np.flatnonzero(np.diff(run, prepend=run[0] - 1))
            inside = np.arange(len(run)) - np.repeat(first, np.diff(first, append=len(run)))
            starts = np.flatnonzero(inside % FAN == 0)
            mask, value, _ = self.levels[-1]
            self.levels.append((*shared_bits(mask, value, starts), np.append(starts, len(run))))
            run = run[starts]

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Puts the fingerprints ``a`` and ``b``, pair by pair, into common groups, each named after its first member."""
        group = self.group
        while True:
            x, y = group[a], group[b]
            if (x == y).all():
                return
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while (group[group] != group).any():
                group[:] = group[group]

    def search(self, distance: int) -> np.ndarray:
        """The group of each fingerprint once all pairs within ``distance`` bits are linked."""
        top = np.arange(len(self.levels[-1][1]))
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if level and len(a) > STEP:
                stack += [(level, a[i : i + STEP], b[i : i + STEP]) for i in range(0, len(a), STEP)]
                continue
            mask, value, starts = self.levels[level]
            near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= distance
            a, b = a[near], b[near]
            if level == 0:
                self.link(a, b)
                continue
            if level == 1:  # nodes that lie in one group have nothing left to link
                low, high = (f.reduceat(self.group, starts[:-1]) for f in (np.minimum, np.maximum))
                open_pairs = (low[a] != high[b]) | (low[b] != high[a])
                a, b = a[open_pairs], b[open_pairs]
            # Children of each pair of nodes, every pair once.
            wide, high = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
            pairs = wide * high
            at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            high = np.repeat(high, pairs)
            x, y = np.repeat(starts[a], pairs) + at // high, np.repeat(starts[b], pairs) + at % high
            once = x <= y if level > 1 else (x < y) & (self.group[x] != self.group[y])
            stack.append((level - 1, x[once], y[once]))
        return self.group


def links_of_runs(distance: int):
    """Ties each fingerprint to the first one of its group, within runs that arrive sorted; holds one run and one batch."""

    def links(table: pa.Table) -> pa.RecordBatch:
        prints, rep, run = (table[name].to_numpy() for name in ("turned", "rep", "run"))
        group = GrayIndex(prints.view(np.uint64), run).search(distance)
        tied = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(rep[tied]), pa.array(rep[group[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch[name].to_numpy() for name in ("block", "lead", "cell")])
            new = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))
            if held and (key[:, 0] == held_key).all():
                new[0] = False
            number = last + np.cumsum(new)
            last, held_key = int(number[-1]), key[:, -1]
            table = pa.table({"turned": batch["turned"], "rep": batch["rep"], "run": number})
            begun = int(np.flatnonzero(number == last)[0])
            if new.any():  # all runs but the last are whole
                yield links(pa.concat_tables([*held, table.slice(0, begun)]))
                held = [table.slice(begun)]
            else:
                held.append(table)
        if held:
            yield links(pa.concat_tables(held))

    return run


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of representatives that tie together all fingerprints within ``distance`` bits.

    ``prints`` has one row for each distinct fingerprint ``bits`` with its
    representative ``rep``. There are at most as many pairs as fingerprints in
    each block, however many fingerprints lie close to each other.
    """
    if distance >= 64 // BLOCK_BITS:
        raise ValueError(f"at most {64 // BLOCK_BITS - 1} differing bits can be searched with blocks of {BLOCK_BITS} bits")
    blocks = F.explode(F.array(*(F.struct(F.lit(i).alias("block"), turned_left(F.col("bits"), i * BLOCK_BITS).alias("turned")) for i in range(64 // BLOCK_BITS))))
    keyed = prints.select("rep", blocks.alias("t")).select("rep", "t.*")
    keyed = keyed.withColumn("lead", F.shiftrightunsigned("turned", 64 - BLOCK_BITS))
    # Large runs only, of which at most 4 x 65,536 exist whatever the input; so they may be broadcast.
    runs = keyed.groupBy("block", "lead").agg(F.count("*").alias("n")).filter(F.col("n") > RUN_ROWS)
    keyed = keyed.join(F.broadcast(runs), ["block", "lead"], "left")
    parts = F.coalesce(F.ceil(F.col("n") / RUN_ROWS), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("turned"), parts).cast("int")
    cell = F.transform(F.sequence(F.lit(0), parts - 1), lambda x: F.least(x, part) * parts + F.greatest(x, part))
    keyed = keyed.select("rep", "turned", "block", "lead", F.explode(cell).alias("cell"))
    keyed = keyed.repartition("block", "lead", "cell").sortWithinPartitions("block", "lead", "cell", gray_rank(F.col("turned")))
    return keyed.mapInArrow(links_of_runs(distance), "a long, b long")


def turned_left(bits, by: int):
    """The 64 bits turned left, so that another block leads."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def gray_rank(bits):
    """Position of a bit pattern in the reflected Gray code, in which neighbours differ in one bit."""
    for by in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, by))
    return bits


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and ``component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable over links.

    * A text without words, null included, has fingerprint 0 and is linked like any other.
    * A text with fewer words than a shingle is one shingle.
    * Rows that repeat an id are one document when groups are formed.
    * A row without an id takes the component of an equal fingerprint, else null; it links nothing itself.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, distance), "a", "b").withColumnRenamed("node", "rep")
    named = distinct.join(groups, "rep", "left").select("bits", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "bits", "left").select("doc_id", "text_hash", "bits", "component_id")
