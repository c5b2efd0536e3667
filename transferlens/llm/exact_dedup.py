"""Exact duplicates, decided by whole byte strings in radix tries.

Each task first puts its own documents into a trie, so that a text with many
copies leaves it once. These texts are then dealt out by length and content
hash, and tries over each such partition find the owner of every text. Both
steps hold a bounded number of bytes: a full trie hands on its subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.session import staged


class Trie:
    """A radix trie (Patricia trie) of byte strings; each edge holds a run of bytes without a branch.

    A node is ``[label, children by first byte, value]``; a value other than
    None marks the end of a string.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def end_of(self, key: bytes) -> list:
        """The node at which ``key`` ends, made if need be."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                self.held += len(key) - at
                return child
            label = child[0]
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = shared_prefix(label, key[at : at + len(label)])
            upper = [label[:same], {label[same]: child}, None]
            child[0] = label[same:]
            node[1][key[at]] = upper
            node, at = upper, at + same
        return node

    def pop_subtrees(self) -> Iterator[tuple[bytes, object]]:
        """Takes the subtrees off the root one by one and gives their strings with values."""
        if self.root[2] is not None:
            yield b"", self.root[2]
        while self.root[1]:
            stack = [(b"", self.root[1].popitem()[1])]
            while stack:
                before, (label, children, value) = stack.pop()
                if value is not None:
                    yield before + label, value
                stack += [(before + label, child) for child in children.values()]
        self.root, self.held = [b"", {}, None], 0


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two different byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


LOCAL = "doc_id long, node long, sha binary, owner long, copies long, text binary"
OWNERS = "node long, owner long, copies long"
BATCH_BYTES = 16 << 20


def own_texts(keep_largest: bool, held_bytes: int):
    """Finds each task's distinct texts: a row for every document, and one with the text for every end node."""
    better = max if keep_largest else min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        trie, nodes = Trie(), 0
        schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("sha", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())])

        def texts() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for text, (node, sha, owner, copies) in trie.pop_subtrees():
                rows.append({"node": node, "sha": sha, "owner": owner, "copies": copies, "text": text})
                size += len(text)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            members = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = (text or b"").lower()  # of bytes: A to Z only
                end = trie.end_of(text)
                if end[2] is None:
                    end[2] = [first + nodes, hashlib.sha256(text).digest(), doc_id, 0]
                    nodes += 1
                value = end[2]
                value[3] += 1
                if doc_id is not None:
                    value[2] = doc_id if value[2] is None else better(value[2], doc_id)
                members.append({"doc_id": doc_id, "node": value[0], "sha": value[1]})
            yield pa.RecordBatch.from_pylist(members, schema)
            if trie.held > held_bytes:
                yield from texts()
        yield from texts()

    return run


def find_owners(keep_largest: bool, held_bytes: int):
    """Merges the tasks' texts. They come sorted by length and hash, so a full trie can hand on all texts before the current one."""
    better = max if keep_largest else min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = Trie(), None
        schema = pa.schema([("node", pa.int64()), ("owner", pa.int64()), ("copies", pa.int64())])

        def owners() -> Iterator[pa.RecordBatch]:
            rows = [{"node": node, "owner": owner, "copies": copies} for _, (owner, copies, nodes) in trie.pop_subtrees() for node in nodes]
            yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("sha", "node", "owner", "copies", "text")]
            for sha, node, owner, copies, text in zip(*columns, strict=True):
                if trie.held > held_bytes and sha != last:
                    yield from owners()
                last, end = sha, trie.end_of(text)
                if end[2] is None:
                    end[2] = [owner, copies, [node]]
                    continue
                value = end[2]
                value[1] += copies
                value[2].append(node)
                if owner is not None:
                    value[0] = owner if value[0] is None else better(value[0], owner)
        yield from owners()

    return run


def text_owners(docs: DataFrame, keep_largest: bool = False, held_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are equal when their bytes are, with A to Z in lower case. The
    smallest id of a group owns it, or the largest with ``keep_largest``.

    * A null text equals an empty one.
    * Rows that repeat an id each count in ``group_size``; all rows with the owner's id are kept.
    * A row without an id is dropped if its text has an owner. A group without any id has none: ``keep_id`` is null and its rows stay.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Written once: node numbers depend on how rows were spread over tasks.
    local = staged(texts.mapInArrow(own_texts(keep_largest, held_bytes), LOCAL), "exact-dedup")
    ends = local.filter("text IS NOT NULL").select("node", "sha", "owner", "copies", "text", F.length("text").alias("n"))
    merged = ends.repartition("n", "sha").sortWithinPartitions("n", "sha").select("sha", "node", "owner", "copies", "text")
    owners = merged.mapInArrow(find_owners(keep_largest, held_bytes), OWNERS)
    members = local.filter("text IS NULL").select("doc_id", "node", "sha")
    kept = F.coalesce(F.col("doc_id") == F.col("owner"), F.col("owner").isNull())
    return members.join(owners, "node").select(
        "doc_id", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"), kept.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
    )
