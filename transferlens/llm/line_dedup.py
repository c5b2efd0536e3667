"""Removes lines that many documents share.

Lines are exploded with their position and reduced to a 128-bit hash of their
normalised text. Documents are counted per hash, and lines over the threshold
are taken out of every document but the first that holds them. Only hashes and
positions move between these steps; the text itself moves once, when each
document is put together again from the positions it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens.llm.common import WHITE, ascii_lower
from transferlens.session import staged


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``id``, ``text_hash`` and sorted ``dropped`` positions of each document that loses lines."""
    lines = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"),
    ).filter("id IS NOT NULL")
    lines = lines.select("id", "text_hash", "pos", F.btrim("line", F.lit(WHITE)).alias("line"))
    lines = lines.filter(F.char_length("line") >= min_chars).select("id", "text_hash", "pos", ascii_lower(F.col("line")).alias("key"))
    # Two differently seeded hashes: with one alone, a large corpus would hold chance collisions.
    lines = lines.select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    holders = lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("id").alias("owner"))
    # A line in a large share of all documents makes one large join key. Adaptive execution splits it, as long as
    # the grouping above is not part of the same stage; so its result is written first.
    shared = staged(holders.filter(F.col("n") >= min_docs).select("h1", "h2", "owner"), "shared-lines")
    lost = lines.join(shared, ["h1", "h2"]).filter("id > owner")
    return lost.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("pos")).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``doc`` (all columns of ``docs`` as a struct), ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    A line's key is the line without white space at its ends, A to Z in lower
    case. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stay only in the document with the smallest id.

    * A null or empty text is one empty line.
    * Rows that repeat an id count as one document; each is cleaned on its own.
    * Rows without an id neither count nor lose lines.
    * A document that loses every line keeps an empty text.
    """
    # A struct keeps the caller's columns apart from the ones added here.
    docs = docs.select(F.struct("*").alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lost = shared_lines(docs, min_chars, min_docs)
    whole = docs.select("doc", "doc_id", F.xxhash64("text").alias("hash"), F.split("text", "\n").alias("lines"))
    out = whole.join(lost, whole.doc_id.eqNullSafe(lost.id) & (whole.hash == lost.text_hash), "left")
    out = out.select("doc", "lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n")
    return out.select("doc", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), kept.alias("kept"))
