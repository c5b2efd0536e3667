"""Prepares a document corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written before the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.llm import line_dedup, mixing, packing, simhash, toxicity
from transferlens.llm.queries import table, vocabulary
from transferlens.session import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; the folder's labels train it."""
    machine = toxicity.train(docs, table(spark, data_dir, "labels"))
    return toxicity.toxicity(docs, machine).filter("score < 0.5").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the new text."""
    out = line_dedup.drop_shared_lines(docs)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("kept")).otherwise(F.col("doc.n_chars")).cast("long")}
    return out.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Equal rows stay once. Different texts under the id that stays are parts of
    that document and stay too; rows without an id stay if no group has their text.
    """
    groups = simhash.near_duplicates(docs)
    # Rows without an id can't stand for a group that has one.
    stay = groups.filter("component_id IS NULL OR doc_id = component_id").select(F.col("doc_id").alias("i"), F.col("text_hash").alias("h")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    rows = rows.join(stay, F.col("doc.doc_id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h")))
    return rows.dropDuplicates(["i", "h"]).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 ids, as pieces of documents with their ids."""
    return packing.packed(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
