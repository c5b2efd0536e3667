"""One job of ``(spark, data_dir)`` for each corpus operator, over the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.llm import (
    certified_packing, divergence, exact_dedup, line_dedup, mixing, packing, quality, secrets, simhash, token_files, toxicity, url_templates,
)
from transferlens.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 ids."""
    return packing.packed(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json")).drop("ids")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines that others hold too are dropped, and a digest of what stays."""
    out = line_dedup.drop_shared_lines(table(spark, data_dir, "documents"))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality.quality(table(spark, data_dir, "documents")).select("doc.doc_id", "*").drop("doc", "cleaned")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    out = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return out.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner of each document's text; the newest copy, with the largest id, stays."""
    return exact_dedup.text_owners(table(spark, data_dir, "documents"), keep_largest=True)


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token records and reports what the files hold."""
    files = token_files.token_files(table(spark, data_dir, "documents"), work_dir(spark, "token-files"), vocabulary("byte_bpe_50k.json"))
    return files.select("doc_id", "start", "n_tokens", "ids_crc32", F.element_at(F.split("file", "/"), -1).alias("file"), "at", "bytes")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, going by its address."""
    out = url_templates.url_verdicts(table(spark, data_dir, "pages").select("page_id", "url"))
    return out.select("page.page_id", "host", "path", "rule", F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), "template")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    out = mixing.copies(table(spark, data_dir, "documents"))
    # One row for each row of the table, repeated ones included.
    out = out.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the labels of every fifth one."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    machine = toxicity.train(docs, table(spark, data_dir, "labels").filter(~held_out))
    out = toxicity.toxicity(docs.select("doc_id", "text"), machine).select("doc.doc_id", "score")
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind and position."""
    base = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return secrets.secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from other sources of its language, and by which terms."""
    return divergence.divergence(table(spark, data_dir, "documents"))


def pack_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, uncut where they fit, in as few sequences of 2048 ids as can be."""
    return certified_packing.fewest_sequences(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json")).drop("ids")
