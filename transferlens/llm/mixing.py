"""Mixes sources to target weights by pivotal dependent rounding.

A document's expected number of copies is its source's target over its
source's size. The whole part is certain; the fractions are settled in pairs:
words move at random from one document of a pair to the other until one of
them is in or out for certain. Each move keeps the pair's expected words, so a
source's total stays as it was. Pairs are settled within buckets of bounded
size; what is left of each bucket, one document, goes to the next level of a
tree of such steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transferlens.llm.common import words
from transferlens.session import staged

UNIT = 2.0**53
#: So many buckets of a level send their open documents to one bucket of the next.
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words for each source.

    ``share`` times all words are dealt out by weight; a source stops at
    ``most`` times its size, and what it can't take goes to the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    # One row per source from here on; strings sort by code point.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_source = by_source.withColumn("weight", weight.cast("double"))
    # Sources fill up in order of size over weight: the first that doesn't, and all after it, share the rest.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(every) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = by_source.withColumn("level", budget / left).withColumn("rank", F.row_number().over(order))
    full = F.col("source_size") * most <= F.col("level") * F.col("weight")
    level = level.withColumn("open", F.min(F.when(~full, F.struct("rank", "level"))).over(every))
    shares = F.col("rank") >= F.col("open.rank")
    target = F.when(shares, F.col("open.level") * F.col("weight")).otherwise(F.col("source_size") * most)
    return level.select("source", "source_size", target.cast("double").alias("target"))


def settle(size: list[float], part: list[float], dice: list[float]) -> tuple[list[int], int, float]:
    """Settles all documents of a bucket but one: what each gets (-1 for the open one), the open place and its fraction."""
    out, held, p = [0] * len(size), 0, part[0]
    for i in range(1, len(size)):
        q, s, t = part[i], size[held], size[i]
        # Words that can move up to the held document, or down to the other, before one is settled.
        up, down = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)
        move = up if dice[i] * (up + down) < down else -down
        p, q = p + move / s, q - move / t
        if min(p, 1 - p) <= min(q, 1 - q):
            out[held], held, p = round(p), i, q
        else:
            out[i] = round(q)
    out[held] = -1
    return out, held, p


def settle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles buckets that arrive one after the other, holding one bucket and one batch at a time."""

    def settled(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        part = bucket["part"].to_pylist()
        extra, held, p = settle(bucket["size"].to_pylist(), part, bucket["dice"].to_pylist())
        part[held] = p
        bucket = bucket.set_column(bucket.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))
        yield from bucket.append_column("extra", pa.array(extra, pa.int64())).combine_chunks().to_batches()

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        place, bucket = table["place"].to_numpy(), table["bucket"].to_numpy()
        starts = [0, *(np.flatnonzero((np.diff(place) != 0) | (np.diff(bucket) != 0)) + 1)]
        for a, b in pairwise(starts):
            yield from settled(table.slice(a, b - a))
        rest = table.slice(starts[-1])
    if rest is not None:
        yield from settled(rest)


def close_sources(last: pd.DataFrame) -> pd.DataFrame:
    """Takes or leaves a source's last open documents, largest first, so that their words come near what was due."""
    last = last.sort_values(["size", "text_hash"], ascending=False, ignore_index=True)
    due, smaller, extra = (last["size"] * last["part"]).sum(), last["size"].sum(), []
    for size in last["size"]:
        smaller -= size
        # A document larger than what is due is only taken if the smaller ones together would miss by more.
        take = due >= size or size - due < due - smaller
        due -= size * take
        extra.append(int(take))
    return last.assign(extra=extra)


def copies(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11, bucket_rows: int = 4096,
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``rows`` for each distinct document.

    ``size`` counts words. Sources in order of their names, null last, take
    ``weights`` in turn. The same input and ``seed`` give the same copies,
    however the rows are spread over files and tasks.

    * Rows that agree in id, source and text are one document of ``rows``
      rows, all taken equally often.
    * Documents without words have nothing to mix in: they get the whole part of their source's ratio.
    * An empty table gives an empty table.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("size"))
    rows = staged(rows.groupBy("doc_id", "source", "text_hash").agg(F.first("size").alias("size"), F.count("*").alias("rows")), "mixing-sizes")
    targets = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most)
    targets = targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    # The table of sources is summed up from the rows, so its size is the number of distinct sources; Spark picks the join.
    rows = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    whole = F.floor(F.col("ratio") + 1e-12)
    rows = rows.withColumn("whole", whole.cast("int")).withColumn("part", F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole")))
    settled = ((F.col("size") == 0) | (F.col("part") < 1e-12)).alias("certain")
    rows = staged(rows.withColumn("certain", settled), "mixing-ratios")
    keep = ["doc_id", "text_hash", "source", "source_size", "target", "whole", "rows"]

    # Documents are settled among others of their source and order of size, so that small ones are left open too.
    place = F.xxhash64("source", F.floor(F.log2(F.col("size") * F.col("rows"))))
    still = rows.filter("NOT certain").select(
        *keep, place.alias("place"), F.col("size").alias("words"), (F.col("size") * F.col("rows")).cast("double").alias("size"), "part",
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    done, level, buckets = [], 0, still.count() // bucket_rows + 1
    while True:
        dealt = still.withColumn("draw", draw).withColumn("bucket", F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(buckets)))
        dealt = dealt.withColumn("dice", F.shiftrightunsigned(F.xxhash64("draw", F.lit(-1 - level)), 11) / UNIT)
        dealt = dealt.repartition("place", "bucket").sortWithinPartitions("place", "bucket", "draw", "doc_id", "text_hash")
        schema = StructType([*dealt.schema, StructField("extra", LongType())])
        # Written, so that what is settled and what is still open come from one draw.
        after = staged(dealt.mapInArrow(settle_buckets, schema), f"mixing-level-{level}")
        done.append(after.filter("extra >= 0").select(*keep, "words", "extra"))
        still = after.filter("extra < 0").select(still.columns)
        if buckets == 1:
            break
        level, buckets = level + 1, buckets // FAN_IN + 1 if buckets > FAN_IN else 1
    # One open document is left for each order of size in a source: a few dozen rows a source.
    fields = [f for f in still.schema if f.name in ("place", "size", "part", "text_hash")]
    closed = still.select("source", *(f.name for f in fields)).groupBy("source").applyInPandas(
        lambda frame: close_sources(frame)[[*(f.name for f in fields), "extra"]], StructType([*fields, StructField("extra", LongType())])
    )
    last = still.join(closed.select("place", "text_hash", "extra"), ["place", "text_hash"]).select(*keep, "words", "extra")
    out = rows.filter("certain").select(*keep, F.col("size").alias("words"), F.lit(0).cast("long").alias("extra"))
    for part in [*done, last]:
        out = out.unionByName(part)
    return out.select(
        "doc_id", "text_hash", "source", F.col("words").alias("size"), "source_size", "target", (F.col("whole") + F.col("extra")).cast("int").alias("copies"), "rows",
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`copies` takes it."""
    take = copies(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("i"), F.col("source").alias("s"), F.col("text_hash").alias("h"), "copies"
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("i")) & F.col("doc.source").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("h"))
    return rows.join(take, same).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
