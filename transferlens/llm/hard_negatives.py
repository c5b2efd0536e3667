"""Finds hard negatives: rows of other labels that score nearly as high with an anchor as its best positives do.

Every row stores its angles to a few reference directions. By the triangle
inequality, two rows' angles to one direction bound the angle between them, and
with their norms their score. Blocks and runs of rows with like angles are
bounded together, and only those whose bounds overlap a window of wanted scores
get exact integer scoring. All anchors meet all rows this way, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.session import staged

#: Rows that share one bound, and anchors that are scored at once.
RUN, ANCHORS = 512, 256
#: Whole-number types, each with the norm product up to which it adds up products without rounding.
EXACT = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**62))
#: No score is beyond these.
LEAST, MOST = -(2**62), 2**62
#: Angles and norms are doubles; bounds are widened by this share of the norms to be safe from rounding.
SLACK = 1e-6


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each binary vector of 32-bit integers, shorter ones filled up with zeros."""
    parts = [np.frombuffer(v.as_buffer() or b"", "<i4") for v in vectors]
    out = np.zeros((len(parts), max(map(len, parts), default=0)), "i8")
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def lists(values: pa.Array, kind: str) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(values), -1)


def bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with each group of rows.

    Anchors have one angle a reference; groups have angles from ``low`` to
    ``high`` and norms from ``least`` to ``most``.
    """
    shape = (len(angles), len(low))
    near, far = np.zeros(shape), np.full(shape, np.pi)
    for r in range(angles.shape[1]):
        a = angles[:, r, None]
        np.maximum(near, np.maximum(low[:, r] - a, a - high[:, r]), out=near)
        np.minimum(far, np.minimum(a + high[:, r], 2 * np.pi - a - low[:, r]), out=far)
    near, far = np.cos(near), np.cos(np.maximum(far, 0))
    slack = SLACK * norms[:, None] * most + 1
    return norms[:, None] * np.minimum(far * least, far * most) - slack, norms[:, None] * np.maximum(near * least, near * most) + slack


def prepared(rows: DataFrame, is_anchor: Column, references: int) -> DataFrame:
    """Rows that take part: whole-number vector, norm, and angles to the reference directions."""
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v * 256).cast("double"))
    taken = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), is_anchor.alias("anchor"), scaled.alias("x"), finite.alias("finite"))
    taken = taken.filter("id IS NOT NULL AND label IS NOT NULL AND finite AND aggregate(x, 0D, (s, v) -> s + v * v) < 4.6e18").drop("finite")
    # Any directions give right bounds. These are a fixed small number of rows.
    picked = taken.filter("exists(x, v -> v <> 0)").select("x", F.xxhash64("id", "x").alias("h")).orderBy("h").limit(references).collect()
    width = max((len(r.x) for r in picked), default=1)
    directions = np.array([r.x + [0.0] * (width - len(r.x)) for r in picked] or [[1.0]])
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, norms, angles = [], [], []
            for x in batch["x"]:
                v = x.values.to_numpy()
                n, common = float(np.linalg.norm(v)), min(len(v), width)
                cosines = directions[:, :common] @ v[:common] / n if n else np.zeros(len(directions))
                vectors.append(v.astype("<i4").tobytes())
                norms.append(n)
                angles.append(np.arccos(np.clip(cosines, -1, 1)))
            nearest = [int(a.argmin()) for a in angles]
            columns = [
                batch["id"], batch["label"], batch["anchor"], pa.array(vectors, pa.binary()), pa.array(norms, pa.float64()),
                pa.array(angles, pa.list_(pa.float64())), pa.array(nearest, pa.int32()), pa.array([a[k] for a, k in zip(angles, nearest, strict=True)], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "id long, label string, anchor boolean, vector binary, norm double, angles array<double>, nearest int, angle double"
    names = [c.split()[0] for c in schema.split(", ")]
    return taken.mapInArrow(run, schema)


def best(
    rows: DataFrame, anchors: DataFrame, summary: list, same_label: bool, keep: int, home_only: bool = False,
) -> DataFrame:
    """The ``keep`` first rows for each window of each anchor, as ``number``, ``window`` and ``found`` (structs of ``score`` and ``id``).

    ``anchors`` have arrays ``lows`` and ``highs`` of equal length, the
    windows. Each anchor travels to the blocks that its bounds overlap.
    """
    low, high = np.array([s.low for s in summary]), np.array([s.high for s in summary])
    least, most = np.array([s.least for s in summary]), np.array([s.most for s in summary])
    blocks = np.array([s.block for s in summary], "i4")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for at in range(0, len(big), ANCHORS):
                batch = big.slice(at, ANCHORS)
                lows, highs = lists(batch["lows"], "f8"), lists(batch["highs"], "f8")
                floor, ceiling = bounds(lists(batch["angles"], "f8"), batch["norm"].to_numpy(), low, high, least, most)
                a, b = np.nonzero((ceiling >= lows.min(axis=1)[:, None]) & (floor <= highs.max(axis=1)[:, None]))
                for part in range(0, len(a), 4096):
                    out = batch.take(pa.array(a[part : part + 4096]))
                    yield out.set_column(0, "block", pa.array(blocks[b[part : part + 4096]]))

    sides = rows.select("block", F.lit(0).alias("side"), "number", "id", "label", "vector", "norm", "angles", "nearest", "angle")
    none = F.array().cast("array<long>")
    sides = sides.select("*", none.alias("lows"), none.alias("highs"))
    asked = anchors.select("block", F.lit(1).alias("side"), *sides.columns[2:])
    asked = asked if home_only else asked.mapInArrow(sent, sides.schema)
    dealt = sides.unionByName(asked).repartition(max(len(summary), 1), "block").sortWithinPartitions("block", "side", "nearest", "angle")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch["block"].to_numpy()) | np.diff(batch["side"].to_numpy())) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if part["side"][0].as_py() == 0:
                    held = [*held, part] if isinstance(held, list) and block == part["block"][0].as_py() else [part]
                    block = part["block"][0].as_py()
                    continue
                if isinstance(held, list):
                    held = Block(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                for at in range(0, len(part), ANCHORS):
                    yield held.search(part.slice(at, ANCHORS), same_label, keep)

    each = dealt.mapInArrow(scored, "number long, window int, score long, id long")
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("score"), "id")))
    found = each.groupBy("number", "window").agg(F.slice(order, 1, keep).alias("found"))
    return found.withColumn("found", F.transform("found", lambda f: F.struct((-f["score"]).alias("score"), f["id"].alias("id"))))


class Block:
    """A block of rows in runs of like angles, ready to be searched."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.ids, self.labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
        self.vectors, self.norms = matrix(rows["vector"]), rows["norm"].to_numpy()
        angles, starts = lists(rows["angles"], "f8"), np.arange(0, len(rows), RUN)
        self.low, self.high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        self.least, self.most = np.minimum.reduceat(self.norms, starts), np.maximum.reduceat(self.norms, starts)

    def search(self, anchors: pa.RecordBatch, same_label: bool, keep: int) -> pa.RecordBatch:
        """The ``keep`` highest scores of this block in each anchor's windows; equal scores by smaller id."""
        lows, highs, norms = lists(anchors["lows"], "i8"), lists(anchors["highs"], "i8"), anchors["norm"].to_numpy()
        floor, ceiling = bounds(lists(anchors["angles"], "f8"), norms, self.low, self.high, self.least, self.most)
        overlap = (ceiling >= lows.min(axis=1)[:, None]) & (floor <= highs.max(axis=1)[:, None])
        vectors, labels, ids = matrix(anchors["vector"]), np.array(anchors["label"].to_pylist(), object), anchors["id"].to_numpy()
        width = min(vectors.shape[1], self.vectors.shape[1])
        found = []
        for run in np.flatnonzero(overlap.any(axis=0)):
            a, rows = np.flatnonzero(overlap[:, run]), slice(run * RUN, (run + 1) * RUN)
            kind = next(k for k, limit in EXACT if max(norms[a].max(), 1) * max(self.most[run], 1) * (1 + SLACK) < limit)
            scores = (vectors[a, :width].astype(kind) @ self.vectors[rows, :width].astype(kind).T).astype("i8")
            fits = (labels[a, None] == self.labels[rows]) == same_label
            scores[~fits | (ids[a, None] == self.ids[rows])] = LEAST - 1
            for w in range(lows.shape[1]):
                inside = np.where((scores >= lows[a, w, None]) & (scores <= highs[a, w, None]), scores, LEAST - 1)
                nth = np.partition(inside, -keep, axis=1)[:, -keep, None] if inside.shape[1] > keep else LEAST
                r, c = np.nonzero((inside >= nth) & (inside >= LEAST))
                found.append((a[r], np.full(len(r), w), inside[r, c], self.ids[rows][c]))
        a, w, score, row = (np.concatenate(x).astype("i8") for x in zip(*found, strict=True)) if found else np.zeros((4, 0), "i8")
        order = np.lexsort((row, -score, w, a))
        a, w, score, row = a[order], w[order], score[order], row[order]
        place = np.arange(len(a))
        new = np.concatenate([[True], (np.diff(a) != 0) | (np.diff(w) != 0)])[: len(a)]
        first = place - np.maximum.accumulate(np.where(new, place, 0)) < keep
        numbers = anchors["number"].to_numpy()[a[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(w[first].astype("i4")), pa.array(score[first]), pa.array(row[first])], names=["number", "window", "score", "id"],
        )


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, references: int = 16,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``. Components are
    taken as whole 256ths, rounded down, and a score is their inner product.
    An anchor's positives are its ``positives`` highest-scoring other rows of
    its label. Their negatives are the ``negatives`` highest-scoring rows of
    other labels with ``low`` to ``high`` percent of the positive's score.
    Equal scores go by smaller id.

    * Rows with a null id or label, a null vector, or a component that is null
      or not finite take no part; nor do vectors longer than 2**23, whose scores could exceed a long.
    * A shorter vector counts as filled up with zeros.
    * Rows that repeat an id are taken one by one, but never meet an anchor of their own id.
    * An empty table gives an empty table.
    """
    ready = staged(prepared(rows, is_anchor, references), "negatives-angles")
    count = ready.count()
    # Blocks grow with the root of the table, so that neither they nor the copies of anchors become too many or too large.
    blocks = max(1, math.ceil(count / min(1 << 18, 1024 + 16 * math.isqrt(count))))
    ready = ready.repartitionByRange(blocks, "nearest", "angle", "id").select(F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("number"), "*")
    ready = staged(ready, "negatives-blocks")
    size = len(ready.select("angles").first().angles) if count else 0
    each = lambda f: F.array(*(f(F.col("angles")[r]) for r in range(size)))
    summary = ready.groupBy("block").agg(each(F.min).alias("low"), each(F.max).alias("high"), F.min("norm").alias("least"), F.max("norm").alias("most")).collect() if count else []

    anchors = ready.filter("anchor")
    whole = anchors.select("*", F.array(F.lit(LEAST)).alias("lows"), F.array(F.lit(MOST)).alias("highs"))
    # The best in an anchor's own block tell what a row elsewhere must reach.
    home = best(ready, whole, summary, True, positives, home_only=True)
    home = home.select("number", F.when(F.size("found") == positives, F.element_at("found", -1)["score"]).alias("reached"))
    asked = anchors.join(home, "number", "left").select(*anchors.columns, F.array(F.coalesce("reached", F.lit(LEAST))).alias("lows"), F.array(F.lit(MOST)).alias("highs"))
    friends = staged(best(ready, asked, summary, True, positives).select("number", F.col("found").alias("friends")), "negatives-positives")

    # Whole scores s with low * p <= 100 * s <= high * p; a negative p leaves none.
    share = lambda friend, percent: friend["score"].cast("decimal(22,0)") * F.lit(percent) / F.lit(100)
    lows = F.transform("friends", lambda f: F.ceil(share(f, low)).cast("long"))
    highs = F.transform("friends", lambda f: F.floor(share(f, high)).cast("long"))
    # Fewer friends than others have are windows that hold nothing.
    fill = lambda c, value: F.slice(F.concat(c, F.array_repeat(F.lit(value).cast("long"), positives)), 1, positives)
    asked = anchors.join(friends, "number").select(*anchors.columns, fill(lows, MOST).alias("lows"), fill(highs, LEAST).alias("highs"))
    found = best(ready, asked, summary, False, negatives)
    out = found.join(friends, "number").join(anchors.select("number", F.col("id").alias("anchor_id")), "number")
    positive = F.element_at("friends", F.col("window") + 1)
    out = out.select("anchor_id", positive["id"].alias("positive_id"), positive["score"].alias("positive_score"), F.posexplode("found").alias("at", "negative"))
    return out.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score"))
