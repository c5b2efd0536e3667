import math
import random

import pytest
from pyspark.sql import functions as F

from transferlens.llm import hard_negatives
from transferlens.llm.queries import table

SCHEMA = "vec_id long, embedding array<double>, label int, id long, norm string, block int"


def plainly(rows, every, positives=5, negatives=3):
    """The same by scoring all pairs."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            found = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, j, rank + 1, k, -p, -n) for rank, (n, k, _) in enumerate(found[:negatives])]
    return sorted(out)


def made(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)


def found(df, every):
    return sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("run", [512, 16])
def test_equals_scoring_all_pairs(spark, monkeypatch, run):
    # Made up: clusters around a few centres, copies with equal scores, and vectors of other lengths and sizes.
    monkeypatch.setattr(hard_negatives, "RUN", run)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    near = lambda c, size: [size * (x + draw.gauss(0, 0.4)) for x in c]
    rows = [(i, near(centres[i % 6], draw.choice([0.1, 1, 3])), draw.randrange(4)) for i in range(700)]
    rows += [(700 + i, rows[5][1], i % 3) for i in range(60)] + [(760, [1.0, 2.0], 1), (770, [0.0] * 8, 1), (780, [], 2)]
    assert found(made(spark, rows).repartition(4), 10) == plainly(rows, 10)


def test_whole_table(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        df = table(spark, folder, "embeddings")
        assert found(df, 50) == plainly([(r.vec_id, r.embedding, r.label) for r in df.collect()], 50)


def test_odd_rows(spark):
    huge = 2.0**20
    rows = [
        (0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.1], 2), (3, None, 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 2),
        (6, [float("inf"), 1.0], 2), (None, [1.0, 1.0], 2), (7, [1.0, 1.0], None), (8, [0.6, 0.2], 2), (9, [0.6, 0.2], 2), (9, [0.6, 0.2], 2),
        (10, [huge, huge / 3], 3), (11, [huge, 1.0], 3), (12, [huge * 0.7, 5.0], 4),
    ]
    assert found(made(spark, rows), 10) == plainly(rows, 10)
    assert found(made(spark, []), 10) == []
    alone = [(0, [1.0], 1)]
    assert found(made(spark, alone), 10) == []
