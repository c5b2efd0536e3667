import collections

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from transferlens.llm import certified_packing
from transferlens.llm.queries import table

VOCABULARY = "word_bpe_49k.json"


def fewest(lengths, capacity):
    """The least number of sequences, by trying all ways to place each length."""
    best = len(lengths)

    def place(k, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if k == len(lengths):
            best = len(filled)
            return
        for i in {f: i for i, f in enumerate(filled)}.values():
            if filled[i] + lengths[k] <= capacity:
                place(k + 1, [*filled[:i], filled[i] + lengths[k], *filled[i + 1 :]])
        place(k + 1, [*filled, lengths[k]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=9))
def test_bound_and_packing_enclose_the_optimum(lengths):
    lengths = sorted(lengths, reverse=True)
    sequence, offset = certified_packing.best_fit(np.array(lengths), 20)
    assert certified_packing.least_sequences(np.array(lengths), 20) <= fewest(lengths, 20) <= len(set(sequence.tolist()))
    spans = collections.defaultdict(list)
    for s, at, n in zip(sequence.tolist(), offset.tolist(), lengths, strict=True):
        spans[s].append((at, at + n))
    for held in spans.values():
        held.sort()
        assert [a for a, _ in held] == [0, *(b for _, b in held)][:-1] and held[-1][1] <= 20


def test_bound_sees_lengths_that_do_not_share():
    assert certified_packing.least_sequences(np.array([11] * 7), 20) == 7  # no two fit together
    assert certified_packing.least_sequences(np.array([7] * 9), 20) == 5  # two fit together, three don't
    assert certified_packing.least_sequences(np.array([5] * 9), 20) == 3


def test_groups_exchange_what_does_not_fit(spark):
    # Made up: halves, and pairs that only fill a sequence together, dealt to many groups.
    lengths = [1000, 1000, 1900, 100] * 500
    df = spark.createDataFrame(list(enumerate(lengths)), "row long, length long")
    out = certified_packing.places(df, 2000, 100, 8).join(df, "row").cache()
    filled = out.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert out.count() == len(lengths) and filled.filter("n > 2000").count() == 0
    assert filled.count() <= 1.01 * sum(lengths) / 2000
