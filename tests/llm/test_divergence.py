import collections
import re

import pytest
from transferlens.llm import divergence
from transferlens.llm.queries import table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_no_terms_and_no_rows(spark):
    docs = spark.createDataFrame([("", "en", "a"), (None, "en", "b"), ("12", None, None)], "text string, lang string, source string")
    assert sorted(map(tuple, divergence.divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert divergence.divergence(docs.limit(0)).collect() == []


def test_large_counts_stay_exact(spark):
    # Made up: more occurrences than a billion times fit into a long.
    n, total, terms = 3 * 10**12, 7 * 10**12, 10**7
    df = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert df.select(divergence.probability_column(df.n, df.total, df.terms)).first()[0] == divergence.probability(n, total, terms) == 1 + 10**9 * (n + 1) // (total + terms)
