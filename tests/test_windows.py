"""Look-back windows give the same whether a key is split by time or not."""

import re

from pyspark.sql import functions as F

from transferlens.operators import signals as S
from transferlens.operators import windows


def test_only_busy_keys_have_copies(spark, monkeypatch):
    monkeypatch.setattr(windows, "BUSY_ROWS", 3)
    rows = spark.range(12).selectExpr("IF(id < 4, 1, id) key", "id ts", "id")
    marked = windows._marked(rows, ["key"], None)
    copies = windows._with_time_context(marked, ["key", "ts"], "ts", 2).filter("NOT _anchor")
    assert {r.key for r in copies.collect()} == {1}


def test_row_and_time_measures_share_a_sort(spark):
    rows = spark.range(40).selectExpr("id % 2 key", "id * 10 ts", "id", "id % 3 item")
    same_item = windows.range_sums({"same_item": F.lit(1)}, ["key", windows.BUCKET, "item"], "ts", 60, -1)
    before = {"before": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-3, -1))}
    out = windows.day_and_rows_lookback(rows, "key", "ts", "id", 60, 3, {"near": F.lit(1)}, before, context_cols=["item"], others=same_item)
    # The one other sort is by item.
    assert len(re.findall(r"Sort \[key\S* ASC.*ts\S* ASC", out._jdf.queryExecution().executedPlan().toString())) == 2
    assert {tuple(r) for r in out.filter("id > 20").select("before", "near", "same_item").collect()} == {(3, 4, 1)}


def test_distinct_items_of_a_frame(spark, monkeypatch):
    rows = [(1, item, ts, i) for i, (item, ts) in enumerate(
        [("a", 0), ("a", 0), ("b", 3), (None, 4), ("a", 10), ("b", 14), ("c", 20), ("c", 21), ("a", 21), ("b", 40)])]
    df = spark.createDataFrame(rows, "key long, item string, ts long, id long")
    want = {i: len({x for _, x, at, _ in rows if x and ts - 10 <= at <= ts}) for _, _, ts, i in rows}
    for busy in (100, 5):
        monkeypatch.setattr(windows, "BUSY_ROWS", busy)
        out = windows.distinct_in_range(df, "key", "item", "ts", "id", 10, "n")
        assert {r.id: r.n for r in out.collect()} == want
    # Rows are dealt out once, and none is doubled.
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"Exchange hashpartitioning\(key\S* _bucket", plan)) == 1
