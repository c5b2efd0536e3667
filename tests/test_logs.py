"""Appends to logs that are laid out by ranges of their key."""

import os

from pyspark.sql import functions as F

from transferlens.sources import sinks


def test_appends_read_only_the_ranges_they_touch(spark, scratch):
    path = os.path.join(scratch, "log")
    rows = lambda a, b: spark.range(a, b).select(F.col("id").alias("txn_id"), F.lit("x").alias("note"))
    append = lambda df: sinks.append_to_log(df, path, "txn_id", keys_per_folder=10)
    append(rows(0, 40))
    # Text in place of a data file makes any read of the first range fail; made up for this test.
    folder = os.path.join(path, "txn_id_range=0")
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), "w") as f:
            f.write("not a data file")
    for name in [n for n in os.listdir(folder) if n.startswith(".")]:
        os.remove(os.path.join(folder, name))
    append(rows(25, 55))
    append(rows(25, 55))
    whole = spark.read.schema("txn_id long, note string, txn_id_range long").parquet(path).filter("txn_id_range > 0")
    assert sorted(r.txn_id for r in whole.collect()) == list(range(10, 55))


def test_new_rows_are_completed_and_keys_may_be_missing(spark, scratch):
    path = os.path.join(scratch, "log")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, day string")
    sinks.append_to_log(df.filter("id = 1"), path, "id", ["day"])
    sinks.append_to_log(df, path, "id", ["day"], finish=lambda new: new.withColumn("is_new", F.lit(True)))
    got = spark.read.option("mergeSchema", True).parquet(path)
    assert {(r.id, r.day, r.is_new) for r in got.collect()} == {(1, "a", None), (2, "b", True), (None, "c", True)}
    sinks.append_to_log(df.limit(0), path, "id", ["day"])
    assert spark.read.parquet(path).count() == 3
