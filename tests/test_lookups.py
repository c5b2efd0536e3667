import pyspark.sql.functions as F

from transferlens.operators.accounts import wallet_funding
from transferlens.operators.lookups import ranked
from transferlens.operators.remediation import json_list_text
from transferlens.sources.tables import read_table


def test_ranks_over_many_partitions(spark):
    # Adaptive execution would merge so few rows into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).select((F.col("id") * 7919 % 20_011).alias("v"), F.xxhash64("id").alias("w")).repartition(9)
        rows = ranked(df, [F.col("v").desc()]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.rank for r in rows] == list(range(1, 20_001))
    assert [r.v for r in rows] == sorted((r.v for r in rows), reverse=True)


def test_files_of_old_and_new_layout_in_one_folder(spark, scratch):
    path = f"{scratch}/transfers.parquet"
    spark.range(10).select("id").write.parquet(path)
    spark.range(10, 20).select(F.col("id").alias("ID"), F.lit(1.5).alias("FEE"), F.lit("x").alias("more")).write.mode("append").parquet(path)
    df = read_table(spark, scratch, "transfers")
    assert sorted((r.id, r.fee) for r in df.collect()) == [(i, None if i < 10 else 1.5) for i in range(20)]


def test_json_text_of_lists(spark):
    df = spark.createDataFrame([(["A", 'q"\\/', "é\n\x01\U0001f600\u2028"],), ([],), (None,)], "a array<string>")
    got = [r[0] for r in df.select(json_list_text(F.col("a"))).collect()]
    assert got == ['["A", "q\\"\\\\/", "\\u00e9\\n\\u0001\\ud83d\\ude00\\u2028"]', "[]", None]


def test_a_transfer_is_funded_once(spark):
    users = spark.createDataFrame([(1, 100.0)], "id long, wallet_balance double")
    asked = "txn_id long, sender_id long, at timestamp_ntz, cost_cents long"
    requests = spark.sql("SELECT 9L txn_id, 1L sender_id, TIMESTAMP_NTZ'2025-01-01 00:00' + make_dt_interval(40 * id) at, 3000L cost_cents FROM range(3)").to(
        spark.createDataFrame([], asked).schema)
    none = spark.createDataFrame([], "command_id long, user_id long, command string, amount double, at timestamp_ntz, seq long")
    out, final = wallet_funding(users, requests, none)
    assert sorted(r.outcome for r in out.collect()) == ["FUNDED", "NOT_PENDING", "NOT_PENDING"]
    assert [r.wallet_balance for r in final.collect()] == [70.0]
