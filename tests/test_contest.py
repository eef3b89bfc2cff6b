"""Ranks counted over tasks against plain window ranks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rotolab.operators.contest import spread_ranks


def test_spread_ranks_equal_window_ranks(spark):
    hot = F.when(F.col("id") % 3 == 0, 0.0).when(F.col("id") % 101 == 0, float("-inf")).otherwise((F.col("id") * 7919 % 500).cast("double"))
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 < 8, "a").otherwise("b").alias("g"), hot.alias("v"))
    group, order = Window.partitionBy("g"), Window.partitionBy("g").orderBy("v")
    want = rows.select(
        "id",
        F.rank().over(order).cast("long").alias("rank"),
        F.count("*").over(Window.partitionBy("g", "v")).alias("tied"),
        F.count("*").over(group).alias("among"),
    )
    got = spread_ranks(rows, ["g"], "v").select("id", "rank", "tied", "among")
    assert got.count() == 20_000 and got.exceptAll(want).isEmpty()
    assert spread_ranks(rows.limit(0), ["g"], "v").isEmpty()


def test_counts_of_a_key_lie_in_several_parts(spark, tmp_path):
    rows = spark.range(50_000).select(F.lit("a").alias("g"), (F.col("id") % 9_000).cast("double").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small test data would end in one part
    try:
        found = spread_ranks(rows, ["g"], "v").groupBy("v").agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.max("tied").alias("tied")).orderBy("v").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    before = 0
    for row in found:
        assert row["low"] == row["high"] == before + 1
        before += row["tied"]
    assert before == 50_000
