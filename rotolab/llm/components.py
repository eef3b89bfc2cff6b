"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.llm.common import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.a", "x.b")


def _contract(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest of them and itself, in one shuffle."""
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    moved = F.when(keep, F.struct(F.col("b").alias("a"), F.col("to").alias("b")))
    own = F.struct("a", F.col("to").alias("b"))
    return pairs.withColumn("to", least).select(F.explode(F.array(moved, own)).alias("x")).select("x.a", "x.b").where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    ``links(a, b)`` holds undirected links between orderable ids; repeated links and
    links of a node to itself change nothing.  Each round writes its links to the
    shared folder and the rounds grow with the logarithm of the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        large = _contract(_both_ways(links), F.col("b") > F.col("a"))
        links = saved(_contract(large, F.lit(True)).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
