"""One table for all teams of a season, whatever their league.

A season of many leagues has far more teams than one task should rank, so ranks are
counted instead of read from one window: equal values are counted first, the counts
are dealt over tasks in value order, and each task adds what the tasks before it hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.functions.rules import Category
from rotolab.operators import scoring
from rotolab.sources import store

TEAM = ("league_id", "season", "team_key")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, for steps that read it more than once."""
    path = f"{store.shared_root(df.sparkSession)}/rotolab/contest/{uuid.uuid4().hex}"
    store.write_table(df, path)
    return store.read_back(df.sparkSession, path, df.schema)


def spread_ranks(rows: DataFrame, keys: Sequence[str], value: str, salts: int = 64) -> DataFrame:
    """Add ``rank`` (1 + smaller values), ``tied`` (equal values, itself included) and ``among`` (all) within ``keys``.

    The same as window ranks in ascending order, but no task holds all rows of a key or
    all ties of a value: rows of one value are dealt over ``salts`` counts.  ``rows`` is
    read twice.  ``keys`` and ``value`` must not be null.
    """
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    counts = dealt.groupBy(*keys, value, "salt").agg(F.count("*").alias("n"))
    counts = written(counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()))
    parts, in_order = Window.partitionBy(*keys), Window.partitionBy(*keys, "part").orderBy(value)
    sizes = counts.groupBy(*keys, "part").agg(F.sum("n").alias("size"))
    sizes = sizes.withColumn("among", F.sum("size").over(parts)).withColumn("before", F.sum("size").over(parts.orderBy("part")) - F.col("size"))
    up_to, tied = (F.sum("n").over(in_order.rangeBetween(start, Window.currentRow)) for start in (Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("up_to", up_to).withColumn("tied", tied).join(sizes, [*keys, "part"])
    ranked = ranked.select(*keys, value, "salt", (F.col("before") + F.col("up_to") - F.col("tied") + 1).alias("rank"), "tied", "among")
    return dealt.join(ranked, [*keys, value, "salt"]).drop("salt")


def season_contest(values: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Score the teams of each season against each other across all leagues.

    Takes the team rows of ``scoring.category_values`` and returns the columns of
    ``scoring.score``: the best of N teams gets N points in a category and ties share
    the mean; ``place`` is 1 + the teams with more points, ``place_avg`` the mean place
    of tied teams.
    """
    rows = scoring.category_rows(written(values), categories, TEAM)
    ranks = spread_ranks(rows, ("season", "category"), "k")
    points = ranks.withColumn("points", F.col("rank") + (F.col("tied") - 1) / 2.0).withColumnRenamed("among", "n_ranked")
    teams = written(scoring.team_rows(points, categories, TEAM).withColumn("behind", -F.col("points")))
    placed = spread_ranks(teams, ("season",), "behind")
    average = (F.col("rank") + (F.col("tied") - 1) / 2.0).alias("place_avg")
    return placed.select(*(c for c in teams.columns if c != "behind"), F.col("rank").cast("int").alias("place"), average)
