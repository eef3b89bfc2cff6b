"""Readers for the input tables, each with an explicit schema.

Reading with a declared schema avoids an inference pass over the files and
keeps the column types fixed however the provider's files drift.  Only the
columns a query selects reach the Parquet scan (column pruning), and filters
on ``season`` or ``league_id`` are pushed into it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The provider's daily feed, in the provider's column order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("stat_id", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("team_key", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("coverage", T.StringType()),
        T.StructField("stat_name", T.StringType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

OWNERS_SCHEMA = T.StructType(
    [
        T.StructField("team_key", T.StringType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("manager", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
    ]
)

LEAGUE_SEASONS_SCHEMA = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("league_name", T.StringType()),
        T.StructField("season_start", T.DateType()),
        T.StructField("season_end", T.DateType()),
        T.StructField("innings_budget", T.IntegerType()),
        T.StructField("draws", T.IntegerType()),
    ]
)

STAT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("stat_name", T.StringType()),
        T.StructField("stat_id", T.IntegerType()),
        T.StructField("hit_pitch", T.StringType()),
        T.StructField("in_feed", T.BooleanType()),
    ]
)

CATEGORY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("hit_pitch", T.StringType()),
        T.StructField("numerator", T.StringType()),
        T.StructField("denominator", T.StringType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("digits", T.IntegerType()),
    ]
)

SCHEMAS = {
    "stat_feed": FEED_SCHEMA,
    "owners": OWNERS_SCHEMA,
    "league_seasons": LEAGUE_SEASONS_SCHEMA,
    "stat_catalog": STAT_CATALOG_SCHEMA,
    "category_rules": CATEGORY_RULES_SCHEMA,
}


# A task sorts its rows in memory: at about 200 bytes a row, so many take some 100 MB.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share the rows of a table so that each can sort its part in memory.

    Compressed sizes say little here, as a feed takes under three bytes a row in Parquet, so the
    rows are counted; Parquet files know their number.
    """
    least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(table.count() / ROWS_PER_TASK))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_feed")


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owners")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_catalog")


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rules")


def read_league_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league and season; repeated rows of a league-season are copies."""
    ls = read_table(spark, data_dir, "league_seasons")
    return ls.groupBy("league_id", "season").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("league_name", "season_start", "season_end", "innings_budget", "draws")]
    )
