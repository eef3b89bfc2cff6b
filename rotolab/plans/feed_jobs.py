"""Feed and cleaning jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.operators import cleaning, feed, periods, revisions, scoring
from rotolab.operators.cleaning import FACT_COLUMNS
from rotolab.plans.context import CURRENT_SEASON, Inputs
from rotolab.sources import store

SNAPSHOT_COLUMNS = (
    "league_id",
    "season",
    "team_key",
    "date",
    "stat_id",
    "stat_name",
    "value",
    "manager",
    "team_name",
    "fetched_at",
)


def feed_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current raw feed: the latest delivery of every key, written as the snapshot table."""
    inp = Inputs(spark, data_dir)
    snap = inp.latest.select(*SNAPSHOT_COLUMNS)
    path = inp.out("feed_snapshot")
    store.write_table(snap, path)
    return store.read_back(spark, path, snap.schema).select(*SNAPSHOT_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rows whose value cannot be read, written to their own table with a reason."""
    inp = Inputs(spark, data_dir)
    q = feed.quarantine(inp.latest)
    path = inp.out("feed_quarantine")
    store.write_table(q, path)
    return store.read_back(spark, path, q.schema)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cleaning job; writes clean facts partitioned by season and the quarantine table.

    The table is replaced as a whole, so it holds the seasons of the feed and no others.
    """
    inp = Inputs(spark, data_dir)
    store.write_table(feed.quarantine(inp.latest), inp.out("feed_quarantine"))
    path = inp.out("clean_facts")
    store.write_table(inp.facts, path, partition_by=["season"])
    return store.read_back(spark, path, inp.facts.schema).select(*FACT_COLUMNS)


def split_hits_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_hits_at_bats(Inputs(spark, data_dir).parsed)


def batting_average_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.batting_average_values(Inputs(spark, data_dir).parsed)


def innings_to_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.innings_to_outs(Inputs(spark, data_dir).parsed)


def recover_rate_numerators(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recover_rate_numerators(cleaning.team_day_parts(Inputs(spark, data_dir).parsed))


def infer_on_base_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = cleaning.team_day_parts(Inputs(spark, data_dir).parsed)
    return cleaning.infer_on_base_parts(parts, cleaning.ratio_candidates(spark))


def unresolved_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = cleaning.team_day_parts(Inputs(spark, data_dir).parsed)
    return cleaning.unresolved_ratios(parts, cleaning.ratio_candidates(spark))


def tag_stat_group(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    latest = inp.latest
    return cleaning.tag_groups(latest, inp.catalog).select("team_key", "date", "stat_name", "value", "hit_pitch")


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).facts.select(
        "team_key", "date", "stat_name", "start_date", "end_date", "day_of_season", "days_till_end"
    )


def season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.season_bounds(Inputs(spark, data_dir, materialize=False).facts)


def season_clock(spark: SparkSession, data_dir: str, today: dt.date | str | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    return periods.season_clock(inp.facts, inp.league_seasons, today)


def trailing_window(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    facts = Inputs(spark, data_dir).facts
    return periods.trailing_window(facts, days).select("team_key", "date", "stat_name", "value", "league_id", "season")


def as_of_facts(spark: SparkSession, data_dir: str, dates_back: int = 7) -> DataFrame:
    facts = Inputs(spark, data_dir).facts
    return periods.as_of_dates_back(facts, dates_back).select(
        "team_key", "date", "stat_name", "value", "league_id", "season"
    )


def stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.stat_totals(Inputs(spark, data_dir, materialize=False).facts)


def owner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).owner_labels


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries to request again: every team, date and stat that never came."""
    inp = Inputs(spark, data_dir)
    return revisions.feed_gaps(inp.feed, inp.owners, inp.league_seasons, inp.catalog)


def season_csv_archive(feed: DataFrame, catalog: DataFrame, path: str, current_season: int = CURRENT_SEASON, tasks: int | None = None) -> DataFrame:
    """Clean the finished seasons of ``feed``, replace the CSV archive at ``path`` with them and read it back.

    ``tasks`` share the cleaning (default: Spark's choice).
    """
    base = cleaning.clean_facts_base(feed, catalog, tasks=tasks).filter(F.col("season") < current_season)
    facts = cleaning.add_calendar(base).select(*FACT_COLUMNS)
    store.write_csv(facts, path)
    return store.scan_csv(spark=feed.sparkSession, path=path, schema=facts.schema)
