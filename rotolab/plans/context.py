"""Shared inputs of the jobs: the tables of one data folder and the clean facts.

Every job takes a Spark session and the folder holding the input tables.  An
``Inputs`` object reads each table once (with its explicit schema) and
cleans the feed the first time a job asks for the facts.
"""

from __future__ import annotations

import inspect
import zlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.functions.rules import Category, rules_from_table
from rotolab.operators import cleaning, feed, scoring, series
from rotolab.sources import store, tables

CURRENT_SEASON = 2026


@dataclass
class Inputs:
    """Input tables of one data folder.

    ``materialize`` (the default) stores the clean facts if no job has yet; a job
    whose plan reads the facts along a single branch and never uses the
    calendar columns sets it to False and then cleans in the same pass as its own
    work (Catalyst then drops the unused calendar join).
    """

    spark: SparkSession
    data_dir: str
    materialize: bool = True

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.data_dir)

    @cached_property
    def owners(self) -> DataFrame:
        return tables.read_owners(self.spark, self.data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.read_catalog(self.spark, self.data_dir)

    @cached_property
    def league_seasons(self) -> DataFrame:
        return tables.read_league_seasons(self.spark, self.data_dir)

    @cached_property
    def categories(self) -> tuple[Category, ...]:
        return rules_from_table(tables.read_rules(self.spark, self.data_dir))

    @cached_property
    def latest(self) -> DataFrame:
        """Latest deliveries, partitioned by team."""
        return feed.latest_deliveries(self.feed.repartition(self.tasks, "team_key"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Latest deliveries with parsed values (all stats, readable or not)."""
        return feed.parse_values(self.latest)

    @cached_property
    def tasks(self) -> int:
        """Number of tasks that share the feed, or its facts, by team."""
        return tables.tasks_for(self.feed)

    @cached_property
    def team_days(self) -> DataFrame:
        """Clean values by team and date, stored for all jobs until the feed changes.

        The cleaning chain (latest-delivery pick, parsing, derived values) is
        the costly part of every job and the facts feed several branches of
        most plans (date bounds, active days, standings).  They are stored as a
        season-partitioned Parquet table under a stamp of the input files and
        of the cleaning code, so a second job on the same feed does not clean it again, season
        filters prune partitions, and a lost executor recomputes nothing
        upstream of the table.  One row holds all stats of a team and date, which takes a fraction
        of the room that a row for each would.
        """
        days = cleaning.team_days(self.feed, tasks=self.tasks)
        code = zlib.crc32("".join(map(inspect.getsource, (cleaning, feed))).encode())
        folder = self.out(f"clean/{store.files_stamp(self.spark, tables.table_path(self.data_dir, 'stat_feed'))}-{code:08x}")
        stored = store.kept(self.spark, folder, days.schema)
        self.is_stored = stored is not None or self.materialize
        if not self.is_stored:
            return days
        return store.keep(days.sortWithinPartitions("season", "team_key", "date"), folder, ["season"]) if stored is None else stored

    @cached_property
    def facts_base(self) -> DataFrame:
        """Clean facts without calendar columns."""
        return cleaning.day_facts(self.team_days, self.catalog)

    @cached_property
    def facts(self) -> DataFrame:
        """Clean facts with season calendar columns."""
        return cleaning.add_calendar(self.facts_base, self.team_days).select(*cleaning.FACT_COLUMNS)

    @cached_property
    def facts_by_team(self) -> DataFrame:
        """The facts dealt to tasks by team, for windows over series.

        Stored values are dealt before they become facts, a row for each team and date; values
        cleaned in the same pass lie so already.
        """
        days = self.team_days
        if not self.is_stored:
            return self.facts
        dealt = cleaning.day_facts(days.repartition(self.tasks, "team_key"), self.catalog)
        return cleaning.add_calendar(dealt, days).select(*cleaning.FACT_COLUMNS)

    @cached_property
    def at_bats(self) -> DataFrame:
        """The AB value of every team and date that has any fact, null where AB has none; tells which days were played."""
        return self.team_days.select("league_id", "season", "team_key", "date", F.lit("AB").alias("stat_name"), F.col(cleaning.value_column("AB")).alias("value"))

    @cached_property
    def owner_labels(self) -> DataFrame:
        return scoring.owner_directory(self.owners)

    def current_facts(self, season: int = CURRENT_SEASON) -> DataFrame:
        return self.facts.filter(F.col("season") == season)

    def past_facts(self, season: int = CURRENT_SEASON) -> DataFrame:
        return self.facts.filter(F.col("season") < season)

    @cached_property
    def points(self) -> DataFrame:
        """Series points: facts on active days with their running totals."""
        return series.series_points(self.facts_by_team, self.at_bats)

    def season_points(self, season: int) -> DataFrame:
        """Series points of one season; the filter reaches the scan before any window."""
        return self._points(F.col("season") == season)

    def past_points(self, season: int = CURRENT_SEASON) -> DataFrame:
        """Series points of the seasons before ``season``, filtered before any window."""
        return self._points(F.col("season") < season)

    def _points(self, seasons: Column) -> DataFrame:
        return series.series_points(self.facts_by_team.filter(seasons), self.at_bats.filter(seasons))

    def out(self, table: str) -> str:
        return store.output_path(self.spark, self.data_dir, table)


def with_owner(df: DataFrame, inputs: Inputs) -> DataFrame:
    return df.join(inputs.owner_labels.select("team_key", "owner"), "team_key", "left")
