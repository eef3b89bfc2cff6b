"""Standings jobs: category points, the report's tables, replays and changes.

Every table derives from one scored row per team (``scoring.standings``),
so the hitting and pitching tables, the overall tables and the points view
share a single aggregate and one set of rank windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.functions.exprs import any_true
from rotolab.functions.rules import Category, group_categories, stats_needed
from rotolab.operators import contest, periods, revisions, scoring
from rotolab.plans.context import CURRENT_SEASON, Inputs, with_owner
from rotolab.sources import store

LS = ("league_id", "season")
TOTAL_COLUMNS = ("hit_points", "pitch_points", "points")


def _points_columns(cats: Sequence[Category]) -> list:
    out = []
    for g in ("hit", "pitch"):
        out += [F.col(f"p_{c.key}").alias(c.key) for c in cats if c.group == g]
        out.append(F.col(f"{g}_points"))
    return out


def points_table(scored: DataFrame, inp: Inputs, keys: Sequence[str] = ()) -> DataFrame:
    """Standings with category points and place (ties share the lowest place)."""
    cats = inp.categories
    return with_owner(scored, inp).select(
        *keys, *LS, "team_key", "owner", *_points_columns(cats), "points", F.col("place").cast("int").alias("place")
    )


def stats_table(scored: DataFrame, inp: Inputs, keys: Sequence[str] = ()) -> DataFrame:
    """Standings showing category values (rates rounded after ranking) and average-tie place."""
    cats = inp.categories
    cols = []
    for g in ("hit", "pitch"):
        for c in cats:
            if c.group == g:
                v = F.when(F.col(f"ranked_{c.key}"), scoring.display_value(c, F.col(f"v_{c.key}")))
                cols.append(v.alias(c.key))
        cols.append(F.col(f"{g}_points"))
    return with_owner(scored, inp).select(
        *keys, *LS, "team_key", "owner", *cols, "points", F.col("place_avg").alias("place")
    )


def _scored(inp: Inputs, facts: DataFrame | None = None, keys: Sequence[str] = LS) -> DataFrame:
    return scoring.standings(inp.facts if facts is None else facts, inp.categories, keys)


def hitting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.hitting_rates(Inputs(spark, data_dir).facts)


def pitching_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.pitching_rates(Inputs(spark, data_dir).facts)


def category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    return scoring.category_points_long(_scored(inp), inp.categories)


def _group_scored(inp: Inputs, group: str, scored: DataFrame | None = None) -> tuple[DataFrame, tuple[Category, ...]]:
    cats = group_categories(inp.categories, group)
    scored = (_scored(inp) if scored is None else scored).filter(any_true(F.col(f"ranked_{c.key}") for c in cats))
    return scored, cats


def group_points_table(spark: SparkSession, data_dir: str, group: str = "hit") -> DataFrame:
    """Hitting (or pitching) table of five category points and their sum, highest first."""
    inp = Inputs(spark, data_dir, materialize=False)
    scored, cats = _group_scored(inp, group)
    owners = inp.owners.select("team_key", "manager", "name")
    return (
        scored.join(owners, "team_key", "left")
        .select(
            *LS,
            "team_key",
            "manager",
            "name",
            *[F.col(f"p_{c.key}").alias(f"cat{i + 1}") for i, c in enumerate(cats)],
            F.col(f"{group}_points").alias("group_points"),
        )
        .orderBy(F.col("group_points").desc(), "team_key")
    )


def group_stats_table(spark: SparkSession, data_dir: str, group: str = "hit") -> DataFrame:
    """Hitting (or pitching) table of category values with the group's points total."""
    inp = Inputs(spark, data_dir, materialize=False)
    scored, cats = _group_scored(inp, group)
    owners = inp.owners.select("team_key", "manager", "name")
    return (
        scored.join(owners, "team_key", "left")
        .select(
            *LS,
            "team_key",
            "manager",
            "name",
            *[
                F.when(F.col(f"ranked_{c.key}"), scoring.display_value(c, F.col(f"v_{c.key}"))).alias(f"cat{i + 1}")
                for i, c in enumerate(cats)
            ],
            F.col(f"{group}_points").alias("group_points"),
        )
        .orderBy(F.col("group_points").desc(), "team_key")
    )


def best_in_group(spark: SparkSession, data_dir: str, group: str = "hit") -> DataFrame:
    """Group table pairing each category value with its points, by the group's points total."""
    return best_table(Inputs(spark, data_dir, materialize=False), group)


def best_table(inp: Inputs, group: str, scored: DataFrame | None = None) -> DataFrame:
    scored, cats = _group_scored(inp, group, scored)
    pairs = []
    for i, c in enumerate(cats):
        pairs.append(F.when(F.col(f"ranked_{c.key}"), F.col(f"v_{c.key}")).alias(f"c{i + 1}"))
        pairs.append(F.col(f"p_{c.key}").alias(f"c{i + 1}_pts"))
    return (
        with_owner(scored, inp)
        .select(*LS, "team_key", "owner", *pairs, F.col(f"{group}_points").alias("group_points"))
        .orderBy(F.col("group_points").desc(), "team_key")
    )


def standings_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    return stats_table(_scored(inp), inp)


def standings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings with innings summed as outs and hitless days counted by their at-bats."""
    inp = Inputs(spark, data_dir, materialize=False)
    facts, rules = scoring.corrected_rules(inp.facts, inp.categories)
    return stats_table(scoring.standings(facts, rules), inp)


def standings_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    return points_table(_scored(inp), inp)


def season_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team of a season against all others, as if all leagues were one: points and place among all."""
    inp = Inputs(spark, data_dir)
    sums = scoring.team_stat_sums(inp.facts, stats_needed(tuple(inp.categories)))
    return points_table(contest.season_contest(scoring.category_values(sums, inp.categories), inp.categories), inp)


def standings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall standings as one row per team and numeric column."""
    inp = Inputs(spark, data_dir, materialize=False)
    wide = stats_table(_scored(inp), inp)
    names = [c for c in wide.columns if c not in (*LS, "team_key", "owner")]
    return wide.unpivot(
        [*LS, "team_key", "owner"], [F.col(n).cast("double").alias(n) for n in names], "column", "value"
    )


def trailing_standings(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Standings over the last 7, 14 and 30 calendar days, all widths in one aggregate."""
    inp = Inputs(spark, data_dir)
    facts = periods.trailing_windows(inp.facts, widths)
    scored = scoring.standings(facts, inp.categories, ("window_days", *LS))
    return points_table(scored, inp, keys=("window_days",))


def trailing_stats(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """What each team hit and pitched over the last 7, 14 and 30 calendar days."""
    inp = Inputs(spark, data_dir)
    facts = periods.trailing_windows(inp.facts, widths)
    return stats_table(_scored(inp, facts, ("window_days", *LS)), inp, keys=("window_days",))


def points_change(spark: SparkSession, data_dir: str, dates_back: int = 7) -> DataFrame:
    """Points now minus points before the last ``dates_back`` observed dates, matched by team."""
    inp = Inputs(spark, data_dir)
    return change_table(inp, points_table(_scored(inp), inp), inp.facts, dates_back)


def change_table(inp: Inputs, now: DataFrame, facts: DataFrame, dates_back: int) -> DataFrame:
    """``now``, a points table of ``facts``, against the standings ``dates_back`` observed dates ago."""
    before = points_table(_scored(inp, periods.as_of_dates_back(facts, dates_back)), inp)
    cols = [c for c in now.columns if c not in (*LS, "team_key", "owner", "place")]
    b = before.select("team_key", *[F.col(c).alias(f"_b_{c}") for c in cols])
    return (
        now.join(b, "team_key", "left")
        .select(
            *LS,
            "team_key",
            "owner",
            "place",
            *[(F.col(c) - F.col(f"_b_{c}")).alias(f"d_{c}") for c in cols],
        )
        .orderBy(F.col("d_points").desc_nulls_last(), "team_key")
    )


def rank_history_table(inp: Inputs, facts: DataFrame | None = None) -> DataFrame:
    """Each team's standings place as of every fact date, with its owner label."""
    hist = scoring.replay_standings(inp.facts if facts is None else facts, inp.categories)
    return with_owner(hist, inp).select(*LS, "team_key", "owner", "date", "points", "place")


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the standings on every date; written as the rank history table."""
    inp = Inputs(spark, data_dir)
    path = inp.out("rank_history")
    history = rank_history_table(inp)
    store.write_table(history, path, partition_by=["season"])
    return store.read_back(spark, path, history.schema).select("league_id", "season", "team_key", "owner", "date", "points", "place")


def rank_history_trailing(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Each team's place over the last 7 and 30 days, as of every date of its season."""
    inp = Inputs(spark, data_dir)
    hist = scoring.replay_trailing(inp.facts, inp.categories, widths)
    return with_owner(hist, inp).select("window_days", *LS, "team_key", "owner", "date", "points", "place")


def standings_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's standings as its report showed them, beside the same day's standings from all deliveries."""
    inp = Inputs(spark, data_dir)
    changes = revisions.reported_changes(inp.feed, inp.catalog, stats_needed(inp.categories))
    then = scoring.replay_changes(changes, scoring.league_date_lists(inp.facts), inp.categories)
    then = then.select("team_key", "date", F.col("points").alias("points_then"), F.col("place").alias("place_then"))
    now = rank_history_table(inp).withColumnsRenamed({"points": "points_now", "place": "place_now"})
    return now.join(then, ["team_key", "date"], "left").select(
        *LS, "team_key", "owner", "date", "points_then", "place_then", "points_now", "place_now"
    )


def manager_records(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Every manager's finished seasons, titles, best and mean place in each league, shared places included.

    Managers are told apart by id; the name shown is that of the latest season.
    """
    inp = Inputs(spark, data_dir, materialize=False)
    places = _scored(inp, inp.past_facts(current_season)).select(*LS, "team_key", "place")
    teams = places.join(inp.owners.select("team_key", "manager_id", "manager"), "team_key")
    return teams.groupBy("league_id", "manager_id").agg(
        F.min(F.struct(-F.col("season"), "team_key", "manager"))["manager"].alias("manager"),
        F.countDistinct("season").alias("n_seasons"),
        F.count_if(F.col("place") == 1).alias("titles"),
        F.min("place").cast("int").alias("best_place"),
        F.avg("place").alias("avg_place"),
        F.max("season").alias("last_season"),
    )


def days_in_place_table(hist: DataFrame) -> DataFrame:
    return hist.groupBy(*LS, "team_key", "owner", "place").agg(F.count(F.lit(1)).alias("n_dates"))


def days_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_in_place_table(rank_history_table(Inputs(spark, data_dir)))


def average_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_place_table(rank_history_table(Inputs(spark, data_dir)))


def average_place_table(hist: DataFrame) -> DataFrame:
    return (
        hist.groupBy(*LS, "team_key", "owner")
        .agg(F.bround(F.avg("place"), 1).alias("avg_place"))
        .orderBy("avg_place", "team_key")
    )


def place_matrix(spark: SparkSession, data_dir: str, places: int = 16) -> DataFrame:
    """Team by place grid of dates held; places above ``places`` are not shown."""
    counts = days_in_place_table(rank_history_table(Inputs(spark, data_dir)))
    cols = [
        F.coalesce(F.sum(F.when(F.col("place") == i, F.col("n_dates"))), F.lit(0)).cast("long").alias(f"place_{i}")
        for i in range(1, places + 1)
    ]
    return counts.groupBy(*LS, "team_key", "owner").agg(*cols)


def snapshot_publish(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None, season: int = CURRENT_SEASON) -> DataFrame:
    """Store the current season's standings under ``run_date``, replacing only that date.

    ``run_date`` defaults to the day after the season's latest fact date.
    """
    inp = Inputs(spark, data_dir)
    facts = inp.current_facts(season)
    if run_date is None:
        last = facts.agg(F.max("date")).first()[0]
        run_date = (last + dt.timedelta(days=1)) if last is not None else dt.date(season, 12, 31)
    table = points_table(_scored(inp, facts), inp).select(
        F.lit(run_date).cast("date").alias("run_date"), *LS, "team_key", "owner", "points", "place"
    )
    path = inp.out("standings_snapshots")
    store.write_table(table, path, partition_by=["run_date"], dynamic=True)
    return (
        store.read_back(spark, path, table.schema)
        .filter(F.col("run_date") == F.lit(run_date).cast("date"))
        .select("run_date", *LS, "team_key", "owner", "points", "place")
    )
