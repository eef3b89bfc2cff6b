"""Projection and odds jobs for the current season."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.operators import fits, odds, periods, projection, scoring, series
from rotolab.plans.context import CURRENT_SEASON, Inputs, with_owner
from rotolab.plans.series_jobs import USAGE_STATS, error_moments, pooled_band_table, usage_band_table
from rotolab.sources import store


class Projections:
    """The chain of projection tables of one current season, built lazily."""

    def __init__(self, inp: Inputs, season: int = CURRENT_SEASON, today: dt.date | str | None = None, corrected: bool = False):
        self.inp = inp
        self.season = season
        self.today = today
        self.corrected = corrected

    @property
    def facts(self) -> DataFrame:
        return self.inp.current_facts(self.season)

    @property
    def points(self) -> DataFrame:
        return self.inp.season_points(self.season)

    @cached_property
    def fits(self) -> DataFrame:
        """One line per series, fitted and written once for all projections that continue it."""
        path = self.inp.out(f"work/fits-{uuid.uuid4().hex}")
        lines = fits.trend_fits(self.points)
        store.write_table(lines, path)
        return store.read_back(self.inp.spark, path, lines.schema)

    @property
    def teams(self) -> DataFrame:
        return self.facts.select("league_id", "season", "team_key").distinct()

    def totals(self, horizon: int = projection.DEFAULT_HORIZON) -> DataFrame:
        return projection.projected_totals(self.fits, horizon)

    def usage(self, days: int = projection.DEFAULT_USAGE_DAYS) -> DataFrame:
        return projection.innings_usage(self.facts, self.inp.league_seasons, days)

    def end_days(self, cap: int = projection.DEFAULT_CAP) -> DataFrame:
        return projection.innings_end_day(self.fits, self.inp.league_seasons, cap, corrected=self.corrected)

    def capped(self) -> DataFrame:
        return projection.projected_capped_totals(self.fits, self.end_days())

    def obp(self) -> DataFrame:
        clock = periods.season_clock(self.facts, self.inp.league_seasons, self.today)
        return projection.projected_obp(
            self.teams, self.totals(), self.facts, projection.league_max_day(self.points), clock, self.corrected
        )

    def rates(self) -> DataFrame:
        return projection.projected_pitching_rates(self.end_days(), self.capped(), corrected=self.corrected)

    #: Columns that tell past errors apart besides league, stat and day.
    moments_by = ()

    @cached_property
    def moments(self) -> DataFrame:
        """Daily moments of past errors, written once for the band lookups; the errors themselves are not stored."""
        path = self.inp.out(f"work/moments-{uuid.uuid4().hex}")
        moments = error_moments(self.inp, self.season, *self.moments_by)
        store.write_table(moments, path)
        return store.read_back(self.inp.spark, path, moments.schema)

    def table(self) -> DataFrame:
        """The projection table; corrected, residuals (predicted minus actual) are taken off the projections."""
        table = projection.projection_table(
            self.teams,
            self.totals(),
            self.capped(),
            self.obp(),
            self.rates(),
            pooled_band_table(self.inp, self.season, self.moments),
            usage_band_table(self.inp, self.season, self.moments),
            self.inp.categories,
        )
        return table.withColumn("err_mean", F.lit(0.0) - F.col("err_mean")) if self.corrected else table

    def draws(self) -> DataFrame:
        ls = self.inp.league_seasons.filter(F.col("season") == self.season)
        return ls.select("league_id", F.coalesce("draws", F.lit(odds.DEFAULT_DRAWS)).alias("n"))

    def simulated(self, seed: int = odds.DEFAULT_SEED) -> DataFrame:
        """Simulated seasons drawn from the projection table.

        The table (one row per team and category) is written to the shared
        folder first, so the expansion into draws starts from a small
        stored table rather than from the whole projection lineage.
        """
        path = self.inp.out(f"work/projection-{uuid.uuid4().hex}")
        store.write_table(self.table(), path)
        table = store.read_back(self.inp.spark, path)
        return odds.simulate(table, self.draws(), seed, self.inp.categories)

    def scored(self, seed: int = odds.DEFAULT_SEED) -> DataFrame:
        return odds.scenario_standings(self.simulated(seed), self.inp.categories)


def projected_totals(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, horizon: int = projection.DEFAULT_HORIZON) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season).totals(horizon).drop("league_id")


def innings_usage(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, days: int = projection.DEFAULT_USAGE_DAYS) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season).usage(days).select(
        "team_key", "budget", "ip_used", "pct_used", "effective_day"
    )


def innings_end_day(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, cap: int = projection.DEFAULT_CAP, corrected: bool = False) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season, corrected=corrected).end_days(cap).drop("league_id")


def projected_capped_totals(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season).capped().drop("league_id")


def projected_obp(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, today: dt.date | str | None = None, corrected: bool = False) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season, today, corrected).obp().drop("league_id", "divisor")


def projected_pitching_rates(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, corrected: bool = False) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season, corrected=corrected).rates().drop("league_id")


def projection_table(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return Projections(Inputs(spark, data_dir), season).table()


def projection_table_corrected(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """The projection table with budget day, residual sign, on-base divisor and innings put right."""
    return Projections(Inputs(spark, data_dir), season, corrected=True).table()


def scenario_draws(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, seed: int = odds.DEFAULT_SEED) -> DataFrame:
    p = Projections(Inputs(spark, data_dir), season)
    return odds.scenario_draws(p.simulated(seed), p.inp.categories)


def scenario_standings(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, seed: int = odds.DEFAULT_SEED) -> DataFrame:
    scored = Projections(Inputs(spark, data_dir), season).scored(seed)
    return scored.select("team_key", "sim", F.col("points").alias("total_points"), F.col("place_avg").alias("place"))


def win_odds(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    seed: int = odds.DEFAULT_SEED,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """The odds job: chance of finishing alone in first; written under the run date."""
    inp = Inputs(spark, data_dir)
    p = Projections(inp, season)
    table = with_owner(odds.win_odds(p.scored(seed)), inp).select("league_id", "team_key", "owner", "wins", "pct_win")
    if run_date is None:
        last = p.facts.agg(F.max("date")).first()[0]
        run_date = (last + dt.timedelta(days=1)) if last is not None else dt.date(season, 12, 31)
    path = inp.out("win_odds")
    dated = table.withColumn("run_date", F.lit(run_date).cast("date"))
    store.write_table(dated, path, partition_by=["run_date"], dynamic=True)
    return (
        store.read_back(spark, path, dated.schema)
        .filter(F.col("run_date") == F.lit(run_date).cast("date"))
        .select("league_id", "team_key", "owner", "wins", "pct_win")
    )


def expected_finish(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, seed: int = odds.DEFAULT_SEED) -> DataFrame:
    inp = Inputs(spark, data_dir)
    out = odds.expected_finish(Projections(inp, season).scored(seed))
    return with_owner(out, inp).select("league_id", "team_key", "owner", "avg_place").orderBy("avg_place", "team_key")


def points_distribution(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, seed: int = odds.DEFAULT_SEED) -> DataFrame:
    p = Projections(Inputs(spark, data_dir), season)
    return odds.points_distribution(p.scored(seed), p.inp.categories)


class PastProjections(Projections):
    """The projection tables of all finished seasons at once, each as it stood ``days_left`` days before its end.

    Lines, error bands and draws carry the season as a key.  A season's facts after its cut
    are unknown here, and its errors come from the league's earlier seasons, so only
    seasons that have one take part.
    """

    moments_by = ("season",)

    def __init__(self, inp: Inputs, before: int = CURRENT_SEASON, days_left: int = 42):
        super().__init__(inp, before)
        self.days_left = days_left

    @cached_property
    def seasons(self) -> DataFrame:
        """(league_id, season): finished seasons with an earlier one of the same league."""
        played = self.inp.past_facts(self.season).select("league_id", "season").distinct()
        first = played.groupBy("league_id").agg(F.min("season").alias("_first"))
        return played.join(first, "league_id").filter(F.col("season") > F.col("_first")).drop("_first")

    @cached_property
    def facts(self) -> DataFrame:
        """Facts known at the cut.  They meet the cut through the table of dates, so no join key holds a whole league."""
        cut = self.inp.league_seasons.join(self.seasons, ["league_id", "season"]).select("league_id", "season", F.date_sub("season_end", self.days_left).alias("_cut"))
        known = periods.league_dates(self.inp.past_facts(self.season)).join(cut, ["league_id", "season"]).filter(F.col("date") <= F.col("_cut"))
        return self.inp.past_facts(self.season).join(known.drop("_cut"), ["league_id", "season", "date"], "left_semi")

    @cached_property
    def points(self) -> DataFrame:
        return series.series_points(self.facts)

    def table(self) -> DataFrame:
        moments = fits.earlier_moments(self.moments, self.seasons)
        teams = self.teams
        days = projection.league_max_day(self.points).withColumnRenamed("max_day", "e")
        targets = lambda rows, stats: rows.select("league_id", "season", "team_key", "e", F.explode(F.array(*map(F.lit, stats))).alias("stat_name"))
        band = lambda rows, stats: fits.pooled_band(targets(rows, stats), moments, ("team_key", "stat_name"))
        usage = self.usage().withColumnRenamed("effective_day", "e")
        hitting, pitching = band(teams.join(days, ["league_id", "season"]), projection.HITTING_COUNTS), band(usage, USAGE_STATS)
        table = projection.projection_table(teams, self.totals(), self.capped(), self.obp(), self.rates(), hitting, pitching, self.inp.categories)
        return table.join(teams.select("team_key", "season"), "team_key")

    def odds(self, seed: int = odds.DEFAULT_SEED) -> DataFrame:
        group = ("league_id", "season")
        path = self.inp.out(f"work/past-projection-{uuid.uuid4().hex}")
        table = self.table()
        store.write_table(table, path)
        draws = self.inp.league_seasons.select(*group, F.coalesce("draws", F.lit(odds.DEFAULT_DRAWS)).alias("n"))
        sims = odds.simulate(store.read_back(self.inp.spark, path, table.schema), draws, seed, self.inp.categories, group)
        return odds.finishing_odds(odds.scenario_standings(sims, self.inp.categories, group), group)


def win_odds_backtest(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, days_left: int = 42, seed: int = odds.DEFAULT_SEED) -> DataFrame:
    """What the odds said ``days_left`` days before the end of each past season, beside how the team finished."""
    inp = Inputs(spark, data_dir)
    final = scoring.standings(inp.past_facts(season), inp.categories)
    finished = final.select("team_key", F.col("place").alias("final_place"), (F.col("place_avg") == 1.0).alias("won"))
    found = PastProjections(inp, season, days_left).odds(seed).join(finished, "team_key")
    return with_owner(found, inp).select("league_id", "season", "team_key", "owner", "pct_win", "final_place", "won")
