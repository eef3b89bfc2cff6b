"""Series, backtest and history jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.operators import accuracy, fits, series
from rotolab.operators.projection import innings_usage as usage_table
from rotolab.plans.context import CURRENT_SEASON, Inputs
from rotolab.sources import store

HISTORY_COLUMNS = (
    "league_id",
    "season",
    "team_key",
    "date",
    "stat_name",
    "value",
    "hit_pitch",
    "day_of_season",
    "days_till_end",
    *[f"{m}_{k}" for k in series.ROLLING_WIDTHS for m in ("mean", "sd")],
)
USAGE_STATS = ("W", "SV", "K", "Runs Allowed", "WH Allowed")


def active_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.active_day_index(Inputs(spark, data_dir, materialize=False).facts)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return series.running_totals(series.with_active_day(inp.facts_by_team, inp.at_bats)).select(
        "team_key", "stat_name", "date", "active_day", "value", "running_total"
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    return series.rolling_stats(inp.facts_by_team.select("team_key", "stat_name", "date", "value"))


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir, materialize=False)
    totals = series.running_totals(inp.facts_by_team)
    return series.gap_to_leader(totals).select("team_key", "stat_name", "date", "running_total", "leader_total", "gap")


def final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = series.final_values(Inputs(spark, data_dir).points)
    return pts.select("team_key", "stat_name", "season", "active_day", "running_total", "max_day", "actual")


def trend_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return fits.trend_fits(Inputs(spark, data_dir).points)


def backtested(inp: Inputs, current_season: int = CURRENT_SEASON, lookback: int = fits.DEFAULT_LOOKBACK, last_day: int | None = None) -> DataFrame:
    """Both backtests of every point of the seasons before ``current_season``, up to the active day ``last_day`` if given.

    A line is fitted to the days before it only, so later points matter for the final totals alone.
    """
    points = series.final_values(inp.past_points(current_season))
    return fits.backtests(points if last_day is None else points.filter(F.col("active_day") <= last_day), lookback)


def backtest_expanding(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    return fits.backtest_rows(backtested(Inputs(spark, data_dir), current_season), "all")


def backtest_trailing(
    spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON, lookback: int = fits.DEFAULT_LOOKBACK
) -> DataFrame:
    return fits.backtest_rows(backtested(Inputs(spark, data_dir), current_season, lookback), "trailing")


def residuals(inp: Inputs, current_season: int = CURRENT_SEASON) -> DataFrame:
    return fits.residual_table(backtested(inp, current_season))


def residual_table(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    """The backtest job: both backtests stacked and written as the residual table (overwritten)."""
    inp = Inputs(spark, data_dir)
    path = inp.out("residuals")
    store.write_table(residuals(inp, current_season), path)
    return store.read_back(spark, path)


def blend_sweep(spark: SparkSession, data_dir: str, day: int = 32) -> DataFrame:
    return fits.blend_sweep(fits.residual_table(backtested(Inputs(spark, data_dir), last_day=day)), day)


def forecast_backtest(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    """How far the smoothing forecast and both straight lines missed past final totals, by stat and days left."""
    return accuracy.forecast_accuracy(accuracy.replayed_forecasts(backtested(Inputs(spark, data_dir), current_season)))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fits.residual_profile(residuals(Inputs(spark, data_dir)))


def rolling_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fits.rolling_residuals(residuals(Inputs(spark, data_dir)))


def current_day(inp: Inputs, current_season: int = CURRENT_SEASON) -> DataFrame:
    """(league_id, day): the latest active day of each league's current season."""
    days = series.active_day_index(inp.current_facts(current_season))
    return days.groupBy("league_id").agg(F.max("active_day").alias("day"))


def line_errors(inp: Inputs, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Past errors of the line through all days so far; the other backtest is not computed."""
    return backtested(inp, current_season).withColumn("residual", F.col("predicted_all") - F.col("actual"))


def residual_band(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    inp = Inputs(spark, data_dir)
    stats = inp.current_facts(current_season).select("league_id", "stat_name").distinct()
    return fits.residual_band(line_errors(inp, current_season), current_day(inp, current_season), stats, current_season)


def error_moments(inp: Inputs, current_season: int = CURRENT_SEASON, *by: str) -> DataFrame:
    """Daily moments of the past errors of the line through all days so far."""
    return fits.daily_moments(line_errors(inp, current_season), current_season, *by)


def pooled_band_table(inp: Inputs, current_season: int, moments: DataFrame) -> DataFrame:
    """The residual band of each league and stat, pooled from daily ``moments``."""
    stats = inp.current_facts(current_season).select("league_id", "stat_name").distinct()
    targets = stats.join(current_day(inp, current_season).withColumnRenamed("day", "e"), "league_id", "left")
    return fits.pooled_band(targets, moments, ("league_id", "stat_name"))


def usage_band_table(inp: Inputs, current_season: int = CURRENT_SEASON, moments: DataFrame | None = None) -> DataFrame:
    moments = error_moments(inp, current_season) if moments is None else moments
    usage = usage_table(inp.current_facts(current_season), inp.league_seasons)
    targets = usage.select(
        "league_id",
        "team_key",
        F.col("effective_day").alias("e"),
        F.explode(F.array(*[F.lit(s) for s in USAGE_STATS])).alias("stat_name"),
    )
    pooled = fits.pooled_band(targets, moments, ("team_key", "stat_name"))
    return pooled.select("team_key", "stat_name", F.col("e").alias("effective_day"), "err_mean", "err_sd", "n", "league_id")


def usage_residual_band(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    return usage_band_table(Inputs(spark, data_dir), current_season).drop("league_id")


def history_table(inp: Inputs, current_season: int = CURRENT_SEASON) -> DataFrame:
    past = inp.facts_by_team.filter(F.col("season") < current_season)
    return series.rolling_stats(past).select(*HISTORY_COLUMNS)


def history_rollover(spark: SparkSession, data_dir: str, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Store every finished season's clean facts with rolling moments, one partition per season.

    Each rebuilt season replaces its partition whole, so a rerun never
    appends a season twice and other stored seasons stay as they are.
    """
    inp = Inputs(spark, data_dir)
    path = inp.out("history")
    history = history_table(inp, current_season)
    store.write_table(history, path, partition_by=["season"], dynamic=True)
    return store.read_back(spark, path, history.schema).filter(F.col("season") < current_season).select(*HISTORY_COLUMNS)
