"""Distribution fits, summaries, smoothing curves, forecasts and resampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.operators import bootstrap, distributions, forecast, periods, resampling
from rotolab.operators.series import rolling_stats, running_totals
from rotolab.plans.context import CURRENT_SEASON, Inputs
from rotolab.plans.series_jobs import history_table

DEFAULT_DAYS_LEFT = 40


def nbinom_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.nbinom_moments(Inputs(spark, data_dir, materialize=False).facts)


def poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.poisson_fit(Inputs(spark, data_dir).facts)


def nbinom_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.nbinom_fit(Inputs(spark, data_dir, materialize=False).facts)


def fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = Inputs(spark, data_dir).facts
    return distributions.fit_check(facts, distributions.poisson_fit(facts), distributions.nbinom_fit(facts))


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return distributions.value_histogram(Inputs(spark, data_dir).facts, bins)


def value_density(spark: SparkSession, data_dir: str, adjust: float = 1.0) -> DataFrame:
    return distributions.value_density(Inputs(spark, data_dir).facts, adjust)


def smooth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.smooth_series(Inputs(spark, data_dir).points)


def _forecast(inp: Inputs, season: int = CURRENT_SEASON) -> DataFrame:
    facts = inp.current_facts(season)
    clock = periods.season_clock(facts, inp.league_seasons)
    horizons = clock.select("league_id", (F.greatest(F.col("n_left"), F.lit(0)) + 1).alias("horizon"))
    pts = inp.season_points(season)
    return forecast.smoothing_forecast(pts, horizons)


def smoothing_forecast(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return _forecast(Inputs(spark, data_dir), season)


def smoothing_models(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """The best smoothing model of every current hitting total."""
    return forecast.smoothing_models(running_totals(Inputs(spark, data_dir, materialize=False).current_facts(season)))


def forecast_path(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pts = inp.season_points(season)
    return forecast.forecast_path(pts, _forecast(inp, season))


def forecast_gap(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return forecast.forecast_gap(_forecast(Inputs(spark, data_dir), season))


def final_interval(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return forecast.final_interval(_forecast(Inputs(spark, data_dir), season))


def forecast_points_odds(spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, n: int = 10000) -> DataFrame:
    return forecast.forecast_points_odds(_forecast(Inputs(spark, data_dir), season), n)


def baseline_drift(
    spark: SparkSession, data_dir: str, days_left: int = DEFAULT_DAYS_LEFT, k: int = 21, season: int = CURRENT_SEASON
) -> DataFrame:
    hist = history_table(Inputs(spark, data_dir), season)
    return resampling.baseline_drift(hist, days_left, k).drop("league_id")


def peer_drift_resample(
    spark: SparkSession,
    data_dir: str,
    days_left: int = DEFAULT_DAYS_LEFT,
    n: int = 10,
    seed: int = 42,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    drift = resampling.baseline_drift(history_table(inp, season), days_left)
    current = resampling.latest_rolling(rolling_stats(inp.current_facts(season)))
    return resampling.peer_drift_resample(current, drift, n, seed)


def bayesian_bootstrap(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42, season: int = CURRENT_SEASON
) -> DataFrame:
    """Replicates of each current team's mean daily value of every counting stat."""
    facts = Inputs(spark, data_dir, materialize=False).current_facts(season).filter(F.col("stat_name").isin(*resampling.DRIFT_STATS))
    return bootstrap.bayesian_bootstrap(facts, ["team_key", "stat_name"], ["date"], ["value"], bootstrap.weighted_mean("value"), ["mean"], n=n, seed=seed)
