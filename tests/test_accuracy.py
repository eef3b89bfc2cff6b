"""Forecasts and odds held against finished seasons, and the smoothing models behind them."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotolab.operators import accuracy, projection
from rotolab.plans import feed_jobs, projection_jobs, series_jobs, standings_jobs

TABLES = ("owners", "league_seasons", "stat_catalog", "category_rules")


def misses(y, alpha, beta, phi, level, slope):
    """The errors of one model, step by step, and the state it ends in."""
    out = []
    for value in y:
        ahead = level + phi * slope
        out.append(value - ahead)
        level, slope = ahead + alpha * out[-1], phi * slope + beta * out[-1]
    return np.array(out), level, slope


def test_accuracy_of_two_points(spark):
    form = accuracy.REPLAYED
    rows = [("R", 10, 50.0, 100.0, 90.0, 120.0, 110.0, 5.0), ("R", 10, 40.0, 80.0, 90.0, 80.0, 79.0, 5.0), ("R", 10, 40.0, 80.0, None, 80.0, 0.0, 1.0), ("R", 0, 80.0, 80.0, 80.0, 80.0, 80.0, 1.0)]
    (got,) = accuracy.forecast_accuracy(spark.createDataFrame(rows, form)).collect()
    assert tuple(got) == ("R", 10, 2, 5.5, 4.5, 10.0, 10.0, 0.5, 0.5)


def test_backtest_covers_the_points_both_lines_have(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = series_jobs.forecast_backtest(spark, data).collect()
    tested = series_jobs.backtest_trailing(spark, data).join(series_jobs.final_values(spark, data).select("team_key", "stat_name", "active_day", "max_day"), ["team_key", "stat_name", "active_day"])
    points = tested.where(F.col("stat_name").isin("R", "RBI", "SB", "TB") & F.col("predicted").isNotNull() & (F.col("max_day") > F.col("active_day")))
    assert sum(r["n"] for r in got) == points.count() > 0
    assert all(r["in_80"] <= r["in_95"] and abs(r["smooth_bias"]) <= r["smooth_mae"] + 1e-9 for r in got)


def test_one_proration_per_league(spark):
    """Team b has no facts after day 40, but its league has played 80 days of 100."""
    teams = spark.createDataFrame([(1, 2026, "a"), (1, 2026, "b")], "league_id long, season int, team_key string")
    points = spark.createDataFrame([(1, 2026, 80), (1, 2026, 40)], "league_id long, season int, active_day int")
    projected = spark.createDataFrame([("a", "OB", 600.0), ("b", "OB", 300.0)], "team_key string, stat_name string, projected double")
    facts = spark.createDataFrame([(t, s, v) for t in "ab" for s, v in (("AB", 1600.0), ("PA", 2000.0))], "team_key string, stat_name string, value double")
    clock = spark.createDataFrame([(1, 2026, 20)], "league_id long, season int, n_left int")
    for corrected, obp in ((False, {"a": 0.3, "b": 0.15}), (True, {"a": 0.24, "b": 0.12})):
        rows = projection.projected_obp(teams, projected, facts, projection.league_max_day(points), clock, corrected).collect()
        assert {r["p"] for r in rows} == {0.8} and {r["ab_total"] for r in rows} == {1600.0}
        assert {r["team_key"]: r["obp"] for r in rows} == pytest.approx(obp)


def test_past_odds_equal_the_odds_of_that_day(spark, data_root, tmp_path):
    """Facts dated after the cut change nothing: a feed that ends there gives the same odds."""
    data = f"{data_root}/sf0.01"
    past = projection_jobs.win_odds_backtest(spark, data).toPandas()
    assert (past.groupby(["league_id", "season"])["won"].sum() <= 1).all() and (past.groupby(["league_id", "season"])["pct_win"].sum() <= 100 + 1e-9).all()
    league, season = 1001, 2025
    (end,) = (r["season_end"] for r in pq.read_table(f"{data}/league_seasons.parquet").to_pylist() if (r["league_id"], r["season"]) == (league, season))
    for name in TABLES:
        shutil.copyfile(f"{data}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed = pq.read_table(f"{data}/stat_feed.parquet")
    known = pc.or_(pc.less(feed["season"], season), pc.and_(pc.equal(feed["season"], season), pc.less_equal(feed["date"], end - dt.timedelta(days=42))))
    pq.write_table(feed.filter(pc.and_(pc.equal(feed["league_id"], league), known)), tmp_path / "stat_feed.parquet")
    then = {r["team_key"]: r["pct_win"] for r in projection_jobs.win_odds(spark, str(tmp_path), season=season).collect()}
    assert then and then == {r.team_key: r.pct_win for r in past.itertuples() if (r.league_id, r.season) == (league, season)}


@pytest.mark.parametrize("job", [feed_jobs.clean_feed, feed_jobs.season_calendar, series_jobs.running_totals, standings_jobs.snapshot_publish, projection_jobs.win_odds, series_jobs.forecast_backtest], ids=lambda j: j.__name__)
def test_jobs_on_an_empty_feed(spark, data_root, tmp_path, job):
    for name in TABLES:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    pq.write_table(pq.read_table(f"{data_root}/sf0.001/stat_feed.parquet").slice(0, 0), tmp_path / "stat_feed.parquet")
    assert job(spark, str(tmp_path)).count() == 0
