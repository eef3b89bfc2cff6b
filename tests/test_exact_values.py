"""Hand-worked values for ties, rounding, curves, forecasts and rewritten tables."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotolab.functions.rules import rules_from_table
from rotolab.operators import  scoring, series
from rotolab.plans import feed_jobs, projection_jobs, series_jobs
from rotolab.sources import store

FACT = "league_id long, season int, team_key string, date date, stat_name string, value double"


def test_equal_earned_run_averages_tie(spark):
    """344 runs in 914.4 innings and 301 in 800.1 are the same average."""
    day = dt.date(2026, 5, 1)
    rows = [(1, 2026, t, day, s, v) for t, er, ip in (("a", 344.0, 914.4), ("b", 301.0, 800.1), ("c", 500.0, 800.0)) for s, v in (("Runs Allowed", er), ("IP", ip), ("WH Allowed", 1000.0))]
    got = {r["team_key"]: r["p_era"] for r in scoring.standings(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {"a": 2.5, "b": 2.5, "c": 1.0}


def test_rolling_means_round_ties_to_even(spark):
    values = [0.001, 0.002, 0.002, 0.003, 0.352, 0.353, -0.001, -0.002]  # pairs with means of .0015, .002, .0025, ...
    rows = [(1, 2026, "a", dt.date(2026, 5, 1 + i), "OBP", v) for i, v in enumerate(values)]
    out = series.rolling_stats(spark.createDataFrame(rows, FACT), widths=(2,)).orderBy("date").collect()
    assert [r["mean_2"] for r in out] == [None, 0.002, 0.002, 0.002, 0.178, 0.352, 0.176, -0.002]


def test_any_number_of_rules(spark, data_root):
    rule = spark.read.parquet(f"{data_root}/sf0.001/category_rules.parquet").limit(1)
    many = rule.drop("category").crossJoin(spark.range(65).select(F.concat(F.lit("c"), "id").alias("category")))
    assert len(rules_from_table(many)) == 65


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """A copy of the small tables whose feed can be replaced, as ``folder(condition)``."""

    def keep(condition):
        for name in ("owners", "league_seasons", "stat_catalog", "category_rules"):
            shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
        pq.write_table(spark.read.parquet(f"{data_root}/sf0.001/stat_feed.parquet").where(condition).toArrow(), tmp_path / "stat_feed.parquet")
        return str(tmp_path)

    return keep


def test_clean_feed_forgets_seasons_the_feed_lost(spark, folder):
    seasons = lambda where: {r["season"] for r in feed_jobs.clean_feed(spark, folder(where)).select("season").distinct().collect()}
    assert {2025, 2026} <= seasons("season >= 2025")
    assert seasons("season = 2026") == {2026}


def test_history_without_finished_seasons_is_empty(spark, folder):
    assert series_jobs.history_rollover(spark, folder("season = 2026")).count() == 0


def test_projection_parameters_reach_the_operators(spark, data_root):
    data = f"{data_root}/sf0.001"
    near, far = (projection_jobs.projected_totals(spark, data, horizon=h).agg(F.sum("projected")).first()[0] for h in (100, 200))
    assert near < far
    assert projection_jobs.innings_end_day(spark, data, cap=50).agg(F.max(F.col("end_day"))).first()[0] <= 50


def test_cluster_sessions_need_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getConf = lambda self: {}
        getCheckpointDir = lambda self: None

    class Session:
        sparkContext = Context()
        conf = {}

    Session.conf = type("Conf", (), {"get": lambda self, key: None})()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        store.shared_root(Session())
