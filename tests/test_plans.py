"""Plan shape checks: how often a job reads the feed, and which exchanges it plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re
import shutil

import pyarrow.parquet as pq
import pytest

from rotolab.plans import feed_jobs, model_jobs, series_jobs, standings_jobs

SINGLE_PASS = (
    feed_jobs.season_bounds,
    feed_jobs.season_clock,
    feed_jobs.stat_totals,
    standings_jobs.category_points,
    standings_jobs.group_points_table,
    standings_jobs.group_stats_table,
    standings_jobs.best_in_group,
    standings_jobs.standings_stats,
    standings_jobs.standings_points,
    standings_jobs.standings_long,
    series_jobs.active_day_index,
    series_jobs.rolling_stats,
    series_jobs.gap_to_leader,
    model_jobs.nbinom_moments,
    model_jobs.nbinom_fit,
    model_jobs.bayesian_bootstrap,
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def new_feed(data_root, tmp_path_factory):
    """A copy of the tables that no job has cleaned yet."""
    return shutil.copytree(f"{data_root}/sf0.001", tmp_path_factory.mktemp("feed") / "tables")


@pytest.mark.parametrize("job", SINGLE_PASS, ids=lambda j: j.__name__)
def test_lazy_jobs_read_the_feed_once(spark, new_feed, job):
    """Jobs that clean in the same pass must not clean twice (no self-join of the facts)."""
    text = plan_text(job(spark, str(new_feed)))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "stat_feed" in line]
    assert len(scans) == 1, text


def test_only_the_backtests_asked_for_are_computed(spark, data_root):
    """The band needs no line through the last days, which alone uses ranges; a blend on a day needs no fits after it."""
    data = f"{data_root}/sf0.001"
    assert "RangeFrame" in plan_text(series_jobs.backtest_trailing(spark, data))
    assert "RangeFrame" not in plan_text(series_jobs.residual_band(spark, data))
    assert re.search(r"active_day#\d+ <= 32\b", plan_text(series_jobs.blend_sweep(spark, data)))


def test_simulated_standings_shuffle_once(spark, data_root):
    """Drawing and scoring simulated seasons plans one exchange of draws (plus small lookups)."""
    from rotolab.functions.rules import DEFAULT_CATEGORIES
    from rotolab.operators import odds

    proj = spark.createDataFrame(
        [(1, t, c.name, 10.0 + i, 0.0, 1.0, 1.0) for i, t in enumerate("abc") for c in DEFAULT_CATEGORIES],
        "league_id long, team_key string, category string, center double, err_mean double, err_sd double, factor double",
    )
    draws = spark.createDataFrame([(1, 300)], "league_id long, n int")
    scored = odds.scenario_standings(odds.simulate(proj, draws))
    text = plan_text(scored)
    hashed = [line for line in text.splitlines() if "hashpartitioning(" in line and "block" in line]
    assert len(hashed) == 1, text
    assert scored.count() == 3 * 300


def test_a_second_job_does_not_clean_the_same_feed(spark, data_root, tmp_path):
    data = tmp_path / "tables"
    data.mkdir()
    for table in os.scandir(f"{data_root}/sf0.001"):
        shutil.copyfile(table.path, data / table.name)  # without the mode, so that the test can write the feed again
    reads_feed = lambda: "stat_feed" in plan_text(standings_jobs.standings_points(spark, str(data)))
    assert reads_feed()
    teams = series_jobs.final_values(spark, str(data)).select("team_key").distinct().count()
    assert not reads_feed() and standings_jobs.standings_points(spark, str(data)).count() == teams
    feed = spark.read.parquet(f"{data}/stat_feed.parquet").where("season = 2026").toArrow()
    pq.write_table(feed, data / "stat_feed.parquet")
    assert reads_feed() and standings_jobs.standings_points(spark, str(data)).where("season < 2026").isEmpty()


def exchanges_of_rows(df) -> list[str]:
    """The planned exchanges by a team or a series, which move whole rows."""
    return [line for line in plan_text(df).splitlines() if line.startswith("Arguments: hashpartitioning(team_key")]


@pytest.mark.parametrize("job", (series_jobs.rolling_stats, series_jobs.gap_to_leader), ids=lambda j: j.__name__)
def test_cleaning_and_series_share_one_exchange(spark, new_feed, job):
    assert len(exchanges_of_rows(job(spark, str(new_feed)))) == 1


def test_large_feeds_are_shared_by_more_tasks(spark, monkeypatch):
    from rotolab.sources import tables

    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    assert tables.tasks_for(spark.range(1001)) == 101
    assert tables.tasks_for(spark.range(5)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rolling_stats_of_equal_and_large_values(spark):
    from rotolab.operators.series import rolling_stats

    values = [0.1] * 8 + [4e9, 4e9 + 1, 4e9 + 5]
    facts = spark.createDataFrame([("t", "K", i, v) for i, v in enumerate(values)], "team_key string, stat_name string, date int, value double")
    rows = rolling_stats(facts, (3,)).orderBy("date").collect()
    assert rows[1].mean_3 is None and rows[1].sd_3 is None
    assert all(r.mean_3 == 0.1 and r.sd_3 == 0.0 for r in rows[2:8])
    assert rows[-1].mean_3 == 4e9 + 2 and abs(rows[-1].sd_3 - 7**0.5) < 1e-12


def test_csv_archives_are_compressed(spark, tmp_path):
    from rotolab.sources import store

    rows = spark.range(1000).selectExpr("id", "'the same text in every row' as text")
    store.write_csv(rows, str(tmp_path / "csv"))
    assert sum(f.stat().st_size for f in (tmp_path / "csv").glob("part-*")) < 10_000
    assert store.scan_csv(spark, str(tmp_path / "csv"), rows.schema).exceptAll(rows).isEmpty()


def test_a_team_day_is_stored_as_one_row(spark):
    """Stats delivered together share a row; a later correction has its own, with its own names.  The rows are made up."""
    from rotolab.operators import cleaning
    from rotolab.sources.tables import FEED_SCHEMA, STAT_CATALOG_SCHEMA

    day, first, later = dt.date(2025, 5, 1), dt.datetime(2025, 5, 2), dt.datetime(2025, 5, 3)
    row = lambda stat, value, name, at: (1, value, day, "t", "m", name, "date", stat, 1, 2025, at)
    feed = [row("AVG", "3/10", "Old", first), row("OBP", ".400", "Old", first), row("R", "2", "Old", first)]
    catalog = spark.createDataFrame([("R", 7, "hitting", True)], STAT_CATALOG_SCHEMA)
    days = cleaning.team_days(spark.createDataFrame(feed, FEED_SCHEMA))
    assert days.count() == 1 and cleaning.day_facts(days, catalog).count() == 7
    corrected = spark.createDataFrame([*feed, row("R", "5", "New", later), row("OBP", "-", "New", later)], FEED_SCHEMA)
    facts = {f.stat_name: (f.value, f.team_name, f.hit_pitch) for f in cleaning.clean_facts_base(corrected, catalog).collect()}
    assert facts == {"AVG": (0.3, "Old", None), "H": (3.0, "Old", None), "AB": (10.0, "Old", None), "R": (5.0, "New", "hitting")}


def test_projections_store_moments_of_past_errors_only(spark, data_root):
    from pathlib import Path

    from rotolab.plans.context import Inputs
    from rotolab.plans.projection_jobs import Projections

    inp = Inputs(spark, f"{data_root}/sf0.001")
    projections = Projections(inp)
    projections.table()
    assert not list(Path(inp.out("work")).glob("residuals-*"))
    assert projections.moments.groupBy("league_id", "stat_name", "active_day").count().where("count > 1").isEmpty()
