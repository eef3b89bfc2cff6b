"""Reports as they were known, trailing replays, corrected rules, gaps and the CSV archive against plain recomputation."""

from __future__ import annotations

import datetime as dt

import pytest

from rotolab.functions.rules import DEFAULT_CATEGORIES
from rotolab.operators import scoring
from rotolab.plans import feed_jobs
from rotolab.sources import store
from rotolab.sources.tables import FEED_SCHEMA

FACT = "league_id long, season int, team_key string, date date, stat_name string, value double"


def places(df):
    return {r["team_key"]: (r["points"], r["place"]) for r in df.collect()}


def _written(df, inp):
    path = inp.out("replay")
    store.write_table(df, path)
    return path


def test_trailing_replay_counts_calendar_days(spark):
    days = {1: (1.0, 9.0), 2: (2.0, 1.0), 6: (4.0, 1.0)}
    rows = [(1, 2026, t, dt.date(2026, 5, d), "R", v) for d, both in days.items() for t, v in zip("ab", both)]
    out = scoring.replay_trailing(spark.createDataFrame(rows, FACT), DEFAULT_CATEGORIES, (2, 5)).collect()
    best = {(r["window_days"], r["date"].day): r["team_key"] for r in out if r["place"] == 1}
    assert best == {(2, 1): "b", (2, 2): "b", (2, 6): "a", (5, 1): "b", (5, 2): "b", (5, 6): "a"}


def test_corrected_rules_sum_outs_and_count_hitless_days(spark):
    first, second = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    stats = {first: {"IP": 6.1, "Runs Allowed": 4, "OBP": 0.0, "OB": 0, "PA": 0, "AB": 10}, second: {"IP": 1.2, "Runs Allowed": 4, "OBP": 0.5, "OB": 10, "PA": 20, "AB": 18}}
    rows = [(1, 2026, "a", d, s, float(v)) for d, day in stats.items() for s, v in day.items()]
    facts, rules = scoring.corrected_rules(spark.createDataFrame(rows, FACT))
    got = scoring.standings(facts, rules).first()
    assert got["v_era"] == 9.0 and got["v_obp"] == pytest.approx(10 / 30)


def test_csv_archive_keeps_names_to_the_character(spark, tmp_path):
    """The names are invented to hold everything CSV finds hard."""
    names = ['a, "b"', "back\\slash\\", "two\nlines\r\nthree", " outer  spaces ", "\U0001f9e2", '"', "NA", ""]
    rows = [(7, "3", dt.date(2025, 5, 1), f"t{i}", n, n, "date", "R", 1, 2025, dt.datetime(2025, 5, 2)) for i, n in enumerate(names)]
    catalog = spark.createDataFrame([("R", "hit")], "stat_name string, hit_pitch string")
    store.write_csv(spark.createDataFrame(rows, FEED_SCHEMA), str(tmp_path / "feed"), missing="-")
    feed = store.scan_feed_csv(spark, str(tmp_path / "feed"))
    for _ in range(2):
        back = feed_jobs.season_csv_archive(feed, catalog, str(tmp_path / "archive")).orderBy("team_key").collect()
        assert [r["manager"] for r in back] == [*names[:-2], None, None]
    assert feed_jobs.season_csv_archive(feed, catalog, str(tmp_path / "archive"), 2025).count() == 0
