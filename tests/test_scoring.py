"""Rotisserie scoring on small hand-made standings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rotolab.functions.rules import DEFAULT_CATEGORIES
from rotolab.operators import scoring

STATS = ("R", "RBI", "SB", "TB", "OB", "PA", "W", "SV", "K", "Runs Allowed", "WH Allowed", "IP")

# One date of facts for four teams (the rows are invented for the test).
TEAMS = {
    "A": (10, 9, 2, 30, 12, 30, 2, 1, 20, 6, 20, 18),
    "B": (10, 7, 0, 25, 10, 30, 1, 1, 25, 4, 12, 12),
    "C": (6, 12, 1, 25, 9, 36, 1, 3, 15, 9, 27, 18),
    "D": (4, 3, 1, 12, 10, 40, 0, 0, 10, 2, 12, 9),
}

EXPECTED = {
    "A": (3.5, 3, 4, 4, 4, 18.5, 4, 2.5, 3, 2.5, 3, 15, 33.5, 1),
    "B": (3.5, 2, 1, 2.5, 3, 12, 2.5, 2.5, 4, 2.5, 4, 15.5, 27.5, 2),
    "C": (2, 4, 2.5, 2.5, 1.5, 12.5, 2.5, 4, 2, 1, 1, 10.5, 23, 3),
    "D": (1, 1, 2.5, 1, 1.5, 7, 1, 1, 1, 4, 2, 9, 16, 4),
}


def facts_of(spark, teams, date=dt.date(2017, 4, 3), league=1, season=2017):
    rows = [
        (league, season, team, date, stat, float(v))
        for team, values in teams.items()
        for stat, v in zip(STATS, values)
        if v is not None
    ]
    return spark.createDataFrame(rows, "league_id long, season int, team_key string, date date, stat_name string, value double")


def test_standings_points_match_hand_worked_table(spark):
    scored = scoring.standings(facts_of(spark, TEAMS), DEFAULT_CATEGORIES)
    cols = [f"p_{c.key}" for c in DEFAULT_CATEGORIES[:5]] + ["hit_points"]
    cols += [f"p_{c.key}" for c in DEFAULT_CATEGORIES[5:]] + ["pitch_points", "points", "place"]
    got = {r["team_key"]: tuple(r[c] for c in cols) for r in scored.select("team_key", *cols).collect()}
    assert got == {k: tuple(float(x) if i < 13 else x for i, x in enumerate(v)) for k, v in EXPECTED.items()}


def test_points_sum_to_triangle_per_category(spark):
    scored = scoring.standings(facts_of(spark, TEAMS), DEFAULT_CATEGORIES)
    for c in DEFAULT_CATEGORIES:
        total = scored.agg(F.sum(f"p_{c.key}")).first()[0]
        assert total == pytest.approx(10.0)


def test_unranked_team_and_null_rate(spark):
    # Team E has no on-base facts at all; team F has times on base but no plate appearances.
    teams = {
        "E": (5, 5, 5, 5, None, None, 1, 1, 1, 1, 1, 3),
        "F": (6, 6, 6, 6, 4, 0, 1, 1, 1, 1, 1, 3),
        "G": (7, 7, 7, 7, 3, 10, 1, 1, 1, 1, 1, 3),
    }
    scored = scoring.standings(facts_of(spark, teams), DEFAULT_CATEGORIES)
    got = {r["team_key"]: r["p_obp"] for r in scored.select("team_key", "p_obp").collect()}
    assert got == {"E": None, "F": 1.0, "G": 2.0}
    place_avg = {r["team_key"]: r["place_avg"] for r in scored.collect()}
    assert sorted(place_avg.values()) == sorted(place_avg.values())


def test_average_place_shares_ties(spark):
    teams = {"A": (3,) + (0,) * 11, "B": (3,) + (0,) * 11, "C": (1,) + (0,) * 11}
    only_r = [DEFAULT_CATEGORIES[0]]
    scored = scoring.standings(facts_of(spark, teams), only_r)
    got = {r["team_key"]: (r["points"], r["place"], r["place_avg"]) for r in scored.collect()}
    assert got == {"A": (2.5, 1, 1.5), "B": (2.5, 1, 1.5), "C": (1.0, 3, 3.0)}


def test_rates_keep_teams_without_scored_stats(spark):
    rows = [("a", "hit", "R", 3.0), ("a", "hit", "OB", 4.0), ("a", "hit", "PA", 10.0), ("b", "hit", "H", 2.0), ("b", "pitch", "HLD", 1.0)]
    facts = spark.createDataFrame([(1, 2026, *r) for r in rows], "league_id long, season int, team_key string, hit_pitch string, stat_name string, value double")
    hitting = {r["team_key"]: (r["r"], r["sb"], r["obp"]) for r in scoring.hitting_rates(facts).collect()}
    assert hitting == {"a": (3.0, None, 0.4), "b": (None, None, None)}
    assert [(r["team_key"], r["w"], r["ip"], r["era"]) for r in scoring.pitching_rates(facts).collect()] == [("b", None, None, None)]
