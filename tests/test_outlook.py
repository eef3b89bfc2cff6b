"""Bootstraps, reach of points, form, outcomes of places and rolling densities on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotolab.functions.rules import Category
from rotolab.operators import bootstrap, outlook, scoring

DAY = dt.date(2026, 5, 1)
FACT = "league_id long, season int, team_key string, date date, stat_name string, value double"


@pytest.fixture(scope="module")
def values(spark):
    rows = [("a", d, float(v), float(2 * d + 1)) for d, v in enumerate((1, 2, 4, 9))] + [("b", 0, 5.0, 1.0), ("b", 1, None, 2.0)]
    return spark.createDataFrame(rows, "team string, day int, value double, line double")


def replicates(df, statistic, results, columns=("day", "value", "line"), **options):
    return bootstrap.bayesian_bootstrap(df, ["team"], ["day"], columns, statistic, results, **options)


def test_bootstrap_mean_has_the_moments_of_dirichlet_weights(values):
    got = replicates(values, bootstrap.weighted_mean("value"), ["mean"], n=20_000).toPandas()
    a, b = (got[got.team == t]["mean"] for t in "ab")
    assert len(a) == 20_000 and set(b.round(12)) == {5.0}  # one row with a value
    assert a.mean() == pytest.approx(4, abs=0.05)
    assert a.std() == pytest.approx(np.std([1, 2, 4, 9]) / np.sqrt(5), rel=0.05)  # variance / (rows + 1)


def test_bootstrap_line_and_a_callers_statistic(values):
    lines = replicates(values, bootstrap.weighted_line("day", "line"), ["intercept", "slope"], n=50).toPandas()
    assert np.allclose(lines[lines.team == "a"][["intercept", "slope"]], [1, 2])
    assert lines[lines.team == "b"].slope.isna().all()
    heaviest = lambda rows, weights: {"top": rows["value"][weights.argmax(axis=1)]}
    top = replicates(values, heaviest, ["top"], n=4000).filter("team = 'a'").groupBy("top").count().collect()
    assert {r["top"] for r in top} == {1, 2, 4, 9} and all(r["count"] == pytest.approx(1000, abs=130) for r in top)


def test_redraws_follow_the_weights_and_not_the_partitions(values):
    weights = bootstrap.row_weights(bootstrap.generator(1, "x"), 300, 5)
    counts = bootstrap.row_weights(bootstrap.generator(1, "x"), 300, 5, draws=100_000)
    assert (counts.sum(axis=1) == 100_000).all() and np.allclose(counts / 100_000, weights, atol=0.01)
    rows = lambda df: {tuple(r) for r in replicates(df, bootstrap.weighted_mean("value"), ["mean"], n=20, draws=7).collect()}
    assert rows(values.repartition(5, "value")) == rows(values.coalesce(1).orderBy(F.desc("day")))


def test_facts_are_shuffled_once(values):
    plan = replicates(values, bootstrap.weighted_mean("value"), ["mean"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_standings_of_redrawn_days(spark):
    rules = (Category("R", "hit", "R"), Category("ERA", "pitch", "Runs Allowed", "IP", 9.0, -1, 2))
    stats = lambda team, day, r, runs, ip: [(1, 2026, team, DAY + dt.timedelta(day), s, v) for s, v in (("R", r), ("Runs Allowed", runs), ("IP", ip))]
    one = spark.createDataFrame(stats("a", 0, 3.0, 1.0, 6.1) + stats("b", 0, 2.0, 2.0, 6.0) + stats("c", 0, 2.0, 3.0, 9.0), FACT)
    got = {r["team_key"]: r for r in bootstrap.standings_bootstrap(one, rules, n=40).collect()}
    real = {r["team_key"]: r["points"] for r in scoring.standings(one, rules).collect()}
    assert {t: (r["mean_points"], r["sd_points"]) for t, r in got.items()} == {t: (p, 0.0) for t, p in real.items()}
    assert {t: r["pct_first"] for t, r in got.items()} == {"a": 100.0, "b": 0.0, "c": 0.0}
    # a leads on one day, b on the other: whoever's day weighs more is first, which is even
    two = spark.createDataFrame([(1, 2026, t, DAY + dt.timedelta(d), "R", float(v)) for t, d, v in (("a", 0, 5), ("a", 1, 0), ("b", 0, 0), ("b", 1, 5))], FACT)
    odds = {r["team_key"]: r["pct_first"] for r in bootstrap.standings_bootstrap(two, rules[:1], n=2000, draws=1001).collect()}
    assert odds["a"] + odds["b"] == pytest.approx(100) and odds["a"] == pytest.approx(50, abs=5)


def test_points_in_reach(spark):
    rows = [(1, 2026, t, c, v, p) for c, some in (("R", [("a", 5.0, 2.5), ("b", 5.0, 2.5), ("c", 8.0, 4.5), ("d", 8.0, 4.5), ("e", None, 1.0)]), ("ERA", [("a", 3.0, 2.0), ("b", 4.5, 1.0)])) for t, v, p in some]
    points = spark.createDataFrame(rows, "league_id long, season int, team_key string, category string, value double, points double")
    got = {(r["category"], r["team_key"]): tuple(r)[5:] for r in outlook.points_in_reach(points, (Category("R", "hit", "R"), Category("ERA", "pitch", "x", direction=-1))).collect()}
    nothing = (None, None, None)
    assert got["R", "a"] == (8.0, 3.0, 2.5, *nothing) and got["R", "c"] == (*nothing, 5.0, 3.0, 2.5) and got["R", "e"] == nothing * 2
    assert got["ERA", "b"] == (3.0, 1.5, 1.0, *nothing) and got["ERA", "a"] == (*nothing, 4.5, 1.5, 1.0)


def test_form_among_past_means(spark):
    latest = spark.createDataFrame([(1, "a", "R", DAY, 2.0), (1, "b", "R", DAY, 2.0), (1, "c", "R", DAY, 9.0), (2, "d", "R", DAY, 1.0)], "league_id long, team_key string, stat_name string, date date, mean_21 double")
    past = spark.createDataFrame([(1, "R", v) for v in (1.0, 2.0, 2.0, 5.0, None)], "league_id long, stat_name string, mean_21 double")
    got = {r["team_key"]: (r["n_past"], r["past_mean"], r["pct_below"]) for r in outlook.form_vs_history(latest, past).collect()}
    assert got == {"a": (4, 2.5, 50.0), "b": (4, 2.5, 50.0), "c": (4, 2.5, 100.0), "d": (0, None, None)}


def test_outcomes_of_places(spark):
    history = spark.createDataFrame([(1, 2025, t, DAY + dt.timedelta(d), p) for t, places in (("a", (1, 2)), ("b", (2, 1))) for d, p in enumerate(places)], "league_id long, season int, team_key string, date date, place int")
    final = spark.createDataFrame([(1, 2025, "a", 2, 2.0), (1, 2025, "b", 1, 1.0)], "league_id long, season int, team_key string, place int, place_avg double")
    got = {tuple(r) for r in outlook.place_outcomes(history, final).collect()}
    assert got == {(2, 1, 1, 1, 2.0, 2, 2, 0.0), (2, 2, 1, 1, 1.0, 1, 1, 100.0), (2, 1, 0, 1, 1.0, 1, 1, 100.0), (2, 2, 0, 1, 2.0, 2, 2, 0.0)}
