"""Hand-sized inputs with hand-worked expected values (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rotolab.functions.rules import DEFAULT_CATEGORIES
from rotolab.operators import cleaning, feed, fits, odds, projection, scoring, series
from rotolab.sources.tables import FEED_SCHEMA

D = dt.date


def feed_rows(spark, rows, league=1, season=2017, team="t1"):
    """rows: (date, stat_name, value text); stat ids are arbitrary but 60 for AVG."""
    ids = {"AVG": 60, "OBP": 3, "IP": 50, "ERA": 26, "WHIP": 27, "R": 7}
    fetched = dt.datetime(2017, 10, 1)
    data = [
        (ids.get(s, 99), v, d, team, "Manager", "Team", "date", s, league, season, fetched)
        for d, s, v in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


def catalog(spark):
    hit = ["AVG", "OBP", "R", "RBI", "SB", "TB", "H", "AB", "OB", "PA"]
    pitch = ["IP", "W", "SV", "K", "ERA", "WHIP", "Runs Allowed", "WH Allowed"]
    rows = [(s, None, "hit", True) for s in hit] + [(s, None, "pitch", True) for s in pitch]
    return spark.createDataFrame(rows, "stat_name string, stat_id int, hit_pitch string, in_feed boolean")


def by_key(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_cleaning_one_team(spark):
    rows = [
        (D(2017, 4, 3), "AVG", "3/9"), (D(2017, 4, 3), "OBP", ".400"), (D(2017, 4, 3), "IP", "6.1"),
        (D(2017, 4, 3), "ERA", "4.26"), (D(2017, 4, 3), "WHIP", "1.26"),
        (D(2017, 4, 4), "AVG", "0/0"), (D(2017, 4, 4), "OBP", "-"), (D(2017, 4, 4), "IP", "1.2"),
        (D(2017, 4, 4), "ERA", "5.40"), (D(2017, 4, 4), "WHIP", "1.80"),
        (D(2017, 4, 6), "AVG", "0/4"), (D(2017, 4, 6), "OBP", ".000"), (D(2017, 4, 6), "IP", "0.0"),
        (D(2017, 4, 6), "ERA", "-"), (D(2017, 4, 6), "WHIP", ""),
    ]
    facts = cleaning.clean_feed(feed_rows(spark, rows), catalog(spark))
    got = by_key(facts, "date", "stat_name", "value")
    expected = {
        (D(2017, 4, 3), "H"): 3, (D(2017, 4, 3), "AB"): 9, (D(2017, 4, 3), "AVG"): 0.33333,
        (D(2017, 4, 3), "OB"): 4, (D(2017, 4, 3), "PA"): 10,
        (D(2017, 4, 3), "Runs Allowed"): 3, (D(2017, 4, 3), "WH Allowed"): 8,
        (D(2017, 4, 4), "H"): 0, (D(2017, 4, 4), "AB"): 0,
        (D(2017, 4, 4), "Runs Allowed"): 1, (D(2017, 4, 4), "WH Allowed"): 3,
        (D(2017, 4, 6), "H"): 0, (D(2017, 4, 6), "AB"): 4, (D(2017, 4, 6), "AVG"): 0,
        (D(2017, 4, 6), "OB"): 0, (D(2017, 4, 6), "PA"): 0,
    }
    for k, v in expected.items():
        assert got[k] == pytest.approx(v), k
    for absent in [(D(2017, 4, 4), "AVG"), (D(2017, 4, 4), "OB"), (D(2017, 4, 6), "Runs Allowed"), (D(2017, 4, 6), "WH Allowed")]:
        assert absent not in got
    cal = by_key(facts.filter(F.col("stat_name") == "H"), "date", "day_of_season")
    assert cal == {(D(2017, 4, 3),): 0, (D(2017, 4, 4),): 1, (D(2017, 4, 6),): 3}
    left = by_key(facts.filter(F.col("stat_name") == "H"), "date", "days_till_end")
    assert left == {(D(2017, 4, 3),): 3, (D(2017, 4, 4),): 2, (D(2017, 4, 6),): 0}
    days = by_key(series.active_day_index(facts), "date", "active_day")
    assert days == {(D(2017, 4, 3),): 1, (D(2017, 4, 4),): None, (D(2017, 4, 6),): 2}
    p = scoring.pitching_rates(facts).first()
    assert round(p["era"], 2) == 4.93 and round(p["whip"], 3) == 1.507 and p["ip"] == pytest.approx(7.3)
    assert scoring.hitting_rates(facts).first()["obp"] == pytest.approx(0.4)


def test_latest_delivery_wins_and_quarantine(spark):
    old, new = dt.datetime(2017, 4, 4, 6), dt.datetime(2017, 4, 9, 6)
    data = [
        (7, "5", D(2017, 4, 3), "t1", "m", "n", "date", "R", 1, 2017, old),
        (7, "6", D(2017, 4, 3), "t1", "m", "n", "date", "R", 1, 2017, new),
        (7, "6", D(2017, 4, 3), "t1", "m", "n", "date", "R", 1, 2017, new),
        (26, "N/A", D(2017, 4, 3), "t1", "m", "n", "date", "ERA", 1, 2017, old),
        (27, "   ", D(2017, 4, 3), "t1", "m", "n", "date", "WHIP", 1, 2017, old),
        (3, "-", D(2017, 4, 3), "t1", "m", "n", "date", "OBP", 1, 2017, old),
        (12, "4", D(2017, 4, 3), "t1", "m", "n", "date", "rbi", 1, 2017, old),
        (50, "6.3", D(2017, 4, 3), "t1", "m", "n", "date", "IP", 1, 2017, old),
    ]
    raw = spark.createDataFrame(data, FEED_SCHEMA)
    latest = feed.latest_deliveries(raw)
    assert latest.count() == 6
    assert latest.filter(F.col("stat_name") == "R").first()["value"] == "6"
    q = by_key(feed.quarantine(latest), "stat_name", "reason")
    assert q == {("ERA",): "bad_format", ("WHIP",): "bad_format", ("rbi",): "unknown_stat", ("IP",): "bad_format"}
    facts = cleaning.clean_feed(raw, catalog(spark))
    assert by_key(facts, "stat_name", "value") == {("R",): 6.0}


@pytest.mark.parametrize(
    "obp,h,ab,expected",
    [
        (".400", 3, 9, (4, 10)),
        (".333", 2, 6, (2, 6)),
        (".375", 10, 35, (15, 40)),
        (".000", 0, 4, (0, 0)),
        (".500", 1, 4, (2, 4)),
        (".312", 4, 15, (5, 16)),
        (".313", 4, 15, None),
        (".300", 20, 61, None),
    ],
)
def test_on_base_inference(spark, obp, h, ab, expected):
    rows = [(D(2017, 4, 3), "AVG", f"{h}/{ab}"), (D(2017, 4, 3), "OBP", obp)]
    parsed = parse(spark, rows)
    parts = cleaning.team_day_parts(parsed)
    got = cleaning.infer_on_base_parts(parts, cleaning.ratio_candidates(spark)).first()
    assert (None if got["ob"] is None else (got["ob"], got["pa"])) == expected
    unresolved = cleaning.unresolved_ratios(parts, cleaning.ratio_candidates(spark)).count()
    assert unresolved == (1 if expected is None else 0)


def parse(spark, rows):
    return feed.parse_values(feed.latest_deliveries(feed_rows(spark, rows)))


def test_rank_history_with_gaps(spark):
    rows = [
        ("A", D(2017, 4, 1), 3.0), ("B", D(2017, 4, 1), 1.0),
        ("B", D(2017, 4, 2), 2.0), ("C", D(2017, 4, 2), 1.0),
        ("A", D(2017, 4, 3), 1.0), ("B", D(2017, 4, 3), 4.0), ("C", D(2017, 4, 3), 4.0),
    ]
    facts = spark.createDataFrame(
        [(1, 2017, t, d, "R", v) for t, d, v in rows],
        "league_id long, season int, team_key string, date date, stat_name string, value double",
    )
    hist = scoring.replay_standings(facts, [DEFAULT_CATEGORIES[0]])
    got = {(r["team_key"], r["date"].day): (r["points"], r["place"]) for r in hist.collect()}
    assert got == {
        ("A", 1): (2.0, 1), ("B", 1): (1.0, 2),
        ("A", 2): (2.5, 1), ("B", 2): (2.5, 1), ("C", 2): (1.0, 3),
        ("A", 3): (1.0, 3), ("B", 3): (3.0, 1), ("C", 3): (2.0, 2),
    }
    avg = hist.groupBy("team_key").agg(F.bround(F.avg("place"), 1).alias("a"))
    assert by_key(avg, "team_key", "a") == {("A",): 1.7, ("B",): 1.3, ("C",): 2.5}


def series_points(spark):
    vals = [2, 4, 1, 5, 3]
    facts = spark.createDataFrame(
        [(1, 2016, "t1", D(2016, 4, i + 1), "R", float(v), i + 1) for i, v in enumerate(vals)],
        "league_id long, season int, team_key string, date date, stat_name string, value double, active_day int",
    )
    return series.running_totals(facts)


def test_series_rolling_and_backtest(spark):
    pts = series_points(spark)
    assert [r["running_total"] for r in pts.orderBy("date").collect()] == [2, 6, 7, 12, 15]
    roll = series.rolling_stats(pts, widths=(3,)).orderBy("date").collect()
    assert [r["mean_3"] for r in roll] == [None, None, 2.333, 3.333, 3.0]
    sds = [r["sd_3"] for r in roll]
    assert sds[:2] == [None, None] and sds[2:] == pytest.approx([1.5275, 2.0817, 2.0], abs=1e-4)
    tested = fits.backtests(series.final_values(pts), lookback=1).orderBy("active_day").collect()
    assert tested[0]["predicted_all"] is None
    assert [r["predicted_all"] for r in tested[1:]] == pytest.approx([18, 12.5, 14.5, 14.8])
    assert [r["predicted_all"] - r["actual"] for r in tested[1:]] == pytest.approx([3, -2.5, -0.5, -0.2])
    assert tested[0]["predicted_trailing"] is None
    assert [r["predicted_trailing"] for r in tested[1:]] == pytest.approx([18, 9, 17, 15])
    line = fits.trend_fits(pts).first()
    assert line["slope"] == pytest.approx(3.2) and line["intercept"] == pytest.approx(-1.2)


def test_innings_end_day_and_band(spark):
    fit_rows = spark.createDataFrame(
        [(1, 2026, "a", "IP", 20.0, 10.0, 10), (1, 2026, "b", "IP", 20.0, 5.0, 10)],
        "league_id long, season int, team_key string, stat_name string, intercept double, slope double, n_points long",
    )
    ls = spark.createDataFrame([(1, 2026, None)], "league_id long, season int, innings_budget int")
    plain = by_key(projection.innings_end_day(fit_rows, ls), "team_key", "end_day")
    assert plain == {("a",): 152.0, ("b",): 180.0}
    fixed = by_key(projection.innings_end_day(fit_rows, ls, corrected=True), "team_key", "end_day")
    assert fixed[("a",)] == 148.0
    resid = spark.createDataFrame(
        [("all", 1, "x", "W", 2025, d, r) for d, r in [(83, -2.0), (85, 0.0), (89, 2.0), (86, None), (90, 50.0), (82, 50.0)]],
        "resid_type string, league_id long, team_key string, stat_name string, season int, active_day int, residual double",
    )
    targets = spark.createDataFrame([(1, "a", "W", 89.5)], "league_id long, team_key string, stat_name string, e double")
    band = fits.pooled_band(targets, fits.daily_moments(resid, 2026), ("team_key", "stat_name")).first()
    assert band["n"] == 3 and band["err_mean"] == pytest.approx(0.0) and band["err_sd"] == pytest.approx(2.0)


def test_odds_from_fixed_scenarios(spark):
    cells = {
        1: {"A": (10, 3), "B": (8, 4), "C": (6, 5)},
        2: {"A": (10, 4), "B": (8, 3), "C": (6, 5)},
        3: {"A": (6, 4), "B": (10, 3), "C": (8, 5)},
        4: {"A": (10, 3), "B": (6, 5), "C": (8, 4)},
    }
    rows = [(1, t, sim, 4, float(r), float(e), True, True) for sim, teams in cells.items() for t, (r, e) in teams.items()]
    sims = spark.createDataFrame(
        rows, "league_id long, team_key string, sim int, n int, v_r double, v_era double, ranked_r boolean, ranked_era boolean"
    )
    cats = [c for c in DEFAULT_CATEGORIES if c.name in ("R", "ERA")]
    scored = odds.scenario_standings(sims, cats)
    pts = {(r["sim"], r["team_key"]): (r["points"], r["place_avg"]) for r in scored.collect()}
    assert pts[(1, "A")] == (6.0, 1.0) and pts[(2, "A")] == (5.0, 1.5) and pts[(3, "C")] == (3.0, 2.5)
    win = by_key(odds.win_odds(scored), "team_key", "pct_win")
    assert win == {("A",): 50.0, ("B",): 25.0, ("C",): 0.0}
    fin = by_key(odds.expected_finish(scored), "team_key", "avg_place")
    assert fin == {("A",): 1.5, ("B",): 1.875, ("C",): 2.625}


def test_backtests_match_direct_fits(spark):
    # Made-up series with gaps in the active days, fractional innings-like
    # totals and a flat stretch, checked against one least-squares fit per day.
    import numpy as np

    days = [1, 2, 4, 5, 6, 9, 10, 11, 15, 16]
    totals = [1.0, 1.0, 2.333, 4.0, 4.0, 7.667, 9.0, 9.0, 13.333, 15.0]
    pts = spark.createDataFrame(
        [("t", "IP", d, y) for d, y in zip(days, totals)],
        "team_key string, stat_name string, active_day int, running_total double",
    )
    tested = fits.backtests(series.final_values(pts), lookback=4).orderBy("active_day").collect()
    for i, r in enumerate(tested):
        for col, lo in (("predicted_all", -10**9), ("predicted_trailing", days[i] - 4)):
            xs = [d for d in days[: i + 1] if d >= lo]
            ys = [y for d, y in zip(days, totals) if d >= lo and d <= days[i]]
            if len(set(xs)) < 2:
                assert r[col] is None
            else:
                slope, icpt = np.polyfit(xs, ys, 1)
                assert r[col] == pytest.approx(icpt + slope * 16, rel=1e-9)


def test_spread_draws_covers_every_sim_once(spark):
    base = spark.createDataFrame([(1, "a", 250), (1, "b", 250), (2, "c", 7)], "league_id long, team_key string, n int")
    sims = odds.spread_draws(base, F.col("n"), ("league_id",), block=100)
    got = sorted((r["team_key"], r["sim"], r["block"]) for r in sims.collect())
    want = sorted((t, s, (s - 1) // 100) for t, n in (("a", 250), ("b", 250), ("c", 7)) for s in range(1, n + 1))
    assert got == want
    # Every team of a league in one block sits in the same task.
    tasks = sims.select("league_id", "block", F.spark_partition_id().alias("p")).distinct()
    assert tasks.groupBy("league_id", "block").count().filter("count > 1").count() == 0


def test_keyed_normal_moments_and_partitioning(spark):
    from rotolab.functions.exprs import keyed_normal

    ids = spark.range(200000).withColumn("team_key", F.concat(F.lit("t"), (F.col("id") % 97).cast("string")))
    draws = ids.withColumn("z", keyed_normal(42, "team_key", "id"))
    m = draws.agg(F.avg("z").alias("mean"), F.stddev("z").alias("sd"), F.kurtosis("z").alias("kurt")).first()
    assert abs(m["mean"]) < 0.01 and abs(m["sd"] - 1.0) < 0.01 and abs(m["kurt"]) < 0.05
    # The same keys give the same draws however the rows are partitioned.
    again = ids.repartition(7, "team_key").withColumn("z2", keyed_normal(42, "team_key", "id"))
    diff = draws.join(again, "id").filter(F.col("z") != F.col("z2")).count()
    assert diff == 0
