"""Reports, projections and odds against plain pandas and NumPy calculations from the same clean facts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotolab.functions.rules import DEFAULT_CATEGORIES
from rotolab.operators import  odds
from rotolab.plans import feed_jobs, model_jobs, projection_jobs, series_jobs, standings_jobs

SEASON = ["league_id", "season"]
SERIES = ["team_key", "stat_name"]


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def facts(spark, data):
    found = feed_jobs.clean_feed(spark, data).toPandas()
    return found.assign(date=pd.to_datetime(found["date"]))


@pytest.fixture(scope="module")
def points(facts):
    """Running totals on the active days of each series, with its last day and final total."""
    played = facts[(facts.stat_name == "AB") & (facts.value > 0)][[*SEASON, "date"]].drop_duplicates()
    played["day"] = played.groupby(SEASON)["date"].rank().astype(int)
    rows = facts.sort_values("date").copy()
    rows["total"] = rows.groupby(SERIES)["value"].cumsum().round(6)
    rows = rows.merge(played, on=[*SEASON, "date"])
    last = rows.groupby(SERIES).tail(1).set_index(SERIES)
    return rows.join(last[["day", "total"]].rename(columns={"day": "max_day", "total": "actual"}), on=SERIES)


def standings(facts: pd.DataFrame) -> pd.DataFrame:
    """One row per team: value and points of every category, points of both groups, total and place."""
    sums = facts.pivot_table(index=[*SEASON, "team_key"], columns="stat_name", values="value", aggfunc="sum").round(6)
    out = pd.DataFrame(index=sums.index)
    for c in DEFAULT_CATEGORIES:
        top = sums[c.numerator]
        value = top if c.denominator is None else (top * c.scale / sums[c.denominator].where(sums[c.denominator] != 0)).round(12)
        out[f"v_{c.key}"] = value
        keyed = (value * c.direction).fillna(-np.inf).where(top.notna())
        out[c.key] = keyed.groupby(level=[0, 1]).rank()
    for g in ("hit", "pitch"):
        out[f"{g}_points"] = out[[c.key for c in DEFAULT_CATEGORIES if c.group == g]].sum(axis=1)
    out["points"] = out["hit_points"] + out["pitch_points"]
    out["place"] = out.groupby(level=[0, 1])["points"].rank(ascending=False, method="min").astype(int)
    return out.reset_index().set_index("team_key")


def by_team(df, *keys) -> pd.DataFrame:
    found = df.toPandas()
    assert not found.duplicated(["team_key", *keys]).any()
    return found.set_index(["team_key", *keys] if keys else "team_key")


def same(got: pd.DataFrame, want: pd.DataFrame, columns: dict[str, str] | list[str]) -> None:
    names = columns if isinstance(columns, dict) else {c: c for c in columns}
    assert len(got) == len(want) > 0
    for mine, plain in names.items():
        assert np.allclose(got[mine].astype(float), want[plain].reindex(got.index).astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), mine


@pytest.mark.parametrize("group", ["hit", "pitch"])
def test_group_tables_and_their_order(spark, data, facts, group):
    want, cats = standings(facts), [c for c in DEFAULT_CATEGORIES if c.group == group]
    points = standings_jobs.group_points_table(spark, data, group)
    same(by_team(points), want, {f"cat{i}": c.key for i, c in enumerate(cats, 1)} | {"group_points": f"{group}_points"})
    ordered = [(-r["group_points"], r["team_key"]) for r in points.collect()]
    assert ordered == sorted(ordered)
    stats = by_team(standings_jobs.group_stats_table(spark, data, group))
    for i, c in enumerate(cats, 1):
        assert (stats[f"cat{i}"] - want[f"v_{c.key}"].reindex(stats.index)).abs().max() <= (0.5 * 10**-c.digits if c.is_rate else 0) + 1e-9
    pairs = {f"c{i}{end}": f"{start}{c.key}" for i, c in enumerate(cats, 1) for end, start in (("", "v_"), ("_pts", ""))}
    same(by_team(standings_jobs.best_in_group(spark, data, group)), want, pairs)


def test_trailing_windows_and_changes(spark, data, facts):
    names = [*(c.key for c in DEFAULT_CATEGORIES), "hit_points", "pitch_points", "points"]
    ends = facts.groupby(SEASON)["date"].transform("max")
    got = standings_jobs.trailing_standings(spark, data).toPandas()
    for width in (7, 14, 30):
        recent = facts[(ends - facts["date"]).dt.days < width]
        same(got[got.window_days == width].set_index("team_key"), standings(recent), [*names, "place"])
    age = facts.groupby(SEASON)["date"].rank(method="dense", ascending=False)
    now, then = standings(facts), standings(facts[age > 7])
    change = (now[names] - then[names].reindex(now.index)).assign(place=now["place"])
    same(by_team(standings_jobs.points_change(spark, data)), change, {f"d_{c}": c for c in names} | {"place": "place"})


def test_places_over_the_season(spark, data, facts):
    league = facts[(facts.season == 2026) & (facts.league_id == facts.league_id.min())]
    places = pd.concat([standings(league[league["date"] <= d])["place"] for d in sorted(league["date"].unique())])
    mine = lambda df: df.filter((F.col("season") == 2026) & (F.col("league_id") == int(league.league_id.iloc[0])))
    counts = places.groupby([places.index, places]).size()
    assert {(r["team_key"], r["place"]): r["n_dates"] for r in mine(standings_jobs.days_in_place(spark, data)).collect()} == counts.to_dict()
    mean = mine(standings_jobs.average_place(spark, data)).collect()
    assert all(abs(r["avg_place"] - places[places.index == r["team_key"]].mean()) <= 0.05 + 1e-9 for r in mean) and [r["avg_place"] for r in mean] == sorted(r["avg_place"] for r in mean)
    for r in mine(standings_jobs.place_matrix(spark, data)).collect():
        assert [r[f"place_{i}"] for i in range(1, 17)] == [counts.get((r["team_key"], i), 0) for i in range(1, 17)]


def test_long_standings_snapshot_and_gaps(spark, data, facts):
    want = standings(facts)
    long = standings_jobs.standings_long(spark, data).toPandas().pivot(index="team_key", columns="column", values="value")
    same(long, want, ["hit_points", "pitch_points", "points"])
    current = want[want.season == 2026]
    for day in ("2026-08-17", "2026-08-17", "2026-08-18"):  # a repeated run date replaces itself
        got = standings_jobs.snapshot_publish(spark, data, run_date=day)
        same(by_team(got), current, ["points", "place"])
    rows = facts.sort_values("date")
    rows = rows.assign(total=rows.groupby(SERIES)["value"].cumsum())
    rows["gap"] = rows.groupby([*SEASON, "date", "stat_name"])["total"].transform("max") - rows["total"]
    gaps = series_jobs.gap_to_leader(spark, data).toPandas().assign(date=lambda x: pd.to_datetime(x["date"]))
    both = gaps.merge(rows, on=[*SERIES, "date"], suffixes=("", "_plain"))
    assert len(both) == len(rows) and np.allclose(both["gap"], both["gap_plain"], atol=1e-6)


def line(rows: pd.DataFrame, at: float) -> float:
    return float(np.polyval(np.polyfit(rows["day"], rows["total"], 1), at))


def test_residuals_and_what_is_made_of_them(spark, data, points):
    resid = series_jobs.residual_table(spark, data).toPandas()
    past = points[points.season < 2026]
    assert len(resid) == 2 * len(past)
    for r in resid[resid.active_day > 2].sample(60, random_state=4).itertuples():
        series = past[(past.team_key == r.team_key) & (past.stat_name == r.stat_name) & (past.day <= r.active_day)]
        series = series[series.day >= r.active_day - 30] if r.resid_type == "last30" else series
        predicted, actual = line(series, series.max_day.iloc[0]), series.actual.iloc[0]
        assert (r.predicted, r.residual) == pytest.approx((predicted, predicted - actual), rel=1e-6, abs=1e-6)
        assert np.isnan(r.resid_as_pct) if actual == 0 else r.resid_as_pct == pytest.approx(100 * r.residual / actual)
    known = resid.dropna(subset="residual")
    profile = series_jobs.residual_profile(spark, data).toPandas().set_index(["league_id", "resid_type", "stat_name", "active_day"])
    plain = known[known.active_day > 20].groupby(profile.index.names)["residual"].agg(["mean", "size"])
    assert len(profile) == len(plain) and np.allclose(profile["mean_residual"], plain["mean"].reindex(profile.index), atol=1e-8) and (profile["n"] == plain["size"].reindex(profile.index)).all()
    rolling = series_jobs.rolling_residuals(spark, data).toPandas().sort_values("active_day")
    again = rolling.groupby(["resid_type", *SERIES])["residual"].rolling(7)
    sd = again.std().reset_index(level=[0, 1, 2], drop=True).reindex(rolling.index)
    mean = again.mean().reset_index(level=[0, 1, 2], drop=True).reindex(rolling.index)
    assert (rolling["mean_7"] - mean).abs().max() < 0.00051 and np.allclose(rolling["sd_7"], sd, atol=1e-5, equal_nan=True) and (rolling["mean_7"].isna() == mean.isna()).all()
    day = known[known.active_day == 32].pivot_table(index=[*SEASON, *SERIES, "actual"], columns="resid_type", values="predicted").dropna().reset_index()
    blend = series_jobs.blend_sweep(spark, data).toPandas().set_index([*SEASON, "weight"])
    for weight in (0, 30, 100):
        mixed = (weight * day["all"] + (100 - weight) * day["last30"]) / 100
        error = (100 * (mixed - day["actual"]) / day["actual"].where(day["actual"] != 0)).groupby([day[k] for k in SEASON]).mean()
        assert np.allclose(blend.xs(weight, level="weight")["mean_pct_error"].reindex(error.index), error)
    today = points[points.season == 2026].groupby("league_id")["day"].max()
    for r in series_jobs.residual_band(spark, data).toPandas().itertuples():
        errors = known[(known.resid_type == "all") & (known.league_id == r.league_id) & (known.stat_name == r.stat_name) & known.active_day.between(today[r.league_id] - 7, today[r.league_id])]["residual"]
        assert r.n == len(errors) and (r.n < 2 or (r.err_mean, r.err_sd) == pytest.approx((errors.mean(), errors.std())))


def test_projection_chain(spark, data, facts, points):
    now = points[points.season == 2026]
    lines = {k: g for k, g in now.groupby(SERIES) if len(g) > 1}
    budget = spark.read.parquet(f"{data}/league_seasons.parquet").where("season = 2026").toPandas().drop_duplicates("league_id").set_index("league_id")["innings_budget"].fillna(1500)
    for r in projection_jobs.projected_totals(spark, data).collect():
        assert r["projected"] == pytest.approx(line(lines[r["team_key"], r["stat_name"]], 178))
    leagues = now.groupby("team_key")["league_id"].first()
    innings = facts[(facts.season == 2026) & (facts.stat_name == "IP")].groupby("team_key")["value"].sum()
    for r in projection_jobs.innings_usage(spark, data).collect():
        assert (r["ip_used"], r["effective_day"]) == pytest.approx((innings[r["team_key"]], 179 * innings[r["team_key"]] / budget[leagues[r["team_key"]]]))
    ends = {}
    for team in leagues.index:
        slope, start = np.polyfit(lines[team, "IP"]["day"], lines[team, "IP"]["total"], 1)
        ends[team] = min(180, (budget[leagues[team]] + start) / slope)
    capped = {(r["team_key"], r["stat_name"]): r["projected"] for r in projection_jobs.projected_capped_totals(spark, data).collect()}
    assert set(capped) == {(t, s) for t in ends for s in ("W", "SV", "K", "Runs Allowed", "WH Allowed")}
    assert all(v == pytest.approx(line(lines[k], ends[k[0]])) for k, v in capped.items())
    for r in projection_jobs.projected_pitching_rates(spark, data).collect():
        ip = line(lines[r["team_key"], "IP"], 179)
        assert (r["era"], r["whip"]) == pytest.approx((9 * capped[r["team_key"], "Runs Allowed"] / ip, capped[r["team_key"], "WH Allowed"] / ip))


def test_draws_and_their_standings(spark, data):
    table = projection_jobs.projection_table(spark, data).toPandas().set_index(["team_key", "category"])
    draws = projection_jobs.scenario_draws(spark, data)
    moments = draws.groupBy("team_key", "category").agg(F.count("*").alias("n"), F.avg("final_value").alias("mean"), F.stddev("final_value").alias("sd")).toPandas().set_index(["team_key", "category"])
    plain = table.reindex(moments.index)
    known = plain["err_sd"].notna()
    spread = (plain["err_sd"] * plain["factor"]).abs()[known]
    assert known.any() and (((moments["mean"] - (plain["center"] + plain["err_mean"]) * plain["factor"])[known]).abs() <= 6 * spread / np.sqrt(moments["n"][known]) + 1e-9).all()
    assert np.allclose(moments["sd"][known], spread, rtol=0.06)
    league = table.reset_index().groupby("team_key")["league_id"].first()
    one = draws.filter("sim = 17").toPandas()
    one["key"] = one["final_value"].astype(float) * one["category"].map({c.name: c.direction for c in DEFAULT_CATEGORIES})
    one["league"] = one["team_key"].map(league)
    one["points"] = one["key"].fillna(-np.inf).groupby([one["league"], one["category"]]).rank()
    total = one.groupby("team_key")["points"].sum()
    got = by_team(projection_jobs.scenario_standings(spark, data).filter("sim = 17"))
    assert np.allclose(got["total_points"], total.reindex(got.index)) and np.allclose(got["place"], total.groupby(league).rank(ascending=False).reindex(got.index))
    shares = projection_jobs.points_distribution(spark, data).toPandas().groupby(["team_key", "category"])["share"].sum()
    assert np.allclose(shares, 1)


def test_histogram_counts(spark, data, facts):
    got = model_jobs.value_histogram(spark, data, bins=10).toPandas()
    for key, bins in got.groupby(["league_id", "stat_name"]):
        values = facts[(facts.league_id == key[0]) & (facts.stat_name == key[1])]["value"]
        assert len(bins) == 10 and bins["count"].sum() == len(values)
        edges = [*bins.sort_values("bin")["lower"], np.inf]  # a bin reaches to the next one's lower edge
        inside = [((values >= low) & (values < high)).sum() for low, high in zip(edges, edges[1:])]
        assert list(bins.sort_values("bin")["count"]) == inside or values.min() == values.max()


def test_curves_are_weighted_least_squares(spark, data, points):
    got = model_jobs.smooth_series(spark, data).toPandas()
    assert len(got) == 20 * (points.groupby(SERIES).size() >= 4).sum()
    for r in got.sample(40, random_state=2).itertuples():
        series = points[(points.team_key == r.team_key) & (points.stat_name == r.stat_name)]
        away = (series["day"] - r.x).abs()
        near = away.nsmallest(int(np.ceil(0.75 * len(series))))
        weight = (1 - (near / near.max()) ** 3) ** 3
        curve = np.polyfit(series["day"][near.index] - r.x, series["total"][near.index], 2, w=np.sqrt(weight))
        assert r.fitted == pytest.approx(curve[-1], rel=1e-6, abs=1e-6)


def test_draws_do_not_depend_on_blocks(spark, monkeypatch):
    table = spark.createDataFrame([(1, t, "R", 10.0, 0.0, 1.0, 1.0) for t in "abcd"], "league_id long, team_key string, category string, center double, err_mean double, err_sd double, factor double")
    simulated = lambda: {(r["team_key"], r["sim"], r["v_r"]) for r in odds.simulate(table, spark.createDataFrame([(1, 250)], "league_id long, n int")).collect()}
    usual = simulated()
    monkeypatch.setattr(odds, "TASK_ROWS", 12)
    assert len(usual) == 1000 and simulated() == usual
