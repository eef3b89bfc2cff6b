"""Season-end projections from the current season's trend lines.

Hitting counts continue their line to a fixed horizon.  Pitching counts stop
at the day the team's innings budget runs out on its innings line.  Rates
divide projected parts.  Every step is a join on (team_key[, stat_name]) of
small per-team tables; the projection table at the end holds one row per
team and category for the odds jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.functions.exprs import exact_sum, safe_div
from rotolab.functions.rules import DEFAULT_CATEGORIES, Category

HITTING_COUNTS = ("R", "RBI", "SB", "TB", "OB")
PITCHING_COUNTS = ("W", "SV", "K", "Runs Allowed", "WH Allowed")
DEFAULT_BUDGET = 1500
DEFAULT_HORIZON = 178
DEFAULT_USAGE_DAYS = 179
DEFAULT_CAP = 180


def budgets(league_seasons: DataFrame, default: int = DEFAULT_BUDGET) -> DataFrame:
    return league_seasons.select(
        "league_id", "season", F.coalesce(F.col("innings_budget"), F.lit(default)).cast("int").alias("budget")
    )


def projected_totals(fits: DataFrame, horizon: int = DEFAULT_HORIZON, stats: Sequence[str] = HITTING_COUNTS) -> DataFrame:
    return fits.filter(F.col("stat_name").isin(*stats)).select(
        "league_id",
        "team_key",
        "stat_name",
        "intercept",
        "slope",
        (F.col("intercept") + F.lit(float(horizon)) * F.col("slope")).alias("projected"),
    )


def innings_usage(facts: DataFrame, league_seasons: DataFrame, days: int = DEFAULT_USAGE_DAYS) -> DataFrame:
    """Innings used so far (IP summed as written) against the league's budget."""
    used = (
        facts.filter(F.col("stat_name") == "IP")
        .groupBy("league_id", "season", "team_key")
        .agg(exact_sum("value").alias("ip_used"))
    )
    out = used.join(budgets(league_seasons), ["league_id", "season"], "left").withColumn(
        "budget", F.coalesce(F.col("budget"), F.lit(DEFAULT_BUDGET))
    )
    pct = F.col("ip_used") / F.col("budget")
    return out.select(
        "league_id",
        "season",
        "team_key",
        "budget",
        "ip_used",
        pct.alias("pct_used"),
        (pct * F.lit(float(days))).alias("effective_day"),
    )


def innings_end_day(
    fits: DataFrame, league_seasons: DataFrame, cap: int = DEFAULT_CAP, corrected: bool = False
) -> DataFrame:
    """Day the budget runs out on the IP line (a, b), capped; a null or zero slope gives the cap.

    The default keeps the original formula (budget + a) / b; ``corrected``
    solves the line, (budget - a) / b.
    """
    ip = fits.filter(F.col("stat_name") == "IP").join(budgets(league_seasons), ["league_id", "season"], "left")
    budget = F.coalesce(F.col("budget"), F.lit(DEFAULT_BUDGET)).cast("double")
    a, b = F.col("intercept"), F.col("slope")
    reach = safe_div(budget - a if corrected else budget + a, b)
    end = F.when(b.isNull() | (b == 0) | reach.isNull(), F.lit(float(cap))).otherwise(F.least(reach, F.lit(float(cap))))
    return ip.select("league_id", "team_key", a.alias("a"), b.alias("b"), end.alias("end_day"))


def projected_capped_totals(fits: DataFrame, end_days: DataFrame) -> DataFrame:
    lines = fits.filter(F.col("stat_name").isin(*PITCHING_COUNTS)).join(end_days.select("team_key", "end_day"), "team_key")
    return lines.select(
        "league_id",
        "team_key",
        "stat_name",
        "end_day",
        (F.col("intercept") + F.col("end_day") * F.col("slope")).alias("projected"),
    )


def league_max_day(points: DataFrame) -> DataFrame:
    """The last active day of each league-season, also for teams whose own facts end earlier."""
    return points.groupBy("league_id", "season").agg(F.max("active_day").alias("max_day"))


def projected_obp(
    teams: DataFrame,
    projected: DataFrame,
    facts: DataFrame,
    max_days: DataFrame,
    clock: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """OBP = projected OB / (at-bats so far / p), p = max_day / (max_day + n_left).

    ``corrected`` divides by plate appearances, as the standings do; ``divisor`` holds what was used.
    """
    total = lambda stat: exact_sum(F.when(F.col("stat_name") == stat, F.col("value")))
    den = facts.filter(F.col("stat_name").isin("AB", "PA")).groupBy("team_key").agg(total("AB").alias("ab_total"), total("PA" if corrected else "AB").alias("divisor"))
    ob = projected.filter(F.col("stat_name") == "OB").select("team_key", F.col("projected").alias("projected_ob"))
    out = (
        teams.join(ob, "team_key", "left")
        .join(den, "team_key", "left")
        .join(max_days, ["league_id", "season"], "left")
        .join(clock.select("league_id", "season", "n_left"), ["league_id", "season"], "left")
    )
    p = safe_div(F.col("max_day").cast("double"), (F.col("max_day") + F.col("n_left")).cast("double"))
    return out.select(
        "league_id",
        "team_key",
        "projected_ob",
        "ab_total",
        p.alias("p"),
        safe_div(F.col("projected_ob"), safe_div(F.col("divisor"), p)).alias("obp"),
        "divisor",
    )


def projected_pitching_rates(
    end_days: DataFrame, capped: DataFrame, days: int = DEFAULT_USAGE_DAYS, corrected: bool = False
) -> DataFrame:
    """ERA and WHIP from capped projected numerators over projected innings.

    Innings are taken at day ``days`` by default, as the original does; with
    ``corrected`` they stop at the same budget day as the numerators.
    """
    parts = capped.groupBy("team_key").agg(
        F.max(F.when(F.col("stat_name") == "Runs Allowed", F.col("projected"))).alias("ra"),
        F.max(F.when(F.col("stat_name") == "WH Allowed", F.col("projected"))).alias("wha"),
    )
    at = F.col("end_day") if corrected else F.lit(float(days))
    ip = F.col("a") + at * F.col("b")
    out = end_days.join(parts, "team_key", "left")
    return out.select(
        "league_id",
        "team_key",
        ip.alias("ip"),
        F.when(ip != 0, safe_div(F.lit(9.0) * F.col("ra"), ip)).alias("era"),
        F.when(ip != 0, safe_div(F.col("wha"), ip)).alias("whip"),
    )


def projection_table(
    teams: DataFrame,
    hit_proj: DataFrame,
    capped: DataFrame,
    obp: DataFrame,
    rates: DataFrame,
    band: DataFrame,
    usage_band: DataFrame,
    categories: Sequence[Category] = DEFAULT_CATEGORIES,
) -> DataFrame:
    """One row per team and category: center, error moments, factor and direction.

    ``band`` holds the error moments of hitting stats by league, or by team where it names teams.
    """
    band_key = "team_key" if "team_key" in band.columns else "league_id"
    direction = {c.name: c.direction for c in categories}
    hit_err = band.select(band_key, "stat_name", "err_mean", "err_sd")
    pitch_err = usage_band.select("team_key", "stat_name", "err_mean", "err_sd")

    counts = (
        hit_proj.filter(F.col("stat_name").isin("R", "RBI", "SB", "TB"))
        .join(hit_err, [band_key, "stat_name"], "left")
        .select("team_key", F.col("stat_name").alias("category"), F.col("projected").alias("center"), "err_mean", "err_sd", F.lit(1.0).alias("factor"))
    )
    obp_rows = (
        obp.withColumn("stat_name", F.lit("OB"))
        .join(hit_err, [band_key, "stat_name"], "left")
        .select(
            "team_key",
            F.lit("OBP").alias("category"),
            F.col("projected_ob").alias("center"),
            "err_mean",
            "err_sd",
            safe_div(F.col("p"), F.col("divisor")).alias("factor"),
        )
    )
    pitch_counts = (
        capped.filter(F.col("stat_name").isin("W", "SV", "K"))
        .join(pitch_err, ["team_key", "stat_name"], "left")
        .select("team_key", F.col("stat_name").alias("category"), F.col("projected").alias("center"), "err_mean", "err_sd", F.lit(1.0).alias("factor"))
    )
    ip = rates.select("team_key", "ip")
    rate_rows = (
        capped.filter(F.col("stat_name").isin("Runs Allowed", "WH Allowed"))
        .join(pitch_err, ["team_key", "stat_name"], "left")
        .join(ip, "team_key", "left")
        .select(
            "team_key",
            F.when(F.col("stat_name") == "Runs Allowed", F.lit("ERA")).otherwise(F.lit("WHIP")).alias("category"),
            F.col("projected").alias("center"),
            "err_mean",
            "err_sd",
            F.when(F.col("ip") != 0, safe_div(F.when(F.col("stat_name") == "Runs Allowed", F.lit(9.0)).otherwise(F.lit(1.0)), F.col("ip"))).alias("factor"),
        )
    )
    rows = counts.unionByName(obp_rows).unionByName(pitch_counts).unionByName(rate_rows)
    dir_col = F.lit(1)
    for name, d in direction.items():
        if d != 1:
            dir_col = F.when(F.col("category") == name, F.lit(d)).otherwise(dir_col)
    return rows.join(teams.select("league_id", "team_key"), "team_key").select(
        "league_id", "team_key", "category", "center", "err_mean", "err_sd", "factor", dir_col.cast("int").alias("direction")
    )
