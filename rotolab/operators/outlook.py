"""Holding the current season against its own league and against past seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.functions.rules import Category

SERIES = ("league_id", "stat_name")


def points_in_reach(points: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Distance to the next better and next worse value in each category, and the points at stake.

    ``points`` has one row per team and category with its ``value`` and ``points``.  Passing
    all teams that share the next value, and leaving those at one's own, moves the points by
    the size of the one group and half of the rest of the other.  Null values have no neighbours.
    """
    direction = F.element_at(F.create_map(*(F.lit(x) for c in categories for x in (c.name, float(c.direction)))), F.col("category"))
    group = ("league_id", "season", "category")
    levels = points.filter(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count("*").alias("_n"))
    order = Window.partitionBy(*group).orderBy(F.col("value") * direction)
    sides = (("up", "gain", F.lead), ("down", "loss", F.lag))
    near = levels.select(*group, "value", "_n", *(f(c).over(order).alias(f"{c}_{side}") for side, _, f in sides for c in ("value", "_n")))
    cols = []
    for side, stake, _ in sides:
        other = F.col(f"value_{side}")
        cols += [other.alias(f"next_{side}"), F.abs(other - F.col("value")).alias(f"gap_{side}"), (F.col(f"_n_{side}") + (F.col("_n") - 1) / 2.0).alias(stake)]
    return points.join(near, [*group, "value"], "left").select("league_id", "team_key", "category", "value", "points", *cols)


def form_vs_history(latest: DataFrame, past: DataFrame, column: str = "mean_21") -> DataFrame:
    """Where each current rolling mean lies among all those of its league's past seasons.

    ``latest`` has one row per team and stat.  Past values are counted by value first, and the
    current ones join them with a count of zero, so one running count per league and stat
    over distinct values ranks all teams.
    """
    value = F.col(column).alias("_v")
    counts = past.filter(F.col(column).isNotNull()).groupBy(*SERIES, value).agg(F.count("*").alias("_n"))
    levels = counts.unionByName(latest.select(*SERIES, value, F.lit(0).cast("long").alias("_n"))).groupBy(*SERIES, "_v").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(*SERIES)
    upto = whole.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_past = F.sum("_n").over(whole)
    placed = levels.select(
        *SERIES, F.col("_v").alias(column), n_past.alias("n_past"), F.try_divide(F.sum(F.col("_v") * F.col("_n")).over(whole), n_past).alias("past_mean"),
        F.try_divide(100.0 * (F.sum("_n").over(upto) - F.col("_n") / 2), n_past).alias("pct_below"),
    )
    return latest.join(placed, [*SERIES, column]).select("league_id", "team_key", "stat_name", "date", column, "n_past", "past_mean", "pct_below")


def place_outcomes(history: DataFrame, final: DataFrame) -> DataFrame:
    """How seasons ended for teams that held a place with so many days left, by league size.

    ``history`` has each team's place on every date; ``final`` each team's ``place`` at the
    end and ``place_avg``, in which a shared first place is no win.
    """
    season = ("league_id", "season")
    sizes = final.groupBy(*season).agg(F.count("*").cast("int").alias("n_teams"))
    ends = history.groupBy(*season).agg(F.max("date").alias("_end"))
    teams = final.join(sizes, list(season)).join(ends, list(season)).select("team_key", "n_teams", "_end", F.col("place").alias("_final"), (F.col("place_avg") == 1.0).alias("_won"))
    cases = history.join(teams, "team_key").withColumn("days_left", F.datediff("_end", "date"))
    return cases.groupBy("n_teams", "place", "days_left").agg(
        F.count("*").alias("n"), F.avg("_final").alias("mean_final"), F.min("_final").alias("best_final"), F.max("_final").alias("worst_final"), (100.0 * F.avg(F.col("_won").cast("double"))).alias("pct_won")
    )
