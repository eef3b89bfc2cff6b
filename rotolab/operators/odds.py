"""Finishing odds from simulated seasons.

Each team's projection table rows are pivoted to one row per team, then
expanded into ``n`` simulated seasons: value = (center + e) * factor with e
drawn from Normal(err_mean, err_sd).  Draws are keyed hashes of (seed,
team, category, sim), so they do not depend on partitioning and a recomputed
task reproduces them.  Every simulated season is then scored like real
standings, with (league_id, sim) as the group.  A league's teams are dealt to tasks
together, so the draws are scored as they are made and never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotolab.functions.exprs import keyed_normal
from rotolab.functions.rules import DEFAULT_CATEGORIES, Category
from rotolab.operators.scoring import score

DEFAULT_DRAWS = 10000
DEFAULT_SEED = 42
TASK_ROWS = 100_000  # teams times draws that are dealt to a task together
LEAGUE = ("league_id",)


def spread_draws(df: DataFrame, n: Column, group: Sequence[str], block: int | None = None) -> DataFrame:
    """Expand each row into draws ``sim`` = 1..n; all rows of a group and draw are neighbours.

    Draws are dealt to tasks in blocks of ``block`` (default: about ``TASK_ROWS`` rows);
    ``block`` = (sim - 1) div ``block`` is added as a column.  The shuffle
    moves one row per group and block, which holds the rows of the group, and uses an
    explicit partition count (the session's shuffle partitions), which
    adaptive execution keeps, so a small input still spreads its draws over
    the cluster.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*group, F.struct(*[c for c in df.columns if c not in group], n.cast("int").alias("_n")).alias("_row"))
    groups = rows.groupBy(*group).agg(F.collect_list("_row").alias("_rows"), F.max("_row._n").alias("_last"))
    size = F.lit(block) if block else F.greatest(F.lit(1), F.floor(TASK_ROWS / F.size("_rows"))).cast("int")
    blocks = groups.withColumn("_size", size).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_last") - 1) / F.col("_size")).cast("int"))).alias("block")
    )
    first = F.col("block") * F.col("_size") + 1
    last = F.least((F.col("block") + 1) * F.col("_size"), F.col("_last"))
    sims = blocks.repartition(parts, *group, "block").select(*group, "block", "_rows", F.explode(F.sequence(first, last)).alias("sim"))
    return sims.select(*group, "block", "sim", F.inline("_rows")).filter(F.col("sim") <= F.col("_n")).select(*df.columns, "block", "sim")


def team_projections(proj: DataFrame, draws: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES, group: Sequence[str] = LEAGUE) -> DataFrame:
    """One row per team with the draw count and each category's parameters as a struct."""
    cols = []
    for c in categories:
        hit = F.col("category") == c.name
        cols.append(
            F.max(
                F.when(hit, F.struct("center", "err_mean", "err_sd", "factor"))
            ).alias(f"proj_{c.key}")
        )
    wide = proj.groupBy(*group, "team_key").agg(*cols)
    return wide.join(draws, list(group), "left").withColumn("n", F.coalesce(F.col("n"), F.lit(DEFAULT_DRAWS)))


def simulate(
    proj: DataFrame,
    draws: DataFrame,
    seed: int = DEFAULT_SEED,
    categories: Sequence[Category] = DEFAULT_CATEGORIES,
    group: Sequence[str] = LEAGUE,
) -> DataFrame:
    """One row per team and sim with ``v_<cat>`` draws and ``ranked_<cat>`` flags.

    Teams of one ``group`` play each other: a league's current season, or with the season
    as a further key any number of its seasons at once.
    ``draws`` maps the group to the number of simulated seasons ``n``.
    A category the team has no projection row for is unranked; null
    moments give a null value, which ranks lowest.
    """
    wide = team_projections(proj, draws, categories, group)
    # The text keys of a team and category are hashed once per team; each
    # draw then hashes only that number and the sim.
    keys = [F.xxhash64(F.lit(seed), F.col("team_key"), F.lit(c.name)).alias(f"_key_{c.key}") for c in categories]
    sims = spread_draws(wide.select("*", *keys), F.col("n"), group)
    cols = []
    for c in categories:
        p = F.col(f"proj_{c.key}")
        z = keyed_normal(seed, f"_key_{c.key}", "sim")
        value = (p["center"] + p["err_mean"] + p["err_sd"] * z) * p["factor"]
        cols.append(value.alias(f"v_{c.key}"))
        cols.append(p.isNotNull().alias(f"ranked_{c.key}"))
    return sims.select(*group, "block", "team_key", "sim", "n", *cols)


def scenario_draws(sims: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> DataFrame:
    items = F.array(
        *[
            F.struct(F.lit(c.name).alias("category"), F.col(f"v_{c.key}").alias("final_value"), F.col(f"ranked_{c.key}").alias("_has"))
            for c in categories
        ]
    )
    return (
        sims.select("team_key", "sim", F.inline(items))
        .filter(F.col("_has"))
        .select("team_key", "category", "sim", "final_value")
    )


def scenario_standings(sims: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES, group: Sequence[str] = LEAGUE) -> DataFrame:
    """Scored simulated seasons: points per category, total and average-tie place per team and sim."""
    return score(sims, categories, (*group, "sim"), carry=("n",), cluster="block" not in sims.columns, details=False)


def finishing_odds(scored: DataFrame, group: Sequence[str] = LEAGUE) -> DataFrame:
    """Wins (first place alone), their share in percent and the mean place of each team, in one pass over the draws."""
    wins = F.count_if(F.col("place_avg") == 1.0)
    return scored.groupBy(*group, "team_key").agg(
        wins.alias("wins"), (wins * 100.0 / F.max("n")).alias("pct_win"), F.avg("place_avg").alias("avg_place")
    )


def win_odds(scored: DataFrame) -> DataFrame:
    return finishing_odds(scored).drop("avg_place")


def expected_finish(scored: DataFrame) -> DataFrame:
    return finishing_odds(scored).select("league_id", "team_key", "avg_place")


def points_distribution(scored: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c.name).alias("category"), F.col(f"p_{c.key}").alias("points")) for c in categories])
    long = scored.select("team_key", "n", F.inline(items)).filter(F.col("points").isNotNull())
    return long.groupBy("team_key", "category", "points").agg(
        F.count(F.lit(1)).alias("n_draws"), (F.count(F.lit(1)) / F.max("n")).alias("share")
    )
