"""Per-series time operators: active days, running totals, rolling moments.

A series is one team's one stat in date order.  Series windows partition by
(team_key, stat_name); a team key is new every season, so a partition holds
one season of one stat, at most one row per date.  League-wide facts about
dates (which days were played) come from a small distinct-date table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.functions.exprs import FIXED_PLACES, half_even_mean, whole_units

SERIES = ("team_key", "stat_name")
LEAGUE_SEASON = ("league_id", "season")
ROLLING_WIDTHS = (7, 14, 21, 28, 35)


def active_day_index(facts: DataFrame) -> DataFrame:
    """Number the dates on which any team of the league-season had an AB fact > 0.

    One row per league-season and fact date; dates without play (breaks)
    get a null active day.  The window runs over at most one row per
    calendar day of a league-season.
    """
    days = facts.groupBy(*LEAGUE_SEASON, "date").agg(
        F.max(F.when((F.col("stat_name") == "AB") & (F.col("value") > 0), F.lit(1)).otherwise(F.lit(0))).alias("_played")
    )
    w = Window.partitionBy(*LEAGUE_SEASON, "_played").orderBy("date")
    return days.select(
        *LEAGUE_SEASON,
        "date",
        F.when(F.col("_played") == 1, F.row_number().over(w)).cast("int").alias("active_day"),
    )


def with_active_day(facts: DataFrame, played: DataFrame | None = None) -> DataFrame:
    """Add ``active_day``.  ``played`` holds the facts that tell which days were played (default: ``facts``).

    Each team gets the active days of its league-season in one row and the facts meet it by
    team, so facts that lie by team stay where they are, for this and for the windows over series.
    """
    played = facts if played is None else played
    days = active_day_index(played).filter(F.col("active_day").isNotNull())
    seasons = days.groupBy(*LEAGUE_SEASON).agg(F.map_from_entries(F.collect_list(F.struct("date", "active_day"))).alias("_days"))
    teams = played.groupBy("team_key").agg(*[F.max(c).alias(c) for c in LEAGUE_SEASON])
    of_team = teams.join(seasons, list(LEAGUE_SEASON)).select("team_key", "_days")
    return facts.join(of_team.hint("shuffle_hash"), "team_key", "left").select(
        *facts.columns, F.try_element_at("_days", F.col("date")).alias("active_day")
    )


def running_totals(facts: DataFrame) -> DataFrame:
    """Add ``running_total``: the series' sum of values on dates up to this one.

    The cumulative sum runs on scaled whole numbers, so innings add as
    written and the totals are exact.
    """
    scale = 10**FIXED_PLACES
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fixed = F.round(F.col("value") * scale).cast("long")
    return facts.withColumn("running_total", F.sum(fixed).over(w) / F.lit(float(scale)))


def rolling_stats(facts: DataFrame, widths: tuple[int, ...] = ROLLING_WIDTHS) -> DataFrame:
    """Add ``mean_k`` (3 places, half-even) and ``sd_k`` over the series' last k rows.

    Both are null until k rows exist.  The sums over k rows are running sums
    minus those k rows earlier, all in exact whole numbers, so no row is read
    again for each width.  All windows share one partitioning and order, so
    Spark sorts the series once.
    """
    order = Window.partitionBy(*SERIES).orderBy("date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unit = whole_units("value")
    exact = lambda c: c.cast("decimal(19,0)")
    totals = {"_n": F.count("value"), "_s": F.sum(unit), "_q": F.sum(exact(unit) * exact(unit))}
    sums = facts.select("*", *[F.coalesce(total.over(upto), F.lit(0)).alias(c) for c, total in totals.items()])
    earlier = sums.select("*", *[F.lag(c, k).over(order).alias(f"{c}{k}") for k in widths for c in totals])
    cols = []
    for k in widths:
        n, s, q = (F.col(c) - F.coalesce(F.col(f"{c}{k}"), F.lit(0)) for c in totals)
        cols.append(F.when(n == k, half_even_mean(s, k, 3)).alias(f"mean_{k}"))
        spread = (q * k - exact(s) * exact(s)).cast("double") / (k * (k - 1))
        cols.append(F.when(n == k, F.sqrt(spread) / 10**FIXED_PLACES).alias(f"sd_{k}"))
    return earlier.select(*facts.columns, *cols)


def gap_to_leader(totals: DataFrame) -> DataFrame:
    """Leader's running total per league-season, date and stat, and each team's gap to it.

    The window partition is one league's teams on one date for one stat.
    """
    w = Window.partitionBy(*LEAGUE_SEASON, "date", "stat_name")
    return totals.withColumn("leader_total", F.max("running_total").over(w)).withColumn(
        "gap", F.col("leader_total") - F.col("running_total")
    )


def series_points(facts: DataFrame, played: DataFrame | None = None) -> DataFrame:
    """Rows of every series on active days, with x = active day and y = running total; ``played`` as in ``with_active_day``."""
    return running_totals(with_active_day(facts, played)).filter(F.col("active_day").isNotNull())


def final_values(points: DataFrame) -> DataFrame:
    """Add each series' last active day ``max_day`` and its running total there, ``actual``."""
    w = Window.partitionBy(*SERIES)
    return points.withColumn("max_day", F.max("active_day").over(w)).withColumn(
        "actual", F.max_by("running_total", "active_day").over(w)
    )
