"""Slicing facts by period: trailing calendar windows, past dates, season clock.

Per-league-season date facts (the latest date, the ranking of observed
dates) are computed on the small table of distinct dates per league-season
and joined back, never as windows over all facts of a league.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAGUE_SEASON = ("league_id", "season")


def league_dates(facts: DataFrame) -> DataFrame:
    """Distinct fact dates per league-season (at most one row per calendar day)."""
    return facts.select(*LEAGUE_SEASON, "date").distinct()


def _dates_back(facts: DataFrame) -> DataFrame:
    """(league_id, season, date, back): each fact date and its distance in days from the league-season's latest date.

    Facts join this small table on (league_id, season, date), so the rows
    of the largest league spread over its dates rather than meeting in one
    task as a join on the league-season alone would make them.
    """
    d = league_dates(facts)
    last = d.groupBy(*LEAGUE_SEASON).agg(F.max("date").alias("_last"))
    return d.join(last, list(LEAGUE_SEASON)).select(*LEAGUE_SEASON, "date", F.datediff("_last", "date").alias("back"))


def trailing_window(facts: DataFrame, days: int = 7) -> DataFrame:
    """Facts from the last ``days`` calendar days of each league-season, ending at its latest date."""
    keep = _dates_back(facts).filter(F.col("back").between(0, days - 1)).drop("back")
    return facts.join(keep, [*LEAGUE_SEASON, "date"], "left_semi")


def trailing_windows(facts: DataFrame, widths: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Facts of several trailing windows at once, tagged with ``window_days``.

    Each fact is repeated once per width it falls in, so one aggregate can
    score every window; no union of separate plans is needed.
    """
    w = F.explode(F.array(*[F.lit(int(x)) for x in widths])).alias("window_days")
    tags = (
        _dates_back(facts)
        .select("*", w)
        .filter(F.col("back").between(0, F.col("window_days") - 1))
        .drop("back")
    )
    return facts.join(tags, [*LEAGUE_SEASON, "date"])


def dates_before_last(facts: DataFrame, dates_back: int = 7) -> DataFrame:
    """Per league-season, the observed dates older than the last ``dates_back`` ones."""
    d = league_dates(facts)
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("date").desc())
    return d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") > dates_back).drop("_r")


def as_of_dates_back(facts: DataFrame, dates_back: int = 7) -> DataFrame:
    """Facts before the last ``dates_back`` observed dates of each league-season."""
    keep = dates_before_last(facts, dates_back)
    return facts.join(keep, [*LEAGUE_SEASON, "date"], "left_semi")


def as_of_date(facts: DataFrame, date: dt.date | str) -> DataFrame:
    """Facts dated on or before ``date``."""
    return facts.filter(F.col("date") <= F.lit(date).cast("date"))


def season_clock(facts: DataFrame, league_seasons: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Dates played, latest date, season end and days left per league-season.

    ``today`` defaults to the day after each league-season's latest fact date.
    """
    clock = facts.groupBy(*LEAGUE_SEASON).agg(
        F.countDistinct("date").cast("int").alias("n_days"), F.max("date").alias("last_date")
    )
    ends = league_seasons.select(*LEAGUE_SEASON, "season_end")
    today_col = F.date_add("last_date", 1) if today is None else F.lit(today).cast("date")
    return clock.join(ends, list(LEAGUE_SEASON), "left").select(
        *LEAGUE_SEASON,
        "n_days",
        "last_date",
        "season_end",
        F.datediff("season_end", today_col).alias("n_left"),
    )
