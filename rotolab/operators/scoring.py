"""Rotisserie scoring: totals, category values, points and places.

The plan for any standings table is

1. one grouped aggregate of the facts to one row per team (and any extra
   keys such as a window width, a replay date or a simulated draw), holding
   the sum and the row count of every stat the rules read;
2. the category values of each team, computed column-wise on that row;
3. per category, points by rank within the league-season (plus extra keys):
   best of N gets N, ties share the mean, null rates tie below all, and a
   team with no fact of a category's numerator is not ranked there;
4. group points, total points and place, computed on the same rows.

Steps 3 and 4 take one exchange by the league-season keys and one pass over the
sorted rows, in which ``ranks`` scores many groups of teams together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotolab.functions.exprs import FIXED_PLACES, exact_sum, safe_div, whole_units
from rotolab.functions.rules import DEFAULT_CATEGORIES, GROUPS, Category, stat_key, stats_needed
from rotolab.operators import ranks

LEAGUE_SEASON = ("league_id", "season")


def team_stat_sums(facts: DataFrame, stats: Sequence[str], keys: Sequence[str] = LEAGUE_SEASON, every_team: bool = False) -> DataFrame:
    """One row per team (and ``keys``) with ``sum_<stat>`` and ``n_<stat>`` for each stat.

    Teams without any of ``stats`` are left out unless ``every_team`` is set.  Sums are exact fixed-point sums, so innings add as written (6.1 + 1.2 =
    7.3) and equal totals stay equal whatever the partitioning.
    """
    stat = F.col("stat_name")
    aggs = []
    for s in stats:
        k = stat_key(s)
        aggs.append(exact_sum(F.when(stat == s, F.col("value"))).alias(f"sum_{k}"))
        aggs.append(F.count(F.when(stat == s, F.lit(1))).alias(f"n_{k}"))
    rows = facts if every_team else facts.filter(stat.isin(*stats))
    return rows.groupBy(*keys, "team_key").agg(*aggs)


def category_values(sums: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> DataFrame:
    """Add ``v_<cat>`` (unrounded value) and ``ranked_<cat>`` for each category."""
    cols = []
    for c in categories:
        num = F.col(f"sum_{stat_key(c.numerator)}")
        if c.is_rate:
            # Whole numbers on both sides: equal ratios give equal quotients, so their tie holds.
            value = safe_div(whole_units(num) * F.lit(c.scale), whole_units(f"sum_{stat_key(c.denominator)}"))
        else:
            value = num
        cols.append(value.cast("double").alias(f"v_{c.key}"))
        cols.append((F.col(f"n_{stat_key(c.numerator)}") > 0).alias(f"ranked_{c.key}"))
    return sums.select("*", *cols)


def category_rows(values: DataFrame, categories: Sequence[Category], keep: Sequence[str]) -> DataFrame:
    """One row per team and category in which it is ranked: ``keep``, category, value and ``k``, which grows with merit."""
    items = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("category"),
                F.col(f"v_{c.key}").cast("double").alias("value"),
                # Ranked teams with a null rate tie at minus infinity, below
                # every real value.
                F.coalesce(F.col(f"v_{c.key}") * F.lit(float(c.direction)), F.lit(float("-inf"))).alias("k"),
                F.coalesce(F.col(f"ranked_{c.key}"), F.lit(False)).alias("ranked"),
            )
            for c in categories
        ]
    )
    return values.select(*keep, F.inline(items)).filter(F.col("ranked"))


def team_rows(points: DataFrame, categories: Sequence[Category], keep: Sequence[str]) -> DataFrame:
    """Category rows with ``points`` and ``n_ranked`` back to one row per team, with group points and total points."""
    aggs = []
    for c in categories:
        hit = F.col("category") == c.name
        aggs += [
            F.max(F.when(hit, F.col("points"))).cast("double").alias(f"p_{c.key}"),
            F.max(F.when(hit, F.col("value"))).alias(f"v_{c.key}"),
            F.coalesce(F.max(F.when(hit, F.lit(True))), F.lit(False)).alias(f"ranked_{c.key}"),
            F.max(F.when(hit, F.col("n_ranked"))).alias(f"n_ranked_{c.key}"),
        ]
    df = points.groupBy(*keep).agg(*aggs)
    for g in GROUPS:
        members = [c for c in categories if c.group == g]
        total = sum((F.coalesce(F.col(f"p_{c.key}"), F.lit(0.0)) for c in members), F.lit(0.0))
        df = df.withColumn(f"{g}_points", total)
    return df.withColumn("points", sum((F.col(f"{g}_points") for g in GROUPS), F.lit(0.0)))


def score(
    values: DataFrame,
    categories: Sequence[Category] = DEFAULT_CATEGORIES,
    keys: Sequence[str] = LEAGUE_SEASON,
    carry: Sequence[str] = (),
    cluster: bool = True,
    details: bool = True,
) -> DataFrame:
    """Add ``p_<cat>`` points, ``n_ranked_<cat>``, group points, ``points`` and places.

    ``values`` has one row per team and ``keys`` with ``v_<cat>`` and
    ``ranked_<cat>`` columns; ``carry`` names further columns that are
    constant per team and keys and are kept.  Places: ``place`` is 1 + the number of teams with
    more points; ``place_avg`` lets tied teams share the mean place.  Teams
    ranked in no category are dropped.  Without ``details`` the values, the ranked flags
    and the numbers of ranked teams are left out.

    With ``cluster`` the per-team rows are hash-partitioned and sorted by ``keys``
    first.  Callers whose rows already have the teams of each group side by side pass False.
    """
    if cluster:
        values = values.repartition(*keys).sortWithinPartitions(*keys)
    teams = (*keys, "team_key", *carry)
    ranked = {c.key: F.coalesce(F.col(f"ranked_{c.key}"), F.lit(False)) for c in categories}
    value = {c.key: F.when(ranked[c.key], F.col(f"v_{c.key}").cast("double")) for c in categories}
    # Ranked teams with a null rate tie at minus infinity, below every real value.
    merit = [F.when(ranked[c.key], F.coalesce(value[c.key] * float(c.direction), F.lit(float("-inf")))).alias(f"k_{c.key}") for c in categories]
    shown = [x for c in categories for x in (value[c.key].alias(f"v_{c.key}"), ranked[c.key].alias(f"ranked_{c.key}"))] if details else []
    rows = values.select(*teams, *shown, *merit)
    kept = rows.columns[: -len(merit)]
    added = {f"p_{c.key}": "double" for c in categories} | {f"n_ranked_{c.key}": "long" for c in categories}
    added |= {f"{g}_points": "double" for g in GROUPS} | {"points": "double", "place": "integer", "place_avg": "double"}
    members = [[i for i, c in enumerate(categories) if c.group == g] for g in GROUPS]
    schema = T.StructType([rows.schema[c] for c in kept])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    scored = rows.mapInArrow(ranks.scorer(keys, rows.columns[-len(merit) :], members, kept, list(added)), schema)
    each = ("p", "v", "ranked", "n_ranked") if details else ("p",)
    return scored.select(*teams, *[f"{x}_{c.key}" for c in categories for x in each], *list(added)[2 * len(categories) :])


def standings(
    facts: DataFrame,
    categories: Sequence[Category] = DEFAULT_CATEGORIES,
    keys: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Facts to one scored row per team: the shared core of every standings table."""
    sums = team_stat_sums(facts, stats_needed(tuple(categories)), keys)
    return score(category_values(sums, categories), categories, keys)


def hitting_rates(facts: DataFrame) -> DataFrame:
    """Season-to-date hitting values per team; OBP from summed OB and PA."""
    stats = ("R", "RBI", "SB", "TB", "OB", "PA")
    out = team_stat_sums(facts.filter(F.col("hit_pitch") == "hit"), stats, every_team=True)

    def count_col(s: str) -> Column:
        return F.when(F.col(f"n_{stat_key(s)}") > 0, F.col(f"sum_{stat_key(s)}"))

    return out.select(
        *LEAGUE_SEASON,
        "team_key",
        count_col("R").alias("r"),
        count_col("RBI").alias("rbi"),
        count_col("SB").alias("sb"),
        count_col("TB").alias("tb"),
        F.when(F.col("n_pa") > 0, safe_div(F.col("sum_ob"), F.col("sum_pa"))).alias("obp"),
    )


def pitching_rates(facts: DataFrame) -> DataFrame:
    """Season-to-date pitching values per team; ERA and WHIP from summed parts."""
    stats = ("W", "SV", "K", "IP", "Runs Allowed", "WH Allowed")
    out = team_stat_sums(facts.filter(F.col("hit_pitch") == "pitch"), stats, every_team=True)

    def count_col(s: str) -> Column:
        return F.when(F.col(f"n_{stat_key(s)}") > 0, F.col(f"sum_{stat_key(s)}"))

    ip = count_col("IP")
    return out.select(
        *LEAGUE_SEASON,
        "team_key",
        count_col("W").alias("w"),
        count_col("SV").alias("sv"),
        count_col("K").alias("k"),
        ip.alias("ip"),
        safe_div(F.lit(9.0) * F.col("sum_runs_allowed"), ip).alias("era"),
        safe_div(F.col("sum_wh_allowed"), ip).alias("whip"),
    )


def stat_totals(facts: DataFrame) -> DataFrame:
    """Sum and row count of every stat for every team (innings as written)."""
    return facts.groupBy(*LEAGUE_SEASON, "team_key", "stat_name").agg(
        exact_sum("value").alias("total"), F.count(F.lit(1)).alias("n")
    )


def category_points_long(scored: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES, keys: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """One row per team and category in which it is ranked."""
    items = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("category"),
                F.col(f"v_{c.key}").alias("value"),
                F.col(f"p_{c.key}").alias("points"),
                F.col(f"n_ranked_{c.key}").cast("long").alias("n_ranked"),
            )
            for c in categories
        ]
    )
    return scored.select(*keys, "team_key", F.inline(items)).filter(F.col("points").isNotNull())


def owner_label(short_name: Column, manager: Column, team_key: Column) -> Column:
    """Short owner label: short name if set, else the manager's first word in lower case, else the team key."""
    first = F.lower(F.split(F.trim(manager), " ").getItem(0))
    return (
        F.when(short_name.isNotNull() & (F.trim(short_name) != ""), short_name)
        .when(manager.isNotNull() & (first != ""), first)
        .otherwise(team_key)
    )


def owner_directory(owners: DataFrame) -> DataFrame:
    return owners.select(
        "team_key",
        "league_id",
        "season",
        "manager",
        "name",
        owner_label(F.col("short_name"), F.col("manager"), F.col("team_key")).alias("owner"),
    )


def display_value(c: Category, value: Column) -> Column:
    """A category value as tables show it: rates rounded half-even to their digits."""
    return F.bround(value, c.digits) if c.is_rate else value


def daily_sums(facts: DataFrame, stats: Sequence[str], keys: Sequence[str] = (*LEAGUE_SEASON, "team_key", "date")) -> DataFrame:
    """Sum in whole units (``d_sum_<stat>``) and row count (``d_n_<stat>``) of each stat per team and date."""
    stat = F.col("stat_name")
    aggs = []
    for s in stats:
        k = stat_key(s)
        aggs.append(F.sum(F.when(stat == s, whole_units("value"))).alias(f"d_sum_{k}"))
        aggs.append(F.count(F.when(stat == s, F.lit(1))).alias(f"d_n_{k}"))
    return facts.filter(stat.isin(*stats)).groupBy(*keys).agg(*aggs)


def sums_over(stats: Sequence[str], window: WindowSpec) -> list[Column]:
    """``sum_<stat>`` and ``n_<stat>`` of the daily sums within ``window``."""
    cols = []
    for s in stats:
        k = stat_key(s)
        cols.append((F.sum(F.coalesce(F.col(f"d_sum_{k}"), F.lit(0))).over(window) / F.lit(float(10**FIXED_PLACES))).alias(f"sum_{k}"))
        cols.append(F.sum(F.coalesce(F.col(f"d_n_{k}"), F.lit(0))).over(window).alias(f"n_{k}"))
    return cols


def league_date_lists(facts: DataFrame) -> DataFrame:
    """Each league-season's fact dates in one short array, ``dates``."""
    return facts.select(*LEAGUE_SEASON, "date").distinct().groupBy(*LEAGUE_SEASON).agg(F.array_sort(F.collect_list("date")).alias("dates"))


def team_days(facts: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Daily sums of every team on each fact date of its league-season from its own first; null where it has none."""
    teams = facts.groupBy(*LEAGUE_SEASON, "team_key").agg(F.min("date").alias("_first"))
    grid = teams.join(league_date_lists(facts), list(LEAGUE_SEASON)).select(
        *LEAGUE_SEASON, "team_key", F.explode(F.filter("dates", lambda d: d >= F.col("_first"))).alias("date")
    )
    return grid.join(daily_sums(facts, stats), [*LEAGUE_SEASON, "team_key", "date"], "left")


def _replayed(sums: DataFrame, categories: Sequence[Category], keys: Sequence[str]) -> DataFrame:
    scored = score(category_values(sums, categories), categories, keys, details=False)
    return scored.select(*keys, "team_key", "points", F.col("place").cast("int").alias("place"))


def replay_standings(facts: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> DataFrame:
    """Each team's standings as of every fact date of its league-season.

    A team that has no fact on a date keeps its totals so far: the grid of
    teams and dates comes from each league-season's short list of dates,
    daily sums are carried forward by a cumulative window per team, and
    every date is then scored like ordinary standings.
    """
    stats = stats_needed(tuple(categories))
    so_far = Window.partitionBy(*LEAGUE_SEASON, "team_key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = team_days(facts, stats).select(*LEAGUE_SEASON, "team_key", "date", *sums_over(stats, so_far))
    return _replayed(sums, categories, (*LEAGUE_SEASON, "date"))


def replay_trailing(facts: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES, widths: Sequence[int] = (7, 30)) -> DataFrame:
    """Standings over the last ``window_days`` calendar days, as of every fact date, for each of ``widths``.

    The windows of one team are sums over ranges of its own daily rows, at
    most one per day, so no fact is repeated per date it counts for.
    """
    stats = stats_needed(tuple(categories))
    team = Window.partitionBy(*LEAGUE_SEASON, "team_key").orderBy(F.unix_date("date").cast("long"))
    windows = [F.struct(F.lit(int(w)).alias("window_days"), *sums_over(stats, team.rangeBetween(1 - w, 0))).alias(f"last_{w}") for w in widths]
    days = team_days(facts, stats).select(*LEAGUE_SEASON, "team_key", "date", *windows)
    sums = days.select(*LEAGUE_SEASON, "team_key", "date", F.inline(F.array(*[f"last_{w}" for w in widths])))
    return _replayed(sums, categories, ("window_days", *LEAGUE_SEASON, "date"))


def replay_changes(changes: DataFrame, dates: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> DataFrame:
    """Standings on every date from dated changes of the teams' sums.

    ``changes`` has ``d_sum_<stat>`` and ``d_n_<stat>`` per league-season,
    team and ``date``, the day from which they count; ``dates`` lists the
    dates to score per league-season, as ``league_date_lists`` does.
    """
    stats = stats_needed(tuple(categories))
    teams = changes.select(*LEAGUE_SEASON, "team_key").distinct()
    asked = teams.join(dates, list(LEAGUE_SEASON)).select(*LEAGUE_SEASON, "team_key", F.explode("dates").alias("date"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy(*LEAGUE_SEASON, "team_key").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = changes.unionByName(asked, allowMissingColumns=True)
    sums = both.select(*LEAGUE_SEASON, "team_key", "date", "asked", *sums_over(stats, so_far)).filter("asked").drop("asked")
    return _replayed(sums, categories, (*LEAGUE_SEASON, "date"))


def corrected_rules(facts: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES) -> tuple[DataFrame, tuple[Category, ...]]:
    """Facts and rules that score innings in outs and count the at-bats of days without a time on base.

    Innings as written (6.1 is six and a third) become outs, and rates per
    inning are scaled by three.  A team-day with an on-base rate of 0 has
    its at-bats as plate appearances, which the rate alone cannot tell.
    """
    stat, value = F.col("stat_name"), F.col("value")
    day = Window.partitionBy("team_key", "date")
    blank = F.max(F.when(stat == "OBP", value == 0)).over(day)
    at_bats = F.coalesce(F.max(F.when(stat == "AB", value)).over(day), F.lit(0.0))
    outs = F.round(F.floor(value) * 3 + (value - F.floor(value)) * 10)
    days = facts.withColumns({"_blank": blank, "_ab": at_bats})
    fixed = F.when(stat == "IP", outs).when((stat == "PA") & F.col("_blank"), F.col("_ab")).otherwise(value)
    rules = tuple(replace(c, scale=c.scale * 3) if c.denominator == "IP" else c for c in categories)
    return days.withColumn("value", fixed).drop("_blank", "_ab"), rules
