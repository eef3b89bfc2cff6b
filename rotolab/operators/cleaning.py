"""The cleaning job: raw feed text to numeric long facts.

From the latest delivery of every team, date and stat it

* splits the hits/at-bats fraction into H and AB rows and a batting average,
* recovers daily runs allowed and walks-plus-hits allowed from rounded ERA,
  WHIP and innings,
* recovers times on base and plate appearances from the rounded on-base
  rate, the day's hits and at-bats,
* tags every stat as hitting or pitching and adds season calendar columns.

Derived values of a team-day only need the other stats of the same team and
date, so the feed is hash-partitioned once by team and each team-day becomes one
row.  The latest delivery pick and the team-day lookups sort only those rows, and
the expansion into facts and any window over a team's series need no further shuffle.  The only other exchange is the small
per-league-season date range for the calendar columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotolab.operators.feed import (
    FEED_STATS,
    FRACTION_STAT,
    INNINGS_STAT,
    parse_values,
)

FACT_COLUMNS = (
    "league_id",
    "season",
    "team_key",
    "date",
    "stat_id",
    "stat_name",
    "value",
    "manager",
    "team_name",
    "hit_pitch",
    "start_date",
    "end_date",
    "day_of_season",
    "days_till_end",
)

# Fact columns before the calendar columns are added.
BASE_COLUMNS = FACT_COLUMNS[:10]

# On-base pairs are searched among whole numbers 1..60 of times on base and
# plate appearances, as the daily feed never exceeds that.
MAX_DENOMINATOR = 60


def ratio_candidates(spark: SparkSession, max_den: int = MAX_DENOMINATOR) -> DataFrame:
    """All (ob, pa) pairs with 1 <= ob, pa <= max_den keyed by round(ob / pa, 3) in thousandths.

    The rounding is half to even, done in whole numbers so that ties such as
    5/16 = 0.3125 round exactly.  Pairs are grouped per key into an array
    sorted by pa, then ob; the table has at most 1001 rows, a size fixed by
    ``max_den`` and independent of the data, so it is broadcast.
    """
    n = F.col("ob") * 1000
    q = F.floor(n / F.col("pa")).cast("long")
    r = n - q * F.col("pa")
    key = (
        F.when(r * 2 > F.col("pa"), q + 1)
        .when(r * 2 == F.col("pa"), q + F.pmod(q, F.lit(2)))
        .otherwise(q)
    )
    grid = spark.range(1, max_den + 1).select(
        F.col("id").alias("pa"), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(max_den).cast("long"))).alias("ob")
    )
    return grid.groupBy(key.alias("obp_key")).agg(
        F.array_sort(F.collect_list(F.struct("pa", "ob"))).alias("candidates")
    )


def obp_key(text: Column) -> Column:
    """The on-base text in exact thousandths, or null if it has finer digits."""
    milli = text.try_cast("decimal(20,6)") * 1000
    return F.when(milli == F.floor(milli), milli.cast("long"))


def ob_pa(obp: Column, candidates: Column, h: Column, ab: Column) -> Column:
    """struct(pa, ob): OBP 0 gives (0, 0); else the smallest pa with ob >= h and pa >= ab."""
    pick = F.get(F.filter(candidates, lambda c: (c["ob"] >= h) & (c["pa"] >= ab)), 0)
    zero = F.struct(F.lit(0).cast("long").alias("pa"), F.lit(0).cast("long").alias("ob"))
    return F.when(obp == 0, zero).otherwise(pick)


# Every stat of the clean facts, with the feed stat whose delivery it comes from.
FACT_STATS = {
    **{s: s for s in FEED_STATS},
    "H": FRACTION_STAT,
    "AB": FRACTION_STAT,
    "OB": "OBP",
    "PA": "OBP",
    "Runs Allowed": "ERA",
    "WH Allowed": "WHIP",
}

DAY_KEYS = ("league_id", "season", "team_key", "date", "manager", "team_name")

# The numbers parsed from a feed row, and the stats that have them.
NUMBERS = {
    "stat_id": FEED_STATS,
    "num": tuple(s for s in FEED_STATS if s != FRACTION_STAT),
    "whole": (FRACTION_STAT, "OBP"),
    "ab": (FRACTION_STAT,),
    "ip_decimal": (INNINGS_STAT,),
}

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and PyArrow, not this package


def value_column(stat: str) -> str:
    """The column of a stat's value in ``team_days``."""
    return "v_" + stat.lower().replace(" ", "_")


def id_column(stat: str) -> str:
    """The column of a feed stat's provider id in ``team_days``."""
    return "id_" + stat.lower()


def _delivery_type(rows: DataFrame) -> T.StructType:
    """Columns of ``beside``: the keys, which stats came, and each stat's numbers."""
    numbers = [(f"{c}_{s}", rows.schema[c].dataType) for c, stats in NUMBERS.items() for s in stats]
    return T.StructType([*(rows.schema[k] for k in (*DAY_KEYS, "fetched_at")), T.StructField("has", T.IntegerType()), *(T.StructField(*n) for n in numbers)])


def beside(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one delivery as one row, with the numbers of its stats side by side.

    A delivery whose rows lie apart keeps several rows, and so does one that names a stat twice.
    """
    n_stats, keys = len(FEED_STATS), (*DAY_KEYS, "fetched_at")
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, bool)
        new[1:] = False
        parts = lambda c: [c.is_valid(), *c.flatten()] if pa.types.is_struct(c.type) else [c]
        for column in (part for k in keys for part in parts(batch.column(k))):
            if pa.types.is_null(column.type):  # a column without any value
                continue
            here, last = column[1:], column[:-1]
            alike = pc.fill_null(pc.equal(here, last), False).to_numpy(zero_copy_only=False)
            if column.null_count:
                alike = alike | pc.and_(here.is_null(), last.is_null()).to_numpy(zero_copy_only=False)
            new[1:] |= ~alike
        stat = batch.column("stat").to_numpy()
        place = (np.cumsum(new) - 1) * n_stats + stat
        if np.bincount(place).max() > 1:
            again = np.ones(batch.num_rows, bool)
            again[np.unique(place, return_index=True)[1]] = False
            new |= again
            place = (np.cumsum(new) - 1) * n_stats + stat
        first = np.flatnonzero(new)
        came = np.zeros(len(first) * n_stats, np.int32)
        came[place] = 1 << stat
        out = [batch.column(k).take(pa.array(first)) for k in keys]
        out.append(pa.array(came.reshape(-1, n_stats).sum(axis=1, dtype=np.int32)))
        names = [*keys, "has"]
        for c, stats in NUMBERS.items():
            column = batch.column(c)
            known = column.is_valid().to_numpy(zero_copy_only=False)
            found = column.drop_null().to_numpy()
            values, missing = np.zeros(len(came), found.dtype), np.ones(len(came), bool)
            values[place[known]], missing[place[known]] = found, False
            for s in stats:
                i = FEED_STATS.index(s)
                out.append(pa.array(values[i::n_stats], mask=missing[i::n_stats]))
                names.append(f"{c}_{s}")
        yield pa.RecordBatch.from_arrays(out, names)


def deliveries(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per team, date and time of delivery: the parsed values of its stats side by side, and which came.

    The dozen stats of a delivery are put into one row where they are read, as providers send
    them together; only such rows are dealt to tasks by team, and what lay apart meets there in
    a hash aggregate.  ``has`` has the bit of every stat delivered, readable or not.
    """
    stat = F.col("stat_name")
    parsed = parse_values(feed.filter(stat.isin(*FEED_STATS)))
    on_base = F.when(F.col("ok") & (stat == "OBP"), obp_key(F.col("text")))
    rows = parsed.select(
        F.coalesce(*[F.when(stat == s, F.lit(i)) for i, s in enumerate(FEED_STATS)]).alias("stat"),
        "stat_id",
        "num",
        F.coalesce("h", on_base).alias("whole"),
        "ab",
        "ip_decimal",
        F.coalesce("fetched_at", F.timestamp_seconds(F.lit(0))).alias("fetched_at"),
        *DAY_KEYS,
    )
    together = rows.mapInArrow(beside, _delivery_type(rows))
    dealt = together.repartition(tasks, "team_key") if tasks else together.repartition("team_key")
    return dealt.groupBy(*DAY_KEYS, "fetched_at").agg(
        F.bit_or("has").alias("has"),
        *[F.max(f"stat_id_{s}").alias(id_column(s)) for s in FEED_STATS],
        *[F.max(f"num_{s}").alias(f"num_{s}") for s in FEED_STATS if s != FRACTION_STAT],
        F.max(f"whole_{FRACTION_STAT}").alias("h"),
        F.max(f"ab_{FRACTION_STAT}").alias("ab"),
        F.max("whole_OBP").alias("obp_key"),
        F.max(f"ip_decimal_{INNINGS_STAT}").alias("ip_decimal"),
    )


def team_days(feed: DataFrame, max_den: int = MAX_DENOMINATOR, tasks: int | None = None) -> DataFrame:
    """Raw feed to one row per team and date with all its clean values (one shuffle); rows stay partitioned by team.

    Each stat's value is that of its latest delivery, and derived values come with the stat they
    are derived from.  Where the latest deliveries of a date came at several times, each has a row
    with its own manager and team name, and a stat has its value in one of them.
    """
    team_day = Window.partitionBy("team_key", "date")
    came = {s: F.when(F.col("has").bitwiseAND(1 << i) != 0, F.col("fetched_at")) for i, s in enumerate(FEED_STATS)}
    latest = {"ip": (INNINGS_STAT, "ip_decimal"), "era": ("ERA", "num_ERA"), "whip": ("WHIP", "num_WHIP"), "h": (FRACTION_STAT, "h"), "ab": (FRACTION_STAT, "ab")}
    days = (
        deliveries(feed, tasks)
        .select(
            "*",
            *[F.max(at).over(team_day).alias(f"last_{s}") for s, at in came.items()],
            *[F.max_by(c, came[s]).over(team_day).alias(f"td_{name}") for name, (s, c) in latest.items()],
        )
        .join(F.broadcast(ratio_candidates(feed.sparkSession, max_den)), "obp_key", "left")
        .withColumn("_obpa", ob_pa(F.col("num_OBP"), F.col("candidates"), F.col("td_h"), F.col("td_ab")))
    )
    ip_ok = F.col("td_ip") > 0
    values = {s: F.col(f"num_{s}") for s in FEED_STATS if s != FRACTION_STAT} | {
        "H": F.col("h"),
        "AB": F.col("ab"),
        FRACTION_STAT: F.when(F.col("ab") > 0, F.bround(F.col("h") / F.col("ab"), 5)),
        "OB": F.when(F.col("num_OBP").isNotNull(), F.col("_obpa.ob")),
        "PA": F.when(F.col("num_OBP").isNotNull(), F.col("_obpa.pa")),
        "Runs Allowed": F.when(ip_ok & F.col("td_whip").isNotNull(), F.bround(F.col("num_ERA") / 9.0 * F.col("td_ip"), 0)),
        "WH Allowed": F.when(ip_ok & F.col("td_era").isNotNull(), F.bround(F.col("num_WHIP") * F.col("td_ip"), 0)),
    }
    current = lambda s: came[s] == F.col(f"last_{s}")
    clean = [F.when(current(source), values[s].cast("double")).alias(value_column(s)) for s, source in FACT_STATS.items()]
    return days.select(*DAY_KEYS, *clean, *map(id_column, FEED_STATS)).filter(
        F.coalesce(*map(value_column, FACT_STATS)).isNotNull()
    )


def day_facts(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """The values of ``team_days`` as long facts, one row per team, date and stat, without the calendar columns.

    Derived stats have no provider id.  The stat groups are looked up once for the few stats there are.
    """
    items = [
        F.struct(
            F.lit(s).alias("stat_name"),
            (F.col(id_column(s)) if s in FEED_STATS else F.lit(None)).cast("int").alias("stat_id"),
            F.col(value_column(s)).alias("value"),
        )
        for s in FACT_STATS
    ]
    groups: dict[str, list[str]] = {}
    for name, group in catalog.filter(F.col("stat_name").isin(*FACT_STATS)).select("stat_name", "hit_pitch").dropDuplicates(["stat_name"]).collect():
        groups.setdefault(group, []).append(name)
    tag = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("stat_name").isin(*names), F.lit(g)) for g, names in groups.items()])
    return days.select(*DAY_KEYS, F.inline(F.array(*items))).filter(F.col("value").isNotNull()).withColumn("hit_pitch", tag).select(*BASE_COLUMNS)


def season_bounds(facts: DataFrame) -> DataFrame:
    """First and last fact date and the number of distinct dates per league-season."""
    return facts.groupBy("league_id", "season").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.countDistinct("date").cast("int").alias("n_days"),
    )


def add_calendar(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Add start_date, end_date, day_of_season (0-based) and days_till_end.

    ``dates`` is any table with the dates of the facts by league-season (default: the facts).

    The date range is a grouped aggregate with one row per league-season, which
    stands for tens of thousands of facts.  It is broadcast, so the facts stay
    where they are and no task gets all facts of the largest league.
    """
    bounds = (facts if dates is None else dates).groupBy("league_id", "season").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )
    return facts.join(F.broadcast(bounds), ["league_id", "season"], "left").select(
        *facts.columns,
        "start_date",
        "end_date",
        F.datediff("date", "start_date").alias("day_of_season"),
        F.datediff("end_date", "date").alias("days_till_end"),
    )


def tag_groups(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add hit_pitch from the stat catalog (exact name match; others get null)."""
    meta = catalog.select("stat_name", "hit_pitch").dropDuplicates(["stat_name"])
    return facts.join(F.broadcast(meta), "stat_name", "left")


def clean_facts_base(feed: DataFrame, catalog: DataFrame, max_den: int = MAX_DENOMINATOR, tasks: int | None = None) -> DataFrame:
    """Raw feed to clean long facts without the calendar columns (one shuffle); they stay partitioned by team."""
    return day_facts(team_days(feed, max_den, tasks), catalog)


def clean_feed(feed: DataFrame, catalog: DataFrame, max_den: int = MAX_DENOMINATOR) -> DataFrame:
    """The whole cleaning chain: raw feed to clean long facts (see module docs).

    The calendar columns need the date range of the facts themselves, so
    this lazy form reads the chain twice; jobs write ``clean_facts_base``
    once and add the calendar to the written table instead.
    """
    return add_calendar(clean_facts_base(feed, catalog, max_den)).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# The individual cleaning steps, each as its own table.
# ---------------------------------------------------------------------------


def team_day_parts(parsed: DataFrame) -> DataFrame:
    """One row per team-day with the readable values the derived stats need."""
    stat = F.col("stat_name")
    ok = F.col("ok")
    return parsed.groupBy("league_id", "season", "team_key", "date").agg(
        F.max(F.when(ok & (stat == INNINGS_STAT), F.col("ip_decimal"))).alias("ip_decimal"),
        F.max(F.when(ok & (stat == "ERA"), F.col("num"))).alias("era"),
        F.max(F.when(ok & (stat == "WHIP"), F.col("num"))).alias("whip"),
        F.max(F.when(ok & (stat == "OBP"), F.col("num"))).alias("obp"),
        F.max(F.when(ok & (stat == "OBP"), F.col("text"))).alias("obp_text"),
        F.max(F.when(ok & (stat == FRACTION_STAT), F.col("h"))).alias("h"),
        F.max(F.when(ok & (stat == FRACTION_STAT), F.col("ab"))).alias("ab"),
    )


def split_hits_at_bats(parsed: DataFrame) -> DataFrame:
    rows = F.array(
        F.struct(F.lit("H").alias("stat_name"), F.col("h").cast("double").alias("value")),
        F.struct(F.lit("AB").alias("stat_name"), F.col("ab").cast("double").alias("value")),
    )
    return parsed.filter(F.col("ok") & (F.col("stat_name") == FRACTION_STAT)).select(
        "team_key",
        "date",
        F.lit(None).cast("int").alias("stat_id"),
        F.inline(rows),
        "manager",
        "team_name",
    ).select("team_key", "date", "stat_id", "stat_name", "value", "manager", "team_name")


def batting_average_values(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ok") & (F.col("stat_name") == FRACTION_STAT) & (F.col("ab") > 0)).select(
        "team_key",
        "date",
        "stat_id",
        "stat_name",
        F.bround(F.col("h") / F.col("ab"), 5).alias("value"),
    )


def innings_to_outs(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ok") & (F.col("stat_name") == INNINGS_STAT)).select(
        "team_key",
        "date",
        F.col("num").alias("ip_written"),
        F.col("outs").cast("long").alias("outs"),
        "ip_decimal",
    )


def recover_rate_numerators(parts: DataFrame) -> DataFrame:
    ok = F.col("ip_decimal").isNotNull() & F.col("era").isNotNull() & F.col("whip").isNotNull() & (F.col("ip_decimal") > 0)
    return parts.filter(ok).select(
        "team_key",
        "date",
        F.bround(F.col("era") / 9.0 * F.col("ip_decimal"), 0).alias("runs_allowed"),
        F.bround(F.col("whip") * F.col("ip_decimal"), 0).alias("wh_allowed"),
    )


def _with_ob_pa(parts: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        parts.filter(F.col("obp").isNotNull())
        .withColumn("obp_key", obp_key(F.col("obp_text")))
        .join(F.broadcast(candidates), "obp_key", "left")
        .withColumn("_obpa", ob_pa(F.col("obp"), F.col("candidates"), F.col("h"), F.col("ab")))
    )


def infer_on_base_parts(parts: DataFrame, candidates: DataFrame) -> DataFrame:
    return _with_ob_pa(parts, candidates).select(
        "team_key", "date", "obp", F.col("_obpa.ob").alias("ob"), F.col("_obpa.pa").alias("pa")
    )


def unresolved_ratios(parts: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        _with_ob_pa(parts, candidates)
        .filter((F.col("obp") != 0) & F.col("_obpa").isNull())
        .select("team_key", "date", "obp", F.col("h").cast("long").alias("h"), F.col("ab").cast("long").alias("ab"))
    )
