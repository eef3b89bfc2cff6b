"""Reading the raw feed: latest deliveries, value formats and quarantine.

The provider sends one text value per team, date and stat, and may deliver a
row again later with a corrected value.  ``latest_deliveries`` keeps the most
recent delivery of every key; ``parse_values`` decides for each value whether
it is missing, readable in its stat's format, or unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_KEY = ("team_key", "date", "stat_name")

# The stats the feed delivers, grouped by the text format of their values.
FRACTION_STAT = "AVG"  # 'h/ab'
FRACTION_STAT_ID = 60
DECIMAL_STATS = ("OBP", "ERA", "WHIP")  # non-negative decimals such as '.400' or '4.26'
INNINGS_STAT = "IP"  # 'w.d' where d = 0, 1, 2 thirds of an inning
COUNT_FEED_STATS = ("R", "RBI", "SB", "TB", "W", "SV", "K")  # whole numbers
FEED_STATS = (FRACTION_STAT, *DECIMAL_STATS, INNINGS_STAT, *COUNT_FEED_STATS)

# Value texts that stand for "no value": the provider writes '-' for days
# without innings or plate appearances, and sometimes these instead.
MISSING_TOKENS = ("-", "", "NaN", "N/A", "INF")

_FRACTION_RE = r"^[0-9]+/[0-9]+$"
_DECIMAL_RE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INNINGS_RE = r"^[0-9]+(\.[0-2])?$"
_COUNT_RE = r"^[0-9]+$"


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (team_key, date, stat_name): the delivery with the greatest fetched_at.

    A row-number window keeps the first row per key; Spark places a partial
    per-key limit before the shuffle, so repeated deliveries are dropped on
    the map side.  Rows equal in key and fetched_at are copies, so the pick
    is unique.
    """
    w = Window.partitionBy(*FEED_KEY).orderBy(F.col("fetched_at").desc())
    return feed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _text() -> Column:
    return F.trim(F.col("value"))


def readable(stat: Column, text: Column) -> Column:
    """True when the trimmed text is readable in the format of its stat."""
    h = F.split(text, "/").getItem(0).try_cast("long")
    ab = F.split(text, "/").getItem(1).try_cast("long")
    return (
        F.when(stat == FRACTION_STAT, text.rlike(_FRACTION_RE) & h.isNotNull() & ab.isNotNull() & (h <= ab))
        .when(stat.isin(*DECIMAL_STATS), text.rlike(_DECIMAL_RE))
        .when(stat == INNINGS_STAT, text.rlike(_INNINGS_RE))
        .when(stat.isin(*COUNT_FEED_STATS), text.rlike(_COUNT_RE))
        .otherwise(F.lit(False))
    )


def parse_values(latest: DataFrame) -> DataFrame:
    """Add the parsed form of each value.

    Adds ``text`` (trimmed value), ``ok`` (readable in its format), ``num``
    (the value as a number; for AVG the batting average is not computed
    here), ``h`` and ``ab`` for AVG rows, and ``outs`` and ``ip_decimal`` for
    IP rows.  Unreadable and missing values have ``ok`` false.
    """
    text = _text()
    stat = F.col("stat_name")
    ok = F.coalesce(readable(stat, text), F.lit(False))
    parts = F.split(F.col("text"), r"\.")
    whole = parts.getItem(0).try_cast("long")
    third = F.coalesce(F.get(parts, 1).try_cast("long"), F.lit(0))
    return (
        latest.withColumn("text", text)
        .withColumn("ok", ok)
        .withColumn(
            "num",
            F.when(F.col("ok") & (stat != FRACTION_STAT), F.col("text").try_cast("double")),
        )
        .withColumn("h", F.when(F.col("ok") & (stat == FRACTION_STAT), F.split("text", "/").getItem(0).try_cast("long")))
        .withColumn("ab", F.when(F.col("ok") & (stat == FRACTION_STAT), F.split("text", "/").getItem(1).try_cast("long")))
        .withColumn("outs", F.when(F.col("ok") & (stat == INNINGS_STAT), whole * 3 + third))
        .withColumn(
            "ip_decimal",
            F.when(
                F.col("ok") & (stat == INNINGS_STAT),
                whole.cast("double")
                + F.when(third == 1, F.lit(0.333)).when(third == 2, F.lit(0.667)).otherwise(F.lit(0.0)),
            ),
        )
    )


def is_missing(value: Column) -> Column:
    """Missing in the quarantine sense: null, empty, or '-' (after trimming)."""
    return value.isNull() | (value == "") | (F.trim(value) == "-")


def quarantine(latest: DataFrame) -> DataFrame:
    """Latest rows whose value is present but unreadable, with a reason.

    ``unknown_stat`` for a stat name outside the twelve the feed delivers
    (case matters), ``bad_format`` for text that breaks its stat's format,
    including 'NaN', 'N/A', 'INF' and blanks of spaces.
    """
    stat = F.col("stat_name")
    known = stat.isin(*FEED_STATS)
    bad = ~F.coalesce(readable(stat, F.trim(F.col("value"))), F.lit(False))
    return latest.filter(~is_missing(F.col("value")) & (~known | bad)).select(
        "team_key",
        "date",
        "stat_name",
        "value",
        "fetched_at",
        F.when(known, F.lit("bad_format")).otherwise(F.lit("unknown_stat")).alias("reason"),
    )
