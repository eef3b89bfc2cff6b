"""Straight-line trends of running totals, and their backtests on past seasons.

x is a series' active day and y its running total.  A fit per series is a
grouped ``regr_slope``/``regr_intercept``; the backtests refit on every day
from running sums over window frames (all days so far, or the last
``lookback`` days), so the 180 refits of a series are one window pass
instead of 180 separate fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolab.functions.exprs import FIXED_PLACES, safe_div

SERIES = ("team_key", "stat_name")
LEAGUE_SEASON = ("league_id", "season")
DEFAULT_LOOKBACK = 30
BAND_DAYS = 7
# Running totals are kept in millionths for exact sums (see exprs.FIXED_PLACES).
Y_SCALE = 10**FIXED_PLACES


def trend_fits(points: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x per series; null with fewer than two days."""
    return points.groupBy(*LEAGUE_SEASON, *SERIES).agg(
        F.regr_intercept("running_total", "active_day").alias("intercept"),
        F.regr_slope("running_total", "active_day").alias("slope"),
        F.count(F.lit(1)).alias("n_points"),
    )


def _line_at(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, at: Column) -> Column:
    """Least-squares line through points with the given sums, evaluated at ``at``.

    The sums are exact whole numbers (y in millionths), so the numerator and
    denominator of the slope are exact and only the final division rounds.
    Null with fewer than two distinct x values, as ``regr_slope`` gives.
    """
    den = n * sxx - sx * sx
    slope = safe_div((n * sxy - sx * sy).cast("double"), den.cast("double")) / F.lit(float(Y_SCALE))
    mean_y = sy.cast("double") / n / F.lit(float(Y_SCALE))
    mean_x = sx.cast("double") / n
    return F.when((n >= 2) & (den != 0), mean_y + slope * (at - mean_x))


def backtests(final_points: DataFrame, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Both backtests of every point in one pass over each series.

    ``final_points`` are series points with ``max_day`` and ``actual``.  Adds
    ``predicted_all`` (fit on days <= x) and ``predicted_trailing`` (fit on
    days in [x - lookback, x]), each evaluated at ``max_day``.

    The fits need only five sums (n, x, y, xy, xx).  Running sums over the
    days so far give the expanding fit; the trailing fit's sums are those
    minus the running sums up to day x - lookback - 1.  Both frames grow
    from the start of the series, so Spark updates them row by row instead
    of re-reading a sliding frame for every day, and whole-number sums make
    the subtraction exact.
    """
    order = Window.partitionBy(*SERIES).orderBy("active_day")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rangeBetween(Window.unboundedPreceding, -(lookback + 1))
    x = F.col("active_day").cast("long")
    y = F.round(F.col("running_total") * Y_SCALE).cast("long")
    terms = {"n": F.lit(1).cast("long"), "sx": x, "sy": y, "sxy": x * y, "sxx": x * x}
    cols = []
    for name, t in terms.items():
        cols.append(F.sum(t).over(upto).alias(f"_{name}"))
        cols.append(F.coalesce(F.sum(t).over(before), F.lit(0).cast("long")).alias(f"_{name}_old"))
    sums = final_points.select("*", *cols)
    md = F.col("max_day").cast("double")
    full = [F.col(f"_{k}") for k in terms]
    trail = [F.col(f"_{k}") - F.col(f"_{k}_old") for k in terms]
    return sums.select(
        *final_points.columns,
        _line_at(*full, md).alias("predicted_all"),
        _line_at(*trail, md).alias("predicted_trailing"),
    )


BACKTEST_COLUMNS = ("team_key", "stat_name", "season", "active_day", "date", "actual", "predicted", "residual")


def backtest_rows(tested: DataFrame, which: str) -> DataFrame:
    pred = F.col("predicted_all" if which == "all" else "predicted_trailing")
    return tested.select(
        "team_key",
        "stat_name",
        "season",
        "active_day",
        "date",
        "actual",
        pred.alias("predicted"),
        (pred - F.col("actual")).alias("residual"),
    )


def residual_table(tested: DataFrame, trailing_name: str = "last30") -> DataFrame:
    """Both backtests stacked: one row per point and method, with the error in percent."""
    def item(kind: str, pred: str):
        p = F.col(pred)
        return F.struct(
            F.lit(kind).alias("resid_type"),
            p.alias("predicted"),
            (p - F.col("actual")).alias("residual"),
        )

    return (
        tested.select(
            "league_id",
            "team_key",
            "stat_name",
            "season",
            "active_day",
            "date",
            "actual",
            F.inline(F.array(item("all", "predicted_all"), item(trailing_name, "predicted_trailing"))),
        )
        .withColumn(
            "resid_as_pct",
            F.when(F.col("actual") != 0, safe_div(F.col("residual") * 100.0, F.col("actual"))),
        )
        .select(
            "resid_type",
            "league_id",
            "team_key",
            "stat_name",
            "season",
            "active_day",
            "date",
            "actual",
            "predicted",
            "residual",
            "resid_as_pct",
        )
    )


def blend_sweep(resid: DataFrame, day: int = 32, trailing_name: str = "last30") -> DataFrame:
    """Mean signed percent error of blended predictions for weights 0..100 on one active day."""
    at_day = resid.filter(F.col("active_day") == day)
    series = at_day.groupBy("league_id", "season", *SERIES).agg(
        F.max(F.when(F.col("resid_type") == "all", F.col("predicted"))).alias("p_all"),
        F.max(F.when(F.col("resid_type") == trailing_name, F.col("predicted"))).alias("p_trail"),
        F.max("actual").alias("actual"),
    )
    both = series.filter(F.col("p_all").isNotNull() & F.col("p_trail").isNotNull())
    w = F.col("weight")
    blended = (w * F.col("p_all") + (100 - w) * F.col("p_trail")) / 100.0
    pct = F.when(F.col("actual") != 0, safe_div((blended - F.col("actual")) * 100.0, F.col("actual")))
    return (
        both.select("*", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("weight"))
        .select("league_id", "season", "weight", pct.alias("pct"))
        .groupBy("league_id", "season", "weight")
        .agg(F.avg("pct").alias("mean_pct_error"), F.count("pct").alias("n"))
    )


def residual_profile(resid: DataFrame, after_day: int = 20) -> DataFrame:
    return (
        resid.filter((F.col("active_day") > after_day) & F.col("residual").isNotNull())
        .groupBy("league_id", "resid_type", "stat_name", "active_day")
        .agg(F.avg("residual").alias("mean_residual"), F.count("residual").alias("n"))
    )


def rolling_residuals(resid: DataFrame, k: int = 7) -> DataFrame:
    w = (
        Window.partitionBy("resid_type", *SERIES)
        .orderBy("active_day")
        .rowsBetween(1 - k, Window.currentRow)
    )
    full = F.count("residual").over(w) == k
    return resid.filter(F.col("residual").isNotNull()).select(
        "resid_type",
        "team_key",
        "stat_name",
        "active_day",
        "residual",
        F.when(full, F.bround(F.avg("residual").over(w), 3)).alias(f"mean_{k}"),
        F.when(full, F.stddev_samp("residual").over(w)).alias(f"sd_{k}"),
    )


def all_days_errors(resid: DataFrame, current_season: int) -> DataFrame:
    """Past errors of the 'all' backtest; ``resid`` is the residual table, or rows of that backtest alone."""
    past = resid.filter(F.col("season") < current_season)
    return past.filter(F.col("resid_type") == "all") if "resid_type" in resid.columns else past


def residual_band(resid: DataFrame, current_day: DataFrame, current_stats: DataFrame, current_season: int, band: int = BAND_DAYS) -> DataFrame:
    """Mean and sample sd of past 'all' residuals per league and stat for days [d - band, d].

    ``current_day`` has (league_id, day): the latest active day of each
    league's current season; ``current_stats`` the (league_id, stat_name)
    pairs of the current season.  The band's residuals are aggregated per
    league and stat directly, pooled over teams and seasons.  ``resid`` as in ``all_days_errors``.
    """
    past = all_days_errors(resid, current_season)
    # The band's whole days as rows, so residuals join on (league, day): a
    # league's past residuals spread over their days instead of one task.
    band_days = current_day.select(
        "league_id", F.explode(F.sequence(F.col("day") - band, F.col("day"))).alias("active_day")
    )
    inband = past.join(band_days, ["league_id", "active_day"])
    moments = inband.groupBy("league_id", "stat_name").agg(
        F.avg("residual").alias("err_mean"),
        F.stddev_samp("residual").alias("err_sd"),
        F.count("residual").alias("n"),
    )
    return (
        current_stats.join(current_day, "league_id", "left")
        .join(moments, ["league_id", "stat_name"], "left")
        .select("league_id", "stat_name", "day", "err_mean", "err_sd", F.coalesce("n", F.lit(0)).alias("n"))
    )


def daily_moments(resid: DataFrame, current_season: int, *by: str) -> DataFrame:
    """Count, mean and second central moment of past 'all' residuals per league, stat and day (and ``by``).

    ``resid`` as in ``all_days_errors``.
    """
    past = all_days_errors(resid, current_season).filter(F.col("residual").isNotNull())
    return past.groupBy("league_id", "stat_name", "active_day", *by).agg(
        F.count("residual").alias("d_n"),
        F.avg("residual").alias("d_mean"),
        (F.var_pop("residual") * F.count("residual")).alias("d_m2"),
    )


def earlier_moments(moments: DataFrame, seasons: DataFrame) -> DataFrame:
    """For each league-season, the daily moments of all earlier seasons of the league, merged.

    ``moments`` hold one row per league, season, stat and day, however many teams a league
    has, so pairing every season with the earlier ones stays small.
    """
    earlier = moments.withColumnRenamed("season", "_from").join(seasons.select("league_id", "season"), "league_id").filter(F.col("_from") < F.col("season"))
    n = F.sum("d_n")
    mean = F.sum(F.col("d_n") * F.col("d_mean")) / n
    spread = F.sum(F.col("d_m2") + F.col("d_n") * F.col("d_mean") * F.col("d_mean")) - n * mean * mean
    return earlier.groupBy("league_id", "season", "stat_name", "active_day").agg(n.alias("d_n"), mean.alias("d_mean"), F.greatest(spread, F.lit(0.0)).alias("d_m2"))


def pooled_band(targets: DataFrame, moments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Pool daily moments over the whole days in [e - band, e] of each target row.

    ``targets`` has ``keys`` plus league_id, stat_name and the fractional
    day ``e``; each target meets at most ``band + 1`` per-day rows, so the
    work does not depend on how many teams a league has.
    """
    days = F.explode(F.sequence(F.ceil(F.col("e") - BAND_DAYS).cast("int"), F.floor("e").cast("int")))
    by = [c for c in ("league_id", "season", "stat_name") if c in targets.columns and c in moments.columns]
    exploded = targets.filter(F.floor("e") >= F.ceil(F.col("e") - BAND_DAYS)).select(*{c: None for c in (*keys, *by, "e")}, days.alias("active_day"))
    joined = exploded.join(moments, [*by, "active_day"])
    n = F.sum("d_n")
    mean = F.sum(F.col("d_n") * F.col("d_mean")) / n
    agg = joined.groupBy(*keys).agg(
        n.alias("n"),
        mean.alias("err_mean"),
        (F.sum(F.col("d_m2") + F.col("d_n") * F.col("d_mean") * F.col("d_mean")) - n * mean * mean).alias("_m2"),
    )
    out = targets.join(agg, list(keys), "left")
    return out.withColumn("err_sd", F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("n") - 1)))).withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long")
    ).drop("_m2")
