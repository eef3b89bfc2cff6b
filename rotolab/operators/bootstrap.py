"""Bayesian bootstrap of any statistic, and of whole standings.

A replicate gives the rows of a group weights drawn evenly from all that sum to one, or redraws
rows by such weights.  Each group is gathered into one row, so the facts are shuffled
once and all replicates are matrix products on its arrays.  Groups are series or the days of
a season, whose length does not grow with the data.  Draws depend only on the seed and the
group's keys, not on how the rows are partitioned.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.functions.exprs import FIXED_PLACES
from rotolab.functions.rules import DEFAULT_CATEGORIES, Category, stat_key, stats_needed
from rotolab.operators import scoring

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and PyArrow, not this package

LEAGUE_SEASON = ("league_id", "season")
Statistic = Callable[[dict[str, np.ndarray], np.ndarray], dict[str, np.ndarray]]


def generator(seed: int, *key) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(repr(key).encode())])


def row_weights(rng: np.random.Generator, n: int, rows: int, draws: int | None = None) -> np.ndarray:
    """``n`` by ``rows`` weights, each line summing to one; with ``draws``, how often each row is drawn by them."""
    weights = rng.standard_exponential((n, rows))
    weights /= weights.sum(axis=1, keepdims=True)
    return weights if draws is None else rng.multinomial(draws, weights).astype(float)


def weighted_mean(column: str) -> Statistic:
    return lambda rows, weights: {"mean": weights @ rows[column] / weights.sum(axis=1)}


def weighted_line(x: str, y: str) -> Statistic:
    """Least-squares line; NaN (null in tables) where all weight lies on one x."""

    def line(rows, weights):
        total = weights.sum(axis=1)
        mean_x, mean_y = weights @ rows[x] / total, weights @ rows[y] / total
        dx = rows[x] - mean_x[:, None]
        with np.errstate(invalid="ignore", divide="ignore"):
            slope = (weights * dx * (rows[y] - mean_y[:, None])).sum(axis=1) / (weights * dx * dx).sum(axis=1)
        slope = np.where(np.isfinite(slope), slope, np.nan)
        return {"intercept": mean_y - slope * mean_x, "slope": slope}

    return line


def bayesian_bootstrap(df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str], statistic: Statistic, results: Sequence[str], *, n: int = 1000, seed: int = 42, draws: int | None = None) -> DataFrame:
    """``n`` replicates of a statistic for each group of ``by``: the keys, ``replicate`` from 1 and ``results``.

    ``statistic`` takes the group's number columns as arrays, in the order of ``order``,
    and a matrix of weights (replicates by rows), and returns an array of ``n`` values for each name in
    ``results``.  With ``draws`` the weights are counts of that many rows drawn with replacement in proportion to
    them.  Rows with a null in ``columns`` are left out.
    """
    row = F.struct(*order, *(F.col(c).cast("double").alias(f"_{c}") for c in columns))
    groups = df.dropna(subset=list(columns)).groupBy(*by).agg(F.array_sort(F.collect_list(row)).alias("_rows"))

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys = [batch.column(k)[i].as_py() for k in range(len(by))]
                rows = batch.slice(i, 1).column(len(by)).flatten()
                arrays = {c: rows.field(f"_{c}").to_numpy(zero_copy_only=False) for c in columns}
                found = statistic(arrays, row_weights(generator(seed, *keys), n, len(rows), draws))
                same = [pa.array([k] * n, t) for k, t in zip(keys, batch.schema.types)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(1, n + 1, dtype=np.int32)), *(pa.array(found[r], pa.float64(), from_pandas=True) for r in results)], [*by, "replicate", *results])

    form = [*(f"`{k}` {groups.schema[k].dataType.simpleString()}" for k in by), "replicate int", *(f"`{r}` double" for r in results)]
    return groups.select(*by, "_rows").mapInArrow(replicate, ", ".join(form))


def redrawn_seasons(facts: DataFrame, stats: Sequence[str], n: int = 1000, draws: int = 1000, seed: int = 42) -> DataFrame:
    """Sums of every team over ``n`` redraws of its league-season's dates, as ``team_stat_sums`` has them, by ``replicate``.

    All teams of a league share a replicate's dates.  They are drawn anew for each team from the
    league's own seed, so that no task has to hold a whole league.
    """
    names = [f"{kind}_{stat_key(s)}" for s in stats for kind in ("sum", "n")]
    daily = scoring.daily_sums(facts, stats)
    row = F.struct("date", *(F.col(f"d_{c}").cast("double").alias(c) for c in names))
    teams = daily.groupBy(*LEAGUE_SEASON, "team_key").agg(F.collect_list(row).alias("days"))
    placed = teams.join(scoring.league_date_lists(facts), list(LEAGUE_SEASON)).select(
        *LEAGUE_SEASON, "team_key", F.size("dates").alias("size"), F.transform("days", lambda d: F.array_position("dates", d["date"]).cast("int") - 1).alias("places"), "days"
    )
    unit = np.array([10.0**-FIXED_PLACES if c.startswith("sum_") else 1.0 for c in names])

    def redraw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league, counts = None, np.empty((0, 0))
        for batch in batches:
            for i in range(batch.num_rows):
                key = [batch.column(k)[i].as_py() for k in range(4)]
                if (key[0], key[1]) != league:
                    league = (key[0], key[1])
                    counts = row_weights(generator(seed, *league), n, key[3], draws)
                one = batch.slice(i, 1)
                values = np.stack([np.nan_to_num(one.column(5).flatten().field(c).to_numpy(zero_copy_only=False)) for c in names], axis=1)
                sums = np.round(counts[:, one.column(4).flatten().to_numpy()] @ values) * unit  # whole numbers until here, so ties hold
                same = [pa.array([k] * n, t) for k, t in zip(key[:3], batch.schema.types)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(1, n + 1, dtype=np.int32)), *map(pa.array, sums.T)], [*LEAGUE_SEASON, "team_key", "replicate", *names])

    return placed.mapInArrow(redraw, "league_id long, season int, team_key string, replicate int, " + ", ".join(f"{c} double" for c in names))


def standings_bootstrap(facts: DataFrame, categories: Sequence[Category] = DEFAULT_CATEGORIES, n: int = 1000, draws: int = 1000, seed: int = 42) -> DataFrame:
    """How each team's points vary when the days of its season are redrawn: ``mean_points``, ``sd_points`` and ``pct_first``.

    The moments cover the replicates in which a team is ranked; ``pct_first`` is the
    percentage of all in which it alone is first.
    """
    sums = redrawn_seasons(facts, stats_needed(tuple(categories)), n, draws, seed)
    scored = scoring.score(scoring.category_values(sums, categories), categories, (*LEAGUE_SEASON, "replicate"))
    return scored.groupBy(*LEAGUE_SEASON, "team_key").agg(
        F.avg("points").alias("mean_points"), F.stddev_samp("points").alias("sd_points"), (F.count_if(F.col("place_avg") == 1.0) * 100.0 / n).alias("pct_first")
    )
