"""Mixing sources to target weights with balanced sampling by the cube method.

A source that needs more words than it has repeats all its documents a whole number of
times; the fraction that is left is a sample.  The flight phase moves the inclusion
probabilities of three documents at a time along the null-space of two constraints,
the source's words and its documents, until one of them is in or out.  Blocks of a
source fly on their own and hand on a dozen open documents each; the last dozen of a
source land on the choice whose words come nearest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolab.llm.common import WORD, saved

ROOM = 16384  # documents that fly together
LANDING = 10  # documents of a block that wait for the landing


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words every source should give: ``sizes(source, size)`` to source, source_size, n, target.

    Sources in code-point order, null last, take ``weights`` in turn and share all
    words; none gives over ``most`` times its own, and the excess goes to the others.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    everyone = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everyone.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    full = ranked.withColumn("level", most * F.col("source_size") / F.col("weight"))
    by_level = everyone.orderBy("level", F.asc_nulls_last("source"))
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    spare = F.sum("source_size").over(everyone) - F.coalesce(most * F.sum("source_size").over(earlier), F.lit(0.0))
    shared = full.withColumn("rate", spare / F.sum("weight").over(later))
    rate = F.min(F.when(F.col("rate") <= F.col("level"), F.struct("level", "rate"))).over(everyone)["rate"]
    target = F.least(most * F.col("source_size"), F.coalesce(rate * F.col("weight"), most * F.col("source_size")))
    return shared.select("source", "source_size", "n", target.cast("double").alias("target"))


def fly(share: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: probabilities moved to 0 or 1 but for two at most, keeping their sum and their words."""
    share, open_, sizes = share.astype(float).tolist(), [], size.astype(float).tolist()
    draws = rng.random(len(share)).tolist()
    for i in range(len(share)):
        open_.append(i)
        while len(open_) == 3:
            a, b, c = (sizes[j] for j in open_)
            way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            ahead = min((1 - share[j]) / w if w > 0 else -share[j] / w for j, w in zip(open_, way) if w)
            back = min(share[j] / w if w > 0 else (share[j] - 1) / w for j, w in zip(open_, way) if w)
            step = ahead if draws[i] * (ahead + back) < back else -back
            for j, w in zip(open_, way):
                moved = share[j] + step * w
                share[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            open_ = [j for j in open_ if 0 < share[j] < 1]
    return np.array(share)


def land(share: np.ndarray, size: np.ndarray, owed: float = 0.0) -> np.ndarray:
    """Landing phase: the few open documents go in or out so that their words, then their number, stay nearest.

    ``owed`` words are wanted beyond the shares.
    """
    open_ = np.flatnonzero((share > 0) & (share < 1))
    choices = np.array(list(product((0.0, 1.0), repeat=len(open_))))
    words, documents = (np.abs((choices - share[open_]) @ x - more) for x, more in ((size[open_], owed), (np.ones(len(open_)), 0)))
    share = share.copy()
    share[open_] = choices[np.lexsort((documents, words.round(6)))[0]]
    return share


def _round(rows: DataFrame, last: bool, turn: int) -> DataFrame:
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "size"], kind="stable")
        name = f"{turn} {pdf['block'].iloc[0]} {pdf['source'].iloc[0]}"
        share, size = pdf["share"].to_numpy(copy=True), pdf["size"].to_numpy()
        flying = slice(0, max(0, len(size) - LANDING))
        share[flying] = fly(share[flying], size[flying], np.random.default_rng(zlib.crc32(name.encode())))
        return pdf.assign(share=land(share, size) if last else share)

    return rows.groupBy("source", "block").applyInPandas(solve, rows.schema)


def _words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def _shares(targets: DataFrame) -> DataFrame:
    """Adds how often a source gives all its documents, and the share of them that it gives once more."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return targets.withColumn("whole", F.floor(ratio + 1e-9)).withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """How often the mix takes each document so that sources give words by weight.

    Returns one row per document: ``id_col``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (words wanted from its source) and ``copies`` (0 up to
    ``most``).  Null texts have no words; a null source is a source of its own.  The
    choice depends on ids, sizes and sources alone, not on how rows are spread.  Rows
    with equal ids are separate documents.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), _words(text_col).alias("size"))
    sizes = saved(sizes, "sizes")
    targets = saved(source_targets(sizes, weights, most), "targets")
    wanted = _shares(targets)
    joined = sizes.join(F.broadcast(wanted) if targets.count() <= 10_000 else wanted, sizes["source"].eqNullSafe(wanted["source"])).drop(wanted["source"])
    rows = joined.select("id", "source", "size", "source_size", "target", "whole", F.when(F.col("share") < 1e-9, 0.0).otherwise(F.col("share")).alias("share"), "n", F.xxhash64("id").alias("key"))
    most_rows, turn, done = targets.agg(F.max("n")).first()[0] or 0, 0, []
    while True:
        last = most_rows <= ROOM
        blocks = F.greatest(F.ceil(F.col("n") / ROOM), F.lit(1))
        flown = saved(_round(rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(turn)), blocks)), last, turn), "flight")
        if last:
            done.append(flown)
            break
        settled = F.col("share").isin(0.0, 1.0)
        done.append(flown.where(settled))
        rows = flown.where(~settled).withColumn("n", (LANDING + 2) * F.ceil(F.col("n") / ROOM)).drop("block")
        most_rows, turn = (LANDING + 2) * -(-most_rows // ROOM), turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def _copies(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Times each row is taken.  What a batch gives too little of a source, the task's next batch gives more.

    Tasks start with different debts, evenly spread over a document's mean size, so that
    sources with few documents in every task are not always rounded the same way.
    """
    task, owed = TaskContext.get().partitionId(), {}
    rng = np.random.default_rng(task)
    for source, size, whole, share, mean in batches:
        size, share = size.to_numpy(float), share.to_numpy(float, copy=True)
        for key, rows in source.groupby(source).indices.items():
            debt = owed.get(key, ((0.618034 * task + 0.754878 * key) % 1 - 0.5) * mean.iloc[rows[0]])
            wanted, flying = share[rows] @ size[rows], rows[:-LANDING]
            share[flying] = fly(share[flying], size[flying], rng)
            share[rows] = land(share[rows], size[rows], debt)
            owed[key] = debt + wanted - share[rows] @ size[rows]
        yield whole + pd.Series(share.round()).astype(int)


def take_mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", *, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """The rows of ``docs`` as often as a mix of sources by weight takes them, repeats as separate rows.

    Flight and landing take place where the rows lie, a batch at a time, so texts are not
    shuffled; the choice then depends on how rows are spread over tasks.  For a choice
    that depends on the documents alone, see ``mix_sources``.

    Every row counts by itself, whatever its other columns hold.  Null texts have no
    words; a null source is a source of its own; an empty table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), _words(text_col).alias("size"))
    targets = saved(source_targets(rows.select("source", "size"), weights, most), "targets")
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    wanted = _shares(targets).select(F.col("source").alias("of"), place.alias("place"), "whole", "share", (F.col("source_size") / F.col("n")).alias("mean"))
    joined = rows.join(F.broadcast(wanted) if targets.count() <= 10_000 else wanted, F.col("source").eqNullSafe(F.col("of")))
    copies = F.pandas_udf(_copies, "int").asNondeterministic()("place", "size", "whole", "share", "mean")
    return joined.select("row", copies.alias("copies")).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
