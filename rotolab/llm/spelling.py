"""Spelling variants: words one edit apart, grouped under their more frequent form.

One edit changes the letter counts of a word by a squared distance of at most two.  Products
of letter-count matrices (Gram matrices) give these distances for whole blocks of words, and
only pairs within two go on to the exact check.  An edit also leaves all but one of a word's
three pieces as they are, so words meet only where they agree on the other two; each level
of blocks holds the words of one length and of the next.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import saved, task_count

LETTERS = "[A-Za-zÀ-ÿ]+"
PIECES = 3
TILE = 256  # words multiplied with their group at once
WIDE = 63  # longest words compared letter by letter in a table
CROWD = 8192  # words of one key that a task holds; more are dealt into parts


def count_words(docs: DataFrame, text_col: str = "text", *, pattern: str = LETTERS, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all whole texts, A-Z in lower case.

    Words are maximal matches of ``pattern``; those under ``shortest`` code points or
    ``rarest`` occurrences are left out.  Null texts hold no words.
    """
    find = re.compile(pattern).findall

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(find((text or b"").lower().decode()))
                if len(seen) > 500_000:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen):
        words = [w for w in seen if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

    found = docs.select(text_col).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _placed(words: DataFrame) -> DataFrame:
    """Each word once per level and piece that an edit may change, with the hash of what stays."""
    size = F.char_length("word")
    spots = F.explode(F.array(*(F.struct((size - back).alias("level"), F.lit(i).alias("piece")) for back in (0, 1) for i in range(PIECES)))).alias("at")
    level, piece = F.col("at.level"), F.col("at.piece")
    before = F.floor(level * piece / PIECES).cast("int")
    after = level - F.floor(level * (piece + 1) / PIECES).cast("int")
    kept = (F.substring("word", F.lit(1), before), F.substring("word", size - after + 1, after))
    return words.select("word", "n", spots).select("word", "n", level.alias("level"), piece.alias("piece"), F.xxhash64(level, piece, *kept).alias("key"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Adds the ``part`` in which words of one key meet: a crowd is dealt into splits, and every two splits share a part."""
    crowds = rows.groupBy("key").agg(F.ceil(F.count("*") * 2 / CROWD).cast("int").alias("splits")).where(F.col("splits") > 2)
    split = F.pmod(F.xxhash64("word"), F.col("splits")).cast("int")
    one = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    every = F.transform(F.sequence(F.lit(0), F.col("splits") - 1), lambda other: F.struct(F.least(split, other).alias("low"), F.greatest(split, other).alias("high")))
    dealt = rows.join(crowds, "key", "left").withColumn("split", F.coalesce(split, F.lit(0)))
    return dealt.withColumn("part", F.explode(F.when(F.col("splits").isNull(), one).otherwise(every))).drop("splits")


def _letter_counts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of letter counts per word; letters that share one of 128 columns only bring words nearer."""
    at = np.repeat(np.arange(len(sizes)), sizes) * 128 + codes % 128
    return np.bincount(at, minlength=len(sizes) * 128).reshape(-1, 128).astype(np.float32)


def _same_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _agreement(words: list[str], codes: np.ndarray, sizes: np.ndarray, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal code points at the start and at the end of each pair of words."""
    if sizes.max() > WIDE:  # too long for a table of letters
        pairs = [(words[i], words[j]) for i, j in zip(at, to)]
        return np.array([_same_start(a, b) for a, b in pairs], int), np.array([_same_start(a[::-1], b[::-1]) for a, b in pairs], int)
    found = []
    for back in (0, 1):
        grid = np.zeros((len(sizes), WIDE + 1), np.uint32)
        row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid[row, np.repeat(sizes, sizes) - 1 - place if back else place] = codes
        grid[:, WIDE] = np.arange(len(sizes))  # differs in any two rows
        found.append((grid[at] != grid[to]).argmax(axis=1))
    return found[0], found[1]


def near_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of words one edit apart that share key and part; a pair counts in the first piece that can hold its edit."""
    words = rows["word"].to_pylist()
    key, level, piece, split, low, high = (rows[x].to_numpy() for x in ("key", "level", "piece", "split", "low", "high"))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    counts = _letter_counts(codes, sizes)
    squares, group = np.square(counts).sum(axis=1), np.cumsum(np.r_[0, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    ends, found = np.searchsorted(group, group, "right"), []
    for start in range(0, len(words), TILE):
        block, end = slice(start, start + TILE), ends[min(start + TILE, len(words)) - 1]
        apart = squares[block, None] + squares[start:end] - 2 * counts[block] @ counts[start:end].T
        at, to = np.nonzero((apart <= 2) & (group[block, None] == group[start:end]))
        at, to = at + start, to + start
        fits = (at < to) & (np.minimum(sizes[at], sizes[to]) == level[at]) & ((low[at] == high[at]) | (split[at] != split[to]))
        found.append(np.array([at[fits], to[fits]]))
    at, to = np.concatenate(found, axis=1)
    lead, trail = _agreement(words, codes, sizes, at, to)
    n, holder = level[at].astype(int), np.full(len(at), PIECES)
    for p in reversed(range(PIECES)):
        holder[(lead >= n * p // PIECES) & (trail >= n - n * (p + 1) // PIECES)] = p
    near = (lead + trail >= np.maximum(sizes[at], sizes[to]) - 1) & (holder == piece[at])
    return at[near], to[near]


def near_words(words: DataFrame) -> DataFrame:
    """Every two words one inserted, deleted or replaced code point apart, both ways: ``word``, ``near``, ``near_n``."""

    def compare(batches):
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, (None,)):
            if batch is not None:
                held.append(batch)
                if sum(b.num_rows for b in held) < 8 * TILE or batch["key"][0] == batch["key"][-1]:
                    continue
            if not held:
                return
            rows = pa.Table.from_batches(held).combine_chunks()
            key = rows["key"].to_numpy()
            whole = len(key) if batch is None else int(np.flatnonzero(key != key[-1])[-1]) + 1  # the last key may go on
            held = rows.slice(whole).to_batches()
            rows = rows.slice(0, whole)
            at, to = near_pairs(rows)
            both, other = pa.array(np.r_[at, to]), pa.array(np.r_[to, at])
            yield from pa.table([rows["word"].take(both), rows["word"].take(other), rows["n"].take(other)], ["word", "near", "near_n"]).to_batches()

    rows = _dealt(saved(_placed(words), "spelling-places"))
    sorted_rows = rows.select("word", "n", "level", "piece", "key", "split", "part.low", "part.high").repartition(task_count(words.sparkSession), "key", "low", "high").sortWithinPartitions("key", "low", "high")
    return sorted_rows.mapInArrow(compare, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Groups the distinct ``word`` s of a table with their counts ``n`` under their usual spelling.

    Returns each word with ``form``, the most frequent word one edit apart if it occurs at
    least ``times`` (2 or more) as often (ties: the smallest; null if there is none), ``root``, where following
    the forms ends (the word itself without a form), ``n``, ``n_near``, the number of words
    one edit apart, and ``form_n``.  Rows with a null word are left out.
    """
    words = saved(words.select("word", "n").where("word is not null"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    about = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(about, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"))
    found = saved(found, "spelling-forms")
    # Counts double with every form, so chains are short; each round doubles the steps taken.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
