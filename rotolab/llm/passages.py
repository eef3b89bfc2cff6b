"""Removal of word passages that repeat across documents, found by level-wise doubling.

A passage can only repeat if its shorter windows do.  The search starts with short
windows, keeps those found in more than one document, and extends only these to twice
their length, until the wanted length is reached or no candidate survives.  On every
level a longer window is represented by the smallest hash of the shorter windows in it,
so equal windows agree on their representative and only a part of all windows is
shuffled.  The survivors of a level travel as a bit filter of fixed size: it may let
windows through that do not repeat, never the reverse, and the last level is exact.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.llm.common import task_count

PIECE = 1 << 20  # bits of the filter that one row carries


class _WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` words."""

    limit = 1 << 20

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words from the words' own hashes."""
    count = max(0, len(words) - length + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _present(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(len(bits) * 8)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _within(values: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, width)


def survivors(words: np.ndarray, short: int, long: int, bits: np.ndarray | None) -> np.ndarray:
    """For each window of ``long`` words, whether the representative of its ``short`` windows passes the filter."""
    if len(words) < long:
        return np.zeros(0, bool)
    marks = _within(window_hashes(words, short), long - short + 1).min(axis=1)
    return np.ones(len(marks), bool) if bits is None else _present(bits, marks)


def _seen_before(marks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each mark, whether the same mark also stands at a smaller ``order``."""
    if not len(marks):
        return np.zeros(0, bool)
    by_mark = np.lexsort((order, marks))
    ranked = marks[by_mark]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    least = np.repeat(order[by_mark[starts]], np.diff(np.r_[starts, len(marks)]))
    later = np.empty(len(marks), bool)
    later[by_mark] = order[by_mark] > least
    return later


def levels(length: int, shortest: int) -> list[int]:
    """Window lengths from the first level to ``length``; each is at most twice the one before."""
    found = [length]
    while found[0] > shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _repeated_bits(marks: DataFrame, size: int) -> np.ndarray | None:
    """Filter of the hashes that more than one document holds; ``marks(mark)`` has each once a document."""
    at = F.pmod(F.col("mark"), F.lit(size))
    repeated = marks.groupBy("mark").count().where("count > 1").select((at / PIECE).cast("int").alias("piece"), (at % PIECE).cast("int").alias("bit"))

    def fill(batches):
        pieces: dict[int, np.ndarray] = {}
        for batch in batches:
            piece, bit = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for p in np.unique(piece):
                pieces.setdefault(int(p), np.zeros(PIECE, np.uint8))[bit[piece == p]] = 1
        for p, flags in pieces.items():
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()])], ["piece", "bits"])

    rows = repeated.repartition(min(64, task_count(marks.sparkSession)), "piece").mapInArrow(fill, "piece int, bits binary").toLocalIterator()
    bits, some = np.zeros(size // 8, np.uint8), False
    for row in rows:
        bits[row["piece"] * (PIECE // 8) :][: PIECE // 8] = np.frombuffer(row["bits"], np.uint8)
        some = True
    return bits if some else None


def repeated_windows(texts: DataFrame, length: int, shortest: int, filter_bits: int) -> DataFrame | None:
    """Hashes of the windows each document has to lose: id, hashes array<long>; none repeat: None."""
    spark = texts.sparkSession
    steps = levels(length, shortest)
    kept = None
    for before, short, long in zip([0, *steps], steps, steps[1:]):
        shipped = None if kept is None else spark.sparkContext.broadcast(kept)

        def represent(batches, before=before, short=short, long=long, shipped=shipped):
            known = _WordHashes()
            for batch in batches:
                found = [np.zeros(0, np.uint64)]
                for text in batch.column(0).cast(pa.binary()).to_pylist():
                    tokens = text.split() if text else []
                    if len(tokens) < long:
                        continue
                    words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
                    marks = _within(window_hashes(words, short), long - short + 1).min(axis=1)
                    if shipped is not None:
                        marks = marks[_within(survivors(words, before, short, shipped.value), long - short + 1).all(axis=1)]
                    found.append(np.unique(marks))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["mark"])

        kept = _repeated_bits(texts.select("text").mapInArrow(represent, "mark long"), filter_bits)
        if kept is None:
            return None
    shipped = None if kept is None else spark.sparkContext.broadcast(kept)
    before = steps[-2] if len(steps) > 1 else length

    def candidates(batches):
        known = _WordHashes()
        for batch in batches:
            found, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                tokens = text.split() if text else []
                if len(tokens) < length:
                    continue
                words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
                marks = np.unique(window_hashes(words, length)[survivors(words, before, length, shipped and shipped.value)])
                found.append(marks)
                rows.append(np.full(len(marks), row))
            rows, marks = np.concatenate(rows), np.concatenate(found)
            later = _seen_before(marks, pc.rank(batch.column(0), tiebreaker="dense").to_numpy()[rows])
            columns = [batch.column(0).take(pa.array(rows)), pa.array(marks.view(np.int64)), pa.array(later)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "later"])

    met = texts.select("id", "text").mapInArrow(candidates, f"id {texts.schema['id'].dataType.simpleString()}, mark long, later boolean")
    # Rows that are settled within their batch go anywhere, so a window that very many documents share brings one row a batch.
    met = met.withColumn("at", F.when(F.col("later"), F.xxhash64("id", "mark")).otherwise(F.col("mark")))
    first = F.min("id").over(Window.partitionBy("at", "later"))
    return met.withColumn("first", first).where("later or id > first").groupBy("id").agg(F.collect_list("mark").alias("hashes"))


def cut_windows(text: bytes, known: dict, gone: np.ndarray, length: int) -> tuple[bytes, int]:
    """``text`` without the words that windows with these hashes cover, and how many words that are.

    A word goes together with the white space after it, so the rest keeps its layout.
    """
    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    words = np.fromiter((known[text[a:b]] for a, b in spans), np.uint64, len(spans))
    hit = np.flatnonzero(np.isin(window_hashes(words, length), gone))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[hit] += 1
    np.add.at(edges, hit + length, -1)
    covered = np.cumsum(edges[:-1]) > 0
    begins = [0, *(a for a, _ in spans[1:]), len(text)]
    return b"".join(text[begins[i] : begins[i + 1]] for i in np.flatnonzero(~covered)), int(covered.sum())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 13, shortest: int = 7, filter_bits: int = 1 << 28) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts in a document with a smaller id.

    Words lie between ASCII white space and are compared unchanged.  All windows are
    judged on the input texts.  Returns the rows of ``docs`` with the shortened text
    and two columns, ``n_words`` (before) and ``n_removed``; columns of these names are
    replaced.  Null texts stay null with no words; rows with a null id lose nothing and
    count for no one.  ``filter_bits`` (a multiple of 2**20) bounds what each task
    receives: a smaller filter sends more windows to the exact last level.
    """
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    lost = repeated_windows(texts, length, shortest, filter_bits)
    gone = "hashes of lost windows"
    if lost is None:
        joined = docs.withColumn(gone, F.lit(None).cast("array<long>"))
    else:
        joined = docs.join(lost.select(F.col("id").alias("lost id"), F.col("hashes").alias(gone)), F.col(id_col) == F.col("lost id"), "left").drop("lost id")
    place = docs.columns.index(text_col)

    def cut(batches):
        known = _WordHashes()
        for batch in batches:
            out, counts, removed = [], [], []
            texts, hashes = batch.column(place).cast(pa.binary()).to_pylist(), batch.column(len(docs_columns))
            for row, text in enumerate(texts):
                counts.append(len(text.split()) if text else 0)
                less, n = text, 0
                if counts[-1] and hashes[row].is_valid:
                    less, n = cut_windows(text, known, hashes[row].values.to_numpy().view(np.uint64), length)
                out.append(less)
                removed.append(n)
            columns = [pa.array(out, pa.binary()).cast(pa.string()) if i == place else batch.column(i) for i in range(len(docs_columns))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*docs_columns, "n_words", "n_removed"])

    docs_columns = docs.columns
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)
