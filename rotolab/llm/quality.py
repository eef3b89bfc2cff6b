"""Quality scores learned from preferences between documents.

A document marked good is preferred to one marked bad.  A Bradley-Terry model learns
one score per document, linear in what its text looks like: how kinds of characters
follow each other and how often words and lines repeat.  The cut between good and bad
is the quantile of the scores of all labelled documents that matches the share of bad labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import saved
from rotolab.llm.linear import bounded_sample, fit_preferences

#: Kinds of bytes: white space, letters in small and capital, beyond ASCII, digits, and punctuation by its use.
KINDS = (b" \t\r\v\f", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes(range(128, 256)), b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#$%&*+=@^_~<>[]{}/\\`")
_kind = np.zeros(256, np.int64)
for _i, _bytes in enumerate(KINDS):
    _kind[np.frombuffer(_bytes, np.uint8)] = _i
SIZE = len(KINDS) ** 2 + 5


def shape_features(text: bytes) -> np.ndarray:
    """Square-root shares of pairs of character kinds, then repetition and length of words and lines."""
    kinds = _kind[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * len(KINDS) + kinds[1:], minlength=SIZE - 5) / max(1, len(kinds) - 1) if len(kinds) else np.zeros(SIZE - 5)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    more = (same, np.sqrt(same), 1 - len(set(lines)) / len(lines), min(30, len(text) / n) / 30, np.log1p(n) / 12)
    return np.concatenate([np.sqrt(pairs), more]).astype(np.float32)


@dataclass
class Ranker:
    """Fitted scores: ``border`` is the score at the cut; without one every text gets 0.5."""

    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    border: float | None
    cut: float

    def worth(self, features: list[bytes]) -> np.ndarray:
        x = np.frombuffer(b"".join(features), np.float32).reshape(-1, SIZE)
        return (((x - self.middle) / self.spread) @ self.weights).round(9)  # the same in every batch

    def __call__(self, features: list[bytes]) -> np.ndarray:
        if self.border is None:
            return np.full(len(features), 0.5)
        worth = self.worth(features)
        score = 1 / (1 + (1 - self.cut) / self.cut * np.exp(np.clip(self.border - worth, -500, 500)))
        return np.where(worth < self.border, score, np.maximum(score, self.cut))  # the border itself is good


def measure_texts(docs: DataFrame, learn, id_col: str, text_col: str) -> DataFrame:
    """The features of every whole text, written once: id, learned, features."""

    def measure(batches):
        for batch in batches:
            found = [shape_features(t or b"").tobytes() for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["id", "learned", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    return saved(rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, learned boolean, features binary"), "shapes")


def value_at(values: DataFrame, rank: int) -> float:
    """The exact value at ``rank`` (from 0) of ``values(value)`` in ascending order, by counts in ever smaller ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        part = F.width_bucket("value", F.lit(low), F.lit(high), F.lit(1000)).alias("part")
        counts = values.where(F.col("value").between(low, high)).groupBy(part).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for r in sorted(counts.collect(), key=lambda r: r["part"]):
            if rank < r["n"]:
                low, high = r["low"], r["high"]
                break
            rank -= r["n"]
    return low


def fit_ranker(seen: DataFrame, labels: DataFrame, id_col: str, label_col: str, sample: int, rivals: int, cut: float) -> Ranker:
    marks = labels.select(F.col(id_col).alias("label id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = seen.where("learned").join(marks, F.col("id") == F.col("label id")).select("id", "label", "features")
    share = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    none = Ranker(np.zeros(SIZE), np.zeros(SIZE), np.ones(SIZE), None, cut)
    if len(share) < 2:
        return none
    taken = bounded_sample(known, F.col("id"), "label", sample).orderBy("id", "label").toArrow()
    x, y = np.frombuffer(b"".join(taken["features"].to_pylist()), np.float32).reshape(-1, SIZE).astype(float), taken["label"].to_numpy()
    if len(set(y)) < 2:
        return none
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - middle) / spread
    good, bad = x[y == 1], x[y == 0]
    pick = np.random.default_rng(11).integers(0, len(good), (len(bad), rivals))
    weights = fit_preferences(good[pick].reshape(-1, SIZE), np.repeat(bad, rivals, axis=0))
    ranker = Ranker(weights, middle, spread, None, cut)

    def judge(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranker.worth(batch.column(0).to_pylist()))], ["value"])

    # As many of all labelled rows lie below the border as are marked bad.
    worths = saved(known.select("features").mapInArrow(judge, "value double"), "worths")
    return replace(ranker, border=value_at(worths, share[0]))


def quality_scores(docs: DataFrame, labels: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *, sample: int = 4000, rivals: int = 8, cut: float = 0.3) -> DataFrame:
    """Quality of every whole text from 0 to 1; texts under ``cut`` count as bad.

    ``labels`` holds 1 for good and 0 for bad by id; only rows where ``learn`` holds teach.
    ``sample`` bounds the labelled rows of each kind that are compared, each bad one with
    ``rivals`` good ones; the border between good and bad comes from all of them.  Returns the id, ``learned``, ``score`` and ``predicted`` (1 if the
    score is at least ``cut``).  Null texts are scored as empty; without labels of both
    kinds every score is 0.5.
    """
    seen = measure_texts(docs, learn, id_col, text_col)
    ranker = fit_ranker(seen, labels, id_col, label_col, sample, rivals, cut)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ranker(batch.column(2).to_pylist()))], ["id", "learned", "score"])

    scored = seen.mapInArrow(score, f"id {seen.schema['id'].dataType.simpleString()}, learned boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int")).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *, sample: int = 4000, rivals: int = 8, cut: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``cut``, learned from all labels; rows stay where they are."""
    seen = measure_texts(docs, F.lit(True), id_col, text_col)
    ranker = fit_ranker(seen, labels, id_col, label_col, sample, rivals, cut)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranker([shape_features((t or "").encode()).tobytes() for t in texts]))

    return docs.where(score(F.col(text_col)) >= cut)
