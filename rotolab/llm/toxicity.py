"""Toxicity learned from confirmed toxic texts and unlabelled ones.

No text is taken to be clean.  Unlabelled texts are a mixture of toxic and other ones, so the
risk of the other class is the risk over unlabelled texts less the toxic share of it, kept
from going below zero (non-negative positive-unlabelled learning).  A text is described by the
telling stems it holds: beginnings of words that toxic texts use more often than texts at large.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import saved
from rotolab.llm.linear import bounded_sample

letters = re.compile(r"[^\W\d_]+").findall
STEMS = (4, 6, 8)  # letters kept of a word; shorter words are kept whole


def words_in(text: bytes | None) -> set[str]:
    """The distinct words of a text, A-Z in lower case."""
    return set(letters((text or b"").lower().decode()))


def stems_in(text: bytes | None) -> set[str]:
    """Beginnings of the words of a text, so that all inflections of a word share a feature."""
    words = words_in(text)
    return {word[:size] for size in STEMS for word in words}


def count_texts(texts: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """Number of texts of ``texts(id, text)`` that hold each ``stem`` (of ``only``, if given), as ``n``."""

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(stems_in(text) if only is None else only & stems_in(text))
            if len(seen) > 500_000:
                yield table(seen)
                seen.clear()
        yield table(seen)

    def table(seen):
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["stem", "n"])

    return texts.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def one_of_each(texts: DataFrame) -> DataFrame:
    """One of all near copies in ``texts(id, text)``: texts are kin if the smallest hash of their longer words is the same."""

    def sign(batches):
        for batch in batches:
            found = (words_in(t) for t in batch.column(1).cast(pa.binary()).to_pylist())
            kin = [min((zlib.crc32(w.encode()) for w in words if len(w) > 5), default=len(words)) for words in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kin, pa.int64())], ["id", "text", "kin"])

    signed = texts.mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, text string, kin long")
    return signed.groupBy("kin").agg(F.min(F.struct("id", "text")).alias("x")).select("x.id", "x.text")


def telling_stems(toxic: DataFrame, texts: DataFrame, size: int) -> list[str]:
    """Up to ``size`` stems that toxic texts hold at least twice as often as texts at large, too often for chance.

    The candidates are the ``64 * size`` stems found in most of the toxic texts.
    """
    n_toxic, n_texts = toxic.count(), texts.count()
    common = count_texts(toxic).where("n >= 3").orderBy(F.desc("n"), "stem").limit(64 * size).collect()
    held = {r["stem"]: r["n"] for r in common}
    gains = []
    for r in count_texts(texts, frozenset(held)).collect():
        p, q = held[r["stem"]] / n_toxic, r["n"] / n_texts
        if p >= 2 * q:
            gain = n_toxic * (p * np.log(p / q) + (1 - p) * np.log((1 - p) / (1 - q)) if p < 1 else -np.log(q))
            gains.append((-gain, r["stem"]))
    return [stem for gain, stem in sorted(gains)[:size] if -gain > np.log(len(held)) + 3]


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-4, steps: int = 2000, rate: float = 0.05) -> np.ndarray:
    """Weights (the last is the constant) that minimise the non-negative risk with logistic loss.

    The risk is prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)]);
    while the second part is below zero, steps go against its slope, as the method lays down.
    """
    (toxic, t_share), (unlabelled, u_share) = (np.unique(np.hstack([x, np.ones((len(x), 1))]), axis=0, return_counts=True) for x in (toxic, unlabelled))
    t_share, u_share = t_share / t_share.sum(), u_share / u_share.sum()
    at = np.zeros(toxic.shape[1])
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        t, u = np.clip(toxic @ at, -30, 30), np.clip(unlabelled @ at, -30, 30)
        other = u_share @ np.logaddexp(0, u) - prior * t_share @ np.logaddexp(0, t)
        up = -prior * (t_share / (1 + np.exp(t))) @ toxic
        down = (u_share / (1 + np.exp(-u))) @ unlabelled - prior * (t_share / (1 + np.exp(-t))) @ toxic
        slope = (up + down if other >= 0 else -down) + ridge * np.r_[at[:-1], 0]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return at


@dataclass
class Detector:
    """Telling stems with their weights; a text without any of them scores the constant alone."""

    place: dict[str, int]
    weights: np.ndarray

    def marks(self, text: bytes | None) -> list[int]:
        return sorted(self.place[w] for w in self.place.keys() & stems_in(text))

    def __call__(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[self.marks(text)].sum() + self.weights[-1], -500, 500))))


def fit_detector(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, label_col: str, prior: float | None, size: int, sample: int) -> Detector:
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("marked")).agg(F.max(label_col).cast("int").alias("label"))
    texts = docs.where(F.coalesce(learn, F.lit(False))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = saved(texts.select("id").distinct().join(marked, F.col("id") == F.col("marked")).select("marked", "label"), "toxic-labels")
    share = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not share.get(1):
        return Detector({}, np.array([-30.0]))
    chosen = bounded_sample(known.where("label = 1"), F.col("marked"), "label", sample)
    toxic = saved(texts.join(F.broadcast(chosen), F.col("id") == F.col("marked")).select("id", "text"), "toxic-texts")
    stems = telling_stems(saved(one_of_each(toxic), "toxic-kinds"), texts, size)
    detector = Detector({w: i for i, w in enumerate(stems)}, np.zeros(len(stems) + 1))

    def mark(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([detector.marks(t) for t in batch.column(1).cast(pa.binary()).to_pylist()], pa.list_(pa.int64()))], ["id", "marks"])

    def features(rows: DataFrame) -> np.ndarray:
        form = f"id {rows.schema['id'].dataType.simpleString()}, marks array<long>"
        found = rows.select("id", "text").mapInArrow(mark, form).orderBy("id", "marks").toArrow()["marks"].to_pylist()
        x = np.zeros((len(found), len(stems)))
        for row, at in zip(x, found):
            row[at] = 1
        return x

    unlabelled = bounded_sample(texts.withColumn("all", F.lit(0)), F.col("id"), "all", 4 * sample)
    prior = share[1] / sum(share.values()) if prior is None else prior
    detector.weights = fit_positive_unlabelled(features(toxic), features(unlabelled), prior)
    return detector


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", *, prior: float | None = None, size: int = 256, sample: int = 4000, cut: float = 0.7) -> DataFrame:
    """Probability that each whole text is toxic; from ``cut`` on it counts as such.

    ``labels`` holds 1 for texts confirmed as toxic; only rows of ``docs`` where ``learn``
    holds teach.  ``prior`` is the toxic share of all texts; by default that of the labelled
    ones, the only use made of labels other than 1.  The model knows at most ``size`` stems.  It is fitted
    on about ``sample`` toxic texts and four times as many unlabelled ones; how common a stem is comes from all texts.
    Returns the id, ``learned``, ``score`` and ``predicted`` (0 or 1) for every row, repeated
    ones included.  Null texts are scored as empty; without toxic labels every score is near 0.
    """
    detector = fit_detector(docs, labels, learn, id_col, text_col, label_col, prior, size, sample)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(map(detector, batch.column(2).cast(pa.binary()).to_pylist())), pa.float64())], ["id", "learned", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, learned boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int")).withColumnRenamed("id", id_col)
