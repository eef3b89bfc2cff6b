"""Spelling variants, hard negatives and toxicity, held against plain versions on small rows made here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotolab.llm import negatives, spelling, toxicity


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(n: dict[str, int]) -> dict:
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b is not None and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants(spark, counts: dict[str, int]) -> dict:
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(rows).collect()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([3, 6, 12, 24, 50]) for _ in range(700)}
    words |= {"x" * 90: 5, "x" * 91: 20, "x" * 70 + "y" + "x" * 20: 3}  # longer than the table of letters
    assert variants(spark, words) == plain_variants(words)


def test_crowded_keys_are_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWD", 16)
    monkeypatch.setattr(spelling, "TILE", 4)
    words = {f"stadium{a}{b}": 3 + 10 * (a == b) for a in "abcdefgh" for b in "abcdefgh"}
    assert variants(spark, words) == plain_variants(words)


def test_word_counts_of_odd_texts(spark):
    texts = [("Straße STRASSE",), (None,), ("",), ("straße, x2straße\nÀvion",), ("àvion Àvion Àvion " + "z" * 100_000,), ("straße",)]
    docs = spark.createDataFrame(texts, "text string").withColumn("n", F.lit("clash")).withColumn("word", F.lit(1))
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("straße", 4), ("Àvion", 3)}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0


def plain_negatives(rows, anchors, percent=80):
    out = set()
    score = lambda a, b: float(np.dot(a, b))
    for a, label, x in rows:
        if a not in anchors:
            continue
        ranked = sorted((-score(x, v), i, other) for i, other, v in rows if i != a)
        for p, pid, _ in [r for r in ranked if r[2] == label][:5]:
            found = [r for r in ranked if r[2] != label and percent * -p <= 100 * -r[0] <= 100 * -p][:5]
            out |= {(a, pid, k, i, -p, -s) for k, (s, i, _) in enumerate(found, 1)}
    return out


def test_negatives_equal_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 60)
    monkeypatch.setattr(negatives, "CHUNK", 7)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), [float(v) for v in rng.integers(-3, 6, 4)]) for i in range(300)]
    rows += [(300 + i, i % 3, [2.0, 2.0, 2.0, 2.0]) for i in range(80)]  # copies: ties everywhere
    odd = [(900, None, [1.0] * 4), (905, 1, None), (910, 1, [1.0, None, 1.0, 1.0]), (915, 1, [float("nan")] * 4), (920, 2, []), (None, 1, [1.0] * 4), (925, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("clash"))
    got = {tuple(r) for r in negatives.mine_negatives(table, F.col("vec_id") % 5 == 0).collect()}
    assert got == plain_negatives(rows, {i for i, _, _ in rows if i % 5 == 0})
    assert negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_tree_bounds_spare_most_scores_of_clustered_rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(8, 16)) * 10
    rows, anchors = (np.concatenate([c + rng.normal(size=(n, 16)) * 0.01 for c in centres]) for n in (100, 10))
    scores = negatives.BoundedScores(anchors, rows)
    for at in scores.order.tolist():
        scores.enter(at)
        exact = rows @ anchors[at]
        assert (scores.low[at] <= exact).all() and (exact <= scores.high[at]).all()
        ((found, values),) = negatives.best_in_windows(scores, at, np.ones(len(rows), bool), [(-np.inf, np.inf)], 5)
        assert values == pytest.approx(np.sort(exact)[::-1][:5])
    assert scores.computed < 0.4 * len(rows) * len(anchors)


def toxic_texts(n: int, seed: int):
    """Made-up texts: every fourth one holds an insult in one of many inflections."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(1, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "Blorgh" + rng.choice(["", "y", "ish", "est", "ing"])
        yield i, " ".join(words), int(i % 4 == 0)


def test_toxicity_on_held_out_texts(spark):
    made = list(toxic_texts(1200, 1))
    docs = spark.createDataFrame([m[:2] for m in made] + [(5000, None), (5001, ""), (None, "blorgh"), (1, made[1][1])], "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, y) for i, _, y in made if i % 3] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == len(made) + 4 and all(0 <= r["score"] <= 1 for r in got)
    truth = {i: y for i, _, y in made}
    wrong = [r for r in got if not r["learned"] and r["doc_id"] in truth and r["predicted"] != truth[r["doc_id"]]]
    assert len(wrong) <= 6
    assert {r["predicted"] for r in got if r["doc_id"] in (5000, 5001)} == {0}


def test_toxicity_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r["predicted"] for r in toxicity.toxicity_scores(docs, labels, F.lit(True)).collect()} == {0}
    assert toxicity.toxicity_scores(docs.limit(0), labels.limit(0), F.lit(True)).count() == 0


def test_risk_stays_non_negative():
    """With every unlabelled text toxic, a prior of one half must not drive the other class below zero risk."""
    toxic = np.ones((50, 1))
    weights = toxicity.fit_positive_unlabelled(toxic, np.r_[toxic, np.zeros((50, 1))], 0.5)
    assert np.isfinite(weights).all() and weights.sum() > 1 and weights[-1] < -1
