"""The pipeline's source mix on odd rows made here: repeated and null ids, clashing names, no rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from rotolab.llm import mixing


def test_mix_stage_on_odd_rows(spark):
    form = "doc_id long, text string, source string, copies string"
    rows = [(1, "a b c", "x", "p"), (1, "d e f", "x", "q"), (None, "g h i", "x", "r"), (2, None, "x", "s"), (3, "j k l", None, "t")]
    docs = spark.createDataFrame(rows, form)
    got = corpus_pipeline.mix_sources(spark, docs, "")
    assert got.schema == docs.schema
    found = [tuple(r) for r in got.collect()]
    assert set(found) <= set(rows) and all(found.count(r) <= 3 for r in rows)
    words = {s: sum(len((r[1] or "").split()) for r in found if r[2] == s) for s in ("x", None)}
    assert abs(words["x"] - 4) <= 5 and abs(words[None] - 8) <= 2
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_mix_in_place_meets_its_targets_without_moving_texts(spark, capsys):
    source = F.when(F.col("id") % 3 > 0, "a").when(F.col("id") % 2 > 0, "b").when(F.col("id") % 60 == 0, "rare")
    docs = spark.range(0, 6000, 1, 40).select(source.alias("source"), F.expr("repeat('w ', cast(1 + id * 7 % 90 as int))").alias("text"), "id")
    mixed = mixing.take_mix(docs)
    mixed.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out.split("Window")[0]
    words = F.sum(F.regexp_count("text", F.lit("w"))).alias("size")
    sizes = docs.groupBy("source").agg(words)
    want = {r["source"]: (r["target"], r["source_size"]) for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    got = {r["source"]: r["size"] for r in mixed.groupBy("source").agg(words).collect()}
    assert set(got) == set(want) == {"a", "b", "rare", None}
    for name, (target, _) in want.items():
        assert abs(got[name] - target) < 0.01 * target + 90, name
    assert mixed.groupBy("id").count().agg(F.max("count")).first()[0] <= 3
    once, again = (sorted(r["id"] for r in rows.select("id").collect()) for rows in (mixed, mixing.take_mix(docs)))
    assert once == again  # the same rows in the same tasks: the same choice
