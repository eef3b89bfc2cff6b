"""Jobs of the text operators: each reads its table in ``data_dir`` and returns the digest of its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.llm import hidden_markov, language, mixing, nearest, packing, passages, quality, simhash, toxicity
from rotolab.llm.common import fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _plain(text: str):
    """The words of a text column joined by single spaces; null counts as no words."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them; one tenth stays held out."""
    docs = _table(spark, data_dir, "documents")
    scored = hidden_markov.score_texts(docs, fold(F.col("doc_id"), 10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to passages of 13 words seen in a smaller document, and a digest of the rest."""
    cut = passages.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_plain("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_texts(_table(spark, data_dir, "documents"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes of every document so that its sources weigh 1, 2 and 3 in turn."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components rounded to 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _table(spark, data_dir, "embeddings").where(usable).withColumn("embedding", steps)
    found = nearest.top_matches(rows, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = language.predict_languages(docs, fold(F.col("doc_id"), 5) != 0)
    return found.withColumn("held_out", ~F.col("learned")).drop("learned")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality.quality_scores(docs, labels, fold(F.col("doc_id"), 5) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.toxicity_scores(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")
