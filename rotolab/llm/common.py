"""Small helpers the text operators share: words, fold tests and written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.sources.store import shared_root

WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and read it from there.

    Later stages start from the files, so a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/rotolab/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """crc32 of the key's decimal text, modulo ``folds``; a null key counts as fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def task_count(spark: SparkSession) -> int:
    """Tasks for work that is spread by hand: as many as the session shuffles into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case (other letters stay as they are)."""
    return text.lower().split() if text else []
