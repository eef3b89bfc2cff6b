"""Where jobs write their tables, and how they write them.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor sees the same files and a lost executor loses nothing.  A
local session without that setting (a laptop or a test) gets a fresh folder of its
own, which is then also set as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolab.sources.tables import FEED_SCHEMA

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="rotolab-")
        root = _LOCAL_ROOTS[key]
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of two inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{shared_root(spark)}/rotolab/{dataset_tag(data_dir)}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write Parquet; with ``dynamic`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table; with its ``schema``, one without any row reads back as well."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def files_stamp(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or written again.

    Only names, sizes and times are read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    n, total = files.agg(F.count("*"), F.sum(mark)).first()
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:16]


def kept(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """The table that ``keep`` has written to ``folder``, or None if there is no complete one."""
    try:
        name = spark.read.text(f"{folder}/ready").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return read_back(spark, f"{folder}/{name[0]}", schema) if name else None


def keep(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` for later jobs.  Its name is noted last, so they never see half a table, whoever else writes one."""
    name = f"table-{uuid.uuid4().hex}"
    write_table(df, f"{folder}/{name}", partition_by)
    df.sparkSession.createDataFrame([(name,)], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/ready")
    return read_back(df.sparkSession, f"{folder}/{name}", df.schema)


# Quotes are doubled, and line breaks and outer spaces inside quotes are kept, so texts come back to the character.
_CSV = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str, schema, missing: str = "NA") -> DataFrame:
    """Read CSV files with a header; ``missing`` and empty texts are null.

    Texts may hold line breaks, so each file is read by one task: keep files to a few hundred megabytes.
    """
    return spark.read.options(**_CSV, nullValue=missing, emptyValue=missing).schema(schema).csv(path)


def scan_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's feed files in CSV, which write '-' for missing values."""
    return scan_csv(spark, path, FEED_SCHEMA, "-")


def write_csv(df: DataFrame, path: str, missing: str = "NA") -> None:
    """Write CSV files with a header and quoted values, gzipped, as they repeat most of their text; replaces what is there."""
    options = {k: v for k, v in _CSV.items() if k != "multiLine"}
    stamp = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.mode("overwrite").options(**options, quoteAll=True, compression="gzip", nullValue=missing, timestampFormat=stamp).csv(path)
