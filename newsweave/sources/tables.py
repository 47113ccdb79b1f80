"""Access to the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "articles", "feed_sources", "feed_fetches", "feed_messages", "label_replies",
    "extraction_replies", "weekly_digests", "weekly_network_stats", "weekly_node_stats",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table that earlier runs wrote at ``path``, or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
