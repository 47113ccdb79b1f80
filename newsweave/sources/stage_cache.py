"""A reusable CSV stage for extracted triples and chunks.

Extraction is the expensive step; its rows are kept as pipe-delimited CSV
with a header and read back with a declared schema, so a rerun reuses them
instead of asking the model again unless ``regenerate`` is set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TRIPLE_SCHEMA = "article_id long, chunk_no int, item_no int, node_1 string, node_2 string, edge string"


def cached_stage(spark: SparkSession, path: str, schema: str, build: Callable[[], DataFrame],
                 regenerate: bool = False) -> DataFrame:
    """Rows stored at ``path``, built and written first when absent or ``regenerate``."""
    options = {"header": True, "sep": "|", "quote": '"', "escape": '"', "multiLine": True}
    if not regenerate:
        try:
            return spark.read.options(**options).schema(schema).csv(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    build().write.mode("overwrite").options(**options).csv(path)
    return spark.read.options(**options).schema(schema).csv(path)
