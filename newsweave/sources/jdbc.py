"""Relational tables over JDBC: parallel reads and appends or replacements.

A table read splits on a numeric ``partition_column`` between its bounds so
executors read in parallel instead of through one connection.  Array columns
are JSON-encoded on write, since most JDBC targets have no array type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read a table (or a parenthesized subquery with an alias) from ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def _jdbc_ready(df: DataFrame) -> DataFrame:
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct")
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Append to (``mode='append'``) or replace (``'overwrite'``) a table."""
    writer = _jdbc_ready(df).write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
