"""Writers for the stored output tables.

Weekly outputs are partitioned by ``week_start`` and written with dynamic
partition overwrite, so rerunning a week replaces that week's rows instead
of adding copies, and other weeks are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsweave.session import new_run_dir


def replace_weeks(df: DataFrame, path: str, fmt: str = "parquet", key: str = "week_start") -> None:
    """Write ``df`` partitioned by ``key``, replacing only the partitions it holds."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key)
     .format(fmt)
     .save(path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Unlike a checkpoint this starts a fresh plan, without the constraints and size
    estimates that a loop would otherwise pile up from round to round.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def replace(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)
