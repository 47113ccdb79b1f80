"""Intermediate tables in the session's shared folder, and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newsweave.functions.text import let
from newsweave.session import new_run_dir


def written(df: DataFrame, name: str, free: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that ran on it.  With ``free``, the shuffle files of this write are deleted at
    once instead of when the driver collects its garbage.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true" if free else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the given columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))
