"""Which rows of a table of vectors can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sound(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has no null, infinite or undefined entry and the table's most frequent length.

    Of equally frequent lengths the larger counts; empty vectors never do.
    """
    whole = df.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (length["length"] if length else 0))
