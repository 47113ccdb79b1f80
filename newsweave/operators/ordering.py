"""Global ordinals without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
``ordinal`` instead range-sorts the rows, numbers them inside each sorted
partition, and adds the row count of all earlier partitions, taken from a
per-partition count table whose size is the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.session import work_dir

_LOCAL_BITS = 33


def ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (a total order)."""
    # Stored once: a second run of the sort could split the rows differently.
    work_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    with_part = (sorted_df
                 .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                 .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))
