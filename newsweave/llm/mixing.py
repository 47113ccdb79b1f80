"""Mix the sources of a corpus to target shares of words.

Entropy balancing looks for document rates as close as possible, in relative
entropy weighted by words, to taking every document once, while each source
yields its target number of words.  The convex dual has one multiplier per
source; a document's rate is the exponential of its source's multiplier.  Rates
are then rounded to whole copies, and a few documents per source are taken once
more or once less until the source's words meet its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from newsweave.llm.storage import uniform, written
from newsweave.session import ship_package

MAX_COPIES = 3
NEWTON_STEPS = 60
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn.

    ``sources`` has one row per source, so the ordering is over names only.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def share_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Split all words among the sources by ``weight``, none above ``max_copies`` times its own.

    What a full source leaves over is shared again by weight, so a target is
    ``min(limit, level * weight)`` with one level for all.  With the sources in
    order of limit per weight, the level is the largest of
    (words left after the first k limits) / (weight after the first k).
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, total = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.col("all_words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("limit", F.col("source_size") * float(max_copies))
            .withColumn("all_words", F.sum("source_size").over(total).cast("double"))
            .withColumn("level", level).withColumn("level", F.max("level").over(total))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def balanced_rates(targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Solve the dual by Newton steps, every source in its own row and task.

    The derivative of the dual is ``size * exp(m) - target``.  It is convex in
    ``m``; from the upper end of the range the steps fall to the root without
    overshooting.
    """
    yielded = lambda m: F.col("source_size") * F.exp(m)
    root = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.log(F.lit(float(max_copies))),
                       lambda m, _: m - (yielded(m) - F.col("target")) / yielded(m))
    return targets.withColumn("rate", F.when(F.col("target") > 0, F.least(F.exp(root), F.lit(float(max_copies)))).otherwise(0.0))


def _corrections(rungs: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of falling size whose extra or missing copy closes one source's gap.

    A document may stand for both a copy more and one less; it is changed once at most.
    """
    gap, chosen = float(rungs["gap"].iloc[0]), {}
    for r in rungs.sort_values(["size", "doc_id"], ascending=False).itertuples():
        if r.doc_id not in chosen and r.step * gap > 0 and r.size <= abs(gap) + r.size / 2:
            chosen[r.doc_id] = r.step
            gap -= r.step * r.size
    return pd.DataFrame(chosen.items(), columns=["doc_id", "step"])


def mix(docs: DataFrame, weigh=repeating_weights, max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns pass through
    unless they carry one of the added names, which are replaced.  ``weigh`` adds
    ``weight`` to a table of (source, source_size).  Null and empty texts have
    size 0.  Rows that share a ``doc_id`` are taken equally often; rows without
    one are rounded alike.  Equal input gives equal output.  Only sums per source
    and one document per source and size class are gathered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("size", "source_size", "target", "copies", "rate", "step")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = written(balanced_rates(share_targets(weigh(sources), max_copies), max_copies), "rates")

    def rounded(rows: DataFrame) -> DataFrame:
        joined = rows.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        return joined.drop("_source").withColumn(
            "copies", F.least(F.floor(F.col("rate") + uniform("doc_id", seed=seed)), F.lit(max_copies)).cast("long"))

    first = rounded(sizes)
    gaps = first.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    step = F.explode(F.array(F.lit(1), F.lit(-1))).alias("step")
    rungs = (first.where("size > 0 and doc_id is not null").select("source", "doc_id", "size", "copies", step)
             .where(((F.col("step") > 0) & (F.col("copies") < max_copies)) | ((F.col("step") < 0) & (F.col("copies") > 0)))
             .groupBy("source", "step", F.floor(F.log2("size") * 4).alias("class"))
             .agg(F.min_by(F.struct("doc_id", "size"), F.struct(uniform("doc_id", seed=seed + 1), "doc_id")).alias("d"))
             .select("source", "step", "d.*"))
    steps = written(rungs.join(gaps.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                    .drop("_source").groupBy("source").applyInPandas(_corrections, "doc_id long, step long")
                    .groupBy("doc_id").agg(F.max("step").alias("step")), "steps")
    return (rounded(docs.withColumn("size", word_count(F.col("text"))))
            .join(steps.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(max_copies), F.col("copies") + F.coalesce("step", F.lit(0)))).cast("long"))
            .drop("_doc", "step", "rate"))


def repeated(mixed: DataFrame) -> DataFrame:
    """Write each row of a mix as often as its ``copies`` say; rows with none go."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy")


def source_mix(spark, folder: str) -> DataFrame:
    """Words that a balanced mix of ``documents`` takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
