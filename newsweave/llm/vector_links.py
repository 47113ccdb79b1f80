"""Link vectors of high cosine similarity by collisions of their strongest directions.

Directions come in two lists; a vector takes part in the pairs of directions, one of
each list, on which its projections have the largest sums.  Close vectors share such a
pair, others rarely do.  The lists grow with the square root of the number of vectors,
so that a pair of directions does not fill up.  Vectors that collide are compared by a
sketch of signs first, and exactly if that leaves open whether they are similar enough.
The number of pairs that a vector takes part in is calibrated on random vectors that
are just similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from newsweave.llm.components import components
from newsweave.llm.storage import written
from newsweave.llm.word_bpe import small_batches
from newsweave.session import ship_package

THRESHOLD, RECALL, SIGNS = 0.9, 0.998, 128


def directions(dimension: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two lists of ``width`` directions, and those whose signs make up the sketch."""
    random = np.random.default_rng(dimension)
    one, other = random.standard_normal((2, dimension, width), np.float32)
    return one, other, random.standard_normal((dimension, SIGNS), np.float32)


def list_width(count: int) -> int:
    """How many directions each list holds for ``count`` vectors."""
    return 1 << max(7, math.ceil(math.log2(4 * math.sqrt(count))))


def strongest(values: np.ndarray, one: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Of each vector, the ``most`` pairs of directions with the largest sums of projections."""
    sides = []
    for projected in (values @ one, values @ other):
        at = np.argpartition(-projected, most - 1, axis=1)[:, :most]
        sides.append((at, np.take_along_axis(projected, at, axis=1)))
    (i, x), (j, y) = sides
    best = np.argpartition(-(x[:, :, None] + y[:, None, :]).reshape(len(values), -1), most - 1, axis=1)[:, :most]
    return np.take_along_axis(i, best // most, axis=1) * one.shape[1] + np.take_along_axis(j, best % most, axis=1)


def calibrated(dimension: int, threshold: float, width: int, pairs: int = 2000) -> int:
    """In how many pairs of directions a vector takes part.

    At least a share RECALL of random vectors exactly at the threshold then collide.
    """
    random, (first, second, _) = np.random.default_rng(5), directions(dimension, width)
    one, other = random.standard_normal((2, pairs, dimension))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    near = threshold * one + np.sqrt(max(0.0, 1 - threshold**2)) * other
    most = 12
    while most < width:
        taken = [np.concatenate([strongest(part.astype(np.float32), first, second, most) for part in np.array_split(v, 10)]) for v in (one, near)]
        if np.mean([len(np.intersect1d(a, b, assume_unique=True)) > 0 for a, b in zip(*taken)]) >= RECALL:
            return most
        most += most // 3
    return width


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def linked_vectors(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``df`` (vec_id, embedding).

    Vectors link if their cosine, in double precision, is at least ``threshold``; a
    component is named by its smallest vec_id, which is the one kept.  Null, empty
    and zero vectors and those with a null or non-finite component link with
    nothing, nor do vectors of different length.  Equal vectors are compared once
    and counted as often as they occur.  A vec_id should occur once.
    """
    spark = df.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn(
        "norm", F.when(finite & F.exists("embedding", lambda x: x != 0), F.sqrt(_dot("embedding", "embedding"))))
    usable = rows.where("norm > 0 and vec_id is not null")
    distinct = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("norm").alias("norm")), "vectors")
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("embedding")).count().collect()}
    widths = {n: list_width(count) for n, count in sizes.items()}
    held = spark.sparkContext.broadcast({n: (width, calibrated(n, threshold, width)) for n, width in widths.items()})

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {n: directions(n, width) for n, (width, _) in held.value.items()}
        for batch in small_batches(batches, 500):
            lists, ids, norms = batch.column("embedding"), np.asarray(batch.column("vec")), np.asarray(batch.column("norm"))
            lengths = np.asarray(lists.value_lengths())
            for n in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == n)
                values = (np.asarray(lists.take(pa.array(own)).flatten(), np.float64).reshape(-1, n) / norms[own][:, None]).astype(np.float32)
                (one, other, signs), most = known[n], held.value[n][1]
                sketch = np.packbits(values @ signs > 0, axis=1).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(len(own) * most, n, np.int32), "direction": strongest(values, one, other, most).reshape(-1),
                    "vec": np.repeat(ids[own], most), "low": np.repeat(sketch[:, 0], most), "high": np.repeat(sketch[:, 1], most)})

    ends = written(distinct.mapInArrow(project, "size int, direction long, vec long, low long, high long"), "projections")
    # Each sign differs with this probability at the threshold; four deviations more are let through.
    apart = math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    most_apart = math.ceil(SIGNS * apart + 4 * math.sqrt(SIGNS * apart * (1 - apart)))
    other = ends.select("size", "direction", *(F.col(c).alias(f"{c}_b") for c in ("vec", "low", "high")))
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high_b")))
    pairs = (ends.join(other, ["size", "direction"]).where((F.col("vec") < F.col("vec_b")) & (differing <= most_apart))
             .select(F.col("vec").alias("a"), F.col("vec_b").alias("b")).distinct())
    side = lambda s: distinct.select(F.col("vec").alias(s), F.col("embedding").alias(f"e_{s}"), F.col("norm").alias(f"n_{s}"), F.col("copies").alias(f"copies_{s}"))
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").where(_dot("e_a", "e_b") / (F.col("n_a") * F.col("n_b")) >= threshold)
                    .select("a", "b", "copies_a", "copies_b"), "links")
    ways = links.select(F.col("a").alias("vec"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a"))
    counts = ways.groupBy("vec").agg(F.sum("n").alias("n"))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "vec")
    classes = distinct.join(counts, "vec", "left").join(joined, "vec", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    alone = rows.where("norm is null or norm = 0 or vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = usable.select("vec_id", "embedding").join(classes, "embedding").select("vec_id", "n_links", "component_id").union(alone)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark, folder: str) -> DataFrame:
    """Number of links and component of every stored vector."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
