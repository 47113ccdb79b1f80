"""Whiten vectors: project them on their main directions, each with unit variance.

The directions are the leading eigenvectors of the covariance, found by the
Jacobi-Davidson method.  The covariance is never built: Spark multiplies it with a few
vectors at a time, summing over the centred rows.  Each outer step takes the best
approximations within a growing subspace (Rayleigh-Ritz), locks those that are exact to
double precision and improves all others at once by a few MINRES steps on their
projected correction equations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from newsweave.llm.storage import written
from newsweave.llm.vectors import sound
from newsweave.llm.word_bpe import small_batches
from newsweave.session import ship_package

#: MINRES steps for each correction, vectors beyond the wanted ones at the start, outer steps at most, and when to start anew from the best vectors.
COMPONENTS, INNER, SPARE, OUTER, LARGEST_BASIS = 16, 4, 4, 60, 4
EXACT = 8 * np.finfo(float).eps


@dataclass
class Whitening:
    """Number and sums of the fitted vectors; their main directions (columns), variances along them, and total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    #: Largest deviation of the whitened vectors' covariance from the identity.
    identity_error: float

    def centred(self, batch: pa.RecordBatch, column: str) -> np.ndarray:
        return _centred(batch.column(column), self.n, self.sums)


def _centred(vectors: pa.ListArray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean; its whole part is taken off first, so that no digits are lost."""
    whole = sums // n
    return (np.asarray(vectors.flatten()).reshape(-1, len(sums)) - whole).astype(np.float64) - (sums - whole * n) / n


def _summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: str) -> np.ndarray | int:
    """Add up the array that ``part`` makes of each task's rows; a few tasks add in between."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"total": pa.array([part(batches)])})

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.asarray(v.values) for batch in batches for v in batch.column("total") if len(v.values)]
        yield pa.RecordBatch.from_pydict({"total": pa.array([np.sum(found, axis=0)] if found else [], pa.list_(pa.int64() if kind == "long" else pa.float64()))})

    tasks = max(1, math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    schema = f"total array<{kind}>"
    return sum(np.array(r[0]) for r in rows.mapInArrow(first, schema).repartition(tasks).mapInArrow(again, schema).collect())


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``right``; a step makes one product for all."""
    norm = lambda v: np.maximum(np.linalg.norm(v, axis=0), np.finfo(float).tiny)
    before, now = np.zeros_like(right), right
    size = left = norm(right)
    out, w_before, w = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c_before = c = np.ones(right.shape[1])
    s_before = s = np.zeros(right.shape[1])
    for _ in range(steps):
        now = now / size
        after = product(now)
        along = (after * now).sum(axis=0)
        after = after - along * now - size * before
        larger = norm(after)
        a = c * along - c_before * s * size
        length = np.hypot(a, larger)
        w_before, w = w, (now - s_before * size * w_before - (s * along + c_before * c * size) * w) / length
        s_before, c_before, s, c = s, c, larger / length, a / length
        out = out + c * left * w
        left = -s * left
        before, now, size = now, after, larger
    return out


def leading(product: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, given its product with a block of vectors."""
    wanted = min(wanted, dimension)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((dimension, min(dimension, wanted + SPARE))))[0]
    image = product(basis)
    for _ in range(OUTER):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, mapped = basis @ turn, image @ turn
        rest = (mapped - found * values)[:, :wanted]
        still = np.linalg.norm(rest, axis=0) > EXACT * dimension * abs(values[0])
        if not still.any() or basis.shape[1] == dimension:
            break
        locked, own, shift = found[:, :wanted][:, ~still], found[:, :wanted][:, still], values[:wanted][still]

        def beside(v: np.ndarray) -> np.ndarray:
            v = v - locked @ (locked.T @ v)
            return v - own * (own * v).sum(axis=0)

        better = minres(lambda v: beside(product(v) - shift * v), -beside(rest[:, still]), INNER)
        if min(basis.shape[1] + better.shape[1], dimension) > LARGEST_BASIS * wanted and basis.shape[1] > wanted + SPARE:
            basis, image = found[:, :wanted + SPARE], mapped[:, :wanted + SPARE]
        better = better / np.maximum(np.linalg.norm(better, axis=0), np.finfo(float).tiny)
        for _ in range(2):
            better = better - basis @ (basis.T @ better)
            left, sizes, _ = np.linalg.svd(better, full_matrices=False)
            better = left[:, sizes > 1e-10 * max(1.0, sizes[0])][:, :dimension - basis.shape[1]]
        if not better.shape[1]:
            break
        basis, image = np.column_stack([basis, better]), np.column_stack([image, product(better)])
    found = np.linalg.qr(found[:, :wanted])[0]
    return values[:wanted], found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(wanted)])


def fit(df: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors of ``df``, whole numbers of one length; without any there is nothing to learn."""
    ship_package(df.sparkSession)
    rows = written(df.select(F.col(vector).alias("vector")).distinct(), "vectors")
    one = rows.first()
    if one is None:
        return None
    dimension = len(one[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(dimension + 1, np.int64)
        for batch in batches:
            total[:-1] += np.asarray(batch.column(0).flatten()).reshape(-1, dimension).sum(axis=0)
            total[-1] += batch.num_rows
        return total

    *totals, n = _summed(rows, sums, "long").tolist()
    totals = np.array(totals, np.int64)

    def product(block: np.ndarray) -> np.ndarray:
        """Covariance times ``block``."""

        def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros_like(block)
            for batch in small_batches(batches, 4000):
                centred = _centred(batch.column(0), n, totals)
                total += centred.T @ (centred @ block)
            return total.reshape(-1)

        return _summed(rows, part, "double").reshape(block.shape) / n

    def spread(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return np.array([sum(float((_centred(b.column(0), n, totals) ** 2).sum()) for b in small_batches(batches, 4000))])

    _, directions = leading(product, dimension, components)
    total = float(_summed(rows, spread, "double")[0]) / n
    inner = directions.T @ product(directions)
    variances = np.diag(inner).copy()
    variances[variances <= EXACT * dimension * total] = 0
    there = variances > 0
    scale = np.sqrt(variances[there])
    error = np.abs(inner[np.ix_(there, there)] / np.outer(scale, scale) - np.eye(len(scale))).max(initial=0)
    return Whitening(n, totals, directions, variances, total, float(error))


def whiten(df: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """Add ``whitened``: each vector's place along the main directions; null along those in which nothing varies."""
    ship_package(df.sparkSession)
    df = df.drop("whitened")
    with np.errstate(divide="ignore"):
        scaled = model.directions / np.where(model.variances > 0, np.sqrt(model.variances), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4000):
            places = model.centred(batch, vector) @ scaled
            edges = np.arange(0, places.size + 1, places.shape[1], dtype=np.int32)
            yield batch.append_column("whitened", pa.ListArray.from_arrays(edges, pa.array(places.reshape(-1), from_pandas=True)))

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """Every stored vector along the main directions of all, in steps of 1/64."""
    steps = F.transform("embedding", lambda c: (F.floor(F.greatest(F.least(c.cast("double"), F.lit(1e9)), F.lit(-1e9)) * 64) + 1_000_000).cast("long"))
    vectors = written(sound(spark.read.parquet(f"{folder}/embeddings.parquet")).select("vec_id", steps.alias("vector")), "steps")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(model.n).cast("long"), F.array(*(F.lit(s).cast("long") for s in model.sums.tolist()))
    apart = F.transform(F.arrays_zip(F.col("vector").alias("x"), sums.alias("s")), lambda p: F.try_subtract(F.try_multiply(n, p["x"]), p["s"]))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))  # null beyond 64 bits
    explained = F.array(*(F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.variances))
    return (whiten(vectors.withColumn("deviation", deviation), model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
