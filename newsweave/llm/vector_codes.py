"""Compress vectors to short codes by product quantisation.

A vector is cut into parts, and each part is replaced by the nearest entry of its
position's codebook.  Codebooks are improved by Lloyd's rounds.  Parts live with the
entry that they belong to: the tasks that hold an entry's members sum them up, and
after a round only parts whose nearest entry has changed are shuffled to their new
owner.  An entry with more members than a task's fair share is split by a salt.
All arithmetic is on whole numbers, so reruns agree exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from newsweave.llm.storage import written
from newsweave.llm.vectors import sound
from newsweave.llm.word_bpe import small_batches
from newsweave.session import ship_package

PARTS, ENTRIES, ROUNDS, STEPS = 4, 256, 4, 1024
#: Whole numbers beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 27
PART = "row long, position int, was int, entry int, error long, part array<int>"


def _whole(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers of 1/STEPS, cut into parts; zeros fill up the last one."""
    numbers = np.clip(np.floor(vectors * STEPS), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % parts))).reshape(len(numbers), parts, -1)


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the nearest entries, and its squared distance."""
    most = max(int(np.abs(values).max(initial=0)), int(np.abs(book).max(initial=0)))
    if 4 * book.shape[1] * most**2 < 1 << 53:  # doubles hold every intermediate result exactly
        entry = np.argmin((book * book).sum(axis=1) - 2.0 * (values.astype(np.float64) @ book.T.astype(np.float64)), axis=1)
    else:
        entry = np.array([np.argmin(((v - book) ** 2).sum(axis=1)) for v in values], np.int64)
    return entry, ((values - book[entry]) ** 2).sum(axis=1)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("part").flatten()).astype(np.int64).reshape(batch.num_rows, -1)


def _assign(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give every part its nearest entry and remember the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4000):
            values, position = _values(batch), np.asarray(batch.column("position"))
            entry, error = np.empty(len(position), np.int32), np.empty(len(position), np.int64)
            for p in np.unique(position):
                own = position == p
                entry[own], error[own] = nearest(values[own], books[p])
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "position": position, "was": batch.column("entry"),
                                              "entry": entry, "error": error, "part": batch.column("part")})

    return run


def _member_sums(entries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum and number of the members of each entry that a task holds, one row for each number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in small_batches(batches, 4000):
            owner = np.asarray(batch.column("position")).astype(np.int64) * entries + np.asarray(batch.column("entry"))
            order = np.argsort(owner, kind="stable")
            starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
            counted = np.column_stack([_values(batch), np.ones(batch.num_rows, np.int64)])
            for k, total in zip(owner[order][starts].tolist(), np.add.reduceat(counted[order], starts)):
                sums[k] = sums.get(k, 0) + total
        for k, total in sums.items():
            yield pa.RecordBatch.from_pydict({"owner": np.full(len(total), k), "place": np.arange(len(total)), "total": total})

    return run


def _at_home(parts: DataFrame) -> DataFrame:
    """Move the parts that changed their entry to its owners; the others stay where they are."""
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = parts.groupBy("position", "entry").agg(F.count("*").alias("n"))
    share = members.agg((F.sum("n") / tasks).alias("share"))
    splits = members.crossJoin(F.broadcast(share)).select("position", "entry", F.ceil(F.col("n") / F.col("share")).alias("splits"))
    moving = parts.where("entry <> was").join(F.broadcast(splits), ["position", "entry"])  # at most one row for each entry
    salt = F.pmod(F.xxhash64("row"), F.col("splits"))
    return parts.where("entry = was").unionByName(moving.repartition("position", "entry", salt).drop("splits"))


def compress(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` and ``error`` to the rows of ``df`` (vec_id, embedding), without ``embedding``; also return the codebooks.

    Rows whose vector is null, has a null or non-finite entry or an unusual length are
    left out.  The codebooks, one for each position, start from the vectors of smallest
    vec_id; a table of fewer rows has as many entries.  ``code`` holds each part's
    entry in hexadecimal digits, ``error`` the squared distance in steps of 1/1024.
    Repeated rows are coded alike.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = written(sound(df).drop("code", "error", "row").withColumn("row", F.monotonically_increasing_id()), "vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return rows.drop("row", "embedding").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    books = _whole(np.array([r[0] for r in first], np.float64), parts).transpose(1, 0, 2)
    entries = len(first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            values = np.asarray(batch.column("embedding").flatten()).astype(np.float64).reshape(batch.num_rows, -1)
            numbers = _whole(values, parts)
            n, width = numbers.shape[0] * parts, numbers.shape[2]
            none = np.full(n, -1, np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": np.repeat(np.asarray(batch.column("row")), parts), "position": np.tile(np.arange(parts, dtype=np.int32), numbers.shape[0]),
                "was": none, "entry": none, "error": np.zeros(n, np.int64),
                "part": pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), numbers.reshape(-1).astype(np.int32))})

    members = rows.select("row", "embedding").mapInArrow(cut, PART)
    for _ in range(rounds):
        assigned = written(members.mapInArrow(_assign(books), PART), "parts")
        members.unpersist()
        members = _at_home(assigned).persist(StorageLevel.DISK_ONLY)
        sums = members.mapInArrow(_member_sums(entries), "owner long, place long, total long").groupBy("owner", "place").agg(F.sum("total").alias("total"))
        found = np.zeros((parts * entries, books.shape[2] + 1), np.int64)
        for owner, place, total in sums.collect():  # as many numbers as the codebooks have
            found[owner, place] = total
        used = found[:, -1] > 0
        books = books.reshape(len(found), -1).copy()
        books[used] = found[used, :-1] // found[used, -1:]
        books = books.reshape(parts, entries, -1)
    digits = max(2, len(f"{entries - 1:x}"))
    coded = written(members.mapInArrow(_assign(books), PART).select("row", "position", "entry", "error"), "codes")
    members.unpersist()
    code = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda s: F.lpad(F.lower(F.hex(s["entry"])), digits, "0")), "")
    codes = coded.groupBy("row").agg(code.alias("code"), F.sum("error").alias("error"))
    return rows.drop("embedding").join(codes, "row").drop("row"), books


def embedding_codes(spark, folder: str) -> DataFrame:
    """Code of every stored vector, with the error that each label's vectors have in total."""
    coded, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    coded = coded.select("vec_id", "label", "code", "error")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
