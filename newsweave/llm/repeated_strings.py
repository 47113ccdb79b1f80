"""Cut out long byte strings that an earlier document already holds.

All suffixes of the corpus are compared by their first bytes.  A task sorts one bucket
of suffixes, and only one of PASSES lots of buckets is on disk at a time.  Most suffixes never travel:
positions of a difference cover are compared first.  Modulo the cover's period, any
two positions lie at the same distance before two cover positions, so two equal
strings of 50 bytes always hold equal shorter strings at cover positions.  Only
suffixes close before a cover position whose string occurs in several documents can
tie with others, and only those are sorted.

Texts are packed into blocks of about a megabyte.  A block sends each string once,
however often it occurs there, so a very common string costs one entry for each
block.  Buckets answer with one bit for each entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from newsweave.llm.shingles import BYTE, Powers, scrambled
from newsweave.llm.storage import written
from newsweave.session import ship_package

WIDTH = 50
#: Every difference modulo 21 is one between two of these numbers.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
BLOCK_BYTES, BUCKET_ENTRIES, SLICE, PASSES = 1 << 20, 1 << 20, 1 << 20, 3
LAST_ID = (1 << 63) - 1


def digests(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """64-bit digests of the strings of ``width`` bytes that start at the ascending positions ``at``."""
    out = np.empty(len(at), np.uint64)
    up, down = Powers.to(SLICE + width + 1)
    edges = np.searchsorted(at, np.arange(0, len(data) + SLICE, SLICE))
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        if low < high:
            values = BYTE[data[k * SLICE:(k + 1) * SLICE + width]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
            own = at[low:high] - k * SLICE
            out[low:high] = scrambled((sums[own + width] - sums[own]) * down[own])
    return out


def bucket_of(found: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of digests."""
    return ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for the items between any two neighbouring edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _edges(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])


class Block:
    """Some documents' bytes one after another, with the strings that may repeat."""

    def __init__(self, docs: pa.ListScalar, sizes: pa.ListScalar, data: pa.BinaryScalar):
        self.docs = docs.values
        self.ids = np.asarray(self.docs.fill_null(LAST_ID))
        self.sizes = np.asarray(sizes.values).astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(pa.decompress(data.as_buffer(), int(self.sizes.sum()), "zstd"), np.uint8)

    def _positions(self, width: int, pattern: np.ndarray) -> np.ndarray:
        """Where strings of ``width`` bytes start, taking of each document the positions that the repeated pattern marks."""
        marks = np.resize(pattern, int(self.sizes.max(initial=0)))
        none = np.zeros(width, bool)
        parts = [part for n in self.sizes.tolist() for part in (marks[:max(n - width + 1, 0)], none[:min(n, width - 1)])]
        return np.flatnonzero(np.concatenate(parts)) if parts else np.zeros(0, np.int64)

    def samples(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the cover, and the digests of their strings."""
        at = self._positions(width - PERIOD + 1, np.isin(np.arange(PERIOD), COVER))
        return at, digests(self.data, at, width - PERIOD + 1)

    def suspects(self, width: int, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions whose strings may repeat, their digests and documents.

        ``elsewhere`` tells for each distinct digest of a sample, in order, whether
        another block has it too.
        """
        at, found = self.samples(width)
        order = np.sort(found)
        edges = _edges(order)
        repeated = order[edges[:-1]][elsewhere | (np.diff(edges) > 1)]
        marked = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        marked[at[_among(found, repeated)] + 1] = 1
        before = np.cumsum(marked, dtype=np.int32)
        at = self._positions(width, np.ones(1, bool))
        at = at[before[at + PERIOD] > before[at]]
        return at, digests(self.data, at, width), np.searchsorted(self.ends, at, side="right")


def _among(found: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which digests are among ``some``; at most a few others pass too."""
    low = (1 << 23) - 1
    table = np.zeros(low + 1, bool)
    table[some & found.dtype.type(low)] = True
    return table[found & found.dtype.type(low)]


def _distinct(found: np.ndarray, ids: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests with the smallest document id of each, by bucket and id; and of each input item, its place there and that id."""
    order = np.argsort(found, kind="stable")
    edges = _edges(found[order])
    unique, least = found[order][edges[:-1]], np.minimum.reduceat(ids[order], edges[:-1]) if len(found) else ids
    by = np.lexsort((least, bucket_of(unique, buckets)))
    place = np.empty(len(by), np.int64)
    place[by] = np.arange(len(by))
    of = np.empty(len(found), np.int64)
    of[order] = np.repeat(np.arange(len(unique)), np.diff(edges))
    return unique[by], least[by], place[of], least[of]


def _bits(answers: pa.ListScalar | None) -> np.ndarray:
    """The answers of all buckets to one block, in the order in which it asked."""
    rows = sorted(answers.as_py() or [], key=lambda r: r["bucket"]) if answers is not None else []
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]).astype(bool) for r in rows)])


def _answered(table: pa.Table, answers: np.ndarray, sizes: np.ndarray) -> pa.Table:
    bits = [np.packbits(part).tobytes() for part in np.split(answers, np.cumsum(sizes)[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "n": pa.array(sizes, pa.int32()), "bits": pa.array(bits, pa.binary())})


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each value holds."""
    sizes = np.concatenate([np.asarray(pa.compute.binary_length(c)) for c in column.chunks]) // np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in column]), sizes


def _in_several(table: pa.Table) -> pa.Table:
    """For each sample of a bucket, whether it came from more than one block."""
    keys, sizes = _joined(table["found"], np.uint32)
    order = np.sort(keys)
    return _answered(table, _among(keys, order[1:][order[1:] == order[:-1]]), sizes)


def _in_earlier(table: pa.Table) -> pa.Table:
    """For each suffix of a bucket, whether one of a smaller document starts with the same string."""
    keys, sizes = _joined(table["found"], np.uint64)
    flat = lambda name: np.concatenate([np.asarray(c.flatten()) for c in table[name].chunks])
    ids = np.repeat(flat("ids"), flat("runs"))
    order = np.argsort(keys)
    edges = _edges(keys[order])
    earlier = np.empty(len(keys), bool)
    earlier[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], edges[:-1]), np.diff(edges))
    return _answered(table, earlier, sizes)


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    n = 0
    for batch in batches:
        text = batch.column("text")
        ends = np.cumsum(np.asarray(pa.compute.binary_length(text)).astype(np.int64))
        edges = _edges(ends // block_bytes)
        for low, high in zip(edges[:-1], edges[1:]):
            own, whole = text.slice(low, high - low), pa.array([0, high - low], pa.int32())
            data = b"".join(v.as_buffer() for v in own)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([(TaskContext.get().partitionId() << 32) + n], pa.int64()),
                "docs": pa.ListArray.from_arrays(whole, batch.column("doc_id").slice(low, high - low)),
                "sizes": pa.ListArray.from_arrays(whole, pa.compute.binary_length(own)),
                "data": pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())})
            n += 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block, Callable]]:
    """Each block with its number and a reader of the answers that it got."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield (batch.column("block")[i], Block(*(batch.column(c)[i] for c in ("docs", "sizes", "data"))),
                   lambda name, batch=batch, i=i: _bits(batch.column(name)[i]))


def without_repeats(docs: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    ``spans`` are the maximal runs (start, end) of bytes that lie in a string of
    ``width`` bytes which also starts in a document of smaller doc_id; ``kept`` holds
    all other bytes of the UTF-8 text, and may cut a character.  Null texts count as
    empty.  Rows that share a doc_id never remove anything from each other; rows
    without one come after all others.  A text is never split, so a task's memory
    must hold about 30 times the longest one.  Strings are compared by 64-bit digests.
    """
    if width < 2 * PERIOD:
        raise ValueError(f"width must be at least {2 * PERIOD}")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    blocks = written(texts.mapInArrow(lambda batches: _pack(batches, block_bytes), "block long, docs array<long>, sizes array<int>, data binary"), "blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x))).first()[0] or 0
    buckets = max(1, size * len(COVER) // PERIOD // bucket_entries)
    answer = "block long, bucket int, n int, bits binary"

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block, _ in _blocks(batches):
            found = np.sort(block.samples(width)[1])
            found = found[_edges(found)[:-1]]
            bucket = bucket_of(found, buckets)
            edges = _edges(bucket)
            yield pa.RecordBatch.from_pydict({"block": pa.repeat(number, len(edges) - 1), "bucket": pa.array(bucket[edges[:-1]].astype(np.int32)),
                                              "found": _binary(found.astype(np.uint32), edges)})

    def send_suffixes(batches: Iterator[pa.RecordBatch], lot: int) -> Iterator[pa.RecordBatch]:
        for number, block, answers in _blocks(batches):
            _, found, of = block.suspects(width, answers("cover"))
            own = bucket_of(found, buckets) % np.uint64(PASSES) == lot
            found, of = found[own], of[own]
            found, ids, _, _ = _distinct(found, block.ids[of], buckets)
            bucket = bucket_of(found, buckets)
            edges = _edges(bucket)
            runs = np.unique(np.concatenate([edges, _edges(ids)]))
            lists = np.searchsorted(runs, edges).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "block": pa.repeat(number, len(edges) - 1), "bucket": pa.array(bucket[edges[:-1]].astype(np.int32)), "found": _binary(found, edges),
                "ids": pa.ListArray.from_arrays(lists, ids[runs[:-1]]), "runs": pa.ListArray.from_arrays(lists, np.diff(runs).astype(np.int32))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, answers in _blocks(batches):
            at, found, of = block.suspects(width, answers("cover"))
            _, _, place, least = _distinct(found, block.ids[of], buckets)
            at = at[answers("suffixes")[place] | (block.ids[of] > least)]
            change = np.zeros(len(block.data) + 1, np.int32)
            change[at] += 1
            change[at + width] -= 1
            removed = np.cumsum(change)[:-1] > 0
            starts = block.ends - block.sizes
            first = removed.copy()
            first[1:] &= ~removed[:-1]
            inner = starts[block.sizes > 0]
            first[inner] = removed[inner]
            last = removed.copy()
            last[:-1] &= ~removed[1:] | first[1:]
            low, high = np.flatnonzero(first), np.flatnonzero(last) + 1
            owner = np.searchsorted(block.ends, low, side="right")
            spans = pa.StructArray.from_arrays([pa.array(low - starts[owner]), pa.array(high - starts[owner])], ["start", "end"])
            lists = np.searchsorted(owner, np.arange(len(starts) + 1)).astype(np.int32)
            left = np.concatenate([[0], np.cumsum(~removed)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.docs, "n_bytes": block.sizes, "spans": pa.ListArray.from_arrays(lists, spans),
                "kept": _binary(block.data[~removed], left[np.concatenate([[0], block.ends])])})

    def answers(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name))

    samples = blocks.mapInArrow(send_samples, "block long, bucket int, found binary")
    cover = written(samples.groupBy("bucket").applyInArrow(_in_several, answer), "cover", free=True)
    marked = blocks.join(answers(cover, "cover"), "block", "left")
    earlier = []
    for lot in range(min(PASSES, buckets)):
        suffixes = marked.mapInArrow(lambda batches, lot=lot: send_suffixes(batches, lot), "block long, bucket int, found binary, ids array<long>, runs array<int>")
        earlier.append(written(suffixes.groupBy("bucket").applyInArrow(_in_earlier, answer), "suffixes", free=True))
    return marked.join(answers(reduce(DataFrame.unionByName, earlier), "suffixes"), "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeat_digests(spark, folder: str) -> DataFrame:
    """What is left of every document once its repeated strings are cut out."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
