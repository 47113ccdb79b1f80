"""Write token sequences in a fixed random training order, as fixed-stride shards.

Documents' token ids are cut into sequences of one length.  Sequence numbers come
from the texts' sizes, which bound the token counts, so texts are encoded once.  A
keyed Feistel permutation moves each number; values outside the range are sent
through again until they fall inside (cycle-walking).  Ranges of the permuted
numbers form the shards, and a sequence's global slot is its place in that order.
A shard is a plain run of little-endian 16-bit ids with the same number of bytes
per slot, so a reader resumes at any slot by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from newsweave.llm import word_bpe
from newsweave.llm.storage import written
from newsweave.session import new_run_dir, ship_package

LENGTH, SHARD_BYTES, END_ID, ROUNDS = 256, 8 << 20, 49407, 6
#: Token ids per byte of text at most: normal forms can be up to three times as long.
IDS_PER_BYTE = 3
SHARD_NAME = "shard-{:08d}.u16"


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``total`` - 1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _scramble(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(key))
    out, walking = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (_scramble(right ^ k) & mask)
        out[walking] = left << half | right
        walking &= out >= np.uint64(total)
    return out.astype(np.int64)


def _sequences(ids: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document rows, parts and 16-bit ids of all sequences; each document ends with END_ID, which also fills up."""
    sizes = np.asarray(ids.value_lengths().fill_null(0)).astype(np.int64)
    parts = sizes // length + 1
    rows = np.repeat(np.arange(len(sizes)), parts)
    first = np.cumsum(parts) - parts
    grid = np.full(int(parts.sum()) * length, END_ID, np.uint16)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid[np.repeat(first * length, sizes) + within] = np.asarray(ids.flatten())
    return rows, np.arange(len(rows)) - first[rows], grid.reshape(-1, length)


def _open_folder(uri: str):
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _most_parts(text: pa.Array, length: int) -> np.ndarray:
    size = pa.compute.fill_null(pa.compute.binary_length(text), 0)
    return np.asarray(size).astype(np.int64) * IDS_PER_BYTE // length + 1


def materialise(docs: DataFrame, definition: str, out_dir: str, key: int = 1, length: int = LENGTH,
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write all sequences under ``out_dir`` and list them.

    Returns one row per sequence: doc_id, part (its number in the document),
    n_tokens (without filling), slot, shard file and byte offset.  Null and empty
    texts give one sequence of end marks; repeated rows give their own sequences.
    ``definition`` is a tokenizer's JSON text with ids under 65,536.

    Numbers count on from partition to partition, so ``docs`` must fall into the
    same partitions each time it is read, as stored files do; a task that meets
    other texts than were counted raises an error.  Only one number for each
    partition and shard passes the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = size = 0
        for batch in batches:
            n += int(_most_parts(batch.column(1), length).sum())
            size += batch.column(1).nbytes
        yield pa.RecordBatch.from_pydict({"partition": [TaskContext.get().partitionId()], "n": [n], "size": [size]})

    counted = sorted(docs.mapInArrow(count, "partition long, n long, size long").collect())
    starts = dict(zip([r.partition for r in counted], np.cumsum([0, *(r.n for r in counted)]).tolist()))
    total = sum(r.n for r in counted)
    n_shards = max(1, -(-sum(r.size for r in counted) // shard_bytes))
    words = word_bpe.word_table(docs, definition)
    held = spark.sparkContext.broadcast((definition, words, starts, {r.partition: r.n for r in counted}))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words, starts, counts = held.value
        encoder, p, done = word_bpe.word_encoder(own), TaskContext.get().partitionId(), 0
        for batch in word_bpe.sized_batches(batches, "text"):
            most, ids = _most_parts(batch.column(1), length), word_bpe.join_ids(batch.column(1), words, encoder)
            rows, parts, grid = _sequences(ids, length)
            first = starts.get(p, 0) + done + np.cumsum(most) - most
            place = permuted(first[rows] + parts, total, key)
            done += int(most.sum())
            if done > counts.get(p, 0) or (parts >= most[rows]).any():
                break
            sizes, stride = np.asarray(ids.value_lengths())[rows], 2 * length
            edges = np.arange(0, (len(rows) + 1) * stride, stride, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(rows)), "part": parts,
                "n_tokens": np.clip(sizes - parts * length, 0, length), "place": place,
                "shard": (place // -(-total // n_shards)).astype(np.int32),
                "tokens": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(grid)])})
        if done != counts.get(p, 0):
            raise RuntimeError(f"partition {p} holds other texts than were counted: store the input first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_folder(out_dir)
        shard, stream = None, None
        for batch in batches:
            if batch.num_rows and batch.column("shard")[0].as_py() != (shard if stream else batch.column("shard")[-1].as_py()):
                raise RuntimeError("a task got several shards")
            if stream is None:
                shard = batch.column("shard")[0].as_py()
                name = f"{folder}/{SHARD_NAME.format(shard)}"
                part_name, done = f"{name}.{TaskContext.get().taskAttemptId()}", 0
                stream = files.open_output_stream(part_name)
            for value in batch.column("tokens"):
                stream.write(value.as_buffer())
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("doc_id", "part", "n_tokens", "shard")} | {
                "byte_offset": np.arange(done, done + batch.num_rows) * 2 * length})
            done += batch.num_rows
        if stream is not None:
            stream.close()
            files.move(part_name, name)  # the whole shard appears at once, also when its task ran twice

    numbered = docs.mapInArrow(number, "doc_id long, part long, n_tokens long, place long, shard int, tokens binary")
    dealt = numbered.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("place")
    order = written(dealt.mapInArrow(write, "doc_id long, part long, n_tokens long, shard int, byte_offset long"), "order")
    sizes = order.groupBy("shard").count().collect()
    before = dict(zip([r["shard"] for r in sorted(sizes)], np.cumsum([0, *(r["count"] for r in sorted(sizes))]).tolist()))
    firsts = spark.createDataFrame(list(before.items()), "shard int, first_slot long")
    return order.join(firsts, "shard").select(
        "doc_id", "part", "n_tokens", (F.col("first_slot") + F.col("byte_offset") / (2 * length)).cast("long").alias("slot"),
        F.format_string(SHARD_NAME.replace("{:08d}", "%08d"), "shard").alias("shard"), "byte_offset")


def read_from(out_dir: str, slot: int, length: int = LENGTH) -> Iterator[np.ndarray]:
    """Yield the sequences from ``slot`` on in training order; file sizes tell where it lies."""
    from pyarrow import fs

    files, folder = _open_folder(out_dir)
    found = [f for f in files.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".u16")]
    for info in sorted(found, key=lambda f: f.path):
        here = info.size // (2 * length)
        if slot < here:
            with files.open_input_file(info.path) as f:
                f.seek(slot * 2 * length)
                while data := f.read(2 * length):
                    yield np.frombuffer(data, "<u2")
        slot = max(0, slot - here)


def document_order(spark, folder: str) -> DataFrame:
    """Encode every document, write the shards and list where each sequence lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return materialise(docs, word_bpe.default_definition(), new_run_dir(spark, "shards"))
