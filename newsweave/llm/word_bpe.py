"""Encode texts with a word-based BPE tokenizer through a table of distinct words.

Merges never cross white space, so a text's ids are its words' ids in order.  Spark
splits the texts, counts their distinct words and encodes each of the most frequent
ones once.  This table has a fixed greatest size, so every task gets it whole and
joins the ids back by position, while texts stay where they were read.  Words beyond
it are nearly all different ones; a task encodes each once for a few megabytes of
text.  Decoding joins ids to their pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from newsweave.llm.storage import written
from newsweave.session import ship_package

#: The word table's greatest number of words, and of bytes in each.
MOST_WORDS, MOST_BYTES = 400_000, 32
#: Bytes of text that a task handles at a time, bytes while it counts words, and token ids while it decodes.
AT_ONCE, COUNTED_AT_ONCE, DECODED_AT_ONCE = 4 << 20, 16 << 20, 1 << 19
MOST_PIECES = 50_000
#: Words whose normal form and pieces are plain: visible ASCII and Latin letters with one code point each.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u017f]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Byte-level symbols: printable bytes stand for themselves, the others take code points from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
SYMBOLS = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


class WordEncoder:
    """Token ids of single words.

    Plain words are cut into pieces here and go to the tokenizer's merge model; all
    others pass through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.piece_ids: dict[str, list[int]] = {}

    def _ids(self, word: str) -> list[int]:
        if not PLAIN.fullmatch(word) or "<|" in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        out: list[int] = []
        for piece in PIECES.findall(word.lower()):
            if (ids := self.piece_ids.get(piece)) is None:
                symbols = piece if piece.isascii() else "".join(SYMBOLS[b] for b in piece.encode())
                ids = self.piece_ids[piece] = [t.id for t in self.merge(symbols)]
            out += ids
        return out

    def encode(self, words: pa.Array) -> pa.ListArray:
        """One list of ids for each word."""
        if len(self.piece_ids) > MOST_PIECES:
            self.piece_ids.clear()
        found = [self._ids(w) for w in words.to_pylist()]
        offsets = np.cumsum([0, *map(len, found)])
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(offsets[-1]))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker; tasks that run in it one after another share it."""
    return WordEncoder(definition)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, cut at ASCII white space; an empty or null text has one empty word."""
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))


def join_ids(texts: pa.Array, table: pa.Table, encoder: WordEncoder) -> pa.ListArray:
    """One list of ids for each text: its words' ids from ``table`` (word, ids) or else from ``encoder``."""
    split = split_words(texts)
    coded = split.flatten().dictionary_encode()
    words, known = coded.dictionary, table["word"].combine_chunks()
    place = pc.index_in(words, value_set=known)
    new = encoder.encode(words.filter(place.is_null()))
    place = np.array(place.fill_null(-1))
    place[place < 0] = len(known) + np.arange(len(new))
    lists = pa.concat_arrays([table["ids"].combine_chunks(), new])
    starts, sizes = np.asarray(lists.offsets)[:-1][place], np.asarray(lists.value_lengths())[place]
    rows = np.asarray(coded.indices)
    lengths = sizes[rows]
    ends = np.cumsum(lengths, dtype=np.int64)
    within = np.repeat(starts[rows] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
    last = np.cumsum([0, *np.asarray(split.value_lengths())])
    offsets = np.concatenate([[0], ends])[last]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.asarray(lists.values)[within]))


def _with(schema: StructType, name: str, kind) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, kind)])


def _put(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [column], names=[*kept, name])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the working set of a task stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where ``column`` reaches ``most`` bytes or list entries; single rows stay whole."""
    for batch in batches:
        values = batch.column(column)
        sizes = (pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length)(values)
        part = np.cumsum(np.asarray(pc.fill_null(sizes, 0)), dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def frequent_words(df: DataFrame, text: str = "text", most_words: int = MOST_WORDS) -> DataFrame:
    """The distinct words (column ``word``) that ``df`` repeats most, ``most_words`` at most.

    Only words met twice within some megabytes of text are counted, which leaves out
    most of the rare ones before the shuffle.  Ties that don't all fit stay out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, text, COUNTED_AT_ONCE):
            found = pa.Table.from_struct_array(split_words(batch.column(text)).flatten().value_counts())
            found = found.filter((pc.field("counts") > 1) & (pc.binary_length(pc.field("values")) <= MOST_BYTES))
            yield from found.rename_columns(["word", "n"]).to_batches()

    counted = df.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = written(counted.select("word", F.floor(16 * F.log2("n")).alias("level")), "words", free=True)
    lowest, total = None, 0
    for row in sorted(counted.groupBy("level").count().collect(), reverse=True):  # 1,024 levels at most
        total += row["count"]
        if total > most_words:
            break
        lowest = row["level"]
    return counted.where(F.col("level") >= lowest if lowest is not None else F.lit(False)).select("word")


def word_table(df: DataFrame, definition: str, text: str = "text", most_words: int = MOST_WORDS) -> pa.Table:
    """Encode each frequent word of ``df`` once: columns word and ids, ``most_words`` rows at most."""
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _put(batch, "ids", word_encoder(held.value).encode(batch.column("word")))

    return frequent_words(df, text, most_words).mapInArrow(run, "word string, ids array<int>").toArrow().combine_chunks()


@lru_cache(maxsize=1)
def piece_table(definition: str) -> pa.Array:
    """The vocabulary's pieces in the order of their ids."""
    vocabulary = word_encoder(definition).tokenizer.get_vocab(with_added_tokens=True)
    pieces = [None] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces, pa.string())


def join_pieces(lists: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The text of each list of ids."""
    lists = pc.fill_null(lists, pa.scalar([], lists.type))
    flat = lists.flatten()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces)))
    found = pieces.take(pc.if_else(known, flat, None))
    offsets = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
    if found.null_count:
        offsets = np.concatenate([[0], np.cumsum(np.asarray(found.is_valid()))])[offsets]
        found = found.drop_null()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), " ")


def encode(df: DataFrame, definition: str, text: str = "text", ids: str = "ids", decoded: str | None = None,
           most_words: int = MOST_WORDS) -> DataFrame:
    """Add the token ids of ``text`` as ``ids`` (array of int; empty for null).

    ``definition`` is the tokenizer's JSON text, so executors need no file.  With
    ``decoded``, that column gets the text of the ids, as ``decode`` would add it.
    Columns already named so are replaced; all others pass through.  ``df`` is
    read twice, first for its words.  The ids don't depend on ``most_words``.
    """
    held = df.sparkSession.sparkContext.broadcast((definition, word_table(df, definition, text, most_words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = held.value
        for batch in sized_batches(batches, text):
            batch = _put(batch, ids, join_ids(batch.column(text), table, word_encoder(own)))
            for part in sized_batches([batch], ids, DECODED_AT_ONCE) if decoded else [batch]:
                yield _put(part, decoded, join_pieces(part.column(ids), piece_table(own))) if decoded else part

    schema = _with(df.schema, ids, ArrayType(IntegerType()))
    return df.mapInArrow(run, _with(schema, decoded, StringType()) if decoded else schema)


def decode(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of ``ids`` as ``text``: the ids' pieces, joined by one space.

    Ids outside the vocabulary have no piece and are left out; null ids give an
    empty text.  The piece table is as long as the vocabulary.
    """
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, ids, DECODED_AT_ONCE):
            yield _put(batch, text, join_pieces(batch.column(ids), piece_table(held.value)))

    return df.mapInArrow(run, _with(df.schema, text, StringType()))


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_definition() -> str:
    """The tokenizer ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    definition = default_definition()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode(docs, definition, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
