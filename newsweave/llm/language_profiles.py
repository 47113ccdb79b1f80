"""Identify a text's language by rank-order profiles of its letter n-grams.

A profile lists a language's most frequent n-grams in order.  A text's own most
frequent n-grams are compared with each profile by how far every one is out of
place; the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StringType

from newsweave.llm.storage import uniform
from newsweave.llm.word_bpe import _put, _with, small_batches
from newsweave.session import ship_package

PROFILE_LENGTH, TRAINING_ROWS, ORDERS, MARGIN = 600, 20_000, 3, 1.6
UNKNOWN = "und"


class Letters:
    """Code points to lower-case letters; everything else is a word edge (0)."""

    def __init__(self):
        self.table = np.zeros(0x110000, np.int64)
        for c in map(chr, range(0x110000)):
            if c.isalpha():
                self.table[ord(c)] = ord(c.lower()[0])

    def of(self, text: str) -> np.ndarray:
        """Letters of ``text`` with one edge between words and at both ends."""
        found = self.table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        found = np.concatenate([[0], found, [0]])
        return found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]


def ranked_grams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three letters as numbers, the most frequent first (ties by number), and their counts.

    Edges count as letters inside longer n-grams only.
    """
    grams = [letters[letters > 0]]
    for n in range(2, ORDERS + 1):
        windows = [letters[k: len(letters) - n + 1 + k] for k in range(n)]
        joined = np.bitwise_or.reduce([w << (21 * k) for k, w in enumerate(windows)])
        grams.append(joined[np.logical_and.reduce([w > 0 for w in windows[1:-1]])] if n > 2 else joined)
    values, counts = np.unique(np.concatenate(grams), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return values[order], counts[order]


class Nearest:
    """Distances of texts to profiles, each a share of the largest one possible."""

    def __init__(self, profiles: list[np.ndarray], length: int):
        self.letters, self.length = Letters(), length
        self.grams = np.unique(np.concatenate([[-1], *profiles]))
        self.places = np.full((len(profiles), len(self.grams)), -1)
        for k, profile in enumerate(profiles):
            self.places[k, np.searchsorted(self.grams, profile)] = np.arange(len(profile))

    def distances(self, text: str | None) -> np.ndarray:
        """One distance for each profile; none for a text without a letter."""
        own = ranked_grams(self.letters.of(text or ""))[0][:self.length]
        if not len(own):
            return np.zeros(0)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place = np.where(self.grams[at] == own, self.places[:, at], -1)
        return np.where(place < 0, self.length, np.abs(place - np.arange(len(own)))).sum(axis=1) / (self.length * len(own))


def sample(labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``most_rows`` rows (text, lang) of each language, chosen by a hash of their text.

    Languages with fewer rows are taken whole, so rare ones are learned at any size of
    the table.  Rows without a text or a language are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    shares = labelled.groupBy("lang").agg((F.lit(most_rows) / F.count("*")).alias("share"))
    return labelled.join(F.broadcast(shares), "lang").where(uniform("text") < F.col("share")).select("text", "lang")


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH, most_rows: int | None = None) -> dict[str, np.ndarray]:
    """Profiles of the languages in ``labelled`` (text, lang).

    Every row is read, or a ``sample`` if ``most_rows`` is given; each row adds its
    n-grams' shares, so long texts do not outweigh short ones.  Rows without a
    language or a letter add nothing.
    """
    ship_package(labelled.sparkSession)
    rows = sample(labelled, most_rows) if most_rows else labelled.where("lang is not null and text is not null").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in small_batches(batches):
            langs, parts = batch.column("lang").to_pylist(), {}
            for lang, text in zip(langs, batch.column("text").to_pylist()):
                grams, counts = ranked_grams(letters.of(text))
                if len(grams):
                    parts.setdefault(lang, []).append((grams, counts / counts.sum()))
            for lang, found in parts.items():
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                weight = np.bincount(where, np.concatenate([w for _, w in found]))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "weight": weight})

    sums = (rows.mapInArrow(count, "lang string, gram long, weight double")
            .groupBy("lang", "gram").agg(F.round(F.sum("weight"), 6).alias("weight")))
    best = Window.partitionBy("lang").orderBy(F.desc("weight"), "gram")
    heads = sums.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length).collect()
    profiles: dict[str, np.ndarray] = {}
    for lang in sorted({r["lang"] for r in heads}):
        profiles[lang] = np.array([r["gram"] for r in sorted((r for r in heads if r["lang"] == lang), key=lambda r: r["rank"])], np.int64)
    return profiles


def farthest_known(labelled: DataFrame, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH) -> float:
    """The distance to the nearest profile beyond which a text is in none of the languages.

    It is MARGIN times the distance that all but 1 % of all labelled texts keep to, so
    that some wrong labels do not move it.
    """
    ship_package(labelled.sparkSession)
    held = labelled.sparkSession.sparkContext.broadcast(list(profiles.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(held.value, length)
        for batch in small_batches(batches):
            found = [nearest.distances(value) for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"distance": pa.array([d.min() for d in found if len(d)], pa.float64())})

    known = labelled.where("lang is not null and text is not null").select("text")
    usual = known.mapInArrow(run, "distance double").agg(F.percentile_approx("distance", 0.99)).first()[0]
    return 1.0 if usual is None else min(1.0, MARGIN * usual)


def identify(df: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", length: int = PROFILE_LENGTH, farthest: float = 1.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    The whole text is read.  Null texts, texts without a letter and texts that are
    farther than ``farthest`` from every profile get ``und`` and score 0; of equally
    near languages the first by name is taken.  The score is 1 - d1 / (d1 + d2)
    with the distances of the nearest and the second profile, so 0.5 says that two
    languages fit alike (1 if only one was learned).  Columns already named so are
    replaced.
    """
    ship_package(df.sparkSession)
    names = sorted(profiles)
    held = df.sparkSession.sparkContext.broadcast([profiles[n] for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(held.value, length)
        for batch in small_batches(batches):
            found, scores = [], []
            for value in batch.column(text).to_pylist():
                out = nearest.distances(value)
                if not len(out) or out.min() > farthest:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                first, second = [*np.sort(out)[:2], np.inf][:2]
                found.append(names[int(out.argmin())])
                scores.append(1.0 if np.isinf(second) else float(1 - first / (first + second)) if first + second else 0.5)
            yield _put(_put(batch, "lang_pred", pa.array(found, pa.string())), "score", pa.array(scores, pa.float64()))

    return df.mapInArrow(run, _with(_with(df.schema, "lang_pred", StringType()), "score", DoubleType()))


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by checksum, from which no profile learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def stored_profiles(spark, folder: str) -> dict[str, np.ndarray]:
    return learn_profiles(spark.read.parquet(f"{folder}/documents.parquet").where(~held_out()))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return identify(docs, stored_profiles(spark, folder)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
