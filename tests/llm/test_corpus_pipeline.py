"""The corpus pipeline stage by stage, on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from newsweave.llm.storage import written
from tests.llm.test_corpus_operators import prose


def test_each_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    r = random.Random(12)
    good = [prose(r, 120) for _ in range(150)]
    noise = [" ".join("#$%" + w for w in prose(r, 120).split()) for _ in range(150)]
    near = [good[0], good[0] + " more", good[1].upper()]
    texts = [*good, *noise, *near, None, ""]
    rows = [(i, t, None if i % 10 == 3 else "xa", "ab"[i % 2] if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 150)) for i in range(20, 280)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = docs.collect()
        assert name == "BPE encoding" or docs.columns == columns
    ids = {name: {row.doc_id for row in found} for name, found in kept.items()}
    clean = {*range(150), 300, 301, 302}
    assert ids["quality classifier"] - {303, 304} == clean
    assert ids["language ID"] == clean and all(row.lang == "xa" for row in kept["language ID"])
    assert ids["near-duplicates"] == {*range(150)}
    assert ids["source mix"] <= {*range(150)} and len(kept["source mix"]) > 100
    assert sorted(row.doc_id for row in kept["BPE encoding"]) == sorted(row.doc_id for row in kept["source mix"])
    assert all(row.n_tokens == len(row.ids) > 0 and row.decoded for row in kept["BPE encoding"])


def test_a_language_without_labels_is_dropped(spark, tmp_path):
    """Made-up languages; nothing is labelled with the third, and one document of the first has no label."""
    r = random.Random(13)
    parts = {"xa": ["lor", "mir", "tan", "sel"], "xb": ["quu", "zok", "vwa", "jix"], None: ["bep", "cyd", "fug", "hyh"]}
    langs = ["xa", "xb"] * 40 + [None] * 10
    rows = [(i, " ".join("".join(r.choices(parts[x], k=2)) for _ in range(60)), x if i else None) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row.doc_id: row.lang for row in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()}
    assert kept == {i: x for i, x in enumerate(langs) if x}
