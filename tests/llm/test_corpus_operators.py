"""Corpus operators against brute-force versions and round trips, on small made-up rows."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsweave.llm import fingerprints as FP
from newsweave.llm import (language_profiles, main_text, mixing, preferences, quality_rules, training_order, vector_links,
                           word_bpe)
from newsweave.llm.components import components

ODD = [None, "", "  \n\t ", "word", "a b c", "x" * 30_000, "é ß 漢字 \U0001f600 don't", "one\n\ntwo\n\ntwo"]


def prose(random, n):
    """Made-up words in sentences."""
    return " ".join("".join(random.choice("abcdeghilmnorstu") for _ in range(random.randint(2, 8))) + random.choice(["", "", "", "."]) for _ in range(n))


def documents(spark, texts, **columns):
    rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {n} string" for n in columns))


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return word_bpe.default_definition()


def test_fingerprints_find_the_differing_paragraphs(spark):
    r = random.Random(1)
    base = [prose(r, 12) for _ in range(300)]
    pairs = [("\n".join(base), "\n".join(base[:40] + ["new"] + base[45:])), ("a\nb", "b\nc\nd"), (None, ""), ("same", "same"), ("\n".join(base[:30]), "")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = df.withColumns({"da": FP.digests(F.col("a")), "db": FP.digests(F.col("b"))}).withColumn("d", FP.difference(F.col("da"), F.col("db")))
    df = df.withColumns({"near": FP.likeness(F.col("da"), F.col("db"), F.col("d")), "fa": FP.fingerprint(F.col("a"), F.col("da")), "fb": FP.fingerprint(F.col("b"), F.col("db"))})
    for row in df.collect():
        a, b = set(row.da), set(row.db)
        assert set(row.d.removed) == a - b and set(row.d.added) == b - a
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (row.fa == row.fb) == ((row.a or "") == (row.b or ""))


def test_a_failed_sketch_is_tried_larger(spark):
    """Forty differing digests do not peel from 24 cells, but do from more."""
    found = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.xxhash64(i))
    peeled = [FP.peel(FP.sketch(found, F.lit(w)), F.lit(w)) for w in (8, 48)]
    small, large = spark.range(1).select(*peeled).first()
    assert small is None and len(large) == 40


def test_preferences_share_the_longest_prefix(spark):
    turns = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "bad"),
             (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, None, None), (None, True, 0, "user", "x")]
    found = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert sorted((r.pair_id, r.part, r.turn) for r in found) == [(1, "chosen", 1), (1, "prompt", 0), (1, "rejected", 1), (2, "prompt", 0), (3, "chosen", 0)]
    for r in found:
        trained = r.rendered[r.masked_chars:]
        assert trained == {"chosen": "good<|end|>\n", "rejected": "bad<|end|>\n"}.get(r.part if r.pair_id == 1 else "", "")


def test_encoding_equals_the_library_and_decodes(spark, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    library.no_truncation()
    r = random.Random(2)
    texts = [*ODD, *ODD, "İstanbul ΑΣ x<|endoftext|>y it's 'sand ½ \x85 _a_", *(prose(r, 40).title() for _ in range(20))]
    df = documents(spark, texts, ids=["clash"] * len(texts))
    found = word_bpe.encode(df, definition, decoded="text_again")
    for row in word_bpe.decode(found, definition).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.decoded == row.text_again == library.decode(expected, skip_special_tokens=False)


def test_words_beyond_the_table_get_the_same_ids(spark, definition):
    """Made-up texts that repeat few words often; a table of any size, also an empty one, changes no id."""
    texts = ["once twice twice", *["often again"] * 20, *["seldom often"] * 3]
    df = documents(spark, texts).coalesce(1)
    tables = {n: word_bpe.word_table(df, definition, most_words=n)["word"].to_pylist() for n in (0, 2, 10)}
    assert tables[0] == [] and sorted(tables[2]) == ["again", "often"]
    assert sorted(tables[10]) == ["again", "often", "seldom", "twice"]
    ids = [sorted((r.doc_id, r.ids) for r in word_bpe.encode(df, definition, most_words=n).collect()) for n in tables]
    assert ids[0] == ids[1] == ids[2]


def test_shards_hold_every_sequence_in_slot_order(spark, definition, tmp_path):
    r = random.Random(3)
    texts = [*ODD, *(prose(r, r.randint(1, 300)) for _ in range(40))]
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    (tmp_path / "shards").mkdir()
    order = training_order.materialise(docs, definition, str(tmp_path / "shards"), length=16, shard_bytes=20_000).collect()
    assert sorted(r.slot for r in order) == list(range(len(order))) and len({r.shard for r in order}) > 1
    ids = {r.doc_id: r.ids for r in word_bpe.encode(docs, definition).collect()}
    read = list(training_order.read_from(str(tmp_path / "shards"), 5, length=16))
    assert len(read) == len(order) - 5
    for row in order:
        own = ids[row.doc_id][row.part * 16:row.part * 16 + 16]
        assert row.n_tokens == len(own)
        if row.slot >= 5:
            assert read[row.slot - 5].tolist() == own + [training_order.END_ID] * (16 - len(own))


def test_a_missing_role_is_not_a_missing_text(spark):
    """Made-up turns that differ only in which field is null stay apart; repeated ones stay together."""
    turns = [(1, True, 0, None, "x"), (1, False, 0, "x", None), (2, True, 0, "user", "a"), (2, True, 0, "user", "a"), (2, False, 0, "user", "a")]
    rows = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string").withColumn("part", F.lit("clash"))
    found = sorted((r.pair_id, r.part) for r in preferences.format_preferences(rows).collect())
    assert found == [(1, "chosen"), (1, "rejected"), (2, "chosen"), (2, "chosen"), (2, "rejected")]
    assert preferences.format_preferences(rows.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_permutation_meets_every_slot(total):
    assert sorted(training_order.permuted(np.arange(total), total, key=9)) == list(range(total))


def plain_similarity(a, b):
    words = [re.findall(r"\w+", t.lower()) for t in (a, b)]
    one, two = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in words)
    return len(one & two) / len(one | two)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 300)] + [(5, 7), (7, 7), (None, 1)], "a long, b long").repartition(8)
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 10 for i in range(11, 301)} | {7: 5}


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(6)
    base = r.standard_normal((60, 16))
    close = base[:30] + r.standard_normal((30, 16)) * 0.15
    vectors = [*np.concatenate([base, close, base[:5]]).tolist(), None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = vector_links.linked_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    full = np.concatenate([base, close, base[:5]])
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    links = (full @ full.T >= 0.9).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in rows} == {i: int(links[i]) if i < len(links) else 0 for i in range(len(vectors))}


def test_mix_meets_targets(spark):
    r = random.Random(8)
    texts = [*ODD, *(" ".join(["w"] * int(r.lognormvariate(4, 1))) for _ in range(600))]
    mixed = mixing.mix(documents(spark, texts, source=[r.choice(["a", "b", "b", "c", None]) for _ in texts], size=["clash"] * len(texts)))
    rows = mixed.withColumn("taken", F.col("size") * F.col("copies")).collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in "a", "b", "c", None:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_a_document_is_corrected_once():
    """Its extra copy overshoots the gap; taking it back must not list it twice."""
    rungs = pd.DataFrame({"doc_id": [1, 1, 2], "size": [100, 100, 30], "step": [1, -1, -1], "gap": [60.0] * 3})
    assert mixing._corrections(rungs).values.tolist() == [[1, 1], [2, -1]]


def test_languages_by_letters(spark):
    r = random.Random(9)
    langs = {"xa": ["lor", "mir", "tan", "sel"], "xb": ["quu", "zok", "vwa", "jix"]}  # two made-up languages
    text = lambda lang, n: " ".join("".join(r.choices(langs[lang], k=2)) for _ in range(n))
    labels = ["xa", "xb"] * 40
    profiles = language_profiles.learn_profiles(documents(spark, [text(x, 50) for x in labels], lang=labels))
    found = language_profiles.identify(documents(spark, [text("xa", 3), text("xb", 3), None, "", "12 !?"], score=["clash"] * 5), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xa", "xb", "und", "und", "und"] and all(0 <= r.score <= 1 for r in found)


def test_rare_languages_are_learned_whole(spark):
    """Two made-up languages, one with 3 of 3,003 rows; a sample of 30 rows each has all of them."""
    texts = [f"lor mir {'tan' * (i % 7)} {'sel' * (i // 7)}" for i in range(3000)] + ["quu zok", "vwa jix", "zok jix"]
    labelled = documents(spark, texts, lang=["xa"] * 3000 + ["xb"] * 3)
    drawn = [r.lang for r in language_profiles.sample(labelled, 30).collect()]
    assert drawn.count("xb") == 3 and 10 <= drawn.count("xa") <= 60
    assert sorted(language_profiles.learn_profiles(labelled, most_rows=30)) == ["xa", "xb"]


def test_languages_are_learned_from_every_row(spark):
    """A made-up language of ten texts with 4,000 copies each; a sample of 20,000 rows lacks some of the texts."""
    labelled = documents(spark, [c * 3 for c in "abcdefghij"], lang=["xa"] * 10).crossJoin(spark.range(4000)).drop("id")
    drawn = {r.text[0] for r in language_profiles.sample(labelled).select("text").distinct().collect()}
    assert 0 < len(drawn) < 10
    assert set(map(ord, "abcdefghij")) <= set(language_profiles.learn_profiles(labelled)["xa"].tolist())
    known = language_profiles.learn_profiles(labelled.where(F.substring("text", 1, 1).isin(drawn)))
    assert language_profiles.farthest_known(labelled, known) == 1.0


def test_quality_rules_tell_noise_from_prose(spark):
    r = random.Random(10)
    good = [prose(r, 80) for _ in range(120)]
    noise = [" ".join("#$%" + w for w in prose(r, 80).split()) for _ in range(120)]
    labelled = documents(spark, good[:80] + noise[:80]).withColumn("label", (F.col("doc_id") < 80).cast("int"))
    found = quality_rules.score(documents(spark, good[80:] + noise[80:] + ODD), quality_rules.fit(labelled)).orderBy("doc_id").collect()
    assert [r.predicted for r in found[:80]] == [1] * 40 + [0] * 40
    assert len(found) == 80 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert found[80].score == found[81].score  # null counts as empty


PAGES = {
    '<body><nav><a href="/">Home</a></nav><main><h1>Head</h1><p>Fish &amp;  chips,\n are <b>go</b>od food for all.<p>Second one.</main><footer>&copy; us</footer></body>': "Head Fish & chips, are good food for all. Second one.",
    '<div class="sidebar"><ul><li><a href="a">One</a><li><a href="b">Two</a></ul></div><div class="post-content"><p>A story about a river, told at length.</p><div class="ad">Buy now</div><p>It ends well.</p></div><div class="comments"><p>Nice story!</p></div>': "A story about a river, told at length. It ends well.",
    '<article><p>The market sells fruit at these prices today.</p><table><tr><td data-label="Price">Two coins</td></tr></table></article>': "The market sells fruit at these prices today. Two coins",
    "": "", None: "", "<script>var a = '<p>x</p>'</script>": "",
}


def test_main_text_of_hand_written_pages(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(PAGES)], "page_id long, html string, text string")
    found = main_text.extract(pages, main_text.fit(spark)).orderBy("page_id").collect()
    assert [r.text for r in found] == list(PAGES.values())
