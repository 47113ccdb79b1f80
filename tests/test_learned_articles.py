"""Stories, learned categories and key sentences against plain versions on made-up articles."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from newsweave.operators.categories import category_classifier, predicted_categories
from newsweave.operators.key_sentences import key_sentences
from newsweave.operators.phrases import name_phrases
from newsweave.operators.stories import story_groups

WEEK = dt.datetime(2024, 1, 1)


def test_stories_match_brute_force(spark):
    r = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    titles = [None, "", "&!", "Ünïon 12", "ünïon-12!", *(" ".join(r.choices(words[:r.choice([6, 30])], k=r.randint(1, 12))) for _ in range(150))]
    titles += [" ".join([*r.choice(titles[5:]).upper().split(), *r.choices(words, k=r.randint(0, 2))]) for _ in range(100)]
    rows = [(1000 - i, t, r.choice([None, "a", "b", "c"]), f"https://H{i % 3}.example/x", r.choice([None, WEEK, WEEK + dt.timedelta(i)])) for i, t in enumerate(titles)]
    found = {x.id: x for x in story_groups(spark.createDataFrame(rows, "id long, title string, source string, link string, published_date timestamp")).collect()}
    sets = {i: {w.lower() for w in re.findall(r"[^\W_]+", t or "")} for i, t, *_ in rows}
    story = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) * 5 >= len(sets[a] | sets[b]) * 4:
                    story[a] = story[b] = min(story[a], story[b])
    for i, _, source, link, date in rows:
        own = [x for x in rows if story[x[0]] == story[i]]
        publishers = {x[2] or x[3].split("/")[2].lower() for x in own}
        dates = [x[4] for x in own if x[4]]
        assert tuple(found[i]) == (i, story[i], len(own), len(publishers), min(dates, default=None))


def test_categories_are_learned_from_words(spark):
    # Made-up articles: each category has a few words of its own.
    r = random.Random(2)
    own = {"Politics": ["vote", "law"], "Sports": ["goal", "team"], "Economy": ["bank", "trade"]}
    rows = []
    for i in range(300):
        category = r.choice([*own])
        text = " ".join(r.choices(own[category] + ["the", "and", "new", "old"], k=12))
        rows.append((i, text[:20], None, text, r.choice([category, category, None, "stray"])))
    articles = spark.createDataFrame(rows, "id long, title string, description string, content string, category string")
    found = {x.id: x for x in category_classifier(articles).collect()}
    assert {*found} == {i for i, *_, c in rows if c is None or c in own and i % 5 == 0}
    tested = [(x.category, rows[i][4]) for i, x in found.items() if x.withheld]
    assert sum(a == b for a, b in tested) / len(tested) > 0.9
    assert [x.predicted for x in predicted_categories(articles.limit(0), articles.limit(2)).collect()] == ["Faits divers"] * 2


def test_withheld_articles_of_the_stored_table(spark, data_dir):
    articles = spark.read.parquet(f"{data_dir}/sf0.01/articles.parquet")
    stored = articles.select("id", F.col("category").alias("stored"))
    right = category_classifier(articles).where("withheld").join(stored, "id").agg(F.avg((F.col("category") == F.col("stored")).cast("int"))).first()[0]
    assert right >= 0.65


def plain_sentences(text):
    pieces = re.split(r"[\r\n]|(?<=[.!?])[ \t\r\n]+", re.sub("<[^>]*>", "\n", text or ""))
    return [s for s in (p.strip(" \t\r\n") for p in pieces) if s and len(s) <= 200]


def test_key_sentences_match_a_plain_search(spark):
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(4, 9))) for _ in range(40)]
    text = lambda: "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", ". ", "! ", "<p>", "\n", ".", ", "]) for _ in range(r.randint(0, 60)))
    rows = [(i, WEEK + dt.timedelta(days=r.randint(0, 20)) if i % 9 else None, text() if i % 7 else None) for i in range(60)]
    rows.append((99, WEEK + dt.timedelta(days=70), "x" * 201 + ". Short one"))
    found = {}
    for x in key_sentences(spark.createDataFrame(rows, "id long, published_date timestamp, content string")).orderBy("week_start", "rank").collect():
        found.setdefault(x.week_start, []).append((x.article_id, x.sentence, x.gain))
    expected = {}
    for week in {(d - dt.timedelta(days=d.weekday())).date() for _, d, _ in rows if d}:
        own = [(i, p, s, {w.lower() for w in re.findall(r"[^\W\d_]+", s) if len(w) >= 6}) for i, d, t in rows
               if d and (d - dt.timedelta(days=d.weekday())).date() == week for p, s in enumerate(plain_sentences(t))]
        worth = {w: len({i for i, _, _, ws in own if w in ws}) for *_, ws in own for w in ws}
        covered = set()
        for _ in range(10):
            gain, i, p, s, ws = max(((sum(worth[w] for w in ws - covered), -i, -p, s, ws) for i, p, s, ws in own), key=lambda x: x[:3], default=(0,) * 5)
            if not gain:
                break
            covered |= ws
            expected.setdefault(week, []).append((-i, s, gain))
    assert found == expected


def test_planted_names_are_found_in_lower_case(spark):
    # Made-up words; the names' words also occur in other names.
    r = random.Random(4)
    words, names = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"], ["zinka bank", "moro bank", "port lumo harbour"]
    texts = [" ".join(r.choice(words) if r.random() < 0.9 else r.choice(names) for _ in range(60)) for _ in range(80)]
    found = {x.phrase: x.n_articles for x in name_phrases(spark.createDataFrame([*enumerate(texts), (99, None), (98, "zinka, bank")], "id long, content string")).collect()}
    assert found == {n: sum(f" {n} " in f" {t} " for t in texts) for n in names}
    title_case = spark.createDataFrame([*enumerate(t.title() for t in texts)], "id long, content string")
    assert {x.phrase: x.n_articles for x in name_phrases(title_case).collect()} == found
