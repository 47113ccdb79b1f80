"""Score document quality with a sparse ensemble of rules.

Boosted trees over text statistics are fitted to labelled documents.  Each path in
a tree is a rule: a conjunction of bounds on statistics.  A lasso logistic model
weighs the rules, which leaves most of them out.  The rest compile into one Spark
expression, so scoring is a single scan without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from newsweave.llm.storage import let, uniform, written
from newsweave.llm.trees import paths, read_trees

TRAINING_ROWS, THRESHOLD = 12_000, 0.3
Rule = tuple[tuple[int, str, float], ...]


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.greatest(whole, F.lit(1)), F.lit(0.0)).cast("double")


def statistics(text: Column) -> Column:
    """Struct of statistics of a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.split(F.trim(text), r"\s+").alias("words"), F.split(text, r"\n+").alias("lines"),
                     F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).alias("letters"))
    return let(parts, _measured)


def _measured(parts: Column) -> Column:
    count = lambda pattern: F.regexp_count(parts["text"], F.lit(pattern))
    chars, letters, n_words, n_lines = F.length(parts["text"]), parts["letters"], F.size(parts["words"]), F.size(parts["lines"])
    measured = {
        "log_words": F.log1p(n_words.cast("double")),
        "letters": _share(letters, chars),
        "capitals": _share(count(r"\p{Lu}"), letters),
        "digits": _share(count(r"\p{N}"), chars),
        "marks": _share(count(r"[^\p{L}\p{N}\s.,;:'\"()?!-]"), chars),
        "stops": _share(count(r"[.!?](?=\s|$)"), n_words),
        "exclamations": _share(count("!"), n_words),
        "letters_per_word": _share(letters, n_words),
        "distinct_words": _share(F.size(F.array_distinct(parts["words"])), n_words),
        "distinct_per_root": _share(F.size(F.array_distinct(parts["words"])), F.sqrt(n_words.cast("double"))),
        "distinct_lines": _share(F.size(F.array_distinct(parts["lines"])), n_lines),
        "words_per_line": _share(n_words, n_lines),
    }
    return F.struct(*(c.alias(n) for n, c in measured.items()))


@dataclass
class RuleModel:
    """Weighted rules over named statistics; ``score`` is a probability of good quality."""

    names: list[str]
    rules: list[tuple[float, Rule]]
    intercept: float

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(_holds(rule, self.names, stats), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, names: list[str], stats: Column | dict[str, Column]) -> Column:
    held = F.lit(True)
    for feature, side, bound in rule:
        value = stats[names[feature]]
        held = held & (value <= bound if side == "<=" else value > bound)
    return held


def fit(labelled: DataFrame, most_rows: int = TRAINING_ROWS, n_trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules to ``labelled`` (text, label 0 or 1).

    About ``most_rows`` rows are used, chosen by a hash of their text; rows without
    a label are left out.  With labels of one kind only, the model always answers
    that kind; without any, 0.5.
    """
    labelled = labelled.where("label in (0, 1)")
    share = min(1.0, most_rows / max(1, labelled.select("label").count()))
    chosen = labelled.where(uniform("text") < share)
    measured = chosen.select(F.col("label").cast("double").alias("label"), statistics(F.col("text")).alias("stats"))
    rows = written(measured, "training").select("label", "stats.*").coalesce(4)
    names = rows.columns[1:]
    kinds = sorted(r["label"] for r in rows.select("label").distinct().collect())
    if len(kinds) < 2:
        return RuleModel(names, [], (kinds[0] * 2 - 1) * 20.0 if kinds else 0.0)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    boosted = GBTClassifier(labelCol="label", maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=7).fit(assembled)
    rules = sorted({tuple(sorted(p)) for tree in read_trees(boosted.toDebugString) for p in paths(tree)})
    stats = {n: F.col(n) for n in names}
    held = F.array(*(_holds(r, names, stats).cast("double") for r in rules))
    from pyspark.ml.functions import array_to_vector

    weighed = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    return RuleModel(names, [(float(w), r) for w, r in zip(weighed.coefficients, rules) if w], float(weighed.intercept))


def score(df: DataFrame, model: RuleModel, text: str = "text", name: str = "score", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from the threshold on) to every row.

    Null and empty texts get the score of an empty text.  Columns already named so
    are replaced.
    """
    scored = df.drop(name, "predicted").withColumn(name, let(statistics(F.col(text)), model.score))
    return scored.withColumn("predicted", (F.col(name) >= threshold).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def stored_model(spark, folder: str) -> RuleModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fit(docs.where(~held_out()).join(labels, "doc_id"))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, stored_model(spark, folder)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
