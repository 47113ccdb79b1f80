"""Predict article categories from the words of labelled articles.

The model is complement naive Bayes over hashed words: one pass over the labelled
articles adds up word counts, and its size depends on the hash range only.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.operators.labels import CATEGORIES, FALLBACK
from newsweave.operators.text import letter_runs

HASHED_WORDS = 1 << 18


def _features(articles: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", *(F.coalesce(F.col(c), F.lit("")) for c in ("title", "description", "content")))
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_WORDS, binary=True)
    return hashed.transform(articles.withColumn("words", letter_runs(text))).drop("words")


def predicted_categories(labelled: DataFrame, articles: DataFrame) -> DataFrame:
    """``articles`` (id and texts) with the category that the ``labelled`` ones suggest, as ``predicted``.

    Only title, description and content count.  Categories outside the label set
    teach nothing; without any labelled article the fallback category is given.
    """
    known = labelled.where(F.col("category").isin(*CATEGORIES))
    names = sorted(r[0] for r in known.select("category").distinct().collect())
    if not names:
        return articles.withColumn("predicted", F.lit(FALLBACK))
    listed = F.array(*map(F.lit, names))
    label = (F.array_position(listed, F.col("category")) - 1).cast("double")
    model = NaiveBayes(modelType="complement", smoothing=0.5).fit(_features(known.withColumn("label", label)).select("label", "features"))
    return model.transform(_features(articles)).withColumn("predicted", F.get(listed, F.col("prediction").cast("int"))).select(
        *articles.columns, "predicted")


def withheld(article_id: Column) -> Column:
    """Every fifth labelled article is kept from the model, to measure it."""
    return article_id % 5 == 0


def category_classifier(articles: DataFrame) -> DataFrame:
    """Predicted category of each pending and each withheld labelled article."""
    labelled = F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))
    asked = articles.where(F.col("category").isNull() | (labelled & withheld(F.col("id"))))
    asked = asked.select("id", "title", "description", "content", F.col("category").isNotNull().alias("withheld"))
    return predicted_categories(articles.where(~withheld(F.col("id"))), asked).select("id", F.col("predicted").alias("category"), "withheld")
