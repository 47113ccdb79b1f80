"""Labelling jobs: pending count, prompt batches, reply parsing, classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators import articles as A
from newsweave.operators import labels as L
from newsweave.operators import models as M
from newsweave.session import new_run_dir, work_dir
from newsweave.sources import sinks
from newsweave.sources.tables import read_stored, read_table


def label_prompt_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled articles grouped in tens as numbered prompt lists."""
    return L.label_prompt_batches(read_table(spark, folder, "articles"))


def label_reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Validated labels parsed from the recorded category replies."""
    return L.label_reply_parse(read_table(spark, folder, "label_replies"))


def labelled_articles(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """The stored articles with the labels that earlier runs wrote under ``target``."""
    articles, stored = read_table(spark, folder, "articles"), read_stored(spark, f"{target}/category_labels")
    return articles if stored is None else L.apply_labels(articles, stored)


def _store(labels: DataFrame, target: str) -> None:
    sinks.replace(labels, f"{target}/staging")
    sinks.append(labels.withColumn("labelled_at", F.current_timestamp()), f"{target}/category_labels")


def pending_article_classification(spark: SparkSession, folder: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Label unlabelled articles from the recorded replies and store the labels.

    Stops without writing when nothing is pending.  Otherwise it replaces the
    staging table with this run's labels and appends them to the label table,
    through which ``labelled_articles`` reads the articles.  Labelled articles
    are left alone, so a second run with the same ``out_dir`` adds nothing.
    """
    work_dir(spark)
    target = (out_dir or new_run_dir(spark, "classification")).rstrip("/")
    articles = labelled_articles(spark, folder, target)
    labels = L.pending_labels(articles, read_table(spark, folder, "label_replies"))
    if A.pending_count(articles).first()["n"] == 0:
        return labels.limit(0)
    labels = labels.checkpoint()
    if not labels.isEmpty():
        _store(labels, target)
    return labels


def classification_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                       client_factory=M.LengthLabelClient) -> DataFrame:
    """Label all pending articles, from recorded replies first and a model for the rest.

    The model gets the articles in tens.  Its replies are stored under ``replies/``
    before they are read; a failed request leaves its articles pending for the next
    run.  Returns every article's id and category as the table then reads.
    """
    target = (out_dir or new_run_dir(spark, "classification")).rstrip("/")
    pending_article_classification(spark, folder, target)
    articles = labelled_articles(spark, folder, target)
    if A.pending_count(articles).first()["n"]:
        prompts = L.label_prompt_batches(articles).withColumnRenamed("batch_no", "batch_id")
        replies = M.complete_prompts(prompts, client_factory, M.LABEL_SYSTEM).withColumn("requested_at", F.current_timestamp()).checkpoint()
        sinks.append(replies, f"{target}/replies")
        labels = L.pending_labels(articles, replies).checkpoint()
        if not labels.isEmpty():
            _store(labels, target)
        articles = labelled_articles(spark, folder, target)
    return articles.select("id", "category")
