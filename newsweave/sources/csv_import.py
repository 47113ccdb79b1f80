"""Articles from a semicolon-delimited, quoted CSV export with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker written for NULL fields, so that NULL and the empty string survive a round trip.
NULL_TOKEN = "\\N"

CSV_SCHEMA = ("id long, title string, link string, description string, published_date timestamp, "
              "content string, tags string, category string, author string, source string")


def read_article_csv(spark: SparkSession, path: str, schema: str = CSV_SCHEMA) -> DataFrame:
    """Read exported articles; quoted fields may hold ';', quotes and newlines.

    ``tags`` arrives as text: a JSON list is decoded to an array, anything
    else gives NULL.  The schema is declared, never inferred.
    """
    raw = (spark.read.option("header", True).option("sep", ";").option("quote", '"')
           .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
           .option("nullValue", NULL_TOKEN)
           .schema(schema).csv(path))
    return raw.withColumn("tags", F.from_json(F.col("tags"), "array<string>"))


def write_article_csv(articles: DataFrame, path: str) -> None:
    """Export articles in the same CSV dialect (tags as a JSON list)."""
    (articles.withColumn("tags", F.to_json("tags"))
     .write.mode("overwrite").option("header", True).option("sep", ";").option("quote", '"')
     .option("escape", '"').option("quoteAll", True).option("nullValue", NULL_TOKEN)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
