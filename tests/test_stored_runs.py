"""Jobs that remember earlier runs, and strict reading of replies and messages."""

from pyspark.sql import functions as F

from newsweave.functions.replies import single_json
from newsweave.operators.feeds import decode_messages, trimmed
from newsweave.operators.ordering import ordinal


def test_ordinal_keeps_every_row(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    rows = ordinal(spark.range(0, 50_000, numPartitions=7).select((F.col("id") * 7919 % 50_000).alias("x")), [F.col("x")])
    assert rows.where("x = ordinal").select("x").distinct().count() == 50_000
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_text_after_a_json_value_is_rejected(spark):
    texts = ['{"a": 1}', ' [1, 2] ', '{"a": 1} extra', '[1] [2]', '1], [2', '{"a": 1}, {"b": 2}', "", None, '"x"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", single_json(F.col("t")).isNotNull().alias("ok"))
    assert {r.i for r in rows.collect() if r.ok} == {0, 1, 8}


def test_message_tags_and_trimming(spark):
    bodies = ['{"title": "t", "tags": ["a", "b"]}', '{"title": "t", "tags": [1, 2]}', '{"title": "t"} tail']
    rows = spark.createDataFrame([(0, i, b) for i, b in enumerate(bodies)], "partition int, offset long, b string").select(
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit("t").alias("topic"), F.lit(b"k").alias("key"), F.col("b").cast("binary").alias("value"))
    found = {r.offset: r for r in decode_messages(rows).collect()}
    assert found[0].tags == ["a", "b"] and found[1].tags is None and not found[2].is_object
    assert spark.range(1).select(trimmed(F.lit("\n\t a b  \n"))).first()[0] == "a b"


class _FailsOnMid:
    """A made-up client that repeats its prompt and fails on one pack."""

    def complete(self, system, prompt):
        if prompt == "mid":
            raise TimeoutError("no answer")
        return prompt
