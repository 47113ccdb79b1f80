"""Format pairs of a preferred and a rejected conversation for preference training.

The two conversations of a pair share their first turns.  The longest common prefix
is rendered once as the prompt; what follows on either side is that side's
completion.  Only what an assistant writes in a completion is trained on.

The result keeps one row per rendered turn, so a conversation of any length is
spread over tasks; a reader joins a part's rows in order.  Everything here is a
DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPENING, CLOSING = "<|{}|>\n", "<|end|>\n"
LAST = (1 << 63) - 1


def _rendered(role: Column, text: Column) -> tuple[Column, Column]:
    before, after = OPENING.split("{}")
    head = F.concat(F.lit(before), F.coalesce(role, F.lit("unknown")), F.lit(after))
    return head, F.concat(head, F.coalesce(text, F.lit("")), F.lit(CLOSING))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (pair_id, chosen, turn, role, text); ``chosen`` tells the side.

    Returns pair_id, part (prompt, chosen or rejected), turn, rendered, and
    masked_chars: how many leading characters of ``rendered`` carry no loss.  A turn
    belongs to the prompt if all turns up to it are equal on both sides, in role and
    text; rows that repeat a turn count as one longer turn, whose order is that of
    role and text.  Turns without a number come last.  A null role is written
    ``unknown``, a null text as empty.  With one side only, all is completion; two
    equal sides are all prompt.  Rows without a side or pair are left out.
    """
    turns = turns.where("pair_id is not null and chosen is not null").select("pair_id", "chosen", "turn", "role", "text")
    own = F.xxhash64("role", "text", F.isnull("role")).cast("decimal(38,0)")
    side = lambda s: F.struct(*(F.sum(F.when(F.col("chosen") == s, v)) for v in (own, F.lit(1))))
    at = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    apart = (turns.groupBy("pair_id", at.alias("at")).agg(side(True).alias("one"), side(False).alias("other"))
             .where(~F.col("one").eqNullSafe(F.col("other"))).groupBy("pair_id").agg(F.min("at").alias("first_apart")))
    head, rendered = _rendered(F.col("role"), F.col("text"))
    common = F.col("first_apart").isNull() | (at < F.col("first_apart"))
    part = F.when(common, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    trained = ~common & F.col("role").eqNullSafe("assistant")
    return (turns.join(apart, "pair_id", "left").where(F.col("chosen") | ~common)
            .select("pair_id", part.alias("part"), "turn", rendered.alias("rendered"),
                    F.when(trained, F.length(head)).otherwise(F.length(rendered)).cast("long").alias("masked_chars")))
