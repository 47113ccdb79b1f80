"""Parsing of language-model replies: JSON lists and numbered label lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_list_body(reply: Column) -> Column:
    """The JSON array text inside a reply, or NULL when it has no ``[``.

    Everything before the first ``[`` is dropped (preambles, an opening code
    fence), then trailing white space, a closing code fence and white space.
    """
    start = F.instr(reply, "[")
    body = F.when(start > 0, F.substring(reply, start, F.length(reply)))
    body = F.regexp_replace(body, r"(?U)\s+$", "")
    body = F.regexp_replace(body, r"(?U)```\s*$", "")
    return body


def single_json(text: Column) -> Column:
    """The one JSON value that ``text`` holds as a variant; NULL if anything follows it.

    The parser stops after the first value, so the text is parsed once inside a list
    and once inside an object: only a single value is valid in both.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    held = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(held.isNotNull() & (F.size(listed) == 1), F.element_at(listed, 1))


def parse_json_list(reply: Column) -> Column:
    """The reply's JSON array as ``array<variant>``; NULL when unusable."""
    parsed = single_json(json_list_body(reply))
    is_array = F.schema_of_variant(parsed).startswith("ARRAY")
    return F.when(is_array, F.try_variant_get(parsed, "$", "array<variant>"))


def string_field(item: Column, key: str) -> Column:
    """The string value of ``key`` in a JSON object variant, else NULL."""
    value = F.try_variant_get(item, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(item, f"$.{key}", "string"))


def is_object(item: Column) -> Column:
    return F.schema_of_variant(item).startswith("OBJECT")
