"""Text expressions: link hosts, search tokens, markup cleaning, word runs."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]+)"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def link_host(link: Column) -> Column:
    """Lower-cased host of a URL, NULL when the link has none."""
    host = F.lower(F.regexp_extract(link, _HOST, 1))
    return F.when(host != "", host)


def source_or_host(source: Column, link: Column) -> Column:
    """The stored source, or the link's host when the source is NULL."""
    return F.coalesce(source, link_host(link))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed characters whose canonical decomposition, without the
    combining marks U+0300..U+036F, is a single ASCII letter or digit.

    Derived from Unicode data by rule, so ``translate`` can fold accents the
    way NFD followed by mark removal does.  Every other non-ASCII character
    acts as a separator in search tokens anyway.
    """
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if ch != ch.lower():
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not 0x300 <= ord(c) <= 0x36F)
        if len(base) == 1 and ("a" <= base <= "z" or "0" <= base <= "9"):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def search_tokens(text: Column) -> Column:
    """Search tokens: lower-case, fold accents, split outside ``a-z0-9``.

    NULL text has no tokens (an empty array).
    """
    src, dst = _accent_table()
    folded = F.regexp_replace(F.translate(F.lower(text), src, dst), r"[\u0300-\u036f]", "")
    pieces = F.split(F.coalesce(folded, F.lit("")), "[^a-z0-9]+")
    return F.filter(pieces, lambda t: t != "")


# Patterns removed from lower-cased text, in order, by the topic step's cleaner.
MARKUP_PATTERNS = (
    r"""<a\s+href=["]{1,2}[^"]+["]{1,2}>?""",
    r"<p>",
    r"</a>",
    r"</p>",
    r"https://\S+\.com",
    r"\n",
)


def strip_markup(text: Column, publisher: str = "") -> Column:
    """Lower-case, then delete the publisher name and markup patterns.

    Deletions insert nothing, so words on both sides of a newline join.
    NULL stays NULL.
    """
    out = F.lower(text)
    if publisher:
        out = F.replace(out, F.lit(publisher), F.lit(""))
    for pattern in MARKUP_PATTERNS:
        out = F.regexp_replace(out, "(?U)" + pattern, "")
    return out


def word_terms(text: Column) -> Column:
    """Lower-cased maximal runs of two or more Unicode letters, digits or ``_``."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def letter_words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
