"""Compare versions of a document through invertible Bloom lookup sketches.

A document's paragraphs, long ones in pieces, are hashed to digests.  A sketch adds
each digest to one cell in each of three rows; a cell keeps a count and the
exclusive-or of digests and of their check values.  Subtracting one version's sketch
from another's cancels what they share.  A cell left with a single digest gives it
away; taking that digest out of its other cells frees more (peeling).  Digests are
spread over blocks of a few each, so the work grows with the text, and a block that
does not peel clean is tried again with more cells.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from newsweave.llm.storage import let

PIECE, PER_BLOCK, WIDTHS, ROUNDS = 200, 12, (8, 16, 48, 256), 8
_CELL = "struct<n:int,x:bigint,k:bigint>"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs, cut from their start into pieces of PIECE characters; none for null."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\n]{1,%d}" % PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _in_cell(digest: Column, cell: Column, width: Column) -> Column:
    """Whether a digest falls in a cell; each of three rows of ``width`` cells reads other bits."""
    row = F.floor(cell / width).cast("int")
    bits = F.when(row == 0, digest).when(row == 1, F.shiftrightunsigned(digest, 20)).otherwise(F.shiftrightunsigned(digest, 40))
    return F.pmod(bits, width.cast("long")) == F.pmod(cell, width)


def sketch(found: Column, width: Column) -> Column:
    """The cells of the digests ``found``: three rows of ``width``."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("k"))
    add = lambda cell, d: F.struct((cell["n"] + 1).alias("n"), cell["x"].bitwiseXOR(d).alias("x"), cell["k"].bitwiseXOR(F.xxhash64(d)).alias("k"))
    return F.transform(F.sequence(F.lit(0), width * 3 - 1), lambda c: F.aggregate(F.filter(found, lambda d: _in_cell(d, c, width)), empty, add))


def subtract(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["x"].bitwiseXOR(b["x"]).alias("x"), a["k"].bitwiseXOR(b["k"]).alias("k")))


def peel(cells: Column, width: Column) -> Column:
    """Digests in the difference, with n = 1 for the first version and -1 for the other; null if cells remain."""
    single = lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["x"]) == c["k"])
    out = lambda cell, p: F.struct((cell["n"] - p["n"]).alias("n"), cell["x"].bitwiseXOR(p["x"]).alias("x"), cell["k"].bitwiseXOR(p["k"]).alias("k"))

    def step(state: Column, _: Column) -> Column:
        return let(F.array_distinct(F.filter(state["cells"], single)), lambda free: F.when(F.size(free) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c, i: F.aggregate(F.filter(free, lambda p: _in_cell(p["x"], i, width)), c, out)).alias("cells"),
            F.concat(state["found"], free).alias("found"))))

    start = F.struct(cells.alias("cells"), F.array().cast(f"array<{_CELL}>").alias("found"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return let(done, lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["k"] == 0)), s["found"]))


def difference(one: Column, other: Column) -> Column:
    """Struct of ``removed`` and ``added``: digests only in ``one`` and only in ``other``.

    Blocks that fail with the largest sketch too, which needs an adverse choice of
    digests, are compared directly.
    """
    def block(a: Column, b: Column) -> Column:
        attempt = lambda w: peel(subtract(sketch(a, w), sketch(b, w)), w)
        tried = F.aggregate(F.array(*map(F.lit, WIDTHS)), F.lit(None).cast(f"array<{_CELL}>"), lambda s, w: F.when(s.isNotNull(), s).otherwise(attempt(w)))
        cell = lambda n: lambda d: F.struct(F.lit(n).alias("n"), d.alias("x"), F.xxhash64(d).alias("k"))
        return F.coalesce(tried, F.concat(F.transform(F.array_except(a, b), cell(1)), F.transform(F.array_except(b, a), cell(-1))))

    def whole(s: Column) -> Column:
        n = F.greatest(F.ceil((F.size(s["a"]) + F.size(s["b"])) / PER_BLOCK), F.lit(1)).cast("long")
        own = lambda side, i: F.filter(s[side], lambda d: F.pmod(F.shiftrightunsigned(d, 3), n) == i)
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: let(
            F.struct(own("a", i).alias("a"), own("b", i).alias("b")), lambda p: block(p["a"], p["b"]))))

    found = let(F.struct(one.alias("a"), other.alias("b")), whole)
    side = lambda cells, n: F.transform(F.filter(cells, lambda c: c["n"] == n), lambda c: c["x"])
    return let(found, lambda cells: F.struct(side(cells, 1).alias("removed"), side(cells, -1).alias("added")))


def likeness(one: Column, other: Column, changed: Column) -> Column:
    """Shared digests over all digests, from the sizes and the ``difference``; 1 for two empty texts."""
    apart, both = F.size(changed["removed"]) + F.size(changed["added"]), F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def fingerprint(text: Column, found: Column) -> Column:
    """A text's name and smallest sketch in hex: equal for equal texts; null counts as empty."""
    cells = F.transform(sketch(found, F.lit(2)), lambda c: F.lpad(F.lower(F.hex(c["x"])), 16, "0"))
    return F.concat(F.lpad(F.lower(F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))), 16, "0"), F.lit("-"), F.array_join(cells, ""))
