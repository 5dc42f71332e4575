"""Fingerprints that tell which paragraphs two versions of a text do not share.

A fingerprint is an invertible Bloom lookup table over the hashes of a text's
paragraphs. Each hash is added to one cell in each of three parts; a cell holds
how many hashes it got, their exclusive-or, and that of their check sums. The
difference of two tables contains only what one side has and the other lacks.
A cell with a single hash left gives it away; taking that one out of its other
cells lays bare further ones, until all cells are empty. If some never empty,
there were too many differences for the table, and the comparison is repeated
with more cells: several tables that share the hashes out between them, so the
work grows with the text and not with its square. Everything is an expression
on columns.

Long paragraphs count as several, of up to ``PARAGRAPH`` characters each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH = 200
#: Cells in each of a table's three parts, a power of two.
THIRD = 8
#: Hashes of both texts for each table, where several share them out, and the most tables.
SHARE, MOST = 8, 64
#: Steps of peeling; a table that can be peeled is empty sooner.
STEPS = 10


def paragraphs(text: Column) -> Column:
    """Hashes of a text's distinct paragraphs; none for a null or empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PARAGRAPH}}}"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.alias("key"), check.alias("check"))


def _both(x: Column, y: Column) -> Column:
    return _cell(x["n"] + y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"]))


def _sums(keys: Column) -> Column:
    """Cells of a table that holds signed hashes (structs of ``n`` and ``key``)."""
    zero = F.lit(0).cast("bigint")
    here = lambda t, j: lambda x: F.shiftrightunsigned(x["key"], 16 * t).bitwiseAND(THIRD - 1) == j
    whole = lambda x: _cell(x["n"], x["key"], F.xxhash64(x["key"]))
    cell = lambda t: lambda j: F.aggregate(F.filter(keys, here(t, j)), _cell(F.lit(0), zero, zero), lambda c, x: _both(c, whole(x)))
    each = F.sequence(zero, F.lit(THIRD - 1).cast("bigint"))
    return F.concat(*[F.transform(each, cell(t)) for t in range(3)])


def table(hashes: Column) -> Column:
    """The lookup table over an array of hashes."""
    return _let(F.transform(hashes, lambda k: F.struct(F.lit(1).alias("n"), k.alias("key"))), _sums)


def subtract(a: Column, b: Column) -> Column:
    """Cell by cell, what remains of one table without another."""
    return F.zip_with(a, b, lambda x, y: _cell(x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"])))


def peel(cells: Column) -> Column:
    """The hashes left in a difference of tables, or null if they can't all be told.

    Gives structs of ``n`` (1: only the first text has it, -1: only the second) and ``key``.
    """
    lone = lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"])
    keys = lambda cs: F.array_distinct(F.transform(F.filter(cs, lone), lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))

    def state(cells: Column, out: Column) -> Column:
        return _let(cells, lambda cs: F.struct(cs.alias("cells"), out.alias("out"), keys(cs).alias("now")))

    def step(s: Column, _: Column) -> Column:
        taken = subtract(s["cells"], _sums(s["now"]))
        return F.when(F.size(s["now"]) == 0, s).otherwise(state(taken, F.concat(s["out"], s["now"])))

    none = F.filter(F.array(F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"))), lambda x: x["n"] > 0)
    ended = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), state(cells, none), step)
    left = lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0)
    return _let(ended, lambda s: F.when(~F.exists(s["cells"], left), s["out"]))


def _shared(a: Column, b: Column, tables: Column) -> Column:
    """What several tables tell that share the hashes out; where one fails, its few hashes are compared."""
    own = lambda keys, i: F.filter(keys, lambda k: F.pmod(F.shiftrightunsigned(k, 48), tables).cast("int") == i)
    tell = lambda s: F.coalesce(peel(subtract(table(s["a"]), table(s["b"]))), _listed(s["a"], s["b"]))
    return F.flatten(F.transform(F.sequence(F.lit(0), tables - 1), lambda i: _let(
        F.struct(own(a, i).alias("a"), own(b, i).alias("b")), tell)))


def _listed(a: Column, b: Column) -> Column:
    side = lambda n, keys: F.transform(keys, lambda k: F.struct(F.lit(n).alias("n"), k.alias("key")))
    return F.concat(side(1, F.array_except(a, b)), side(-1, F.array_except(b, a)))


def difference(a: Column, b: Column, first: Column) -> Column:
    """Hashes that only one of two arrays has; ``first`` is the difference of their tables.

    If that can't be peeled, as many tables are used as the hashes may need.
    Texts of more than ``SHARE * MOST`` hashes are then compared hash by hash.
    """
    total = F.size(a) + F.size(b)
    tables = F.ceil(total / SHARE).cast("int")
    return F.coalesce(peel(first), F.when(total <= SHARE * MOST, _shared(a, b, tables)), _listed(a, b))


def as_text(cells: Column) -> Column:
    """A table as a string: for each cell its count and, in hexadecimal, its two sums."""
    return F.array_join(F.transform(cells, lambda c: F.when(c["n"] == 0, "").otherwise(
        F.concat_ws(".", c["n"].cast("string"), F.lower(F.hex(c["key"])), F.lower(F.hex(c["check"]))))), ",")


def from_text(fingerprint: Column) -> Column:
    """The table that ``as_text`` wrote; null for null."""
    number = lambda part: F.conv(part, 16, -10).cast("bigint")
    zero = F.lit(0).cast("bigint")
    cell = lambda parts: _cell(parts[0], number(parts[1]), number(parts[2]))
    return F.transform(F.split(fingerprint, ","), lambda c: F.when(c == "", _cell(F.lit(0), zero, zero)).otherwise(_let(F.split(c, "[.]"), cell)))


def apart(a: Column, b: Column) -> Column:
    """Paragraph hashes that only one of two stored fingerprints has, without their texts.

    Structs of ``n`` (1: only the first, -1: only the second) and ``key``; null where
    either is null or more differ than a fingerprint can tell.
    """
    return peel(subtract(from_text(a), from_text(b)))


def compare(versions: DataFrame, text: str, *others: str) -> DataFrame:
    """Fingerprints of a text column and of others, and what sets each of those apart from it.

    For each named column adds ``<name>_fingerprint``, and for each of
    ``others`` also ``<name>_apart`` (paragraph hashes with ``n`` 1 where only
    ``text`` has them and -1 where only the other one does) and
    ``<name>_likeness``, the share of common paragraphs among all of both (1 if
    neither has any). Equal texts have equal fingerprints. Null and empty texts
    have no paragraphs.
    """
    out = versions.withColumns({f"{c}_keys": paragraphs(F.col(c)) for c in (text, *others)})
    out = out.withColumns({f"{c}_cells": table(F.col(f"{c}_keys")) for c in (text, *others)})
    out = out.withColumns({f"{c}_apart": difference(F.col(f"{text}_keys"), F.col(f"{c}_keys"),
                                                    subtract(F.col(f"{text}_cells"), F.col(f"{c}_cells"))) for c in others})
    total = lambda c: F.size(f"{text}_keys") + F.size(f"{c}_keys")
    differ = lambda c: F.size(f"{c}_apart")
    share = lambda c: F.when(total(c) == 0, 1.0).otherwise((total(c) - differ(c)) / (total(c) + differ(c))).cast("double")
    out = out.withColumns({**{f"{c}_fingerprint": as_text(F.col(f"{c}_cells")) for c in (text, *others)},
                           **{f"{c}_likeness": share(c) for c in others}})
    return out.drop(*[f"{c}_{k}" for c in (text, *others) for k in ("keys", "cells")])
