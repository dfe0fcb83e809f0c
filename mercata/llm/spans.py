"""Positions of regular-expression matches, with SQL functions only.

A span is a struct of ``start`` and ``end`` (code points, end exclusive),
``value`` and ``before``, the last characters between it and the match before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 48
BLOCK = 200
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
MARKS = "array<struct<start:int,kind:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def match_spans(text: Column, regex: str) -> Column:
    """All leftmost, non-overlapping matches of a regex that never matches the
    empty string.  The text between matches gives their positions.

    Matches are gathered in blocks, since adding to an array copies it."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    steps = F.filter(F.zip_with(F.split(text, regex, -1), found, lambda gap, value: F.struct(
        F.substring(gap, -CONTEXT, CONTEXT).alias("before"), F.char_length(gap).alias("gap"),
        F.char_length(value).alias("size"), value.alias("value"))), lambda s: s["value"].isNotNull())

    def step(so_far: Column, s: Column) -> Column:
        start = so_far["at"] + s["gap"]
        span = F.struct(start.alias("start"), (start + s["size"]).alias("end"), s["value"].alias("value"),
                        s["before"].alias("before"))
        return F.struct((start + s["size"]).alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    def block(steps: Column, first: Column) -> Column:
        return F.aggregate(F.slice(steps, first, BLOCK), F.struct(
            F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")), step)

    def shifted(blocks: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda b, i: let(F.aggregate(F.slice(blocks, 1, i), F.lit(0), lambda n, x: (
            n + x["at"])), lambda moved: F.transform(b["found"], lambda s: F.struct(
                (s["start"] + moved).alias("start"), (s["end"] + moved).alias("end"), s["value"].alias("value"),
                s["before"].alias("before"))))))

    blocks = let(steps, lambda s: F.transform(F.sequence(F.lit(1), F.size(s), F.lit(BLOCK)), lambda i: block(s, i)))
    return F.when(text.rlike(regex), let(blocks, shifted)).otherwise(F.array().cast(SPANS))


def marks(spans: Column, kind: int) -> Column:
    """Spans without their texts, labelled with the number of their kind."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))).cast(MARKS)


def listing(found: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all marks, by start and then by kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def digest(listed: Column) -> Column:
    """SHA-256 of a text in lower-case hexadecimal."""
    return F.sha2(listed.cast("binary"), 256)
