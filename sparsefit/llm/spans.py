"""Places of pattern matches in texts, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
CONTEXT_CHARS = 48


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a regular expression in a text.

    Each has ``start`` and ``end`` (code points, end exclusive), the matched ``value`` and the
    few characters ``before`` it. The text between the matches gives their places.
    """
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.when(pair["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found")))

    none = F.array().cast(SPANS)
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def named(spans: Column, kind: str, rank: int) -> Column:
    """Spans with the kind's name and its place in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        s["value"].alias("value"), s["before"].alias("before")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]))


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind in a column, named ``n_<kind>``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
