"""Character spans of pattern matches, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: start and end count code points, end exclusive; value is the matched text.
SPANS = "array<struct<start:long,end:long,kind:string,value:string>>"


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern from left to right, without overlaps.

    Splitting at the matches gives the text between them; adding up lengths gives positions.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(SPANS).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("value"))
        found = F.concat(F.coalesce(state["found"], F.array().cast(SPANS)), F.array(span))
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    found = F.aggregate(pairs, start, step, lambda state: F.coalesce(state["found"], F.array().cast(SPANS)))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPANS))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the order of their kinds."""
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
