"""Where a pattern matches in a text, in Spark's own expressions.

``regexp_extract_all`` gives the matches and ``split`` the text between them,
so summed lengths give positions, in code points and with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def with_matches(df: DataFrame, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """``df`` with, for each name, the leftmost non-overlapping matches of its
    pattern as an array of ``(start, end, value)`` in text order.

    ``text_col`` must not be null.  Patterns should not backtrack over long
    runs; use possessive quantifiers.
    """
    hits = df.withColumns({name: F.regexp_extract_all(F.col(text_col), F.lit(p), F.lit(0))
                           for name, p in patterns.items()})
    return hits.withColumns({name: _positions(F.col(name), F.col(text_col), p) for name, p in patterns.items()})


def _positions(hits: Column, text: Column, pattern: str) -> Column:
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)),
                       lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, add, lambda acc: acc["spans"])).otherwise(
        F.array().cast(SPAN))


def spans_text(spans: Column) -> Column:
    """An array of ``(kind, start, end)`` as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """The spans with their kind and without the matched value."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end")))
