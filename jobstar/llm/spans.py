"""Places of regular-expression matches in texts, with built-in functions only.

Spark returns the matched strings and the pieces between them; their lengths give each match's place.  Positions
count code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fields in the order by which spans sort: place, then kind.
SPAN = "struct<start:long,kind:int,end:long,label:string,found:string>"
#: Matches that are placed together.
CHUNK = 256


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def no_spans() -> Column:
    """An empty list of spans."""
    return F.array().cast(f"array<{SPAN}>")


def match_spans(text: Column, pattern: str, kind: int, name: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose string satisfies ``keep``.

    ``kind`` orders spans that start together.  A span's label is name:start:end.
    """
    def place(start: Column, pair: Column) -> Column:
        return F.struct((start + F.length(pair["gap"])).alias("start"), (start + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"),
                        pair["found"].alias("found"))

    def span(at: Column, match: Column) -> Column:
        start, end = at + match["start"], at + match["end"]
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.concat_ws(":", F.lit(name), start, end).alias("label"), match["found"].alias("found"))

    # Appending to a list copies it, so matches are placed within chunks first, then the chunks.
    matches = "array<struct<start:long,end:long,found:string>>"
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))
    chunks = with_value(F.filter(pairs, lambda pair: pair["found"].isNotNull()), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / CHUNK).cast("int")), lambda i: F.slice(all_, i * CHUNK + 1, CHUNK)))
    placed = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.array().cast(matches), lambda done, pair: F.concat(
        done, F.array(place(F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0).cast("long")), pair)))))
    starts = F.struct(F.lit(0).cast("long").alias("next"), F.array().cast(f"array<struct<at:long,matches:{matches}>>").alias("chunks"))
    shifted = F.aggregate(placed, starts, lambda state, chunk: F.struct(
        (state["next"] + F.coalesce(F.get(chunk, F.size(chunk) - 1)["end"], F.lit(0))).alias("next"),
        F.concat(state["chunks"], F.array(F.struct(state["next"].alias("at"), chunk.alias("matches")))).alias("chunks")),
        lambda state: state["chunks"])
    return F.flatten(F.transform(shifted, lambda chunk: F.transform(
        F.filter(chunk["matches"], lambda match: keep(match["found"])), lambda match: span(chunk["at"], match))))


def labels(spans: Column) -> Column:
    """The labels of sorted spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: s["label"]), ",")


def of_kind(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
