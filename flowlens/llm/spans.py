"""Find, order and replace spans of a text with built-in functions only.

No expression here costs the product of a text's length and its number of matches, so a very long
text that is full of matches is no special case.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.values import string_array_literal

SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"

SubstringFn = Callable[[Column, Column], Column]

_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, however often ``body`` uses it inside array functions."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of non-negative integers, by doubling the distance."""

    def widen(partial: Column, distance: Column) -> Column:
        return F.transform(
            partial,
            lambda own, at: combine(own, F.zeroifnull(F.get(partial, at - distance))),
        )

    def scan(start: Column) -> Column:
        powers = F.expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
        return F.aggregate(
            F.filter(powers, lambda distance: distance < F.size(start)), start, widen
        )

    return bind_once(numbers, scan)


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The leftmost non-overlapping matches of a Java pattern, less those that ``accept`` turns down.

    The pattern must not match an empty string.
    """
    accept = accept or (lambda match: F.lit(True))

    def span(match: Column, end: Column) -> Column:
        located = F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )
        return F.when(accept(match), located)

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(steps, lambda a, b: a + b), span)
        return F.when(
            F.exists(matches, accept), F.filter(spans, F.isnotnull)
        ).otherwise(empty_spans())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by their start, and then by the place of their kind in ``kinds``."""

    def ranked(span: Column) -> Column:
        rank = F.array_position(string_array_literal(kinds), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, ranked))["span"]


def filter_non_overlapping(spans: Column) -> Column:
    """Those spans that overlap no other."""

    def keep(ordered: Column, reach: Column) -> Column:
        def stands_alone(span: Column, at: Column) -> Column:
            following = F.coalesce(F.get(ordered, at + 1)["start"], span["end"])
            return (F.zeroifnull(F.get(reach, at - 1)) <= span["start"]) & (
                span["end"] <= following
            )

        return F.filter(ordered, stands_alone)

    return bind_once(
        F.sort_array(spans),
        lambda ordered: bind_once(
            prefix_scan(ordered["end"], F.greatest), lambda reach: keep(ordered, reach)
        ),
    )


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Give ``body`` a function from a start and an end to that part of the text.

    ``substring`` would walk the text from its beginning for every call. In UTF-32, an offset is
    an address.
    """

    def excerpts(wide: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            part = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), part), "UTF-32")

        return body(excerpt)

    return bind_once(F.encode(text, "UTF-32"), excerpts)


def redact(text: Column, spans: Column) -> Column:
    """Put ``[kind]`` in place of each span; the spans must be in order of their start.

    Overlapping spans give way to one marker, that of the first. A text without spans is untouched.
    """

    def rebuild(excerpt: SubstringFn, reach: Column) -> Column:
        def lead_and_marker(span: Column, at: Column) -> Column:
            done = F.zeroifnull(F.get(reach, at - 1))
            marked = F.concat(
                excerpt(done, span["start"]), F.lit("["), span["kind"], F.lit("]")
            )
            return F.when(span["start"] >= done, marked)

        rest = excerpt(F.array_max(reach), F.length(text))
        return F.concat(F.array_join(F.transform(spans, lead_and_marker), ""), rest)

    rebuilt = with_fast_substring(
        text,
        lambda excerpt: bind_once(
            prefix_scan(spans["end"], F.greatest), lambda reach: rebuild(excerpt, reach)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(list(kinds)))
