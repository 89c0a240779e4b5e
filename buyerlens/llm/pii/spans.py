"""Locate and replace spans within a row using array functions.

Spark has no cumulative sum over arrays, and ``substring`` scans from the start of the string.
Naive versions of both are quadratic in the number of spans, so spans are processed in chunks.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

# Context window size, in characters on each side of a match.
CONTEXT_CHARS = 40

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is used."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_with_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost regex ``matches`` and surrounding ``gaps``, or null if none match."""

    def with_gaps(matches: Column) -> Column:
        parts = struct(matches.alias("matches"), split(text, pattern).alias("gaps"))
        return when(size(matches) > 0, parts)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def locate_matches(split_result: Column) -> Column:
    """Convert a ``split_with_matches`` result to an array of spans.

    Each span has a ``value``, ``start`` and ``end`` offsets, and ``before`` and ``after`` context.
    """
    matches = split_result["matches"]
    gaps = split_result["gaps"]
    lengths = transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))

    def build_span(offset: Column, i: Column) -> Column:
        start = offset + F.length(gaps[i])
        return struct(
            matches[i].alias("value"),
            start.alias("start"),
            (start + F.length(matches[i])).alias("end"),
            substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
        )

    return transform(
        _exclusive_scan(lengths, lambda acc, length: acc + length), build_span
    )


def with_reach(spans: Column) -> Column:
    """Add ``reach``, the maximum end offset of all preceding spans, to spans sorted by start."""
    max_ends = _exclusive_scan(spans["end"], lambda acc, end: greatest(acc, end))
    return zip_with(
        spans, max_ends, lambda span, max_end: span.withField("reach", max_end)
    )


def replace_spans(
    text: Column, spans: Column, label_fn: Callable[[Column], Column]
) -> Column:
    """Replace sorted ``spans`` in ``text`` with labels. Overlapping spans share the first label."""

    def replace_chunk(chunk: Column) -> Column:
        offset = chunk[0]["reach"]

        def render_span(part: Column, span: Column) -> Column:
            gap = substring(
                part, span["reach"] - offset + 1, span["start"] - span["reach"]
            )
            return when(span["start"] >= span["reach"], concat(gap, label_fn(span)))

        part = substring(text, offset + 1, element_at(chunk, -1)["start"] - offset)
        segments = let(
            part, lambda part: transform(chunk, lambda span: render_span(part, span))
        )
        return array_join(segments, "")

    def replace_all(spans: Column) -> Column:
        head = array_join(transform(_chunk_array(with_reach(spans)), replace_chunk), "")
        tail = substr(text, array_max(spans["end"]) + 1)
        return when(size(spans) > 0, concat(head, tail)).otherwise(text)

    return let(spans, replace_all)


def _chunk_array(values: Column) -> Column:
    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))

    return let(values, split_into_chunks)


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan over non-negative integers, starting from 0."""

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), x)))

        return F.slice(aggregate(chunk, array(initial), accumulate), 1, size(chunk))

    def scan_all_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        initial_values = let(totals, lambda totals: scan_chunk(totals, lit(0)))
        return flatten(zip_with(chunks, initial_values, scan_chunk))

    return let(_chunk_array(values), scan_all_chunks)
