"""Column expressions for texts and arrays of ``(start, end)`` spans.

Spans are zero-based and end-exclusive. All expressions run in linear time, even for a text with a
million spans.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(body: Callable[..., Column], **values: Column) -> Column:
    """Return ``body(**values)``, evaluating each value once even if it is used inside a lambda."""
    bindings = F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    return F.transform(
        bindings, lambda row: body(**{name: row[name] for name in values})
    )[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def running_totals(lengths: Column) -> Column:
    """Return the cumulative sums of a non-empty array of lengths.

    Appending to an array in ``aggregate`` copies it each time. Instead, the lengths are encoded in
    unary with a delimiter after each, and the sums are derived from the delimiter positions.
    """

    def decode_totals(ruler: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(ruler))
        delimiter_positions = F.filter(
            positions, lambda pos: F.substring(ruler, pos, 1) == F.lit(b"|")
        )
        return F.transform(delimiter_positions, lambda pos, index: pos - index - 1)

    unary_codes = F.transform(
        lengths, lambda size: F.concat(F.repeat(F.lit(" "), size), F.lit("|"))
    )
    return let(decode_totals, ruler=F.array_join(unary_codes, "").cast("binary"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        def has_gap(start: Column, end: Column) -> Column:
            return F.coalesce(start > end, F.lit(True))

        merged_starts = F.filter(
            starts, lambda start, index: has_gap(start, F.get(ends, index - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, index: has_gap(F.get(starts, index + 1), end)
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return let(
        merge_intervals,
        starts=F.sort_array(spans["start"]),
        ends=F.sort_array(spans["end"]),
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span of ``text`` with ``replacement``. Offsets are in code points."""

    def splice(letters: Column, cuts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chars = F.slice(letters, (start + 1).cast("int"), (end - start).cast("int"))
            return F.array_join(chars, "")

        starts = F.concat(F.array(F.lit(0)), cuts["end"])
        ends = F.concat(cuts["start"], F.array(F.size(letters)))
        return F.array_join(F.zip_with(starts, ends, slice_text), replacement)

    rewritten = let(splice, letters=F.split(text, ""), cuts=merged(spans))
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
