"""Column expressions over arrays of spans: structs with ``start`` and ``end`` in code points, end exclusive.

No expression is quadratic in the number of spans or rescans the text per span, so they scale to long texts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start:int,end:int>>"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside array functions."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative function, doubling the stride on each pass."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def _running_max_end(sorted_spans: Column) -> Column:
    return running(sorted_spans["end"], F.greatest)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them sorted by start."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(max_ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            max_ends,
            lambda max_end, i: F.coalesce(F.get(starts, i + 1) > max_end, F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    intervals = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(
        F.sort_array(intervals),
        lambda ordered: let(
            ordered["start"],
            lambda starts: let(
                _running_max_end(ordered), lambda ends: merge(starts, ends)
            ),
        ),
    )


def drop_nested_spans(spans: Column, always: Callable[[Column], Column]) -> Column:
    """Sort spans by start and drop those contained in another span, unless they match the ``always`` predicate."""

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: always(span)
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], -span["end"], ~always(span), span.alias("span")
        ),
    )
    return let(
        F.sort_array(keyed)["span"],
        lambda arr: let(_running_max_end(arr), lambda ends: drop_nested(arr, ends)),
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each one with ``replacement``. Text without spans is returned unchanged."""

    def extract_gaps(utf32: Column, merged: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), chunk), "UTF-32")

        return F.zip_with(
            F.array_prepend(merged["end"], 0),
            F.array_append(merged["start"], F.length(text)),
            decode_slice,
        )

    gaps = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            merge_spans(spans), lambda merged: extract_gaps(utf32, merged)
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, replacement)).otherwise(text)
