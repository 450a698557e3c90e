"""Find and replace text spans within a row using built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive. The cost per text grows
with its length plus its number of spans, not with their product.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_CHARACTERS = 40

_UTF32_BYTES = 4
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(steps, array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match has `start`, `end` and `text` fields, plus `before` and `after` context that is
    truncated at the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_spans_if_any(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_any)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans` in `text`, merging any that overlap. Spans must be sorted by `start`."""

    def apply_replacements(
        spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def replace_if_any(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], greatest)
        # UTF-32 is fixed-width, so slicing does not have to scan the text from the start.
        replaced = let(
            encode(text, "UTF-32"),
            lambda utf32_text: let(
                max_ends, lambda ends: apply_replacements(spans, utf32_text, ends)
            ),
        )
        return when(size(spans) > 0, replaced).otherwise(text)

    return let(spans, replace_if_any)
