"""Built-in Spark expressions for finding and replacing text spans.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
Each expression runs in roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-32 allows constant-time code point indexing. Prepending a BOM preserves a leading U+FEFF.
_FIXED_WIDTH = "UTF-32"
_WIDTH = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (``start``, ``end``, ``value``) structs."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, _prefix_scan(strides, lambda a, b: a + b), _match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _match(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def extract_gaps(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each of the sorted ``spans`` and after the last one."""
    max_ends = _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    starts = F.concat(F.array(F.lit(0)), max_ends)
    ends = F.concat(
        F.transform(spans, lambda span: span["start"]), F.array(F.length(text))
    )

    def slice_gaps(encoded: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(encoded, start * _WIDTH + 1, (end - start) * _WIDTH)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), _FIXED_WIDTH)

        return F.zip_with(starts, ends, decode_range)

    return let(F.encode(text, _FIXED_WIDTH), slice_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each sorted span with its ``replacement``; overlapping spans use the first one's."""
    max_ends = _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    replacements = F.zip_with(
        spans,
        F.concat(F.array(F.lit(0)), max_ends),
        lambda span, prev_end: F.when(span["start"] >= prev_end, span["replacement"]),
    )
    parts = F.zip_with(
        extract_gaps(text, spans), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers.

    Appending to an array copies it, so the values are processed in blocks of about sqrt(n).
    """

    def last(array: Column) -> Column:
        return F.try_element_at(array, F.lit(-1))

    def scan_block(result: Column, block: Column) -> Column:
        carry = F.array(F.coalesce(last(last(result)), F.lit(0))).cast("array<int>")
        scanned = F.aggregate(
            block,
            carry,
            lambda acc, value: F.concat(acc, F.array(combine(last(acc), value))),
        )
        return F.concat(result, F.array(F.slice(scanned, 2, F.size(block))))

    def scan_in_blocks(values: Column) -> Column:
        block_size = F.floor(F.sqrt(F.size(values))).cast("int") + 1
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), block_size
        )
        blocks = F.transform(
            block_starts, lambda start: F.slice(values, start, block_size)
        )
        return F.flatten(
            F.aggregate(blocks, F.array().cast("array<array<int>>"), scan_block)
        )

    return let(values, scan_in_blocks)
