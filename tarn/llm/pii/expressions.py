"""Array and text expressions whose cost is linear in the document length."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarn.functions.evaluation import let

CONTEXT_CHARACTERS = 32

_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of ``values`` under ``combine``, starting from zero.

    Appending to an array copies it, so the scan runs within blocks and again over the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(
            items, F.array(initial), append, lambda a: F.slice(a, 1, F.size(a) - 1)
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, x: combine(acc, x))
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` in code points, and ``before``/``after`` context.

    Spark does not expose match offsets, so they are computed from the lengths of the matches and
    the gaps between them. Returns null if there is no match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(gap_start: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                (gap_start + F.length(gaps[i])).alias("start"),
                F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(exclusive_scan(lengths, add), build_match)

    def locate_or_null(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda g: locate_matches(values, g)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_or_null)


def replace_spans(
    text: Column, spans: Column, mask: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``mask(span)``, using a single mask for overlapping spans.

    Spans must be ordered by ``start``, with ``reached`` holding the maximum ``end`` of preceding
    spans. The text between them is sliced from UTF-32, which allows constant-time indexing.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_masked_segment(span: Column) -> Column:
            with_mask = F.concat(slice_text(span.reached, span.start), mask(span))
            return F.when(span.start >= span.reached, with_mask)

        suffix = slice_text(F.array_max(spans.end), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), rebuild_text)
    ).otherwise(text)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check that a string has 1 to 19 digits and passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(digits).between(1, 19), checksum % 10 == 0).otherwise(False)
