"""Find, format and redact text spans using built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end`` (exclusive), with zero-based code point
offsets. All operations are row-local and run in near-linear time regardless of the span count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_LENGTH = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(numbers: Column) -> Column:
        last_step = log2(size(numbers) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), numbers, scan_step)

    return let(values, scan)


def find(text: Column, kind: str, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with ``value``, ``before`` and ``after``.

    Spark has no function that returns all match offsets, so they are derived from the lengths of
    the matches and the gaps between them. The gaps also provide the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                substring(gaps[i], -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_LENGTH).alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return spans_or_empty(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)


def spans_or_empty(condition: Column, spans: Column) -> Column:
    """Return ``spans`` if ``condition`` is true, else an empty array without evaluating them."""
    return when(condition, spans).otherwise(array())


def strip_content(spans: Column) -> Column:
    """Keep only each span's kind and offsets, to avoid leaking the matched content."""
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def sort_by(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort spans by the keys that ``key_func`` returns."""
    keyed_spans = transform(
        spans, lambda span: struct(*key_func(span), span.alias("span"))
    )
    return sort_array(keyed_spans).getField("span")


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span. The input must be sorted by start."""

    def drop_nested(sorted_spans: Column) -> Column:
        ends = concat(array(lit(0)), sorted_spans.getField("end"))
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.end > max_ends[i]
            ),
        )

    return let(spans, drop_nested)


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as ``n_<kind>``."""
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span, or each group of overlapping spans, in ``text`` with ``marker``."""

    def replace_spans(encoded: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses four bytes per code point, so slicing needs no scan from the start. The
            # decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(sorted_spans, i - 1).end, lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), lit(marker)),
            )

        suffix = slice_text(element_at(sorted_spans, -1).end, F.length(text))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), suffix)

    redacted = let(
        drop_nested_spans(sort_by(spans, lambda span: [span.start, -span.end])),
        lambda sorted_spans: let(
            encode(text, "UTF-32"), lambda encoded: replace_spans(encoded, sorted_spans)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_rows(findings_df: DataFrame, marker: str) -> DataFrame:
    """Flatten each ``row`` struct with its ``spans`` redacted, updating ``n_chars`` if present."""
    text, spans = col("redacted"), col("spans")
    row = col("row").withField("text", text)
    row_schema = findings_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        n_chars = when(size(spans) > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    redacted_df = findings_df.withColumn(
        "redacted", redact(col("row.text"), spans, marker)
    )
    return redacted_df.select(row.alias("row")).select("row.*")
