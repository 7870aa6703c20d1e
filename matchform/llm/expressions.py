"""Column expressions for text and text spans.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 256


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums, using recursive doubling to scale to long input."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda x, index: x + zeroifnull(get(sums, index - stride))
        )

    def scan(values: Column) -> Column:
        max_level = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), max_level), values, scan_step)

    return bind(numbers, scan)


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex, which must not match empty text.

    Each match is a span with its ``value`` and up to ``context_chars`` characters ``before`` and
    ``after`` it, truncated at adjacent matches. Text with no match is scanned only once.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            running_sums(lengths),
            lambda end, index: struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(context_chars)).alias("before"),
                left(gaps[index + 1], lit(context_chars)).alias("after"),
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit(pattern), 0).alias("values"),
        split(text, pattern).alias("gaps"),
    )
    return when(text.rlike(pattern), bind(parts, build_spans)).otherwise(array())


def as_span(kind: Column, match: Column) -> Column:
    """Build a span of the given kind from the offsets of ``match``."""
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array by ``key`` in ascending order, breaking ties by item value."""
    keyed = transform(
        items, lambda item: struct(key(item).alias("key"), item.alias("item"))
    )
    return sort_array(keyed)["item"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, or null if the span ends before it starts.

    UTF-8 has no random access, so ``substring`` would scan from the start of the text for every
    span. Instead, split the text once into fixed-size chunks and read only those a span overlaps.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        indices = sequence(
            (start / _CHUNK_CHARS).cast("int"), (end / _CHUNK_CHARS).cast("int")
        )
        segment = array_join(transform(indices, lambda index: get(chunks, index)), "")
        return when(
            start <= end, substring(segment, start % _CHUNK_CHARS + 1, end - start)
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return bind(
        chunks, lambda bound: transform(spans, lambda span: extract_span(bound, span))
    )


def gaps_before(spans: Column) -> Column:
    """Return the gap between each span and all preceding ones. Spans must be sorted by start.

    A gap has ``end < start`` if and only if its span overlaps an earlier one.
    """

    # With starts and ends sorted independently, each gap runs from an end to the next start.
    def get_gap(ends: Column, span: Column, index: Column) -> Column:
        prev_end = zeroifnull(get(ends, index - 1))
        return struct(prev_end.alias("start"), span["start"].alias("end"))

    return bind(
        sort_array(spans["end"]),
        lambda ends: transform(spans, lambda span, index: get_gap(ends, span, index)),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share one placeholder."""

    def append_placeholder(span: Column, gap: Column) -> Column:
        return concat(gap, lit("["), upper(span["kind"]), lit("]"))

    def replace_spans(ordered: Column) -> Column:
        parts = zip_with(
            ordered, substrings(text, gaps_before(ordered)), append_placeholder
        )
        return concat(
            array_join(parts, ""), substr(text, array_max(ordered["end"]) + 1)
        )

    ordered = sort_by(spans, lambda span: struct(span["start"], -span["end"]))
    return when(size(spans) == 0, text).otherwise(bind(ordered, replace_spans))
