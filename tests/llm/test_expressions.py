import random

from pyspark.sql.functions import col, lit, repeat

from matchform.llm.expressions import redact, substrings
from matchform.llm.pii import SpanModel

TEXT_SPANS_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def random_rows(min_span_length, max_span_length):
    """Yield texts of one- to four-byte characters, with spans that are often adjacent or overlapping."""
    rng = random.Random(0)
    for size in (0, 1, 255, 256, 257, 512, *rng.choices(range(2_000), k=60)):
        text = "".join(rng.choices("a \né中😀", k=size))
        starts = rng.sample(range(size), min(size, rng.randrange(12)))
        ends = [
            start + rng.randint(min_span_length, max_span_length) for start in starts
        ]
        bounds = zip(starts, ends, strict=True)
        yield text, [
            (f"k{start}", start, min(max(end, 0), size)) for start, end in bounds
        ]


def redacted(text, spans):
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def test_substrings_slices_by_code_point(spark):
    df = spark.createDataFrame(list(random_rows(-60, 700)), TEXT_SPANS_SCHEMA)

    actual = df.withColumn("cut", substrings(col("text"), col("spans"))).collect()

    for text, spans, slices in actual:
        assert slices == [
            text[start:end] if start <= end else None for _, start, end in spans
        ]


def test_redact_matches_python_reference(spark):
    df = spark.createDataFrame(list(random_rows(1, 150)), TEXT_SPANS_SCHEMA)

    actual = df.withColumn("clean", redact(col("text"), col("spans"))).collect()

    for text, spans, redacted_text in actual:
        assert redacted_text == redacted(text, spans)


def test_redacts_every_email_in_long_text(spark):
    # The email address is synthetic test data.
    docs_df = spark.range(1).withColumn(
        "text", repeat(lit("é ann@example.org\n"), 30_000)
    )

    result_df = SpanModel("1D", (("email", 0.5),)).find(docs_df)

    assert result_df.select("redacted").first()[0] == "é [EMAIL]\n" * 30_000
