"""All addresses and numbers in this file are synthetic test data."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, rand, randn

from matchform.llm.calibration import calibrated_thresholds
from matchform.llm.pii import SpanModel, fit_span_model, probability_sql
from matchform.sources.literal import create_literal_dataframe
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)

ANNOTATED_TEXT_SCHEMA = {
    "text": "string",
    "spans": "array<struct<kind: string, start: int, end: int>>",
}


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_scan(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(None, None), ("", [])]
    templates = [
        ("phone", "", "(###) ###-####"),
        ("phone", "call ", "##########"),
        (None, "order ", "##########"),
        (None, "", "20##-0#-1#"),
        ("national_id", "", "###-##-####"),
        ("email", "", "user# [at] example [dot] org"),
    ]
    for seed in range(900):
        kind, context, template = templates[seed % len(templates)]
        prefix, value = f"{make_random_text(seed, 6)} {context}", re.sub(
            "#", lambda _: rng.choice("1234"), template
        )
        spans = [(kind, len(prefix), len(prefix + value))] if kind else None
        rows.append((f"{prefix}{value} thanks", spans))
    return fit_span_model(
        create_literal_dataframe(spark, ANNOTATED_TEXT_SCHEMA, rows), trees=4
    )


def test_strict_spans_match_reference_scan_on_edge_cases(spark, small_folder, model):
    rng = random.Random(0)
    parts = ["a", "@", ".", "b.c", "+1", " ", "-", "(", "😀", "255.", "007.", "256"]
    parts += ["4111111111111111"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(500)]
    texts += [doc["text"] for doc in read_parquet_rows(small_folder, "documents")]
    texts += [
        f"{LONG_TEXT} é a@b.c_d@e.f",
        "1 " * 9_000,
        "a@" + "b." * 9_000,
        "1.2.3.4, " * 1_500,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs_df = make_documents_df(spark, rows, clashing=True)

    result_df = model.find(docs_df)
    actual = result_df.collect()

    assert result_df.columns == [*docs_df.columns, "strict_spans", "spans", "redacted"]
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in rows
    )
    for row in actual:
        assert row.strict_spans == reference_pii_scan(row.text)
        assert set(row.strict_spans) <= set(row.spans)
        assert row.spans or row.redacted == (row.text or "")


def test_model_adds_spans_by_format_and_context(spark, model):
    redactions = {
        "é (212) 314-1234, or call 2123141234": "é [PHONE], or call [PHONE]",
        "your order 2123141234 of 2021-03-14": "your order 2123141234 of 2021-03-14",
        "it is 123-41-2341": "it is [NATIONAL_ID]",
        "user3 [at] example [dot] org writes": "[EMAIL] writes",
        "+1 (212) 314-1234 and 10.0.0.1@example.org!": "[PHONE] and [EMAIL]!",
        "x" * 200_000 + "@": "x" * 200_000 + "@",
    }

    actual = model.find(make_documents_df(spark, enumerate(redactions))).collect()

    assert {row.text: row.redacted for row in actual} == redactions
    overlap_row = next(row for row in actual if row.text.startswith("+1"))
    assert overlap_row.spans == overlap_row.strict_spans


def test_detection_plan_has_no_python_udfs_or_shuffles(spark, small_folder, model):
    plan = get_physical_plan(
        model.find(spark.read.parquet(f"{small_folder}/documents.parquet"))
    )

    assert not re.search("Python|Pandas|Arrow|UDF|Exchange", plan)


def test_probability_sql_matches_gbt_predictions(spark):
    values = array(rand(1) * 1e-5, randn(2))
    df = spark.range(300, numPartitions=1).select(values.alias("values"))
    label = (col("values")[0] * 1e5 + col("values")[1] ** 2 > 1).cast("int")
    df = df.withColumns({"label": label, "features": array_to_vector(col("values"))})
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)

    error = vector_to_array("probability")[1] - expr(
        probability_sql(gbt_model, "values")
    )

    assert gbt_model.transform(df).agg(F.max(F.abs(error))).first()[0] < 1e-12


def test_thresholds_are_calibrated_to_target_probability(spark):
    positives_by_score = {0.9: 10, 0.7: 6, 0.5: 3, 0.1: 0}
    rows = [
        ("a", score, int(n < positives))
        for score, positives in positives_by_score.items()
        for n in range(10)
    ]
    schema = {"kind": "string", "score": "double", "label": "int"}
    holdout_df = create_literal_dataframe(
        spark, schema, [*rows, ("never right", 0.9, 0)]
    )

    assert calibrated_thresholds(holdout_df, 0.5) == pytest.approx({"a": 0.6})
    assert calibrated_thresholds(holdout_df, 0.2) == pytest.approx({"a": 0.3})


def test_empty_input_fits_strict_only_model_and_returns_no_rows(spark, odd_docs):
    assert (
        fit_span_model(create_literal_dataframe(spark, ANNOTATED_TEXT_SCHEMA))
        == SpanModel()
    )
    assert SpanModel().find(odd_docs.limit(0)).isEmpty()
