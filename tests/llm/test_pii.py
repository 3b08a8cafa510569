"""Test the strict PII rules against reference regexes and the model on held-out examples. All PII is synthetic."""

import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_texts,
)
from tillcast.llm.pii import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    margin_sql,
    redact_personal_data,
)
from tillcast.llm.pii_examples import generate_synthetic_examples

# Synthetic test data: reserved domains, reserved address ranges and test card numbers.
TEXTS = [
    "😀 a.b+c@example.org_d@example.co.uk, x@localhost\né 192.0.2.1.5 192.0.2.256 1.2.3 0001.2.3.4",
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 4111111111111111, 4111  1111 1111 1111",
    "+1 (202) 555-0143. or +1234567 or +1234567890123456 or +44 20 7946 0958-",
    f"{'a' * 50_000} {'7' * 50_000} {'0' * 5000}1.2.3.4 " + "me@example.org " * 2000,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn = sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] if i % 2 else digit
        for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def brute_force(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            *((doc_id, generate_text(doc_id, 30)) for doc_id in range(200)),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


def test_rule_spans_match_reference_and_handle_long_inputs(spark, model):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    result_rows = find_personal_data(documents(spark, rows), model).collect()
    rule_spans = in_order(
        (row.doc_id, sorted(span[:3] for span in row.personal_spans if span.by_rule))
        for row in result_rows
    )
    email_spans = [("email", 105_010 + 15 * i, 105_024 + 15 * i) for i in range(2000)]
    expected = [
        *enumerate(map(brute_force, TEXTS[:3])),
        (3, [*email_spans, ("ip", 100_002, 105_009)]),
    ]
    assert rule_spans == in_order(
        [*expected, *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )


def test_model_is_accurate_on_held_out_examples(corpus, model):
    rows = find_personal_data(
        generate_synthetic_examples(corpus, 2000, seed=7), model
    ).collect()
    labelled = {(row.text, *span) for row in rows for span in row.spans}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.personal_spans}
    model_only = {
        (row.text, *span[:3])
        for row in rows
        for span in row.personal_spans
        if not span.by_rule
    }
    assert len(predicted & labelled) > 0.93 * len(labelled) and len(
        model_only & labelled
    ) > max(0.93 * len(model_only), 600)


def test_redaction_depends_on_context(spark, model):
    # Synthetic test data.
    cases = {
        "please call 2025550143 today": "please call § today",
        "your order 2025550143 has shipped": None,
        "reach us on (202) 555-0143 or jo [at] example [dot] org": "reach us on § or §",
        "ssn: 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "ssn: §, IBAN §",
        "cards 4111111111111111 4012888888881881 were used": "cards § § were used",
        "on 2021-03-14 at 12:30:45 we bought shares @ 23.50 for 1 250 000 people": None,
    }
    docs = documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    expected = [
        *enumerate(redacted or original for original, redacted in cases.items()),
        *EDGE_CASE_ROWS,
    ]
    assert collect_texts(
        redact_personal_data(docs, model, replacement="§"), docs.columns
    ) == in_order(expected)
    assert (
        find_personal_data(docs, model, {})
        .where(F.size("personal_spans") > 0)
        .isEmpty()
    )


def test_empty_input_yields_synthetic_examples_but_no_results(spark, model):
    assert generate_synthetic_examples(documents(spark, []), 10).count() == 10
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_margin_sql_matches_spark_ml_raw_prediction(spark):
    df = spark.range(60).selectExpr(
        "double(id % 3 = id % 2) AS label", "array(id % 3D, id % 2D, -id / 1e6) AS x"
    )
    features_df = df.withColumns(
        {
            "features": array_to_vector("x"),
            "candidate": F.struct(F.col("x").alias("features")),
        }
    )
    gbt_model = GBTClassifier(maxIter=2, maxDepth=2).fit(features_df)
    margins = (
        gbt_model.transform(features_df)
        .select(vector_to_array("rawPrediction")[1], F.expr(margin_sql(gbt_model)))
        .collect()
    )
    assert all(
        ml_margin == pytest.approx(sql_margin) for ml_margin, sql_margin in margins
    )


def test_thresholds_follow_calibration_curve():
    model = SpanModel("0D", (-1.0, 0.0, 2.0), (0.1, 0.2, 0.8))
    assert [model.threshold(probability) for probability in (0.05, 0.5, 0.9)] == [
        float("-inf"),
        pytest.approx(1.0),
        float("inf"),
    ]
