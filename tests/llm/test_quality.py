"""Test text statistics against a reference implementation and learned rules on held-out documents."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_texts,
    split_words,
)
from tillcast.llm.decision_list import learn_decision_list
from tillcast.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tillcast.sources.literals import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    breaks_limit = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        breaks_limit,
    )


def test_statistics_and_thresholds_match_reference(spark):
    repeated_prefix = f"{generate_text(1, 15)} " * 2
    texts = [
        "a b c a b c A b c",
        "a a a a",
        "a b",
        "c a b",
        "<é>|\n#\n#\n# \n \n \n#",
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                repeated_prefix + generate_text(3, 30),
                repeated_prefix + generate_text(3, 29),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = evaluate_quality(documents(spark, rows), QualityRules())
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "breaks_limit",
    ]
    assert in_order(result_df.select(*columns).collect()) == in_order(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert result_df.where("kept = breaks_limit").isEmpty()


def generate_sample_text(doc_id):
    """Generate a document's text, applying one of three synthetic corruptions to every fourth ID."""
    text = generate_text(doc_id, 60 + doc_id % 50)
    return (
        [text.replace(" ", "### "), text.upper(), text.replace(" ", " 42 ")][doc_id % 3]
        if doc_id % 4 == 0
        else text
    )


def test_learned_rules_classify_held_out_documents_despite_noisy_labels(spark):
    rows = [
        *((doc_id, generate_sample_text(doc_id)) for doc_id in range(400)),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels_df = create_local_df(
        spark,
        [*label_rows, *label_rows[:9], (1, 0), (8, 1), (2, None), (None, 0), (777, 0)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows)
    rules = learn_quality_rules(docs, labels_df, max_examples=180)
    assert 1 <= len(rules.learned.rules) <= 4
    clean_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if not reference_statistics(text)[-1] and doc_id not in range(0, 400, 4)
    ]
    assert collect_texts(drop_low_quality(docs, rules), docs.columns) == in_order(
        clean_rows
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 0)]), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(905, 0), (906, 0)])],
)
def test_falls_back_to_default_rules_without_both_classes(spark, rows, labels):
    docs = documents(spark, rows)
    assert (
        learn_quality_rules(docs, create_local_df(spark, labels, LABELS_SCHEMA))
        == QualityRules()
    )
    assert evaluate_quality(docs, QualityRules()).count() == len(rows)


def test_decision_list_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.9)
    model = learn_decision_list(
        features[:3000], (true_labels ^ (rng.random(4000) < 0.03))[:3000]
    )
    assert len(model.rules) <= 4
    reasons = (
        spark.createDataFrame(features[3000:])
        .select(model.first_match(F.struct("*")))
        .collect()
    )
    assert (
        np.mean([reason is not None for (reason,) in reasons] == true_labels[3000:])
        > 0.98
    )
    assert any(" AND " in reason for (reason,) in reasons if reason)
