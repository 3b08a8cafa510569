"""Test the table-based PPM model against a reference implementation that walks a trie symbol by symbol."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, fold, generate_text, split_words
from tests.support import assert_rows
from tillcast.llm.lm_scoring import BOUNDARY_BYTE, score_documents

ROWS = [
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(1, 20)),
    (30, "Unseen ЖЖЖ kaЖ ka"),
    (40, "q#7~ " * 9),
    *EDGE_CASE_ROWS,
]
COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "unigram_score",
    "score",
]


def count_context_symbols(text, order):
    symbols = [
        *[BOUNDARY_BYTE] * order,
        *"".join(f"{word} " for word in split_words(fold(text))).encode(),
        BOUNDARY_BYTE,
    ]
    return Counter(
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    )


def train_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for (context, symbol), count in count_context_symbols(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += count
    return trie


def ppm_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            candidate: count
            for candidate, count in trie[context[backoff:]].items()
            if candidate not in excluded
        }
        if counts:
            probability *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
        if symbol in counts:
            return probability
        excluded |= counts.keys()
    return probability / (256 - len(excluded))


def reference_scores(rows, is_training, order):
    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    trie = train_trie(training_texts, order)
    counts = Counter(
        token for text in training_texts for token in [*split_words(fold(text)), None]
    )
    n_train = counts.total()
    for doc_id, text in rows:
        tokens = [*split_words(fold(text)), None]
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / (n_train + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(
            n * math.log10(ppm_probability(trie, *ngram))
            for ngram, n in count_context_symbols(text, order).items()
        )
        yield doc_id, not is_training(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), n_train, unigram_score, score


def test_reference_probabilities_sum_to_one():
    trie = train_trie([generate_text(1, 50)], 2)
    for context in [tuple(b"ka"), tuple(b"qa"), tuple(b"qq")]:
        assert sum(
            ppm_probability(trie, context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_broadcast"), [(4, 40), (1, 500_000)])
def test_scores_match_reference_with_broadcast_or_joined_tokens(
    spark, order, max_broadcast
):
    scores_df = score_documents(
        documents(spark, ROWS),
        F.col("doc_id") % 10 != 0,
        order,
        max_broadcast=max_broadcast,
    )
    table = scores_df.toArrow()
    assert_rows(
        table.select(COLUMNS),
        reference_scores(ROWS, lambda doc_id: bool(doc_id and doc_id % 10), order),
    )
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in table.to_pylist()}
    assert bits_per_byte[10] < 3 < 8 < bits_per_byte[40]


@pytest.mark.parametrize("rows", [[], [(1, "ab"), (2, None)]])
def test_uses_uniform_distribution_without_training_rows(spark, rows):
    scores_df = score_documents(documents(spark, rows), F.lit(False))
    assert_rows(
        scores_df.select(*COLUMNS), reference_scores(rows, lambda doc_id: False, 4)
    )
