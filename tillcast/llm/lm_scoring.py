"""Document scoring with prediction by partial matching (PPM) and a word unigram baseline.

The PPM model is a trie of byte contexts with escape method C and symbol exclusion (Moffat, 1990). It is
trained on all training documents and never pruned, so the trie is stored as a table. After training, the code
length of a byte depends only on the byte and its context, so it is computed once per distinct n-gram.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import stage
from tillcast.llm.token_tables import TokenTable, count_tokens, sum_token_values
from tillcast.llm.words import RaggedArray, WordBatch, sliding_uint64
from tillcast.operators.combining import join_lookup

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of a document and pads the context before its start.
BOUNDARY_BYTE = 0xFF
# A context and its symbol are packed into one positive 64-bit integer, with the oldest byte least significant.
MAX_ORDER = 6


class Trie(NamedTuple):
    """The count tables of a PPM model, with their row counts.

    ``nodes`` holds the ``count`` of each ``node``, a symbol after a context of ``depth`` bytes. ``contexts`` holds
    each context's ``total`` symbol count and number of distinct symbols (``kinds``). ``total_below`` is the count
    of those same symbols in the next shorter context, which is excluded there after an escape.
    """

    order: int
    nodes: DataFrame
    n_nodes: int
    contexts: DataFrame
    n_contexts: int


def _append_end_token(tokens: RaggedArray, end_token: int) -> RaggedArray:
    return RaggedArray(
        np.insert(tokens.values, tokens.bounds[1:], end_token),
        tokens.bounds + np.arange(len(tokens.bounds)),
    )


def word_tokens(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's lowercased words, followed by 0 as the end token."""
    words = WordBatch(texts).hashes()
    return _append_end_token(RaggedArray(words.values.view(np.int64), words.bounds), 0)


def byte_grams(order: int, texts: pa.Array) -> RaggedArray:
    """Return packed byte n-grams of each text's lowercased words, with a space after each and a final end token."""
    words = WordBatch(texts)
    spaced = words.spaced()
    symbols = _append_end_token(
        RaggedArray(spaced.values, spaced.bounds[words.bounds]), BOUNDARY_BYTE
    )
    padded = np.concatenate([np.zeros(order, np.uint8), symbols.values])
    ngrams = (
        sliding_uint64(padded)[: len(symbols.values)] & ALPHABET_SIZE ** (order + 1) - 1
    )
    for position in range(order):
        ngrams[symbols.bounds[:-1][symbols.sizes > position] + position] |= (
            ALPHABET_SIZE ** (order - position) - 1
        )
    return RaggedArray(ngrams.view(np.int64), symbols.bounds)


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with its ``node`` and ``context`` at that depth."""
    return (
        ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("node", F.expr(f"shiftright(token, 8 * ({order} - depth))"))
        .withColumn("context", F.expr("node & (shiftleft(1L, 8 * depth) - 1)"))
    )


def build_trie(ngrams: DataFrame, order: int) -> Trie:
    """Build the trie from the n-grams in ``token`` that have a positive ``n_train`` count."""
    suffixes = _explode_suffixes(ngrams.where("n_train > 0"), order)
    nodes, n_nodes = stage(
        suffixes.groupBy("depth", "node", "context").agg(
            F.sum("n_train").alias("count")
        )
    )
    lower_order = nodes.selectExpr(
        "depth + 1 AS depth", "node AS shorter", "count AS below"
    )
    joined = nodes.withColumn("shorter", F.shiftright("node", 8)).join(
        lower_order, ["depth", "shorter"], "left"
    )
    contexts = joined.groupBy("depth", "context").agg(
        F.sum("count").alias("total"),
        F.count("*").alias("kinds"),
        F.sum("below").alias("total_below"),
    )
    return Trie(order, nodes.drop("context"), n_nodes, *stage(contexts))


def score_ngrams(trie: Trie, ngrams: DataFrame) -> DataFrame:
    """Add ``score`` to the distinct n-grams in ``token``: the log10 probability of the last byte given its context.

    Starting at the longest known context, the coder escapes to shorter ones until it finds the symbol, excluding
    symbols seen in the longer contexts. Below the empty context, all unseen bytes are equally likely.
    """
    with_contexts = join_lookup(
        _explode_suffixes(ngrams, trie.order),
        trie.contexts,
        ["depth", "context"],
        "left",
        trie.n_contexts,
    )
    steps = join_lookup(
        with_contexts, trie.nodes, ["depth", "node"], "left", trie.n_nodes
    ).fillna(0, ["total", "kinds", "count"])

    def get_higher_order(col_name: str) -> Column:
        return F.coalesce(
            F.lag(col_name).over(Window.partitionBy("token").orderBy(F.desc("depth"))),
            F.lit(0),
        )

    n_distinct = F.col("kinds") - get_higher_order("kinds")
    denominator = F.col("total") - get_higher_order("total_below") + n_distinct
    escape_probability = F.when(n_distinct > 0, n_distinct / denominator).otherwise(1.0)
    probability = (
        F.when(get_higher_order("count") > 0, 1.0)
        .when(F.col("count") > 0, F.col("count") / denominator)
        .when(F.col("depth") > 0, escape_probability)
        .otherwise(escape_probability / (ALPHABET_SIZE - F.col("kinds")))
    )
    scored = steps.withColumn("score", F.log10(probability))
    return scored.groupBy(*ngrams.columns).agg(F.sum("score").alias("score"))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    smoothing: float = 0.1,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Train PPM and unigram models on the documents where ``is_training`` is true, and score every document.

    Returns ``doc_id``, ``held_out`` and two log10 probabilities: ``score`` (PPM with contexts of up to ``order``
    bytes) and ``unigram_score`` (word unigrams with additive ``smoothing``). ``n_tokens`` counts the words and
    end token, ``n_known`` those seen in training, and ``train_tokens`` all training tokens. ``bits_per_byte``
    is the PPM code length per symbol: high for noisy text, low for boilerplate.

    Texts are not truncated; A-Z is lowercased and whitespace is collapsed to single spaces. A null or empty text
    is just the end token. Duplicate rows each count in training and are scored. A null ``is_training`` holds a
    row out. Without training rows all symbols are equally likely, and empty input gives an empty result.
    """
    if not 0 <= order <= MAX_ORDER or smoothing <= 0:
        raise SettingsError(
            f"The order must be between 0 and {MAX_ORDER}, and the smoothing above 0."
        )
    is_training = F.coalesce(is_training, F.lit(False))
    extract_ngrams = partial(byte_grams, order)

    in_vocab = F.col("n_train") > 0
    word_counts = count_tokens(docs, word_tokens, is_training)
    words, _, train_tokens, vocab_size = stage(
        word_counts, F.sum("n_train"), F.count_if(in_vocab)
    )
    unigram_score = F.log10(
        (F.col("n_train") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    words = words.withColumns(
        {"unigram_score": unigram_score, "n_known": in_vocab.cast("double")}
    )
    ngrams, _ = stage(count_tokens(docs, extract_ngrams, is_training))

    doc_totals = sum_token_values(
        docs,
        [F.col("doc_id"), (~is_training).alias("held_out")],
        max_broadcast,
        n_tokens=TokenTable(word_tokens, words, ["unigram_score", "n_known"]),
        n_symbols=TokenTable(
            extract_ngrams,
            score_ngrams(build_trie(ngrams, order), ngrams.drop("n_train")),
            ["score"],
        ),
    )
    return doc_totals.withColumns(
        {
            "n_known": F.col("n_known").cast("long"),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "bits_per_byte": -F.col("score") * F.log2(F.lit(10)) / F.col("n_symbols"),
        }
    )
