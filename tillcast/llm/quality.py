"""Quality filtering: two fixed limits, then a decision list learned from labelled documents."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.decision_list import DecisionList, learn_decision_list
from tillcast.llm.frames import add_temp_column, apply_text_udf, sample_by_hash, stage
from tillcast.llm.words import (
    RaggedArray,
    WordBatch,
    between,
    hash_byte_ranges,
    to_struct_array,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".,;:"
EXCLAMATIONS = b"!?"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_upper",
    "n_digits",
    "n_sentence_marks",
    "n_exclamations",
)

# Features available to the learned rules. Ratios are comparable across texts of any length.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _duplicate_mask(hashes: RaggedArray, keep: str | bool) -> np.ndarray:
    """Flag duplicates within each list. ``keep="first"`` skips the first occurrence; ``keep=False`` flags all."""
    return pd.Index(hashes.values + hashes.owners.view(np.uint64)).duplicated(keep)


def _repeated_window_mask(words: RaggedArray) -> np.ndarray:
    has_full_window = words.remaining >= REPEAT_WINDOW
    windows = RaggedArray(
        window_hashes(words.values, REPEAT_WINDOW), words.bounds
    ).where(has_full_window)
    mask = np.zeros(len(has_full_window), bool)
    mask[
        np.add.outer(
            np.flatnonzero(has_full_window)[_duplicate_mask(windows, False)],
            np.arange(REPEAT_WINDOW),
        )
    ] = True
    return mask


def _lines_with_words(words: WordBatch) -> RaggedArray:
    bounds = words.line_bounds()
    lines = RaggedArray(
        hash_byte_ranges(words.data, bounds[:-1], bounds[1:]),
        np.searchsorted(bounds, words.text_bounds),
    )
    return lines.where(np.diff(np.searchsorted(words.starts, bounds)) > 0)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, fold=False)
    data = words.data
    hashes = words.hashes()
    lines = _lines_with_words(words)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    def count_characters(characters: bytes) -> np.ndarray:
        return count_bytes(
            np.any([data == character for character in characters], axis=0)
        )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return RaggedArray(word_values, words.bounds).sums()

    return to_struct_array(
        n_words=hashes.sizes,
        word_chars=sum_per_text(words.ends - words.starts)
        - count_bytes(data & 0xC0 == 0x80),
        n_symbols=count_characters(SYMBOLS),
        n_dup_lines=RaggedArray(_duplicate_mask(lines, "first"), lines.bounds).sums(),
        n_repeat_words=sum_per_text(_repeated_window_mask(hashes)),
        n_lines=lines.sizes,
        n_distinct_words=sum_per_text(~_duplicate_mask(hashes, "first")),
        n_short_words=sum_per_text(words.ends - words.starts <= 3),
        n_upper=count_bytes(between(data, "A", "Z")),
        n_digits=count_bytes(between(data, "0", "9")),
        n_sentence_marks=count_characters(SENTENCE_MARKS),
        n_exclamations=count_characters(EXCLAMATIONS),
    )


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the full ``text``, splitting words on whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in three-word windows that occur at least twice.
    Comparisons are case-sensitive.
    """
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _build_features(statistics: Column) -> Column:
    ratios = [
        statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))
        for numerator, denominator in FEATURES.values()
    ]
    return F.struct(
        *(ratio.alias(name) for name, ratio in zip(FEATURES, ratios, strict=True))
    )


@dataclass(frozen=True)
class QualityRules:
    """Fixed limits that every document must meet, plus learned rejection rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: DecisionList = DecisionList()

    def broken_limit(self, statistics: Column) -> Column:
        """Return a description of the first limit that a document violates, or null."""
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        too_short = F.when(n_words < self.min_words, f"n_words < {self.min_words}")
        repetition_reason = f"repeated_word_share > {self.max_repeat_percent / 100}"
        return too_short.when(
            100 * n_repeat_words > self.max_repeat_percent * n_words, repetition_reason
        )

    def rejection(self, statistics: Column) -> Column:
        """Return a description of the first limit or rule that rejects a document, or null."""
        return F.coalesce(
            self.broken_limit(statistics),
            self.learned.first_match(_build_features(statistics)),
        )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    limits: QualityRules = QualityRules(),
    max_examples: int = 20_000,
) -> QualityRules:
    """Learn rules to reject documents that pass ``limits`` but have a ``quality`` of 0 in ``labels``.

    Features are computed and collected for at most ``max_examples`` labelled documents, sampled by hash.
    Labels with a null id or quality are ignored, duplicates count once, and conflicting labels both count.
    Unless both classes are present, no rules are learned and only the limits apply.
    """
    binary_labels = (
        labels.select("doc_id", (F.col("quality") == 0).alias("is_poor"))
        .dropna()
        .distinct()
    )
    staged_labels = stage(
        binary_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels, n_sampled = stage(
        sample_by_hash(*staged_labels, F.col("doc_id"), max_examples)
    )
    with_stats, stats_col = add_temp_column(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        text_statistics(),
    )
    within_limits = with_stats.where(limits.broken_limit(F.col(stats_col)).isNull())
    examples = within_limits.select(
        "doc_id", "is_poor", F.inline(F.array(_build_features(F.col(stats_col))))
    )
    training_pdf = (
        sample_by_hash(examples, n_sampled, F.col("doc_id"), max_examples)
        .toArrow()
        .to_pandas()
    )
    return replace(
        limits,
        learned=learn_decision_list(
            training_pdf[list(FEATURES)], training_pdf["is_poor"]
        ),
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``STATISTICS`` columns, ``breaks_limit``, ``kept``, and the rejection reason ``rejected_by``.

    Each row is evaluated independently, regardless of its length or id, so there is no shuffle. Null or
    empty text has no words and violates the ``min_words`` limit. Empty input produces an empty result.
    """
    with_stats, stats_col = add_temp_column(docs, text_statistics())
    statistics = F.col(stats_col)
    result_cols = {
        "breaks_limit": rules.broken_limit(statistics).isNotNull(),
        "kept": rules.rejection(statistics).isNull(),
        "rejected_by": rules.rejection(statistics),
    }
    return with_stats.withColumns(
        {name: statistics[name] for name in STATISTICS} | result_cols
    ).drop(stats_col)


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with only their original columns."""
    with_stats, stats_col = add_temp_column(docs, text_statistics())
    return with_stats.where(rules.rejection(F.col(stats_col)).isNull()).drop(stats_col)
