"""Test that duplicate passages and paragraphs are kept only in the first document and other text is unchanged."""

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, generate_text
from tillcast.errors import SettingsError
from tillcast.llm.passage_dedup import (
    PassageDedupConfig,
    band_keys,
    remove_repeated_passages,
)
from tillcast.llm.words import RaggedArray, sizes_to_offsets

PASSAGE = generate_text("passage", 50)
PARAGRAPH = generate_text("paragraph", 200)


def replace_words(text, replacements):
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split()))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_removes_repeated_passage_at_any_offset_except_in_first_document(spark):
    passage_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {PASSAGE} {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(1, 40)
    ]
    short_repeat_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)}\n{generate_text('boilerplate', 31)}\n{generate_text(-doc_id, 40)}",
        )
        for doc_id in (50, 51)
    ]
    rows = [
        *passage_rows,
        (None, f"😀 {PASSAGE.replace(' ', chr(10))}"),
        *short_repeat_rows,
        (60, f"{PARAGRAPH}\n" * 2),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    result_df = remove_repeated_passages(docs)
    assert result_df.columns == [
        *docs.columns,
        "has_repeat",
        "removed_spans",
        "n_removed_chars",
    ]

    actual = result_df.collect()
    assert in_order(
        (row.doc_id, row.text) for row in actual if not row.has_repeat
    ) == in_order(rows[40:])
    repeats = {row.doc_id: row for row in actual if row.has_repeat}
    assert repeats[1].text == rows[0][1] and repeats[1].removed_spans == []
    for doc_id, text in rows[1:40]:
        [(start, end)] = repeats[doc_id].removed_spans
        assert (
            repeats[doc_id].text == text[:start] + text[end:]
            and repeats[doc_id].n_removed_chars == end - start
        )
        assert (
            len(removed_words := text[start:end].split()) >= 32
            and " ".join(removed_words[1:-1]) in PASSAGE
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_similar_paragraphs_are_verified_and_removed_by_cluster(spark):
    rng = random.Random(3)
    chained = [
        replace_words(
            PARAGRAPH, dict.fromkeys(range(10, 10 + 20 * step, 10), "changed")
        )
        for step in range(5)
    ]
    near_duplicates = [
        replace_words(PARAGRAPH, {rng.randrange(200): f"own{i}"}) for i in range(70)
    ]
    below_threshold = replace_words(
        PARAGRAPH, dict.fromkeys(range(120, 180, 10), "different")
    )
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{text}\nend")
        for doc_id, text in enumerate(
            [*reversed(chained), *near_duplicates, below_threshold]
        )
    ]
    paragraph_only_config = PassageDedupConfig(sure_words=1000)
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, rows), paragraph_only_config)
    )
    expected = {
        doc_id: text if doc_id in (0, 75) else f"{generate_text(doc_id, 40)}\n\nend"
        for doc_id, text in rows
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_lsh_bands_reach_target_recall_at_threshold():
    assert PassageDedupConfig().bands() == (14, 4)
    elements = np.random.default_rng(0).integers(0, 2**64, (5000, 50), dtype=np.uint64)

    def compute_collision_rate(left, right):
        keys = [
            band_keys(
                RaggedArray(
                    sets.ravel(), sizes_to_offsets([sets.shape[1]] * len(sets))
                ),
                14,
                4,
            )
            for sets in (left, right)
        ]
        return (keys[0] == keys[1]).any(axis=1).mean()

    assert compute_collision_rate(elements[:, :45], elements[:, 5:]) > 0.997
    assert compute_collision_rate(elements[:, :30], elements[:, 20:]) < 0.04
    with pytest.raises(SettingsError, match="cannot reach"):
        PassageDedupConfig(max_hashes=2).bands()
