"""Test the sliding-window scan against a brute-force comparison of every window with every benchmark item."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    fold,
    in_order,
    generate_text,
    collect_texts,
)
from tillcast.llm import decontamination
from tillcast.llm.decontamination import (
    BLOCK_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillcast.sources.literals import create_local_df

LONG_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, LONG_TEXT),
    (10, LONG_TEXT[4:]),
    (3, "Éclair, 7!"),
    (3, "Éclair, 7!"),
    (4, "?!"),
    (5, None),
    (None, "no name"),
]
TEXTS = [
    f"😀 {LONG_TEXT.upper().replace(' ', ', ')}. End",
    "one two three four five six seven eight nine",
    "ten eleven twelve Éclair",
    "7 éclair 7 Éclair_7 Éclair 7",
    f"NO NAME {generate_text(1, 20_000)} {LONG_TEXT[8:]}",
]
ROWS = [*enumerate(TEXTS), (None, TEXTS[3]), (0, TEXTS[0]), *EDGE_CASE_ROWS]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def reference_contamination(text):
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = normalize_words(item_text)
        width = min(len(item_words), 10)
        windows = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        for i in range(len(words) - width + 1):
            if words[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def collect_contamination(df):
    return in_order(df.select("doc_id", "n_words", "n_hit", "item_ids").collect())


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 45])
def test_contamination_matches_reference_across_block_sizes(spark, block_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), block_bytes=block_bytes
    )
    assert collect_contamination(result_df) == in_order(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, width: np.zeros_like(hashes)
    )
    result_df = find_contamination(documents(spark, ROWS[:4]), benchmark(spark))
    assert collect_contamination(result_df) == in_order(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS[:4]
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [*ROWS[:4], *EDGE_CASE_ROWS])
    clean_rows = [*ROWS[1:3], *EDGE_CASE_ROWS]
    assert collect_texts(
        drop_contaminated(docs, benchmark(spark)), docs.columns
    ) == in_order(clean_rows)
    actual = collect_texts(
        remove_contaminated_spans(docs, benchmark(spark)), docs.columns
    )
    assert actual == in_order([(0, "😀 . End"), (3, "7 éclair 7 "), *clean_rows])


def test_empty_documents_or_benchmark_return_no_hits(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert collect_contamination(
        find_contamination(documents(spark, ROWS[:1]), benchmark(spark, []))
    ) == [(0, 14, 0, [])]
