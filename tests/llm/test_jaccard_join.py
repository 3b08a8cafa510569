"""Test the size-aware Jaccard join against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    build_shingles,
    reference_components,
    collect_texts,
)
from tillcast.llm import linking
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    choose_size_boundary,
)
from tillcast.sources.literals import create_local_df


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["the"], [f"new{rng.random()}"]])
    return " ".join(words)


def generate_near_duplicates():
    """Generate pairs around the threshold, a transitive chain, a large cluster with outliers, and tiny sets."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:size]) for size in (7, 8, 9, 44, 54, 67)]
    texts += [" ".join(words[start : start + 50]) for start in range(100, 140, 5)]
    texts += [
        apply_random_edits(generate_text("crowd", 110), rng, rng.randint(0, 5))
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(i // 3, 20 + i), rng, i % 3) for i in range(60)
    ]
    texts += [
        "Two  Words",
        "two\nwords",
        "É",
        "é",
        "a a a a a a",
        "A a a a a",
        "a a a a",
    ]
    return [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        (None, texts[1]),
        *EDGE_CASE_ROWS,
    ]


ROWS = generate_near_duplicates()


def assign_components(rows, threshold=Fraction(4, 5)):
    """Label each row with the index of the first row in its connected component."""
    shingle_sets = [build_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    return list(reference_components(range(len(rows)), edges).values())


def reference_jaccard_components(rows, threshold):
    labels = assign_components(rows, threshold)
    for (doc_id, text), label in zip(rows, labels, strict=True):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels, strict=True)
            if other_label == label
        ]
        yield doc_id, len(build_shingles(text)), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


@pytest.mark.parametrize(
    ("threshold", "subset_size", "boundary"),
    [(0.8, 2, 12), (0.7, 3, 1000), (0.5, 2, 0)],
)
def test_components_match_reference_across_size_boundaries(
    spark, monkeypatch, threshold, subset_size, boundary
):
    monkeypatch.setattr(linking, "BLOCK_ENTRIES", 16)
    monkeypatch.setattr(linking, "CROWDED", 32 if boundary == 12 else 1000)
    result_df = jaccard_components(
        documents(spark, ROWS), 5, threshold, subset_size, boundary
    )
    assert in_order(result_df.collect()) == in_order(
        reference_jaccard_components(ROWS, Fraction(str(threshold)))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_row_per_component(spark):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    docs = documents(spark, ROWS)
    assert collect_texts(drop_near_duplicates(docs), docs.columns) == in_order(
        sorted_rows[i] for i in set(assign_components(sorted_rows))
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_size_boundary_is_crossover_of_subset_and_scan_costs():
    assert (
        choose_size_boundary(
            [(2, 100, 90_000), (3, 10, 1000), (4, 10, 9000), (40, 10, 50_000)], 2
        )
        == 4
    )
    assert choose_size_boundary([(5, 10, 50)], 2) == 0


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(12)), *pairwise(rng.sample(range(100, 124), 24))]
    edges += [(999, node) for node in range(200, 300)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, [*edges, (5, 5), (1, 0)], "id long, other long")
    )
    assert dict(result_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
