"""Passage-level deduplication across documents.

Paragraphs are matched with MinHash LSH: pairs that collide in a band are verified by exact Jaccard
similarity, then clustered with connected components. Paragraph matching misses a passage pasted into the
middle of another paragraph, so excerpts are also selected at content-defined positions by winnowing
(Schleimer, Wilkerson and Aiken, 2003). Identical excerpts form a cluster, as identical paragraphs do. Each
cluster is kept in the document with the smallest id and removed from the others.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.components import connected_components
from tillcast.llm.frames import (
    join_lookup_value,
    join_staged,
    apply_text_udf,
    row_key,
    stage,
)
from tillcast.llm.linking import (
    generate_candidate_pairs,
    exact_threshold,
    meets_jaccard_threshold,
    link_hot_buckets,
    filter_similar_pairs,
)
from tillcast.llm.spans import SPANS_SCHEMA, merge_spans, replace_spans, total_length
from tillcast.llm.words import (
    RaggedArray,
    WordBatch,
    sizes_to_offsets,
    to_list_array,
    mix64,
    hash_sets,
    shingle_lists,
    build_shingle_sets,
    to_struct_array,
    window_hashes,
)
from tillcast.operators.combining import join_lookup

_DIGEST_COLUMNS = ["high", "low"]
_PASSAGE_FIELDS = "start:int,end:int,high:long,low:long"
_PASSAGES_SCHEMA = f"paragraphs array<struct<{_PASSAGE_FIELDS},size:long,bands:array<long>>>, excerpts array<struct<{_PASSAGE_FIELDS}>>"
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]
_MAX_OWNER_ID = 2**63 - 1


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate passages.

    Passages shorter than ``min_words`` are never removed, and every exact duplicate of at least
    ``sure_words`` is detected. Paragraphs whose ``width``-word shingles have a Jaccard similarity of exactly
    ``threshold`` collide with probability ``recall``, and more similar ones collide more often. The LSH
    bands use at most ``max_hashes`` hash functions.
    """

    min_words: int = 32
    sure_words: int = 50
    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self):
        exact_threshold(self.threshold)
        if (
            not 1 <= self.min_words <= self.sure_words
            or self.width < 1
            or not 0 < self.recall < 1
        ):
            raise SettingsError(
                "Need 1 <= min_words <= sure_words, a width of at least 1 and a recall below 1."
            )

    def bands(self) -> tuple[int, int]:
        """Return the most selective (band count, rows per band) that meets the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows_per_band
            if (
                miss_probability ** (self.max_hashes // rows_per_band)
                <= 1 - self.recall
            ):
                return (
                    math.ceil(math.log(1 - self.recall, miss_probability)),
                    rows_per_band,
                )
        raise SettingsError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def band_keys(
    shingle_sets: RaggedArray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one hash per band of the MinHash signature of each non-empty set."""
    elements = (shingle_sets.values >> 32).astype(np.uint32)
    multipliers = (
        (mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)) | 1)
        .astype(np.uint32)
        .reshape(rows_per_band, n_bands)
    )
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for row in multipliers:
        min_hashes = [
            np.minimum.reduceat(elements * multiplier, shingle_sets.bounds[:-1])
            for multiplier in row
        ]
        keys = mix64(keys + np.column_stack(min_hashes))
    return keys.view(np.int64)


def _extract_paragraphs(
    words: WordBatch, hashes: RaggedArray, passages: PassageDedupConfig
) -> pa.Array:
    lines = RaggedArray(
        hashes.values, np.searchsorted(words.starts, words.line_bounds())
    )
    meets_min_words = lines.sizes >= passages.min_words
    start_indices = lines.bounds[:-1][meets_min_words]
    sizes = lines.sizes[meets_min_words]
    shingle_sets = build_shingle_sets(
        RaggedArray(
            lines.values[meets_min_words[lines.owners]], sizes_to_offsets(sizes)
        ),
        passages.width,
    )
    keys = band_keys(shingle_sets, *passages.bands())
    bands = to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
    paragraphs = to_struct_array(
        **words.spans(start_indices, start_indices + sizes),
        **hash_sets(shingle_sets),
        size=shingle_sets.sizes,
        bands=bands,
    )
    return to_list_array(paragraphs, np.searchsorted(start_indices, words.bounds))


def _extract_excerpts(
    words: WordBatch, hashes: RaggedArray, passages: PassageDedupConfig
) -> pa.Array:
    """Select the ``min_words`` window with the smallest hash in each run of ``sure_words`` (winnowing)."""
    windows = window_hashes(hashes.values, passages.min_words)
    rolling_min = windows >> 32 << 32 | np.arange(len(windows), dtype=np.uint64)
    n_covered = 1
    windows_per_run = passages.sure_words - passages.min_words + 1
    while n_covered < windows_per_run:
        step = min(n_covered, windows_per_run - n_covered)
        rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    selected_indices = (
        rolling_min[hashes.remaining >= passages.sure_words]
        .astype(np.uint32)
        .astype(np.int64)
    )
    start_indices = selected_indices[np.diff(selected_indices, prepend=-1) > 0]
    digests = {
        "high": windows[start_indices].view(np.int64),
        "low": np.zeros_like(start_indices),
    }
    excerpts = to_struct_array(
        **words.spans(start_indices, start_indices + passages.min_words), **digests
    )
    return to_list_array(excerpts, np.searchsorted(start_indices, words.bounds))


def _extract_passages(passages: PassageDedupConfig, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    hashes = words.hashes()
    return to_struct_array(
        paragraphs=_extract_paragraphs(words, hashes, passages),
        excerpts=_extract_excerpts(words, hashes, passages),
    )


def _deduplicate_paragraphs(doc_passages: DataFrame) -> DataFrame:
    """Return each distinct paragraph with an ``id``, its min and max document id, and one of its locations."""
    by_digest = doc_passages.select("row", "owner", F.inline("paragraphs")).groupBy(
        *_DIGEST_COLUMNS
    )
    distinct_paragraphs = by_digest.agg(
        F.min("owner").alias("keeper"),
        F.max("owner").alias("last"),
        F.min(F.struct("row", "start", "end", "size", "bands")).alias("place"),
    )
    return stage(
        distinct_paragraphs.select(
            F.monotonically_increasing_id().alias("id"), "*", "place.*"
        ).drop("place")
    )[0]


def _parity_bits() -> dict[str, Column]:
    """Build the columns of a 512-bit parity sketch in which each element of ``shingles`` flips one bit."""
    flip_template = (
        "IF(shiftright(own, 6) & 3 = {}, bits ^ shiftleft(1L, int(own & 63)), bits)"
    )
    flip_exprs = {
        name: flip_template.format(i) for i, name in enumerate(_PARITY_COLUMNS)
    }
    return {
        name: F.expr(f"aggregate(shingles, 0L, (bits, own) -> {flip_expr})")
        for name, flip_expr in flip_exprs.items()
    }


def _should_verify_pair(threshold: Fraction) -> Column:
    """Check whether a candidate pair could meet the threshold, accepting it in only one shared bucket.

    The Hamming distance between two parity sketches is a lower bound on the number of differing shingles.
    Pruning on it avoids loading shingles for the many pairs in a near-duplicate group that are similar but
    fall below the threshold.
    """
    hamming_distance_sql = " + ".join(
        f"bit_count(probe.{name} ^ listed.{name})" for name in _PARITY_COLUMNS
    )
    max_overlap = F.expr(
        f"least(probe.size, listed.size, (probe.size + listed.size - ({hamming_distance_sql})) div 2)"
    )
    is_first_shared_bucket = F.expr(
        "probe.key <= array_min(array_intersect(probe.keys, listed.keys))"
    )
    return (
        meets_jaccard_threshold(
            max_overlap, F.col("probe.size"), F.col("listed.size"), threshold
        )
        & is_first_shared_bucket
    )


def _load_shingle_sets(docs: DataFrame, locations: DataFrame, width: int) -> DataFrame:
    """Recompute the ``shingles`` of each paragraph ``id`` from its location in the source document."""
    locations_by_row = locations.groupBy("row").agg(
        F.collect_list(F.struct("id", "start", "end")).alias("places")
    )
    locations_by_row, _, n_locations = stage(locations_by_row, F.sum(F.size("places")))
    extract_sql = "inline(transform(places, own -> struct(own.id, substr(text, own.start + 1, own.end - own.start) AS text)))"
    texts = join_lookup(
        docs.select(row_key().alias("row"), "text"),
        locations_by_row,
        ["row"],
        "inner",
        n_locations,
    ).selectExpr(extract_sql)
    shingles = apply_text_udf(partial(shingle_lists, width=width), "array<long>")
    return stage(texts.dropDuplicates(["id"]).select("id", shingles.alias("shingles")))[
        0
    ]


def _cluster_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return the connected ``component`` of each paragraph ``id`` that is linked to a smaller id."""
    banded = paragraphs.select("id", F.explode("bands").alias("key"))
    shared_buckets, _ = stage(
        banded.groupBy("key").count().where("count > 1").toDF("key", "length")
    )
    buckets = F.collect_list(F.struct("key", "length")).alias("buckets")
    by_paragraph = banded.join(shared_buckets.hint("merge"), "key").groupBy("id")
    candidates, n_candidates = stage(
        by_paragraph.agg(buckets, F.sum("length").alias("company"))
    )

    locations = join_lookup(
        paragraphs, candidates.select("id"), ["id"], "left_semi", n_candidates
    )
    shingle_sets = _load_shingle_sets(docs, locations, passages.width)
    threshold = exact_threshold(passages.threshold)
    sketches = shingle_sets.withColumns(
        {"size": F.size("shingles"), **_parity_bits()}
    ).drop("shingles")
    candidate_sketches = candidates.join(sketches.hint("merge"), "id")
    bucket_entries, _ = stage(
        candidate_sketches.selectExpr(
            "*", "buckets.key AS keys", "inline(buckets)"
        ).drop("buckets")
    )

    bucket_entries, hot_bucket_edges = link_hot_buckets(
        bucket_entries, shingle_sets, threshold, F.col("company")
    )
    similar_pairs = filter_similar_pairs(
        generate_candidate_pairs(
            bucket_entries, bucket_entries, _should_verify_pair(threshold)
        ),
        shingle_sets,
        threshold,
    )
    return connected_components(hot_bucket_edges.union(similar_pairs))


def _select_canonical_documents(
    docs: DataFrame, doc_passages: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return the digest and canonical document id of each passage whose cluster spans multiple documents."""
    paragraphs = _deduplicate_paragraphs(doc_passages)
    components = _cluster_paragraphs(docs, paragraphs, passages)
    with_components = join_lookup(
        paragraphs, components, ["id"], "left", components.count()
    )
    clustered, _ = stage(
        with_components.select(
            *_DIGEST_COLUMNS,
            "keeper",
            "last",
            F.coalesce("component", "id").alias("cluster"),
        )
    )
    clusters = clustered.groupBy("cluster").agg(
        F.min("keeper").alias("keeper"), F.max("last").alias("last")
    )
    duplicate_paragraphs = join_staged(
        clustered.drop("keeper", "last"),
        clusters.where("keeper < last"),
        ["cluster"],
        "inner",
    )

    excerpts_by_digest = doc_passages.select("owner", F.inline("excerpts")).groupBy(
        *_DIGEST_COLUMNS
    )
    duplicate_excerpts = excerpts_by_digest.agg(
        F.min("owner").alias("keeper"), F.max("owner").alias("last")
    ).where("keeper < last")
    return duplicate_paragraphs.select(*_DIGEST_COLUMNS, "keeper").union(
        duplicate_excerpts.select(*_DIGEST_COLUMNS, "keeper")
    )


def remove_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller id.

    Adds ``removed_spans`` (offsets into the original text), their total length ``n_removed_chars``, and
    ``has_repeat``, which is also true for the document that keeps a duplicate passage. A paragraph is a
    line, words are separated by whitespace, and matching is case-insensitive for A-Z. If a passage starts or
    ends inside a paragraph, up to ``sure_words - min_words`` words may remain at each end.

    Every row is processed in full and returned. Null text stays null. Duplicates within one document are
    kept, and rows with the same id count as one document. Rows with a null id also count as one document,
    which ranks last. Empty input produces an empty result.
    """
    owner_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_OWNER_ID)).alias(
        "owner"
    )
    passage_cols = F.inline(
        F.array(apply_text_udf(partial(_extract_passages, passages), _PASSAGES_SCHEMA))
    )
    doc_passages, _ = stage(docs.select(row_key().alias("row"), owner_id, passage_cols))
    canonical_docs, _ = stage(_select_canonical_documents(docs, doc_passages, passages))

    all_passages = F.concat(
        F.transform(
            "paragraphs", lambda paragraph: paragraph.dropFields("size", "bands")
        ),
        "excerpts",
    )
    duplicates = doc_passages.select("row", "owner", F.inline(all_passages)).join(
        canonical_docs.hint("merge"), _DIGEST_COLUMNS
    )
    spans_to_remove = F.collect_set(
        F.when(F.col("owner") > F.col("keeper"), F.struct("start", "end"))
    )
    spans_by_row = duplicates.groupBy(F.col("row").alias("key")).agg(
        merge_spans(spans_to_remove).alias("value")
    )
    spans_by_row, n_rows, n_spans = stage(spans_by_row, F.sum(F.size("value")))

    with_spans, spans_col = join_lookup_value(
        docs, row_key(), spans_by_row, n_rows + n_spans
    )
    spans = F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA))
    output_cols = {
        "text": replace_spans(F.col("text"), spans, ""),
        "has_repeat": F.col(spans_col).isNotNull(),
        "removed_spans": spans,
        "n_removed_chars": total_length(spans),
    }
    return with_spans.withColumns(output_cols).drop(spans_col)
