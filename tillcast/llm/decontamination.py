"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Every document n-gram is looked up in it, and each
hit is verified against the item's words to rule out hash collisions. The documents are never shuffled.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import add_temp_column, apply_text_udf, stage, text_or_empty
from tillcast.llm.spans import SPANS_SCHEMA, merge_spans, replace_spans, total_length
from tillcast.llm.words import (
    RaggedArray,
    WordBatch,
    alphanumeric,
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from tillcast.operators.ordering import with_preceding

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The n-gram index is about six times as large.
BLOCK_BYTES = 8 << 20

_HITS = f"n_words long, words {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, items array<string>"


def _hash_windows(
    words: RaggedArray, width: int, start_mask: np.ndarray
) -> pd.DataFrame:
    first = np.flatnonzero(start_mask & (words.remaining >= width))
    return pd.DataFrame(
        {
            "hash": window_hashes(words.values, width)[first],
            "first": first,
            "beyond": first + width,
        }
    )


def _index_items(items: pa.Table, window: int) -> dict[str, object]:
    """Build an inverted index from each distinct n-gram hash to its occurrences in the benchmark items."""
    words = WordBatch(items["text"].combine_chunks(), alphanumeric)
    hashes, spaced = words.hashes(), words.spaced()
    item_widths = np.minimum(hashes.sizes, window)[hashes.owners]
    widths = sorted({window, *np.unique(item_widths).tolist()})
    ngrams = pd.concat(
        [_hash_windows(hashes, width, item_widths == width) for width in widths]
    ).sort_values("hash")
    unique_hashes, counts = np.unique(ngrams["hash"], return_counts=True)
    postings = [
        spaced.bounds[ngrams["first"]],
        spaced.bounds[ngrams["beyond"]],
        hashes.owners[ngrams["first"]],
    ]
    return {
        "widths": widths,
        "hashes": pd.Index(unique_hashes),
        "bounds": sizes_to_offsets(counts),
        "places": np.column_stack(postings).astype(np.uint32),
        "text": spaced.values.tobytes(),
        "item_ids": items["item_id"].to_pylist(),
    }


def _scan_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index = shared.value
    words = WordBatch(texts, alphanumeric)
    hashes, spaced = words.hashes(), words.spaced()
    text = spaced.values.tobytes()
    doc_indices = hashes.owners
    remaining = hashes.remaining

    @cache
    def lookup_items(slot: int, window: bytes) -> frozenset:
        postings = index["places"][
            index["bounds"][slot] : index["bounds"][slot + 1]
        ].tolist()
        return frozenset(
            index["item_ids"][idx]
            for start, end, idx in postings
            if index["text"][start:end] == window
        )

    is_hit = np.zeros(len(doc_indices), bool)
    matches_by_doc = [set() for _ in range(len(texts))]
    for width in index["widths"]:
        slots = index["hashes"].get_indexer(window_hashes(hashes.values, width))
        for first in np.flatnonzero((slots >= 0) & (remaining >= width)).tolist():
            if items := lookup_items(
                slots[first], text[spaced.bounds[first] : spaced.bounds[first + width]]
            ):
                is_hit[first : first + width] = True
                matches_by_doc[doc_indices[first]].add(items)

    hit_continues = is_hit & np.roll(is_hit, -1) & (remaining > 1)
    first = np.flatnonzero(is_hit & ~np.roll(hit_continues, 1))
    stop = np.flatnonzero(is_hit & ~hit_continues) + 1
    doc_starts = words.bounds[doc_indices[first]]
    span_offsets = np.searchsorted(first, words.bounds)
    return to_struct_array(
        n_words=hashes.sizes,
        words=to_list_array(
            to_struct_array(start=first - doc_starts, end=stop - doc_starts),
            span_offsets,
        ),
        spans=to_list_array(to_struct_array(**words.spans(first, stop)), span_offsets),
        items=pa.array(
            [sorted(set().union(*matches) - {None}) for matches in matches_by_doc],
            pa.list_(pa.string()),
        ),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct items in one or more blocks. A block may exceed ``block_bytes`` by less than its last item."""
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(1)
    )
    deduped = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    items, n_items, total_bytes = stage(deduped, F.sum(item_bytes))
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets, _ = stage(
        with_preceding(
            items,
            [],
            ["item_id", "text"],
            sums={"before": item_bytes},
            largest_group=n_items,
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.where(
            F.col("before").between(start, start + block_bytes - 1)
        ).toArrow()


def _merge_hits(first: Column, second: Column) -> Column:
    return F.struct(
        first["n_words"].alias("n_words"),
        *(
            merge_spans(F.concat(first[name], second[name])).alias(name)
            for name in ("words", "spans")
        ),
        F.sort_array(F.array_union(first["items"], second["items"])).alias("items"),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add each document's hits as a temporary column, making one pass per benchmark block."""
    if window < 1 or block_bytes < 1:
        raise SettingsError("The window and the block size must be at least 1.")
    hits_col = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _index_items(items, window)
        )
        hits = apply_text_udf(partial(_scan_texts, broadcast_index), _HITS)
        if hits_col is None:
            docs, hits_col = add_temp_column(docs, hits)
        else:
            docs, block_hits_col = add_temp_column(stage(docs)[0], hits)
            docs = docs.withColumn(
                hits_col, _merge_hits(F.col(hits_col), F.col(block_hits_col))
            ).drop(block_hits_col)
    return docs, hits_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark n-gram), ``hit_spans`` and matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than ``window`` words is matched as a single n-gram; an
    item with no words never matches. Items with a null id produce hits but are omitted from ``item_ids``, and
    duplicate items count once. Ids are sorted as strings.

    Each row is scanned independently, regardless of its length or id. Null text has no words. An empty
    benchmark produces no hits, and an empty input returns no rows.
    """
    scanned, hits_col = _scan_documents(docs, benchmark, window, block_bytes)
    hits = F.col(hits_col)
    output_columns = {
        "n_words": hits["n_words"],
        "n_hit": total_length(hits["words"]),
        "hit_spans": hits["spans"],
        "item_ids": hits["items"],
    }
    return scanned.withColumns(output_columns).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, preserving the input schema."""
    scanned, hits_col = _scan_documents(docs, benchmark, window, block_bytes)
    return scanned.where(F.size(F.col(hits_col)["spans"]) == 0).drop(hits_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows and columns. Null text stays null."""
    scanned, hits_col = _scan_documents(docs, benchmark, window, block_bytes)
    return scanned.withColumn(
        "text", replace_spans(F.col("text"), F.col(hits_col)["spans"], "")
    ).drop(hits_col)
