"""Sequence packing of tokenized documents into fixed-length windows using minimum bin slack.

Each document is split into as many full windows as possible, and the remainder is buffered in a pool. A window
takes the pool's longest piece, then the multiset of lengths that comes closest to filling it (Gupta and Ho, 1999;
Fleszar and Hindi, 2002). A pool of a few thousand pieces is enough to fill nearly every window exactly, so each
partition is packed independently and no shuffle is needed.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import (
    SLICE_BYTES,
    iter_text_slices,
    use_small_batches,
    text_or_empty,
)
from tillcast.llm.tokenization import Encoder

TOKEN_ID_DTYPE = np.dtype("<u4")

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the window length, end-of-document token id, and trade-off between padding and splitting.

    If the best combination of whole pieces leaves more than ``max_slack`` tokens unused, another piece is split to
    fill the window; set ``max_slack`` to ``window`` to disable this. At most ``pool_size`` pieces are buffered.
    """

    window: int = 1024
    end_id: int = 0
    max_slack: int = 8
    pool_size: int = 8192

    def __post_init__(self):
        if self.window < 1 or self.pool_size < 1 or self.max_slack < 0:
            raise SettingsError(
                "The window and the pool size must be at least 1, and the slack at least 0."
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each length to take from (length, count) pairs to maximize the sum within ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Earlier lengths are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    selected, total = {}, reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + 1
            total -= length
    return selected


class _PiecePool:
    """A buffer of pieces shorter than a window, indexed by length."""

    def __init__(self):
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._lengths: list[int] = []
        self.size = 0

    def add(self, piece: Piece) -> None:
        if not self._pieces[len(piece.ids)]:
            insort(self._lengths, len(piece.ids))
        # Copy the ids, since a view would keep the whole batch's array in memory.
        self._pieces[len(piece.ids)].append(piece._replace(ids=piece.ids.copy()))
        self.size += 1

    def _take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        self.size -= 1
        return self._pieces[length].pop()

    def next_window(self, packing: PackingConfig) -> list[Piece]:
        pieces = [self._take(self._lengths[-1])]
        slack = packing.window - len(pieces[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length, count in solve_subset_sum(
            ((n, len(self._pieces[n])) for n in candidate_lengths), slack
        ).items():
            pieces += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > packing.max_slack and self.size:
            head, remainder = self._take(self._lengths[-1]).cut(slack)
            pieces.append(head)
            self.add(remainder)
        return pieces


def pack_windows(
    documents: Iterable[Piece], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, yielding the pieces of each window."""
    pool = _PiecePool()
    for remainder in documents:
        while len(remainder.ids) >= packing.window:
            full_piece, remainder = remainder.cut(packing.window)
            yield [full_piece]
        if len(remainder.ids):
            pool.add(remainder)
        if pool.size >= packing.pool_size:
            yield pool.next_window(packing)
    while pool.size:
        yield pool.next_window(packing)


def _tokenize_documents(
    encoder: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, (start, end) in zip(
                batch["doc_id"][rows].to_pylist(),
                pairwise(offsets.tolist()),
                strict=True,
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end])


def _pack_partition(
    tokenizer: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = pack_windows(
        _tokenize_documents(Encoder(tokenizer.value), packing.end_id, batches), packing
    )
    for window_batch in batched(enumerate(windows), _WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, pieces in window_batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        *numeric_cols, ids = zip(*rows, strict=True)
        columns = [
            *(pa.array(column, pa.int64()) for column in numeric_cols),
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian uint32. Sequence ids are
    unique but not consecutive. Only a partition's last sequence can have more than ``max_slack`` unused tokens.

    Every row is treated as a document regardless of length or id; a null or empty text is just the end token.
    Partitions are sorted first so that task retries are deterministic. Other columns are ignored, and empty input
    gives an empty result. ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    use_small_batches(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    pieces = texts.mapInArrow(partial(_pack_partition, tokenizer, packing), schema)
    return pieces.withColumn(
        "sequence_id",
        F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id"),
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to the window and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("lengths")
    )
