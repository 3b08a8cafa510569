"""Split batches of texts into words and shingles, stored as NumPy arrays.

Words, lines and shingles are identified by 64-bit hashes, with a collision rate of about one in
10^19 comparisons.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.LargeListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.LargeListArray.from_arrays(offsets, values)


class RaggedArray(NamedTuple):
    """One list per text, stored in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its list, inclusive."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.values))

    def sums(self) -> np.ndarray:
        """Return the sum of each list, counting ``True`` as 1."""
        dtype = np.int64 if self.values.dtype == bool else self.values.dtype
        is_nonempty = self.sizes > 0
        totals = np.zeros(len(is_nonempty), dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values of each list by a Boolean mask."""
        return RaggedArray(
            self.values[mask], sizes_to_offsets(RaggedArray(mask, self.bounds).sums())
        )

    def as_sets(self) -> Self:
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(np.unique(self.bounds).tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its eight-byte blocks, each mixed with its distance to the range's end."""
    n_blocks = (ends - starts + 7) >> 3
    offsets = sizes_to_offsets(n_blocks)
    block_starts = np.repeat(starts - 8 * offsets[:-1], n_blocks) + 8 * np.arange(
        offsets[-1]
    )
    remaining_bytes = np.repeat(ends, n_blocks) - block_starts
    blocks = (
        sliding_uint64(data)[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumulative_sum(
        mix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN), include_initial=True
    )
    return np.diff(prefix_sums[offsets])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of the ``width`` hashes starting at each position, ignoring text boundaries."""
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        rolling_hashes *= _GOLDEN
        rolling_hashes[:-step] += hashes[step:]
    return mix64(rolling_hashes)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating every non-alphanumeric ASCII character as a delimiter."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data > 0x7F)


class WordBatch:
    """The words of a batch of non-null texts.

    ``data`` holds the newline-terminated UTF-8 texts at the offsets in ``text_bounds``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's offset into the words.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
        fold: bool = True,
    ):
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.text_bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, self.text_bounds[-1])
        self.data = (
            data + between(data, "A", "Z").view(np.uint8) * np.uint8(0x20)
            if fold
            else data
        )
        self.in_word = is_word_byte(self.data)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            hash_byte_ranges(self.data, self.starts, self.ends), self.bounds
        )

    def line_bounds(self) -> np.ndarray:
        """Return the start offset of each line in ``data``, followed by the final end offset."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    def spaced(self) -> RaggedArray:
        """Return the bytes of each word with one trailing space."""
        mask = self.in_word.copy()
        mask[self.ends] = True
        word_bytes = RaggedArray(
            self.data[mask], sizes_to_offsets(self.ends - self.starts + 1)
        )
        word_bytes.values[word_bytes.bounds[1:] - 1] = ord(" ")
        return word_bytes

    def spans(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert half-open word index ranges to ``start`` and ``end`` code point offsets within their text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[
            np.searchsorted(self.bounds, start_indices, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self.starts[start_indices], self.ends[end_indices - 1]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return {"start": start - text_start, "end": end - text_start}


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the distinct shingles of each list of word hashes. A non-empty list shorter than ``width`` yields one."""
    hashes = window_hashes(words.values, width)
    mask = words.remaining >= width
    for size in range(1, width):
        starts = words.bounds[:-1][words.sizes == size]
        hashes[starts] = window_hashes(
            words.values[np.add.outer(starts, np.arange(size)).ravel()], size
        )[::size]
        mask[starts] = True
    return RaggedArray(hashes, words.bounds).where(mask).as_sets()


def hash_sets(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return a 128-bit digest of each set as the signed halves ``high`` and ``low``."""
    return {
        "high": sets.sums().view(np.int64),
        "low": RaggedArray(mix64(sets.values), sets.bounds).sums().view(np.int64),
    }


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's set of lowercased word shingles as a list of signed hashes."""
    sets = build_shingle_sets(WordBatch(texts).hashes(), width)
    return to_list_array(sets.values.view(np.int64), sets.bounds)
