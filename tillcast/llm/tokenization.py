"""Encode batches of texts as token ids using a ``tokenizers`` file."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.frames import iter_text_slices
from tillcast.llm.words import RaggedArray, between, sizes_to_offsets, to_list_array

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 64
_BYTES_PER_BATCH = 1 << 17


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE, in which a space before a word always starts a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config["model"].get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces not followed by whitespace. Return the words and each text's offset into them."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    all_bytes = np.arange(256, dtype=np.uint8)
    is_visible = between(all_bytes, "!", "~") | (
        (all_bytes > 0x7F) & ~np.isin(all_bytes, _WHITESPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = is_visible[data[spaces + 1]]
    is_boundary[offsets - offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
    )
    return words, np.searchsorted(word_offsets, offsets)


class Encoder:
    """Encodes whole texts without special tokens, matching the tokenizer's output exactly.

    For a byte-level BPE, each distinct word is tokenized once and then served from a bounded cache,
    which is several times faster on natural text.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, and the tokenizer's per-thread caches would accumulate in a reused worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        ids, sizes = [], []
        for row_slice in iter_text_slices(texts, _BYTES_PER_BATCH):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            sizes += map(len, encodings)
        return RaggedArray(np.concatenate(ids), sizes_to_offsets(sizes))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids back into words by byte length."""
        can_append = pc.match_substring_regex(words, r"^ [!-~\p{L}\p{N}]").to_numpy(
            zero_copy_only=False
        )
        can_append[::_WORDS_PER_CALL] = False
        chunks = to_list_array(
            words, np.append(np.flatnonzero(~can_append), len(words))
        )
        ids = self._encode_each(
            pc.binary_join(chunks, pa.scalar("", pa.large_string()))
        ).values
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the uint32 token ids of each text. Texts must be non-null."""
        if not self._by_word:
            return self._encode_each(texts)
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 32 * _MAX_CACHED_WORDS
        ):
            self._forget()
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's words and probe it with the cache; the reverse needs a far larger table.
        codes = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        pa.default_memory_pool().release_unused()
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets])
