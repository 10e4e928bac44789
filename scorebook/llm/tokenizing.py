"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm import ragged
from scorebook.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TEXT_BATCH_BYTES = 2 << 20
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 500

# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_MAY_PRECEDE_END_OF_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?"))

# A word of Latin, Greek or Cyrillic letters, which the pre-tokenizer would pass to the model unsplit.
_PLAIN_WORD = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level tokenizer's JSON, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors don't need the file.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not splits_words or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            "The tokenizer must be byte-level, split at words, and leave the text as it is."
        )
    if any(
        token["content"].isalpha() or re.search(r"[\s.,!?]", token["content"])
        for token in config["added_tokens"]
    ):
        raise ValueError(
            "The tokenizer's added tokens must look like neither words nor sentences."
        )
    return definition


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, several times faster.

    A byte-level token never extends from a word into the following whitespace or punctuation. Texts are split at these
    boundaries, and only words missing from this task's cache are tokenized, each with its leading whitespace.
    """

    def __init__(self, definition: str, end_id: int, match_special_tokens: bool = True):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not match_special_tokens
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[EncodedBatch]:
        """Encode ``(doc_id, text)`` rows in sub-batches, yielding the document ids and the result of :meth:`encode`."""
        for batch in batches:
            for row_slice, texts in Texts.of(batch.column(1)).slabs(_TEXT_BATCH_BYTES):
                ids, offsets = self.encode(texts)
                # Release the memory Arrow retains from its hash tables so that it is available to the caller.
                pa.default_memory_pool().release_unused()
                yield batch.column(0)[row_slice].cast(pa.int64()), ids, offsets

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the per-text offsets."""
        words, word_offsets = texts.split(_word_ends(texts))
        dict_encoded = words.to_arrow().dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        offsets = ragged.lengths_to_offsets(lengths)[word_offsets]
        ids = np.insert(
            self._ids[ragged.concat_ranges(starts, lengths)], offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            False
        )
        cache_indices[misses[is_plain]] = self._remember(
            words.take(misses[is_plain]), self._ids_of_plain_words
        )
        cache_indices[misses[~is_plain]] = self._remember(
            words.take(misses[~is_plain]), self._ids_of_any_words
        )
        return cache_indices

    def _remember(
        self, words: pa.Array, encode_fn: Callable[[Texts], Iterator[int]]
    ) -> np.ndarray:
        texts = Texts.of(words)
        first_index = len(self._words)
        ids = np.fromiter(encode_fn(texts), np.uint32)
        ends = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), texts.offsets[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            [self._ids, ids]
        )
        return first_index + np.arange(len(words))

    def _ids_of_plain_words(self, words: Texts) -> Iterator[int]:
        chars = _BYTE_CHARACTERS[words.data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return (
            token.id
            for start, end in pairwise(words.offsets.tolist())
            for token in tokenize(chars[start:end])
        )

    def _ids_of_any_words(self, words: Texts) -> Iterator[int]:
        strings = words.to_strings()
        encodings = (
            self._tokenizer.encode(
                strings[i : i + _WORDS_PER_CALL],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        return chain.from_iterable(encoding.ids for encoding in encodings)


def _word_ends(texts: Texts) -> np.ndarray:
    """Return split positions that no token spans: whitespace starts, and punctuation following an ASCII letter."""
    data, is_space = texts.data, texts.is_space()
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_unicode_space = (
        data[space_starts - 1] >= 0x80
    ) & _MAY_PRECEDE_END_OF_SPACE[data[space_starts - 2]]
    punct_candidates = np.flatnonzero((data[1:] <= ord("?")) & ~is_space[1:]) + 1
    ends_word = _IS_PUNCTUATION[data[punct_candidates]] & (
        (data[punct_candidates - 1] | 32) - ord("a") < 26
    )
    return np.concatenate(
        [space_starts[~may_follow_unicode_space], punct_candidates[ends_word]]
    )
