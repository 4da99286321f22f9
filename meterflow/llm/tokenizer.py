"""Tokenization from a ``tokenizers`` file, cached so each worker encodes a distinct word once."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from meterflow.llm.arrays import sizes_to_offsets, concat_ranges
from meterflow.llm.texts import WHITESPACE, Texts

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 2_000_000
BYTES_PER_STEP = 2**20
# The dtype of token ids in the binary columns that operators return.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128


class TextEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``.

    ``path`` defaults to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``. The file is read on
    construction, so executors do not need a copy. Broadcast the encoder so that each worker reuses
    its word cache across tasks.
    """

    def __init__(self, path: str | None = None, end_id: int = END_ID):
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        )
        self._definition = tokenizer_path.read_text("utf-8")
        self._end_id = end_id
        tokenizer = _load_tokenizer(self._definition)
        self._word_breaks = _word_breaks(tokenizer)
        self.vocabulary_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.vocabulary_size - 1)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. Invalid UTF-8 is replaced with U+FFFD."""
        if self._word_breaks is None:
            ids, offsets = self._encode_texts(texts)
        else:
            chunk_ids, chunk_offsets = zip(
                *map(self._encode_words, texts.parts(BYTES_PER_STEP))
            )
            ids = np.concatenate(chunk_ids)
            offsets = sum(chunk_offsets)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self.id_type)

    def _encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        decoded = _decode(texts, texts.offsets[:-1], texts.offsets[1:])
        rows = [_ids(self._tokenizer, text) for text in decoded]
        return np.fromiter(chain(*rows), self.id_type), sizes_to_offsets(
            [len(row) for row in rows]
        )

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        follows_letter = np.roll(texts.is_in(string.ascii_letters.encode()), 1)
        words = texts.runs(
            ~texts.is_in(WHITESPACE), texts.is_in(self._word_breaks) & follows_letter
        )
        inverse, unique_hashes = pd.factorize(words.hashes, sort=True)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        if len(self._cache) > CACHED_WORDS:
            del self._cache
        is_miss = ~self._cache.holds(unique_hashes)
        uncached_words = _decode(
            texts,
            words.starts[unique_indices[is_miss]],
            words.ends[unique_indices[is_miss]],
        )
        self._cache.add(unique_hashes[is_miss], *self._encode_each(uncached_words))
        starts, sizes = (values[inverse] for values in self._cache.find(unique_hashes))
        return (
            self._cache.ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.offsets],
        )

    def _encode_each(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], [np.zeros(0, np.int64)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.array(ids, self.id_type), np.concatenate(sizes)


class _WordCache:
    """A cache of token ids, keyed by 64-bit word hash."""

    def __init__(self, id_type: np.dtype):
        self.ids = np.zeros(0, id_type)
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._sizes = np.zeros((2, 0), np.int32)

    def __len__(self) -> int:
        """Return the cache size in words, where long words can count as several."""
        return max(len(self._hashes), len(self.ids) // 8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.zeros(len(hashes), bool)
        return (
            self._hashes.take(self._hashes.searchsorted(hashes), mode="clip") == hashes
        )

    def add(
        self, sorted_hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        positions = self._hashes.searchsorted(sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._starts = np.insert(
            self._starts, positions, len(self.ids) + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, positions, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each cached word's start offset in ``ids`` and its token count."""
        positions = self._hashes.searchsorted(hashes)
        return self._starts[positions], self._sizes[positions]


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_breaks(tokenizer: Tokenizer) -> bytes | None:
    """Return the punctuation that ends a word, or None if words are not tokenized independently."""

    def is_word_break(char: str) -> bool:
        split_ids = _ids(tokenizer, "first") + _ids(tokenizer, f"{char.strip()}second")
        return _ids(tokenizer, f"first{char}second") == split_ids

    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not end_of_word_suffix or not all(map(is_word_break, WHITESPACE.decode())):
        return None
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return bytes(
        ord(char)
        for char in string.punctuation
        if char not in added_token_chars and is_word_break(char)
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _decode(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    content = texts.data.tobytes()
    return [
        content[start:end].decode(errors="replace")
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
