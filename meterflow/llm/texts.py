"""Text batches stored as one UTF-8 byte array, with 64-bit hashing of words and n-grams."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meterflow.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# All non-ASCII characters are treated as letters.
LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
DIGITS = string.digits.encode()

_WHITESPACE_PATTERN = re.compile(b"[%b]" % WHITESPACE)


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words, and their hashes. ``offsets`` delimits the spans of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as concatenated bytes and offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Texts:
        """Create an instance from the batch's binary ``text`` column."""
        return cls(*from_binary(batch["text"]))

    def parts(self, size: int) -> Iterator[Texts]:
        """Yield chunks of about ``size`` bytes, splitting only at whitespace.

        Every chunk has an entry for every text; texts outside the chunk are empty.
        """
        boundaries = [0]
        while match := _WHITESPACE_PATTERN.search(self.data, boundaries[-1] + size):
            boundaries.append(match.start())
        for start, end in pairwise([*boundaries, len(self.data)]):
            yield Texts(self.data[start:end], self.offsets.clip(start, end) - start)

    def translated(self, table: bytes) -> Texts:
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return self.translated(bytes(range(256)).lower())

    def is_in(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        return self.translated(bytes(byte in values for byte in range(256))).data.view(
            bool
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return row_sums(mask, self.offsets)

    def eights(self) -> np.ndarray:
        """Return the 8-byte sliding window at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~self.is_in(WHITESPACE))

    def bare_words(self) -> Spans:
        """Return alphanumeric runs, ignoring ASCII case and punctuation."""
        return self.lowered().runs(self.is_in(LETTERS + DIGITS))

    def runs(self, mask: np.ndarray, split_before: np.ndarray | None = None) -> Spans:
        """Return the runs in ``mask``, split at text boundaries and at ``split_before`` bytes."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        if split_before is not None:
            continues_run[:-1] &= ~split_before
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
            self._hash(starts, ends),
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans in 8-byte blocks, mixing each block with the number of bytes remaining."""
        block_counts = (ends - starts + 7) >> 3
        block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
        blocks = self.eights()[block_starts] << (64 - 8 * np.minimum(remaining, 8))
        return row_sums(
            mix64(blocks + remaining * GOLDEN_GAMMA), sizes_to_offsets(block_counts)
        )


def ngrams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> Spans:
    """Return each text's n-grams of ``size`` words. Starts and ends are word indices."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    rolling_hashes = hashes
    for shift in range(1, size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + hashes[shift:]
    return Spans(
        starts, starts + size, sizes_to_offsets(counts), mix64(rolling_hashes[starts])
    )
