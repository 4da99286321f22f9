"""Length-limited canonical Huffman codes, with vectorized encoding and decoding of documents."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from meterflow.llm.arrays import sizes_to_offsets, concat_ranges

# A code must fit in four bytes regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with a limit of {max_bits} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency]
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        packages = merged[order[:-1:2]] + merged[order[1::2]]
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(weights) - 2, len(weights))
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, ordered by code length and then by id.

    Documents are byte-aligned and split into blocks of ``block_ids`` ids. Each block's bit offset
    is a checkpoint from which it can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._width = int(lengths.max(initial=1))
        self._shares = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = sizes_to_offsets(self._shares)[:-1].view(
            np.uint64
        ) << (64 - self._width)

    def blocks_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks per document, given each document's id count."""
        return (sizes + self.block_ids - 1) // self.block_ids

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the encoded bytes, document byte offsets and document-relative checkpoints."""
        sizes = np.diff(offsets)
        unpadded_offsets = sizes_to_offsets(self.lengths[ids])
        byte_offsets = sizes_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) >> 3)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], sizes
        )
        # Group codes by the 32-bit word in which they start. A code may extend into the next word.
        group_starts = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        packed = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), group_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        word_indices = bit_offsets[group_starts] >> 5
        words[word_indices] = packed >> 32
        words[word_indices + 1] |= packed.astype(np.uint32)
        block_counts = self.blocks_of(sizes)
        doc_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[doc_starts + self.block_ids * concat_ranges(0, block_counts)]
            - bit_offsets[doc_starts]
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, content: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the ids of documents with the given sizes, vectorized across all blocks."""
        block_counts = self.blocks_of(sizes)
        remaining = np.repeat(sizes, block_counts) - self.block_ids * concat_ranges(
            0, block_counts
        )
        num_steps = min(self.block_ids, sizes.max(initial=0))
        padded = content + bytes(4 * (num_steps + 1))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((num_steps, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        for step in range(num_steps):
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            entries[step] = self._table.take(lookahead >> (32 - self._width))
            bit_offsets += entries[step] & 31
        return entries.T[np.arange(num_steps) < remaining[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each lookahead bit pattern to ``id << 5 | code_length``."""
        entries = (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._shares), 1 << self._width)
