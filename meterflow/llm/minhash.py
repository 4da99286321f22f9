"""Build shingle sets and MinHash signatures, with sort keys for each tree of an LSH forest."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    unique_per_row,
    row_sums,
    to_binary,
    to_lists,
)
from meterflow.llm.corpus import select_id_and_bytes
from meterflow.llm.tasks import Columns, map_chunks
from meterflow.llm.texts import Texts, ngrams

# Each tree reads the signature from its own offset. The first REGION_DEPTH values hash to a region
# (LSH bucket), and the next PATH_DIGITS values each add one hex digit to the path within it.
REGION_DEPTH = 4
PATH_DIGITS = 15

_SKETCH_SCHEMA = "doc_id bigint, size bigint, digest binary, region array<bigint>, path array<bigint>"
_SHINGLE_SET_SCHEMA = "doc_id bigint, digest binary, shingles array<bigint>"


def sketches(docs: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """Return each row's set ``size``, 128-bit ``digest``, and ``region`` and ``path`` per tree."""
    return map_chunks(
        select_id_and_bytes(docs),
        partial(_compute_sketches, shingle_words, trees),
        _SKETCH_SCHEMA,
    )


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's distinct ``shingles`` as 64-bit hashes, along with their ``digest``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = _hash_shingles(batch, shingle_words)
        shingles = to_lists(hashes.view(np.int64), offsets)
        return {
            "doc_id": batch["doc_id"],
            "digest": _compute_digests(hashes, offsets),
            "shingles": shingles,
        }

    return map_chunks(select_id_and_bytes(docs), shingle_batch, _SHINGLE_SET_SCHEMA)


def _compute_sketches(shingle_words: int, trees: int, batch: pa.RecordBatch) -> Columns:
    hashes, offsets = _hash_shingles(batch, shingle_words)
    sizes = np.diff(offsets)
    signature_length = trees * REGION_DEPTH
    odd_hashes = hashes.astype(np.uint32) | 1
    starts = offsets[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(1, signature_length + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(batch), signature_length), np.uint64)
    signatures[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(odd_hashes * m, starts) for m in multipliers]
    )
    signatures = mix64(signatures)

    tree_starts = REGION_DEPTH * np.arange(trees)
    regions = mix64(tree_starts.view(np.uint64))
    paths = np.zeros(trees, np.uint64)
    for depth in range(REGION_DEPTH):
        regions = regions * GOLDEN_GAMMA + signatures[:, tree_starts + depth]
    for depth in range(REGION_DEPTH, REGION_DEPTH + PATH_DIGITS):
        paths = (
            paths << 4 | signatures[:, (tree_starts + depth) % signature_length] & 15
        )
    list_offsets = trees * np.arange(len(batch) + 1)
    return {
        "doc_id": batch["doc_id"],
        "size": sizes,
        "digest": _compute_digests(hashes, offsets),
        "region": to_lists(regions.ravel().view(np.int64), list_offsets),
        "path": to_lists(paths.ravel().view(np.int64), list_offsets),
    }


def _hash_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and their row offsets.

    Non-empty texts with too few words are zero-padded to form one shingle.
    """
    words = Texts.of(batch).lowered().words()
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(
        word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0
    )
    padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_counts), 0)
    grams = ngrams(
        padded_hashes, sizes_to_offsets(word_counts + pad_counts), shingle_words
    )
    return unique_per_row(grams.hashes, grams.offsets)


def _compute_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digest_halves = np.column_stack(
        [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
    )
    return to_binary(digest_halves.ravel(), 2 * np.arange(len(offsets)))
