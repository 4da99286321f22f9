"""Detect benchmark items in training text, including edited or partly paraphrased copies.

Word trigram seeds match passages to items, and Smith-Waterman alignment scores each candidate pair.
Every trigram of an item is a seed, because an edited copy may retain only the frequent ones. The
benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled, but it is scanned
once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.alignment import MATCH, align, to_padded_matrix
from meterflow.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_batch_slices,
)
from meterflow.llm.corpus import select_id_and_bytes, join_by_id, text_bytes
from meterflow.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    collect_batch,
    map_partitions,
)
from meterflow.llm.texts import Spans, Texts, ngrams
from meterflow.operators.ordered import look_back, sum_before
from meterflow.sources.scratch import IterationCheckpointer

BLOCK_BYTES = 16 * 2**20
SEED_WORDS = 3
# A match must score the equivalent of this many matching words, or of the whole item if shorter.
MIN_MATCH_WORDS = 8
# Long items are aligned in overlapping excerpts, which bounds the cost of one alignment.
EXCERPT_WORDS, EXCERPT_STEP = 128, 96

_HITS_PER_STEP = 2**17
_PAIRS_PER_STEP = 512
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, item_id bigint, score int, item_words int, start bigint, end bigint"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    passage_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best alignment for each matching pair of ``doc_id`` and ``item_id``.

    Word comparison ignores punctuation and ASCII case. A matching word adds 2 to the ``score``, and
    a substitution, deletion or insertion subtracts 1. ``similarity`` is the score divided by that
    of a verbatim copy of the item, or of the aligned excerpt. A match must either reach
    ``min_similarity`` and score the equivalent of ``MIN_MATCH_WORDS`` words (or the whole item), or
    score the equivalent of ``passage_words`` words. It is detected if it retains three consecutive
    words of the item, regardless of their document frequency. ``start`` and ``end`` are the UTF-8
    byte offsets of the passage.

    Null and empty texts never match, nor do items shorter than three words. Items are deduplicated.
    Null ids are treated like any other id. Ties resolve to the last alignment. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_bytes(docs)
    blocks = (
        _Excerpts.of(block) for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    alignments = reduce(
        DataFrame.union, (_find_alignments(texts, excerpts) for excerpts in blocks)
    )
    score_in_words = F.col("score") / MATCH
    return (
        alignments.withColumn("similarity", score_in_words / F.col("item_words"))
        .where(
            (F.col("similarity") >= min_similarity) | (score_in_words >= passage_words)
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("score", "similarity", "start", "end")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its highest-scoring match, if any.

    Ties resolve to the highest item id. Rows with the same id get the same result.
    """
    match_struct = F.struct("item_id", "score", "similarity", "start", "end")
    best_match = F.max_by(match_struct, F.struct("score", "item_id")).alias("leak")
    matches = find_contamination(docs, benchmark).groupBy("doc_id").agg(best_match)
    joined = join_by_id(docs.select("doc_id"), matches, "left")
    return joined.select(
        "doc_id", F.col("leak").isNotNull().alias("contaminated"), "leak.*"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents, along with any other rows that share their ``doc_id``."""
    return join_by_id(
        docs, find_contamination(docs, benchmark).select("doc_id"), "anti"
    )


@dataclass(frozen=True)
class _Excerpts:
    """Word hashes for a block of benchmark items, with one row per excerpt."""

    item_ids: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch) -> _Excerpts:
        words = Texts.of(items).bare_words()
        sizes = np.diff(words.offsets)
        max_starts = np.maximum(sizes - EXCERPT_WORDS, 0)
        counts = 1 - (-max_starts // EXCERPT_STEP)
        item_indices = offsets_to_row_indices(sizes_to_offsets(counts))
        starts = np.minimum(
            EXCERPT_STEP * concat_ranges(0, counts), max_starts[item_indices]
        )
        lengths = np.minimum(sizes[item_indices], EXCERPT_WORDS)
        hashes = words.hashes[
            concat_ranges(words.offsets[item_indices] + starts, lengths)
        ]
        return cls(
            items["item_id"].take(item_indices), hashes, sizes_to_offsets(lengths)
        )


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index from each seed to its word positions (``places``) in the excerpts."""

    excerpts: _Excerpts
    seeds: pd.Index
    places: np.ndarray
    offsets: np.ndarray

    def alignments(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts, excerpts = Texts.of(chunk), self.excerpts
        words = texts.bare_words()
        for sizes, excerpt_indices, rows, passage_starts, passage_ends in self._pairs(
            words
        ):
            excerpt_starts = excerpts.offsets[excerpt_indices]
            scores, starts, ends = align(
                to_padded_matrix(
                    excerpts.hashes, excerpt_starts, excerpt_starts + sizes, pad=0
                ),
                to_padded_matrix(words.hashes, passage_starts, passage_ends, pad=1),
            )
            matches = np.flatnonzero(
                scores >= MATCH * np.minimum(sizes, MIN_MATCH_WORDS)
            )
            yield {
                "doc_id": chunk["doc_id"].take(rows[matches]),
                "item_id": excerpts.item_ids.take(excerpt_indices[matches]),
                "score": scores[matches],
                "item_words": sizes[matches],
                "start": words.starts[(passage_starts + starts)[matches]]
                - texts.offsets[rows[matches]],
                "end": words.ends[(passage_starts + ends - 1)[matches]]
                - texts.offsets[rows[matches]],
            }

    def _pairs(self, words: Spans) -> Iterator[np.ndarray]:
        """Yield ``_passages`` results in batches, as one seed may occur in thousands of items."""
        grams = ngrams(words.hashes, words.offsets, SEED_WORDS)
        seeds = self.seeds.get_indexer(grams.hashes)
        seeds, hits = seeds[seeds >= 0], grams.starts[seeds >= 0]
        for batch_slice in iter_batch_slices(
            self.offsets[seeds + 1] - self.offsets[seeds], _HITS_PER_STEP
        ):
            pairs = self._passages(words, seeds[batch_slice], hits[batch_slice])
            for start in range(0, pairs.shape[1], _PAIRS_PER_STEP):
                yield pairs[:, start : start + _PAIRS_PER_STEP]

    def _passages(
        self, words: Spans, seeds: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """Return one column per passage: excerpt size, excerpt index, text row, start and end word.

        Each hit implies a start position for the excerpt in the text. Hits with similar start
        positions share one passage, which has a margin of half the excerpt length on both sides.
        """
        counts = self.offsets[seeds + 1] - self.offsets[seeds]
        positions = self.places[concat_ranges(self.offsets[seeds], counts)]
        hits = np.repeat(hits, counts)
        excerpt_offsets = self.excerpts.offsets
        excerpt_indices = excerpt_offsets.searchsorted(positions, "right") - 1
        rows = words.offsets.searchsorted(hits, "right") - 1
        sizes = excerpt_offsets[excerpt_indices + 1] - excerpt_offsets[excerpt_indices]
        doc_starts = words.offsets[rows]
        doc_ends = words.offsets[rows + 1]
        margin = sizes // 2
        starts = hits - (positions - excerpt_offsets[excerpt_indices])
        starts -= (starts - doc_starts) % margin
        passage_starts = np.maximum(starts - margin, doc_starts)
        passage_ends = np.minimum(starts + sizes + 2 * margin, doc_ends)
        return np.unique(
            np.stack([sizes, excerpt_indices, rows, passage_starts, passage_ends]),
            axis=1,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield distinct benchmark items in blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    items = items.withColumn("draw", F.xxhash64("item_id", "text"))
    items = look_back(items, [], ["draw"], block=sum_before(F.length("text") + 8))
    checkpointer = IterationCheckpointer("benchmark")
    items, metrics = checkpointer.save(
        items.withColumn("block", F.expr(f"block div {block_bytes}")),
        last=F.max("block"),
    )
    for block_index in range((metrics["last"] or 0) + 1):
        yield collect_batch(items.where(F.col("block") == block_index))
    checkpointer.discard()


def _find_alignments(texts: DataFrame, excerpts: _Excerpts) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        _build_seed_index(excerpts)
    )

    def align_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            yield from broadcast_index.value.alignments(chunk)

    return map_partitions(texts, align_partition, _ALIGNMENT_SCHEMA)


def _build_seed_index(excerpts: _Excerpts) -> _SeedIndex:
    grams = ngrams(excerpts.hashes, excerpts.offsets, SEED_WORDS)
    seed_indices, seeds = pd.factorize(grams.hashes)
    positions = grams.starts[np.argsort(seed_indices)]
    return _SeedIndex(
        excerpts,
        pd.Index(seeds),
        positions,
        sizes_to_offsets(np.bincount(seed_indices)),
    )
