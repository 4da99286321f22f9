"""Per-document counts used by the quality rules, computed over the full text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import mix64, offsets_to_row_indices, unique_per_row, row_sums
from meterflow.llm.corpus import select_id_and_bytes
from meterflow.llm.tasks import Columns, map_chunks
from meterflow.llm.texts import (
    CONTINUATION_BYTES,
    LETTERS,
    WHITESPACE,
    Spans,
    Texts,
    ngrams,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_doubled_words",
)


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``COUNT_COLUMNS`` for each row. Counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and lines on line feeds. Blank lines are ignored.

    word_chars: characters in words.
    n_symbols, n_capitals: characters in ``SYMBOLS`` and in A to Z, respectively.
    n_dup_lines: lines that duplicate an earlier line.
    n_repeat_words: words covered by a 5-gram that occurs more than once in the text.
    n_letterless_words: words that contain no letters.
    n_doubled_words: words identical to the previous word.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    return map_chunks(select_id_and_bytes(docs), _compute_batch_counts, schema)


def _compute_batch_counts(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch)
    words = texts.words()
    bigrams = ngrams(words.hashes, words.offsets, 2)
    is_doubled = words.hashes[bigrams.starts] == words.hashes[bigrams.starts + 1]
    has_letter = np.logical_or.reduceat(texts.is_in(LETTERS), words.starts)
    line_counts, distinct_line_counts = _line_counts(texts, words)
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
        "word_chars": texts.count(~texts.is_in(WHITESPACE + CONTINUATION_BYTES)),
        "n_symbols": texts.count(texts.is_in(SYMBOLS)),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": row_sums(_repeated_word_mask(words), words.offsets),
        "n_lines": line_counts,
        "n_capitals": texts.count(texts.is_in(string.ascii_uppercase.encode())),
        "n_letterless_words": row_sums(~has_letter, words.offsets),
        "n_doubled_words": row_sums(is_doubled, bigrams.offsets),
    }


def _line_counts(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    offsets = lines.starts[has_word].searchsorted(texts.offsets)
    _, distinct_offsets = unique_per_row(lines.hashes[has_word], offsets)
    return np.diff(offsets), np.diff(distinct_offsets)


def _repeated_word_mask(words: Spans) -> np.ndarray:
    word_ngrams = ngrams(words.hashes, words.offsets, REPEAT_WORDS)
    keys = word_ngrams.hashes + mix64(
        offsets_to_row_indices(word_ngrams.offsets).view(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = word_ngrams.starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[starts + offset] = True
    return is_covered
