"""Exact substring deduplication of a corpus, using a distributed suffix sort.

Suffixes are range-partitioned by their leading tokens, using sampled splitters. Each bucket is
sorted with multikey quicksort and adjacent suffixes are compared byte for byte, so hash collisions
cannot cause false matches. Windows whose duplicates may fall on both sides of a splitter are
deferred to a further pass, which sorts only those windows by a longer prefix. This limits skew: a
passage found in a third of all documents is spread over many buckets, and each bucket forwards
only one copy to the next pass.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import evaluate_once
from meterflow.llm.arrays import to_binary
from meterflow.llm.corpus import BROADCAST_IDS, text_bytes
from meterflow.llm.suffix_buckets import Anchoring, Buckets
from meterflow.llm.suffix_sort import TOKEN_BYTES
from meterflow.llm.tasks import Batches, Columns, map_groups, map_partitions
from meterflow.llm.texts import CONTINUATION_BYTES
from meterflow.operators.ordered import add_row_numbers
from meterflow.sources.scratch import IterationCheckpointer, broadcast_if_small

REPEAT_BYTES = 200
BUCKET_SUFFIXES = 100_000
MAX_SPLITTERS = 200_000

_LENGTHS = range(TOKEN_BYTES, 2049)
_PIECE_BYTES = 2**16
_CHARACTER_BYTES = 4
_SAMPLES_PER_BUCKET = 64
# The checksum distinguishes different texts that share a doc_id.
_DOCUMENT = ["doc_id", "checksum"]
_FINDINGS = "doc_id bigint, checksum bigint, start int, end int, text binary"


def find_repeated_spans(
    docs: DataFrame, length: int = REPEAT_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining ``kept`` bytes.

    A byte is repeated if it is part of a ``length``-byte substring that also occurs at another
    position, in the same or another text, overlapping or not. Every occurrence is removed,
    including the first. Spans are maximal, with ``start`` and exclusive ``end`` given as UTF-8 byte
    offsets. Each task sorts about ``bucket_suffixes`` suffixes of ``2 * length`` bytes each.

    A null text is treated as empty. Every row is a separate document, so duplicate rows match each
    other, and null or non-unique ids are allowed. Long texts are processed in overlapping pieces.
    Other columns are ignored, and empty input returns no rows.
    """
    return _with_repeated_spans(
        docs.select("doc_id", "text"), length, bucket_suffixes
    ).select(
        "row.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_bytes_outside_spans(whole_characters=False), "text").alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` and update ``n_chars`` if present.

    Characters only partly covered by a span are kept. A document is dropped if the removal leaves
    only whitespace. Documents without repeats, including null and empty ones, are unchanged.
    """
    remaining_text = evaluate_once(
        _bytes_outside_spans(whole_characters=True).cast("string")
    ).alias("text")
    deduplicated = _with_repeated_spans(docs, length, BUCKET_SUFFIXES).select(
        "row", remaining_text
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = (
        F.coalesce(updates.get(name, F.lit(None)), F.col("row")[name]).alias(name)
        for name in docs.columns
    )
    return deduplicated.filter(
        F.col("text").isNull() | F.col("text").rlike(r"\S")
    ).select(*columns)


def _with_repeated_spans(
    docs: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return each ``row`` with its binary ``text`` and repeated ``spans`` (null if none)."""
    if length not in _LENGTHS or bucket_suffixes < _SAMPLES_PER_BUCKET:
        raise ValueError(
            f"length must be in {_LENGTHS}, and a bucket hold {_SAMPLES_PER_BUCKET}"
        )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.zeroifnull("doc_id").cast("bigint").alias("doc_id"),
        F.crc32(text_bytes()).alias("checksum"),
        text_bytes().alias("text"),
    )
    checkpointer = IterationCheckpointer("repeats")
    span_dfs = []
    pieces = _split_into_pieces(keyed_docs, length)
    for prefix_length in chain([length // 6, 2 * length // 3], repeat(length)):
        anchoring = Anchoring(length, max(prefix_length, TOKEN_BYTES))
        buckets = _choose_buckets(pieces, anchoring, bucket_suffixes, checkpointer)
        results, metrics = checkpointer.save(
            _run_search_pass(pieces, buckets), passed_on=F.count("text")
        )
        span_dfs.append(results.filter(F.col("text").isNull()))
        pieces = results.filter(F.col("text").isNotNull())
        if not metrics["passed_on"]:
            break
    spans, metrics = IterationCheckpointer("spans").save(
        _merge_spans(reduce(DataFrame.union, span_dfs)), count=F.sum(F.size("spans"))
    )
    checkpointer.discard()
    spans = broadcast_if_small(spans, metrics["count"] or 0, BROADCAST_IDS)
    return keyed_docs.join(spans, _DOCUMENT, "left")


def _split_into_pieces(keyed_docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    last_start = F.length("text") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PIECE_BYTES))
    )
    return keyed_docs.select(
        *_DOCUMENT, F.explode(starts).alias("start"), "text"
    ).withColumn(
        "text", F.substring("text", F.col("start") + 1, _PIECE_BYTES + length - 1)
    )


def _choose_buckets(
    pieces: DataFrame,
    anchoring: Anchoring,
    size: int,
    checkpointer: IterationCheckpointer,
) -> Buckets:
    """Choose evenly spaced splitters from a sorted sample of the suffixes.

    Sampling has two stages: first the pieces, then the suffixes within them. Beyond
    ``MAX_SPLITTERS``, each range is sub-partitioned into lanes to keep buckets small.
    """
    fraction = math.sqrt(_SAMPLES_PER_BUCKET / size)

    def sample_suffixes(batches: Batches) -> Iterator[Columns]:
        rng = np.random.default_rng(0)
        for rows in anchoring.suffixes(batches):
            suffixes = rows["after"][rng.random(len(rows)) < fraction]
            yield {
                "suffix": to_binary(
                    suffixes.ravel(), anchoring.width * np.arange(len(suffixes) + 1)
                )
            }

    sampled_suffixes = map_partitions(
        pieces.sample(fraction, seed=0), sample_suffixes, "suffix binary"
    )
    sample, count = checkpointer.save_counted(
        sampled_suffixes.withColumn("tie", F.monotonically_increasing_id())
    )
    n_lanes = count // (_SAMPLES_PER_BUCKET * MAX_SPLITTERS) + 1
    splitters = b""
    if count > _SAMPLES_PER_BUCKET:
        ranked = add_row_numbers(sample, [], ["suffix", "tie"], "rank")
        is_splitter = (F.col("rank") % (_SAMPLES_PER_BUCKET * n_lanes) == 0) & (
            F.col("rank") < count
        )
        splitters = b"".join(
            sorted(row.suffix for row in ranked.filter(is_splitter).collect())
        )
    return Buckets(
        anchoring, np.frombuffer(splitters, "u1").reshape(-1, anchoring.width), n_lanes
    )


def _run_search_pass(pieces: DataFrame, buckets: Buckets) -> DataFrame:
    """Run one search pass. Rows with a ``text`` are pieces for the next pass; others are spans."""
    buckets_bc = pieces.sparkSession.sparkContext.broadcast(buckets)
    blocks = map_partitions(
        pieces,
        lambda batches: buckets_bc.value.deal(batches),
        "bucket int, count int, block binary",
    ).repartitionById(len(buckets), "bucket")
    return map_groups(
        blocks, "bucket", lambda group: buckets_bc.value.search(group), _FINDINGS
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(doc_window))
        .groupBy(*_DOCUMENT, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``, or null if there are no spans."""

    def concat_gaps(text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(text, start, -1)
                end = _snap_to_char_boundary(text, end, 1)
            return F.substring(text, start + 1, end - start).cast("string")

        gap_starts = F.array_prepend("spans.end", 0)
        gap_ends = F.array_append("spans.start", F.length(text))
        return F.concat_ws("", F.zip_with(gap_starts, gap_ends, slice_text)).cast(
            "binary"
        )

    # Bind the text to a lambda variable; a column reference would copy it from the row per span.
    return F.when(
        F.col("spans").isNotNull(), F.transform(F.array("text"), concat_gaps)[0]
    )


def _snap_to_char_boundary(text: Column, place: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to offset ``place`` in direction ``step``."""

    def is_mid_character(offset: Column) -> Column:
        byte = F.substring(text, offset + 1, 1)
        return (offset > 0) & byte.between(
            CONTINUATION_BYTES[:1], CONTINUATION_BYTES[-1:]
        )

    candidates = (place + step * distance for distance in range(_CHARACTER_BYTES))
    return F.coalesce(
        *(F.when(~is_mid_character(offset), offset) for offset in candidates), place
    )
