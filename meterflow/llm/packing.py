"""Pack documents into fixed-length training sequences."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
)
from meterflow.llm.corpus import select_id_and_bytes
from meterflow.llm.differencing import pack_windows
from meterflow.llm.tasks import Columns, map_groups
from meterflow.llm.texts import Texts
from meterflow.llm.tokenizer import ID_TYPE, TextEncoder
from meterflow.operators.ranges import explode_range
from meterflow.session import shuffle_partitions

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
)
_SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
# Per-row overhead added to the text size, which bounds the number of tiny documents in a group.
_ROW_BYTES = 256


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    group_bytes: int = 4 * 2**20,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Documents are hash-partitioned into groups of about ``group_bytes``, regardless of source. Texts
    are shuffled once, and the result does not depend on the input partitioning. Documents are split
    every ``capacity`` tokens, and Karmarkar-Karp differencing assigns each group's pieces to
    sequences. A piece is split further only to keep the padding ratio near ``max_padding``.
    ``ids`` holds ``capacity`` unsigned little-endian 32-bit integers, padded with ``pad_id`` after
    the first ``n_tokens``. Sequence ids are not contiguous.

    A null or empty text produces only the end token. Every row is packed, even with a null or
    duplicate id. A long text spans multiple sequences, and ties in piece length are broken by id.
    Other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    pack = partial(_pack_group, broadcast_encoder, capacity, pad_id, max_padding)
    return map_groups(
        _partition_by_group(select_id_and_bytes(docs), group_bytes),
        "group",
        pack,
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and their checksum ``ids_crc32``.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` in the
    document and at ``offset`` in its sequence.
    """
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    placement_columns = ("doc_tokens", "sequence_id", "offset", "ids")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
    )


def _partition_by_group(texts: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each row to a ``group`` of about ``group_bytes`` and repartition by it.

    Hashing cannot separate rows with the same id and text. If such duplicates would overflow a
    group, an extra shuffle counts them, and each is salted with its own copy number.
    """
    size_bytes = F.sum(F.length("text") + _ROW_BYTES).alias("weight")
    total_bytes, num_skewed_keys = (
        texts.groupBy(F.xxhash64("doc_id", "text"))
        .agg(size_bytes, F.count("*").alias("copies"))
        .selectExpr(
            "zeroifnull(sum(weight))",
            f"count_if(copies > 1 and weight > {group_bytes})",
        )
        .first()
    )
    if num_skewed_keys:
        duplicate_counts = texts.groupBy("doc_id", "text").count()
        texts = explode_range(duplicate_counts, "copy", F.lit(1), F.col("count")).drop(
            "count"
        )
    num_groups = total_bytes // group_bytes + 1
    grouped_texts = texts.withColumn(
        "group", F.pmod(F.xxhash64(*texts.columns), num_groups).cast("int")
    )
    return grouped_texts.repartitionById(
        min(num_groups, shuffle_partitions(texts.sparkSession)), "group"
    )


def _pack_group(
    encoder: Broadcast,
    capacity: int,
    pad_id: int,
    max_padding: float,
    docs: pa.RecordBatch,
) -> Columns:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, id_offsets = encoder.value.encode(Texts.of(docs))
    doc_tokens = np.diff(id_offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = offsets_to_row_indices(sizes_to_offsets(piece_counts))
    starts = capacity * concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    sequences = pack_windows(lengths.tolist(), capacity, max_padding)
    piece_indices, split_offsets, lengths = np.concatenate(sequences).T.copy()
    sequence_bounds = sizes_to_offsets([len(sequence) for sequence in sequences])
    doc_indices = doc_indices[piece_indices]
    starts = starts[piece_indices] + split_offsets
    sequence_indices = offsets_to_row_indices(sequence_bounds)
    cumulative_lengths = sizes_to_offsets(lengths)
    piece_offsets = (
        cumulative_lengths[:-1] - cumulative_lengths[sequence_bounds[sequence_indices]]
    )
    packed = np.full(len(sequences) * capacity, pad_id, ID_TYPE)
    target_offsets = sequence_indices * capacity + piece_offsets
    source_offsets = id_offsets[doc_indices] + starts
    for target, source, length in zip(target_offsets, source_offsets, lengths):
        packed[target : target + length] = ids[source : source + length]
    pieces = pa.StructArray.from_arrays(
        [
            docs["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            piece_offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return {
        "sequence_id": (docs["group"][0].as_py() << 32) + np.arange(len(sequences)),
        "n_tokens": row_sums(lengths, sequence_bounds),
        "ids": to_binary(packed, capacity * np.arange(len(sequences) + 1)),
        "pieces": to_lists(pieces, sequence_bounds),
    }
