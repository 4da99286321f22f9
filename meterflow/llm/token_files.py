"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

File layout, in order (all numbers are little-endian):

- header: ``MFTOKENS``, then the vocabulary size, ids per block and document count, 32 bits each;
- code lengths: one byte per vocabulary id, holding the length of its canonical code, or 0;
- index: each document's id (64 bits), null-id flag (8 bits) and token count (32 bits);
- checkpoints: each block's bit offset into the codes, followed by the end offset (64 bits each);
- codes: the encoded ids, most significant bit first.

A ``manifest`` Parquet table in the same folder lists the files and is written last. Executors open
the files through ``pyarrow.fs``, which supports mounted filesystems, HDFS, S3 and GCS.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    from_binary,
    from_lists,
    sizes_to_offsets,
    to_binary,
    to_lists,
)
from meterflow.llm.corpus import bounded_sample, select_id_and_bytes
from meterflow.llm.huffman import HuffmanCode, code_lengths
from meterflow.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    iter_chunks,
    collect_batch,
    map_chunks,
    map_partitions,
)
from meterflow.llm.texts import Texts
from meterflow.llm.tokenizer import ID_TYPE, TextEncoder
from meterflow.operators.ordered import look_back, sum_before
from meterflow.session import shuffle_partitions
from meterflow.sources.folders import Folder
from meterflow.sources.scratch import IterationCheckpointer

MAX_RANGES = 50_000

_MAGIC = b"MFTOKENS"
_HEADER = struct.Struct("<8sIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype("<i8")
_ENCODED_SCHEMA = (
    "range int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, codes binary"
)
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
_DECODED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SAMPLES_PER_RANGE = 32
_IDS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    max_bits: int = 20,
    block_ids: int = 256,
    file_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize each text once and write the token ids to a new folder at ``path``.

    A single Huffman code of at most ``max_bits`` per id is built from corpus-wide token counts.
    Documents are encoded before the shuffle and sort, and files roll over at about ``file_bytes``.

    A null or empty text produces only the end id. Every row is written: null ids sort first, and
    ties on ``doc_id`` are broken by the encoded bytes. Empty input writes only an empty manifest.
    A text is never split across files, and other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    checkpointer = IterationCheckpointer("tokens", compression="zstd")
    folder.fill(lambda _: folder.create())
    tokens, n_docs = checkpointer.save_counted(_tokenize(docs, encoder))
    code = HuffmanCode(code_lengths(_count_ids(tokens, encoder), max_bits), block_ids)
    range_bounds = _compute_range_bounds(tokens, n_docs)
    sorted_docs = (
        map_chunks(
            tokens,
            partial(_encode, code, encoder.id_type, range_bounds),
            _ENCODED_SCHEMA,
            "ids",
        )
        .repartitionById(len(range_bounds) + 1, "range")
        .sortWithinPartitions("doc_id", "codes", "n_tokens")
    )
    write_partition = partial(_write_range, folder.uri(), code, file_bytes)
    files, _ = checkpointer.save(
        map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA)
    )
    manifest = look_back(files, [], ["file"], start=sum_before("n_tokens"))
    (folder / "manifest").publish(manifest.write.parquet)
    checkpointer.discard()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds unsigned
    little-endian 32-bit integers.
    """
    folder = Folder(spark, path)
    files = spark.read.parquet((folder / "manifest").path).repartition(
        shuffle_partitions(spark)
    )
    return map_partitions(files, partial(_read_files, folder.uri()), _DECODED_SCHEMA)


def _tokenize(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": to_binary(*encoder_bc.value.encode(Texts.of(batch))),
        }

    schema = "doc_id bigint, ids binary"
    return map_chunks(
        select_id_and_bytes(docs), tokenize_batch, schema, size=4 * CHUNK_BYTES
    )


def _count_ids(tokens: DataFrame, encoder: TextEncoder) -> np.ndarray:
    vocabulary_size = encoder.vocabulary_size
    id_type = encoder.id_type

    def count_partition_ids(batches: Batches) -> Iterator[Columns]:
        id_counts = np.zeros(vocabulary_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            id_counts += np.bincount(
                from_binary(chunk["ids"], id_type)[0], minlength=vocabulary_size
            )
        yield {"id": np.flatnonzero(id_counts), "count": id_counts[id_counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition_ids, "id bigint, count bigint"
    )
    totals = collect_batch(
        partial_counts.groupBy("id").agg(F.sum("count").alias("count"))
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compute_range_bounds(tokens: DataFrame, n_docs: int) -> np.ndarray:
    """Sample balanced ``doc_id`` range bounds. Spark's own sampling would encode the docs twice."""
    sample_size = _SAMPLES_PER_RANGE * min(
        shuffle_partitions(tokens.sparkSession), MAX_RANGES
    )
    sample = collect_batch(
        bounded_sample(tokens.select("doc_id").dropna(), n_docs, sample_size)
    )
    return np.sort(sample["doc_id"].to_numpy())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _encode(
    code: HuffmanCode, id_type: np.dtype, cuts: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = from_binary(batch["ids"], id_type)
    payload, byte_offsets, checkpoints = code.encode(ids, offsets)
    return {
        "range": cuts.searchsorted(batch["doc_id"].fill_null(-(2**63)).to_numpy()),
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "checkpoints": to_lists(
            checkpoints, sizes_to_offsets(code.blocks_of(np.diff(offsets)))
        ),
        "codes": to_binary(payload, byte_offsets),
    }


def _write_range(
    folder: str, code: HuffmanCode, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Write one range partition idempotently: a retry produces the same file names and contents."""
    fs, root = _resolve_filesystem(folder)
    for file_index, docs in enumerate(_iter_file_batches(batches, file_bytes)):
        file_name = f"part-{docs['range'][0].as_py():05d}-{file_index:06d}.tokens"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            n_bytes = sum(
                stream.write(section) for section in _build_file_sections(docs, code)
            )
        fs.move(temp_path, f"{root}/{file_name}")
        n_tokens = docs["n_tokens"].to_numpy().sum()
        yield {
            "file": [file_name],
            "n_docs": [len(docs)],
            "n_tokens": [n_tokens],
            "n_bytes": [n_bytes],
        }


def _iter_file_batches(batches: Batches, file_bytes: int) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, "codes", min(file_bytes, CHUNK_BYTES)):
        buffer.append(chunk)
        buffered_bytes += chunk["codes"].total_values_length
        if buffered_bytes >= file_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_file_sections(
    docs: pa.RecordBatch, code: HuffmanCode
) -> list[bytes | np.ndarray]:
    index = np.zeros(len(docs), _DOCUMENT_DTYPE)
    index["doc_id"], index["is_null"] = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_null(),
    )
    index["n_tokens"] = docs["n_tokens"]
    payload, byte_offsets = from_binary(docs["codes"])
    checkpoints, block_offsets = from_lists(docs["checkpoints"])
    checkpoints = checkpoints + 8 * np.repeat(byte_offsets[:-1], np.diff(block_offsets))
    checkpoints = np.append(checkpoints, 8 * len(payload)).astype(_CHECKPOINT_DTYPE)
    header = _HEADER.pack(_MAGIC, len(code.lengths), code.block_ids, len(index))
    return [header, code.lengths, index.tobytes(), checkpoints.tobytes(), payload]


def _read_files(folder: str, manifest: Batches) -> Iterator[Columns]:
    fs, root = _resolve_filesystem(folder)
    for batch in manifest:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                if stream.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['file']} does not have the size in the manifest"
                    )
                yield from _read_file(stream, entry["start"])


def _read_file(stream: pa.NativeFile, base_offset: int) -> Iterator[Columns]:
    def read_array(dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(stream.read(dtype.itemsize * count), dtype)

    magic, vocabulary_size, ids_per_block, n_docs = _HEADER.unpack(
        stream.read(_HEADER.size)
    )
    if magic != _MAGIC:
        raise ValueError("this is not a token file")
    code = HuffmanCode(read_array(np.dtype("u1"), vocabulary_size), ids_per_block)
    index = read_array(_DOCUMENT_DTYPE, n_docs)
    sizes = index["n_tokens"].astype(np.int64)
    token_offsets = sizes_to_offsets(sizes)
    block_offsets = sizes_to_offsets(code.blocks_of(sizes))
    checkpoints = read_array(_CHECKPOINT_DTYPE, block_offsets[-1] + 1)
    batch_starts = np.flatnonzero(
        np.diff(block_offsets[:-1] * ids_per_block // _IDS_PER_READ, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, n_docs]):
        bit_offsets = (
            checkpoints[block_offsets[start] : block_offsets[end] + 1]
            - checkpoints[block_offsets[start]]
        )
        ids = code.decode(
            stream.read(bit_offsets[-1] // 8), bit_offsets[:-1], sizes[start:end]
        )
        docs = index[start:end]
        yield {
            "doc_id": pa.array(docs["doc_id"].copy(), mask=docs["is_null"].copy()),
            "start": base_offset + token_offsets[start:end],
            "n_tokens": sizes[start:end],
            "ids": to_binary(
                ids.astype(ID_TYPE, copy=False), sizes_to_offsets(sizes[start:end])
            ),
        }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
