"""Executor-side steps of the suffix sort: select suffixes, bucket them and search each bucket.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the position in it
with the smallest hash, so identical windows select the same anchor, and many consecutive windows
share one. Only suffixes that start at anchors are sorted, each with the text of its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from meterflow.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges
from meterflow.llm.suffix_sort import (
    TOKEN_BYTES,
    common_prefix_length,
    repeated_window_bounds,
)
from meterflow.llm.tasks import Batches, Columns, iter_chunks
from meterflow.llm.texts import Texts

_BYTES_PER_STEP = 2**18
_SUFFIXES_PER_STEP = 2**12
_SUFFIXES_PER_FLUSH = 2**16


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection for ``length``-byte windows that extend at least ``lead`` bytes past the anchor.

    A smaller ``lead`` selects fewer suffixes. If it equals ``length``, every suffix is selected.
    """

    length: int
    lead: int

    @property
    def width(self) -> int:
        return -(-self.length // TOKEN_BYTES) * TOKEN_BYTES

    @property
    def suffix_type(self) -> np.dtype:
        """The suffix record dtype: location, window extents past the anchor, and surrounding text."""
        location_fields = [
            ("doc_id", "i8"),
            ("checksum", "u4"),
            ("anchor", "i4"),
            ("stretch", "i4"),
        ]
        text_fields = [("before", "u1", self.width), ("after", "u1", self.width)]
        return np.dtype(
            [*location_fields, ("shortest", "i2"), ("longest", "i2"), *text_fields]
        )

    def suffixes(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield suffix records in bounded batches, with bytes outside their windows zeroed."""
        width = self.width
        prefix_masks = np.tri(width + 1, width, -1, np.uint8) * 255
        for chunk in iter_chunks(batches, size=_BYTES_PER_STEP):
            texts = Texts.of(chunk)
            views = sliding_window_view(np.pad(texts.data, width), width)
            anchor_table = self._anchors(texts)
            for offset in range(0, anchor_table.shape[1], _SUFFIXES_PER_STEP):
                anchors, min_extents, max_extents = anchor_table[
                    :, offset : offset + _SUFFIXES_PER_STEP
                ]
                text_indices = texts.offsets.searchsorted(anchors, "right") - 1
                rows = np.zeros(len(anchors), self.suffix_type)
                for name in ("doc_id", "checksum"):
                    rows[name] = chunk[name].to_numpy()[text_indices]
                rows["anchor"] = (
                    anchors
                    - texts.offsets[text_indices]
                    + chunk["start"].to_numpy()[text_indices]
                )
                rows["shortest"], rows["longest"] = min_extents, max_extents
                rows["before"] = (
                    views[anchors] & ~prefix_masks[width - self.length + min_extents]
                )
                rows["after"] = views[anchors + width] & prefix_masks[max_extents]
                yield _fold(rows, text_indices)

    def _anchors(self, texts: Texts) -> np.ndarray:
        """Return three rows: the anchors, and how far their first and last windows extend past them."""
        min_hashes = (texts.eights() * GOLDEN_GAMMA >> 32 << 32) | np.arange(
            len(texts.data), dtype=np.uint64
        )
        num_covered = 1
        num_candidates = self.length - self.lead + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        starts = concat_ranges(
            texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - self.length + 1, 0)
        )
        window_anchors = min_hashes.astype(np.int32)[starts]
        run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
        anchors = window_anchors[run_bounds[:-1]]
        ends = starts + self.length
        return np.stack(
            [
                anchors,
                ends[run_bounds[:-1]] - anchors,
                ends[run_bounds[1:] - 1] - anchors,
            ]
        )


@dataclass(frozen=True)
class Buckets:
    """Range partitions bounded by sorted ``splitters``, each hashed into ``lanes`` buckets."""

    anchoring: Anchoring
    splitters: np.ndarray
    lanes: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def deal(self, batches: Batches) -> Iterator[Columns]:
        """Partition the suffixes of the input texts into compressed blocks, each for one bucket."""
        buffer = np.empty(
            (_SUFFIXES_PER_FLUSH, self.anchoring.suffix_type.itemsize), np.uint8
        )
        bucket_ids = np.empty(len(buffer), np.int64)
        num_buffered = 0
        for rows in self.anchoring.suffixes(batches):
            if num_buffered + len(rows) > len(buffer):
                yield _serialize_blocks(buffer, bucket_ids[:num_buffered])
                num_buffered = 0
            buffer[num_buffered : num_buffered + len(rows)] = rows.view(
                np.uint8
            ).reshape(len(rows), -1)
            bucket_ids[num_buffered : num_buffered + len(rows)] = self._bucket_of(rows)
            num_buffered += len(rows)
        if num_buffered:
            yield _serialize_blocks(buffer, bucket_ids[:num_buffered])

    def search(self, blocks: pa.RecordBatch) -> Columns:
        """Return one bucket's repeated spans, followed by the texts that need a cross-bucket check."""
        rows = self._unpack(blocks)
        length = self.anchoring.length
        min_extents = rows["shortest"].astype(np.int64)
        max_extents = rows["longest"].astype(np.int64)
        lower_bounds, upper_bounds = repeated_window_bounds(
            rows["before"], rows["after"], min_extents, max_extents, length
        )
        is_collapsed = rows["stretch"] > 0
        lower_bounds = np.where(is_collapsed, min_extents, lower_bounds)
        upper_bounds = np.where(
            is_collapsed, max_extents + rows["stretch"], upper_bounds
        )
        repeat_indices = np.flatnonzero(upper_bounds)
        boundary_texts = self._at_boundaries(
            rows, blocks["bucket"][0].as_py() // self.lanes
        )
        boundary_indices = np.fromiter(boundary_texts.values(), np.int64)
        output_indices = np.append(repeat_indices, boundary_indices)
        extents = np.append(lower_bounds[repeat_indices], min_extents[boundary_indices])
        sizes = np.append(
            (upper_bounds - lower_bounds + length)[repeat_indices],
            np.fromiter(map(len, boundary_texts), int),
        )
        starts = rows["anchor"][output_indices] + extents - length
        return {
            "doc_id": rows["doc_id"][output_indices],
            "checksum": rows["checksum"][output_indices],
            "start": starts,
            "end": starts + sizes,
            "text": [None] * len(repeat_indices) + list(boundary_texts),
        }

    def _bucket_of(self, rows: np.ndarray) -> np.ndarray:
        """Return bucket ids, spreading suffixes that equal a splitter across all adjoining buckets."""
        string_dtype = f"S{self.anchoring.width}"
        keys = rows["after"].view(string_dtype)[:, 0]
        splitters = self.splitters.view(string_dtype)[:, 0]
        low = splitters.searchsorted(keys, "left")
        high = splitters.searchsorted(keys, "right")
        location_hashes = mix64(
            mix64(rows["doc_id"].view(np.uint64)) + rows["anchor"].astype(np.uint64)
        )
        prefix_tokens = rows["after"].view(np.uint64)[
            :, : self.anchoring.lead // TOKEN_BYTES
        ]
        bucket_hashes = (
            np.where(high > low, location_hashes, mix64(prefix_tokens.sum(axis=1))) >> 1
        ).view(np.int64)
        return low * self.lanes + bucket_hashes % ((high - low + 1) * self.lanes)

    def _unpack(self, blocks: pa.RecordBatch) -> np.ndarray:
        suffix_type = self.anchoring.suffix_type
        offsets = suffix_type.itemsize * sizes_to_offsets(blocks["count"].to_numpy())
        raw = np.empty(offsets[-1], np.uint8)
        for block, start, end in zip(blocks["block"], offsets, offsets[1:]):
            raw[start:end] = pa.decompress(block.as_buffer(), end - start, "zstd")
        return raw.view(suffix_type)

    def _at_boundaries(self, rows: np.ndarray, range_index: int) -> dict[bytes, int]:
        """Map the text of windows that may have duplicates across a splitter to its row index.

        These windows end within the common prefix of their suffix and the splitter. Identical texts
        are already known to be repeats, so only one copy needs to be checked against other buckets.
        """
        prefix_lengths = np.zeros(len(rows), np.int64)
        for splitter in self.splitters[max(range_index - 1, 0) : range_index + 1]:
            prefix_lengths = np.maximum(
                prefix_lengths, common_prefix_length(rows["after"], splitter)
            )
        ends = np.minimum(prefix_lengths, rows["longest"])
        starts = self.anchoring.width - self.anchoring.length + rows["shortest"]
        before, after = rows["before"], rows["after"]
        return {
            before[row, starts[row] :].tobytes()
            + after[row, : ends[row]].tobytes(): row
            for row in np.flatnonzero(ends >= rows["shortest"])
        }


def _serialize_blocks(buffer: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    codec = pa.Codec("zstd", 3)
    buckets, counts = np.unique(bucket_ids, return_counts=True)
    indices_by_bucket = np.split(
        np.argsort(bucket_ids, kind="stable"), sizes_to_offsets(counts)[1:-1]
    )
    blocks = [
        codec.compress(buffer[indices], asbytes=True) for indices in indices_by_bucket
    ]
    return {"bucket": buckets, "count": counts, "block": blocks}


def _fold(rows: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Collapse each run of identical suffixes, as produced by periodic text, into its first row.

    ``stretch`` is set to the distance to the run's last anchor. All text in the run is repeated.
    """
    duplicate_indices = 1 + np.flatnonzero(np.diff(text_indices) == 0)
    for name in ("shortest", "longest", "after", "before"):
        values = rows[name].reshape(len(rows), -1)
        duplicate_indices = duplicate_indices[
            (values[duplicate_indices] == values[duplicate_indices - 1]).all(axis=1)
        ]
    if not len(duplicate_indices):
        return rows
    run_starts = np.delete(np.arange(len(rows)), duplicate_indices)
    collapsed = rows[run_starts]
    collapsed["stretch"] = (
        rows["anchor"][np.append(run_starts[1:], len(rows)) - 1] - collapsed["anchor"]
    )
    return collapsed
