"""Suffix sorting and repeated-window detection within a single bucket.

Suffixes are stored as the rows of a byte matrix whose width is a multiple of eight.
"""

import numpy as np

from meterflow.llm.arrays import sizes_to_offsets, concat_ranges

TOKEN_BYTES = 8


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically (Bentley and Sedgewick, 1997).

    Each range of rows is partitioned three ways around a pivot token, and only the equal partition
    advances to the next token. Instead of recursing, each iteration partitions all unsorted ranges
    at once.
    """
    tokens = rows.view(">u8")
    rng = np.random.default_rng(0)
    order, indices = np.empty(len(rows), np.int64), np.arange(len(rows))
    starts, sizes, depths = np.array([[0], [len(rows)], [0]])
    while len(indices):
        offsets, keys = sizes_to_offsets(sizes)[:-1], tokens[
            indices, np.repeat(depths, sizes)
        ].astype("u8")
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        masks = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal, n_greater = (np.add.reduceat(mask, offsets) for mask in masks)
        indices = np.concatenate([indices[mask] for mask in masks])
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        is_unsorted = (sizes > 1) & (depths < tokens.shape[1])
        in_unsorted_range = np.repeat(is_unsorted, sizes)
        order[concat_ranges(starts[~is_unsorted], sizes[~is_unsorted])] = indices[
            ~in_unsorted_range
        ]
        indices, starts, sizes = (
            indices[in_unsorted_range],
            starts[is_unsorted],
            sizes[is_unsorted],
        )
        depths = depths[is_unsorted]
    return order


def common_prefix_length(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix length in bytes. ``others`` may be a single row."""
    is_mismatch = rows != others
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.where(
        is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        rows.shape[1],
    )


def sort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted row's common prefix length with its predecessor."""
    order = multikey_quicksort(rows)
    lcp = np.zeros(len(rows), np.int32)
    sorted_rows = rows[order]
    lcp[1:] = common_prefix_length(sorted_rows[1:], sorted_rows[:-1])
    return order, lcp


def repeated_window_bounds(
    left_context: np.ndarray,
    suffixes: np.ndarray,
    min_extents: np.ndarray,
    max_extents: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum extent of each suffix's repeated windows, or 0 if it has none.

    A suffix represents the ``length``-byte windows that extend between ``min_extents`` and
    ``max_extents`` bytes into it and take their remaining bytes from ``left_context``. The longest
    common prefix (LCP) with its sorted neighbours prunes most candidates. The rest are repeated if
    two suffixes match far enough both forward and backward.
    """
    min_repeated, max_repeated = np.zeros((2, len(suffixes)), np.int64)
    order, forward_lcp = sort_with_lcp(suffixes)
    limits = np.minimum(
        np.maximum(forward_lcp, np.append(forward_lcp[1:], 0)), max_extents[order]
    )
    ranks = np.flatnonzero(limits >= min_extents[order])
    if len(ranks) < 2:
        return min_repeated, max_repeated
    forward_lcp = np.minimum.reduceat(
        forward_lcp[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1)
    )
    candidates = order[ranks]
    limits = limits[ranks]
    min_extents = min_extents[order[ranks]]
    backward_order, backward_lcp = sort_with_lcp(
        np.ascontiguousarray(left_context[candidates][:, ::-1])
    )
    backward_ranks = np.argsort(backward_order)
    for extent in range(min_extents.min(), limits.max() + 1):
        active = np.flatnonzero((min_extents <= extent) & (extent <= limits))
        backward_group_ids = np.cumsum(backward_lcp < length - extent)[
            backward_ranks[active]
        ]
        group_ids = np.cumsum(forward_lcp < extent)[active] << 32 | backward_group_ids
        group_order = np.argsort(group_ids, kind="stable")
        matches = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        repeated = candidates[
            active[group_order[np.concatenate([matches, matches + 1])]]
        ]
        min_repeated[repeated[min_repeated[repeated] == 0]] = extent
        max_repeated[repeated] = extent
    return min_repeated, max_repeated
