"""Local alignment of word sequences (Smith and Waterman, 1981), vectorized across pairs."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    queries: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score for each row pair, with its start and end in the passage.

    The two inputs must use different padding values. Each cell packs its score and start column
    as ``score * scale + start``, which avoids a traceback. Gaps along a row are computed with a
    cumulative maximum.
    """
    scale = np.int32(passages.shape[1] + 1)
    initial_row = np.arange(scale, dtype=np.int32)
    gap_penalties = GAP * scale * initial_row
    row = best = np.tile(initial_row, (len(passages), 1))
    for words in queries.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * scale, MISMATCH * scale
        )
        cells = np.maximum(row + GAP * scale, initial_row)
        np.maximum(cells[:, 1:], row[:, :-1] + match_scores, out=cells[:, 1:])
        row = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    ends = (best // scale).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], scale)
    return scores, starts, ends


def to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad: int
) -> np.ndarray:
    """Stack slices of ``values`` as matrix rows, right-padded with ``pad``."""
    indices = starts[:, None] + np.arange((ends - starts).max(initial=0))
    return np.where(indices < ends[:, None], values.take(indices, mode="clip"), pad)
