"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

Each context tree node is a byte string encoded as an integer: a leading 1 followed by the bytes,
oldest first. The root is therefore 1, and the context of a node's last byte is ``node >> 8``.
"""

import numpy as np

from meterflow.llm.texts import Texts

MAX_ORDER = 5

_MARKERS = 256 ** np.arange(MAX_ORDER + 2)


def encode_byte_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Encode each byte, with up to ``order`` preceding bytes from the same text, as a node."""
    data = texts.data.astype(np.int64)
    nodes = data | _MARKERS[order + 1]
    for lag in range(1, order + 1):
        nodes[lag:] |= data[:-lag] << 8 * lag
    for position in range(order):
        indices = texts.offsets[:-1][np.diff(texts.offsets) > position] + position
        nodes[indices] = (
            nodes[indices] % _MARKERS[position + 1] + _MARKERS[position + 1]
        )
    return nodes


class ContextTree:
    """Static PPM model of one language, built from counts of byte n-grams and all their substrings.

    A context with n observations of t distinct bytes assigns probability c / (n + t) to a byte seen
    c times, and escapes to the lower-order context with probability t / (n + t). Bytes seen in the
    higher-order context are excluded there. Since the model is never updated, the gain from
    exclusion is precomputed as part of the escape cost.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        order = np.argsort(nodes)
        self._nodes, counts = np.append(1, nodes[order]), np.append(1, counts[order])
        context_indices = self._nodes.searchsorted(self._nodes >> 8)
        backoff_indices = self._nodes.searchsorted(_backoff_nodes(self._nodes))

        def sum_over_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(context_indices[1:], values[1:], len(counts))

        distinct_counts = sum_over_children(np.ones(len(counts)))
        totals = sum_over_children(counts) + distinct_counts
        # The root backs off to the order -1 model, where each of the 256 bytes has a count of 1.
        backoff_totals = np.append(256, totals[backoff_indices[1:]])
        totals_after_exclusion = np.maximum(
            backoff_totals - sum_over_children(counts[backoff_indices]), 1
        )
        inverse_escape_weights = np.ones(len(counts))
        np.divide(
            totals * totals_after_exclusion,
            distinct_counts * backoff_totals,
            out=inverse_escape_weights,
            where=distinct_counts > 0,
        )
        self._escape_bits = np.log2(inverse_escape_weights)
        self._byte_bits = np.log2(np.maximum(totals[context_indices], 1) / counts)

    def code_lengths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each node's last byte, given its context."""
        bits = np.zeros(len(nodes))
        pending = np.arange(len(nodes))
        while len(pending):
            indices, is_known = self._find(nodes)
            is_root = nodes == 1
            bits[pending] += np.where(is_root, 8, is_known * self._byte_bits[indices])
            nodes = nodes[~is_known]
            pending = pending[~is_known]
            indices, is_known = self._find(nodes >> 8)
            bits[pending] += is_known * self._escape_bits[indices]
            nodes = _backoff_nodes(nodes)
        return bits

    def _find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self._nodes.searchsorted(nodes, "right") - 1
        return indices, self._nodes[indices] == nodes


def _backoff_nodes(nodes: np.ndarray) -> np.ndarray:
    """Drop the oldest byte from each node. The root maps to itself."""
    markers = _MARKERS[np.maximum(_MARKERS.searchsorted(nodes, "right") - 2, 0)]
    return nodes & (markers - 1) | markers
