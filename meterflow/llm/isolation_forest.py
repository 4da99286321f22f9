"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Split features are sampled in proportion to their range in the node (Guha et al., 2016), so features
must share a scale. A large deviation then scores higher than a rare but small one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """One tree per row of ``nodes``. Node 1 is the root, and node n has children 2n and 2n + 1.

    Each node stores the bounding box of its points and its path length contribution, ``steps``:
    1 for an internal node, or the expected number of remaining splits for a leaf.
    """

    nodes: np.ndarray
    tree_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, tree_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on a sample of ``tree_size`` points, or on all if there are fewer."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        bbox_fields = [(bound, "f8", (points.shape[1],)) for bound in ("low", "high")]
        node_dtype = [("feature", "i8"), ("split", "f8"), ("steps", "f8"), *bbox_fields]
        forest = cls(
            np.zeros((num_trees, 2 ** (_max_tree_depth(sample_size) + 1)), node_dtype),
            sample_size,
        )
        for tree in forest.nodes:
            _grow_tree(tree, 1, points[rng.permutation(len(points))[:sample_size]], rng)
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less is normal, near 1 is anomalous."""
        if self.tree_size < 2:
            return np.full(len(points), 0.5)
        total = sum(self._path_lengths(tree, points) for tree in self.nodes)
        return 2 ** (-total / len(self.nodes) / _average_path_length(self.tree_size))

    def _path_lengths(self, tree: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length as if it were in the tree's training sample.

        A point outside a node's bounding box would have expanded it and might have been isolated by
        the split. Without this correction, a distant outlier would score no higher than the most
        extreme training point.
        """
        rows = np.arange(len(points))
        node_indices = np.ones(len(points), np.int64)
        lengths = np.zeros(len(points))
        reach_probability = np.ones(len(points))
        extents = (tree["high"] - tree["low"]).sum(axis=1)
        for _ in range(_max_tree_depth(self.tree_size) + 1):
            lengths += reach_probability * tree["steps"][node_indices]
            expanded_ranges = np.maximum(
                tree["high"][node_indices], points
            ) - np.minimum(tree["low"][node_indices], points)
            reach_probability *= extents[node_indices] / np.where(
                extents[node_indices] > 0, expanded_ranges.sum(axis=1), 1
            )
            node_indices = 2 * node_indices + (
                points[rows, tree["feature"][node_indices]]
                > tree["split"][node_indices]
            )
        return lengths


def _grow_tree(
    tree: np.ndarray, node: int, points: np.ndarray, rng: np.random.Generator
) -> None:
    if 2 * node >= len(tree) or (points == points[:1]).all():
        tree["steps"][node] = _average_path_length(len(points))
        return
    low, high = points.min(axis=0), points.max(axis=0)
    cumulative_ranges = np.cumsum(high - low)
    random_offset = cumulative_ranges[-1] * rng.random()
    feature = cumulative_ranges[:-1].searchsorted(random_offset, "right")
    threshold = high[feature] - (cumulative_ranges[feature] - random_offset)
    tree[node] = feature, threshold, 1, low, high
    is_above = points[:, feature] > threshold
    _grow_tree(tree, 2 * node, points[~is_above], rng)
    _grow_tree(tree, 2 * node + 1, points[is_above], rng)


def _max_tree_depth(num_points: int) -> int:
    return max(num_points - 1, 0).bit_length()


def _average_path_length(num_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
