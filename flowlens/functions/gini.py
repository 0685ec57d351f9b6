"""Histogram-based Gini split finding for the rows within a single task.

A node is identified by its *path*: 1 for the root, ``2p`` and ``2p + 1`` for the children of ``p``. Its
candidate features depend only on the seed, tree and path, so it gets the same split in any task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

NUM_BINS = 32
# Gains below this threshold are floating-point error.
_MIN_GAIN = 1e-14
# Minimum node weight that justifies per-node NumPy calls. Smaller nodes are batched by level.
_COUNTED_ALONE = 2000
# Small enough for a batch's histograms to fit in the CPU cache.
_NODE_BATCH_SIZE = 24
_CUMULATIVE_BIN_MATRIX = np.triu(np.ones((NUM_BINS, NUM_BINS)))


class Nodes(NamedTuple):
    """Nodes of one tree. Rows whose ``feature`` bin exceeds ``cut`` go right; leaves have feature -1."""

    path: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    counts: np.ndarray

    @classmethod
    def leaves(cls, path: np.ndarray, counts: np.ndarray) -> "Nodes":
        return cls(
            path,
            np.full(len(path), -1),
            np.zeros(len(path), np.uint8),
            np.zeros(len(path)),
            counts,
        )

    @classmethod
    def joined(cls, parts: Sequence[Sequence[np.ndarray]]) -> "Nodes":
        """Concatenate nodes, then sort and deduplicate by path, keeping the first occurrence."""
        columns = list(map(np.concatenate, zip(*parts)))
        _, first_idx = np.unique(columns[0], return_index=True)
        return cls(*(column[first_idx] for column in columns))


@dataclass(frozen=True)
class SplitConfig:
    """Node splitting parameters for a forest. ``min_leaf`` is the minimum leaf weight."""

    seed: int
    features: int
    classes: int
    max_depth: int
    min_leaf: float

    def tried(self, tree: int, path: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(features))`` candidate features for each node."""
        keys = _generate_feature_keys(self.seed, tree, self.features)
        hashes = keys + path.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : math.ceil(math.sqrt(self.features))]

    def may_split(self, nodes: Nodes) -> np.ndarray:
        return (nodes.path < 1 << self.max_depth) & (
            np.count_nonzero(nodes.counts, axis=1) > 1
        )

    def split(
        self,
        path: np.ndarray,
        candidates: np.ndarray,
        class_mask: np.ndarray,
        histogram: np.ndarray,
    ) -> tuple[Nodes, Nodes]:
        """Return the nodes with their best splits, where the gain is positive, and their children as leaves.

        ``class_mask`` flags the classes present in each node. ``histogram`` holds weights indexed by
        flagged (node, class) pair, candidate feature and bin.
        """
        node_idx, gt = np.nonzero(class_mask)
        offsets = np.searchsorted(node_idx, np.arange(len(path) + 1))
        best_cut = np.empty(len(path), int)
        gain = np.empty(len(path))
        side_weights = np.empty((len(node_idx), 2))
        for i in range(0, len(path), _NODE_BATCH_SIZE):
            batch = slice(i, i + _NODE_BATCH_SIZE)
            bounds = offsets[i : i + _NODE_BATCH_SIZE + 1]
            pairs = slice(bounds[0], bounds[-1])
            best_cut[batch], gain[batch], side_weights[pairs] = self._best_cuts(
                node_idx[pairs] - i, histogram[pairs]
            )

        child_counts = np.zeros((len(path), 2, self.classes))
        child_counts[node_idx, :, gt] = side_weights
        has_gain = gain > _MIN_GAIN
        feature = np.where(
            has_gain, candidates[np.arange(len(path)), best_cut // NUM_BINS], -1
        )
        nodes = Nodes(
            path,
            feature,
            (best_cut % NUM_BINS).astype(np.uint8),
            gain * has_gain,
            child_counts.sum(axis=1),
        )
        child_paths = (2 * path[has_gain, None] + np.arange(2)).ravel()
        return nodes, Nodes.leaves(
            child_paths, child_counts[has_gain].reshape(-1, self.classes)
        )

    def _best_cuts(
        self, node_idx: np.ndarray, histogram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best cut and gain, and the left and right weights per (node, class) pair."""
        # Weights are integers, so summing them with matrix products is exact.
        node_indicator = (np.arange(node_idx[-1] + 1)[:, None] == node_idx).astype(
            float
        )
        left = (histogram.reshape(-1, NUM_BINS) @ _CUMULATIVE_BIN_MATRIX).reshape(
            len(node_idx), -1
        )
        right = left[:, -1:] - left
        left_total = node_indicator @ left
        right_total = left_total[:, -1:] - left_total
        purity = node_indicator @ (left * left) / np.maximum(left_total, 1)
        purity += node_indicator @ (right * right) / np.maximum(right_total, 1)
        gains = (purity - purity[:, -1:]) / left_total[:, -1:]
        np.putmask(
            gains, np.minimum(left_total, right_total) < max(1, self.min_leaf), 0
        )
        best_cut = gains.argmax(axis=1)
        best_idx = np.arange(len(node_idx)), best_cut[node_idx]
        return (
            best_cut,
            gains[np.arange(len(best_cut)), best_cut],
            np.column_stack([left[best_idx], right[best_idx]]),
        )

    def finish(
        self,
        tree: int,
        start: np.ndarray,
        gt: np.ndarray,
        weight: np.ndarray,
        bins: np.ndarray,
    ) -> Nodes:
        """Grow subtrees down to their leaves, given all of their rows.

        ``start`` holds the path of each row's subtree root. ``bins`` has shape (features, rows).
        """
        order = np.argsort(start, kind="stable")
        node_rows = np.split(
            order, np.flatnonzero(np.diff(take_unchecked(start, order)) > 0) + 1
        )
        counts = np.array(
            [
                np.bincount(
                    take_unchecked(gt, rows), take_unchecked(weight, rows), self.classes
                )
                for rows in node_rows
            ]
        )
        level, parts, small_node_rows = (
            Nodes.leaves(start[[rows[0] for rows in node_rows]], counts),
            [],
            {},
        )
        while True:
            splittable, is_large = (
                self.may_split(level),
                level.counts.sum(axis=1) >= _COUNTED_ALONE,
            )
            small_node_rows |= {
                level.path[i]: node_rows[i]
                for i in np.flatnonzero(splittable & ~is_large)
            }
            large_idx = np.flatnonzero(splittable & is_large)
            if not len(large_idx):
                break
            path, class_mask, node_rows = (
                level.path[large_idx],
                level.counts[large_idx] > 0,
                [node_rows[i] for i in large_idx],
            )
            candidates = self.tried(tree, path)
            values = [
                gather_bins(bins, features, rows)
                for features, rows in zip(candidates.tolist(), node_rows)
            ]
            histogram = [
                self.histogram(
                    node_bins, take_unchecked(gt, rows), take_unchecked(weight, rows)
                )[classes]
                for node_bins, rows, classes in zip(values, node_rows, class_mask)
            ]
            nodes, children = self.split(
                path, candidates, class_mask, np.concatenate(histogram)
            )
            parts += [nodes, level]

            candidate_idx = (candidates == nodes.feature[:, None]).argmax(axis=1)
            child_rows = []
            for i in np.flatnonzero(nodes.feature >= 0).tolist():
                goes_right = values[i][candidate_idx[i]] > nodes.cut[i]
                child_rows += [
                    take_unchecked(node_rows[i], mask.nonzero()[0])
                    for mask in (~goes_right, goes_right)
                ]
            level, node_rows = children, child_rows
        if small_node_rows:
            parts = self._finish_light(tree, small_node_rows, gt, weight, bins) + parts
        return Nodes.joined([*parts, level])

    def histogram(
        self, values: np.ndarray, gt: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sum one node's weights by class, candidate feature and bin. ``values`` has shape (candidates, rows)."""
        # Most rows in a node belong to one class, and are faster to count without the class dimension.
        majority_class = int(np.bincount(gt[:: len(gt) // 100 + 1]).argmax())
        minority_rows = (gt != majority_class).nonzero()[0]
        weight = weight.astype(float)
        if len(minority_rows) > self.classes * NUM_BINS * NUM_BINS // 4:
            return _build_histograms_pairwise(values, weight, gt, self.classes)
        class_stride = len(values) * NUM_BINS
        flat_idx = (
            take_unchecked(values, minority_rows)
            + take_unchecked(gt, minority_rows).astype(np.intp) * class_stride
        )
        flat_idx += np.arange(0, class_stride, NUM_BINS)[:, None]
        sums = np.bincount(
            flat_idx.T.ravel(),
            take_unchecked(weight, minority_rows).repeat(len(values)),
            self.classes * class_stride,
        )
        sums = sums.astype(float, copy=False).reshape(self.classes, -1, NUM_BINS)
        weight[minority_rows] = 0
        sums[majority_class] = _build_histograms_pairwise(values, weight)[0]
        return sums

    def _finish_light(
        self,
        tree: int,
        rows_by_path: dict[int, np.ndarray],
        gt: np.ndarray,
        weight: np.ndarray,
        bins: np.ndarray,
    ) -> list[Nodes]:
        """Grow small subtrees together, level by level. If a node is returned twice, the first entry takes precedence."""
        path = np.array(list(rows_by_path))
        rows = np.concatenate(list(rows_by_path.values()))
        weight = take_unchecked(weight, rows).astype(float)
        row_key = np.repeat(
            np.arange(len(path)) * self.classes, list(map(len, rows_by_path.values()))
        ) + take_unchecked(gt, rows)
        level = Nodes.leaves(
            path,
            np.bincount(row_key, weight, len(path) * self.classes).reshape(
                len(path), -1
            ),
        )
        # `key_to_cell[row_key]` is a row's flat (node, class) index, or negative once it has reached a leaf.
        key_to_cell = np.arange(level.counts.size)
        parts = []
        while (splittable := self.may_split(level)).any():
            class_mask = (level.counts > 0) & splittable[:, None]
            cell_to_pair = np.where(class_mask.ravel(), class_mask.cumsum() - 1, -1)
            pair_idx = take_unchecked(
                np.where(key_to_cell < 0, -1, cell_to_pair[key_to_cell]), row_key
            )
            if pair_idx.min() < 0:
                active = np.flatnonzero(pair_idx >= 0)
                pair_idx = take_unchecked(pair_idx, active)
                rows = take_unchecked(rows, active)
                weight = take_unchecked(weight, active)

            node_idx, label = np.nonzero(class_mask[splittable])
            candidates = self.tried(tree, level.path[splittable])
            bin_offset = pair_idx * NUM_BINS
            histogram = np.empty((len(node_idx), candidates.shape[1], NUM_BINS))
            for candidate_idx, feature in enumerate(candidates[node_idx].T):
                flat_idx = bin_offset + _gather_row_bins(bins, feature, pair_idx, rows)
                histogram[:, candidate_idx] = np.bincount(
                    flat_idx, weight, len(node_idx) * NUM_BINS
                ).reshape(-1, NUM_BINS)
            nodes, children = self.split(
                level.path[splittable], candidates, class_mask[splittable], histogram
            )
            parts += [nodes, level]

            feature = nodes.feature[node_idx]
            left_child = 2 * np.cumsum(nodes.feature >= 0)[node_idx] - 2
            child_cells = (left_child[:, None] + np.arange(2)) * self.classes + label[
                :, None
            ]
            key_to_cell = np.where(feature[:, None] < 0, -1, child_cells).ravel()
            row_key = pair_idx + pair_idx
            row_key += _gather_row_bins(
                bins, np.maximum(feature, 0), pair_idx, rows
            ) > take_unchecked(nodes.cut[node_idx], pair_idx)
            level = children
        return [*parts, level]


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without bounds checking, which halves the time. Indices must be valid."""
    return values.take(indices, axis=-1, mode="wrap")


def gather_bins(
    bins: np.ndarray, features: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """Select the given features and rows from a matrix of shape (features, rows)."""
    values = np.empty((len(features), len(rows)), np.uint8)
    for feature, out in zip(features, values):
        bins[feature].take(rows, out=out, mode="wrap")
    return values


def _build_histograms_pairwise(
    values: np.ndarray,
    weight: np.ndarray,
    gt: np.ndarray | None = None,
    classes: int = 1,
) -> np.ndarray:
    """Sum weights by class, feature and bin, marginalizing joint histograms to count two features per pass."""
    num_pairs = (len(values) + 1) // 2
    num_cells = classes * NUM_BINS * NUM_BINS
    pairs = np.multiply(
        values[:num_pairs], NUM_BINS, dtype=np.min_scalar_type(num_cells)
    )
    pairs += values[-num_pairs:]
    if gt is not None:
        pairs += gt.astype(pairs.dtype) * (NUM_BINS * NUM_BINS)
    joint = np.array([np.bincount(pair, weight, num_cells) for pair in pairs]).reshape(
        num_pairs, classes, NUM_BINS, NUM_BINS
    )
    sums = np.empty((len(values), classes, NUM_BINS))
    ones = _CUMULATIVE_BIN_MATRIX[0]
    sums[:num_pairs], sums[-num_pairs:] = joint @ ones, ones @ joint
    return sums.swapaxes(0, 1)


@lru_cache
def _generate_feature_keys(seed: int, tree: int, features: int) -> np.ndarray:
    return np.random.SeedSequence([seed, tree]).generate_state(features, np.uint64)


def _gather_row_bins(
    bins: np.ndarray, feature: np.ndarray, pair_idx: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's bin for the feature assigned to its (node, class) pair."""
    flat_idx = take_unchecked(feature * bins.shape[1], pair_idx)
    flat_idx += rows
    return take_unchecked(bins.ravel(), flat_idx)
