"""Decision trees stored as flat arrays, for vectorized traversal of a batch of flows within a task."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowlens.functions.batches import pack, to_matrix, unpack
from flowlens.functions.gini import take_unchecked

# Number of (tree, flow) traversals per batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 15
_STEPS_BETWEEN_CHECKS = 2
# Splits expected to receive more than this many flows of a batch route them all at once with a bitmap.
_HIGH_TRAFFIC_MIN_FLOWS = 300
_BITMAP_MIN_FLOWS = 2000
_BITMAPS_KEPT = 2048
_CACHE_BLOCK_FLOWS = 500


class LeafRanges(NamedTuple):
    """One entry per leaf and path feature. Reaching the leaf requires ``lower < value <= upper``."""

    leaf: np.ndarray
    feature: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    passing_share: np.ndarray
    splits: np.ndarray


class _SplitBitmaps:
    """Bitmaps of the flows in a batch that go right at a split, cached because splits often repeat in a forest."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._above: dict[tuple[int, float], np.ndarray] = {}

    def going_right(self, feature: int, threshold: float) -> np.ndarray:
        if (feature, threshold) not in self._above:
            if len(self._above) == _BITMAPS_KEPT:
                self._above.clear()
            self._above[feature, threshold] = np.packbits(
                self._by_feature[feature] > threshold
            )
        return self._above[feature, threshold]

    @cached_property
    def _by_feature(self) -> np.ndarray:
        transposed = np.empty(self.values.T.shape)
        for offset in range(0, len(self.values), _CACHE_BLOCK_FLOWS):
            transposed[:, offset : offset + _CACHE_BLOCK_FLOWS] = self.values[
                offset : offset + _CACHE_BLOCK_FLOWS
            ].T
        return transposed


class Trees:
    """A set of complete trees from one forest, built from their rows in the node table.

    The output of node ``n`` is ``outputs[output_no[n]]``. Most leaves are pure and share their class's row of
    ``outputs``, and internal nodes share a row of zeros, so a node takes about 50 bytes regardless of class count.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.tree_no, self.node_no, left_no, right_no, feature_no = (
            nodes[name].to_numpy()
            for name in ("tree_no", "node_no", "left_no", "right_no", "feature_no")
        )
        self.is_leaf = left_no == -1
        self.roots = np.flatnonzero(self.node_no == 0)
        self.feature = np.maximum(feature_no, 0).astype(np.int64)
        self.threshold = nodes["threshold"].to_numpy()
        counts = to_matrix(nodes["class_counts"])
        self.cover = counts.sum(axis=1)

        self.classes = counts.shape[1]
        impure_leaves = np.flatnonzero(
            self.is_leaf & (np.count_nonzero(counts, axis=1) > 1)
        )
        shared_outputs = np.eye(self.classes + 1, self.classes)
        self.outputs = np.vstack(
            [shared_outputs, counts[impure_leaves] / self.cover[impure_leaves, None]]
        )
        self.output_no = np.where(
            self.is_leaf, counts.argmax(axis=1), self.classes
        ).astype(np.int32)
        self.output_no[impure_leaves] = len(shared_outputs) + np.arange(
            len(impure_leaves)
        )

        # Children are indices into these arrays. Leaves point to themselves, so extra traversal steps are no-ops.
        tree_offset = self.tree_no.astype(np.int64) << 32
        child_keys = tree_offset[:, None] + np.column_stack([left_no, right_no])
        self.children = np.searchsorted(tree_offset + self.node_no, child_keys)
        self.children[self.is_leaf] = np.flatnonzero(self.is_leaf)[:, None]

    def packed(self) -> bytes:
        """Serialize newly built trees to a few bytes per node. Indices are delta-encoded to compress well."""
        child_offsets = (self.children - np.arange(len(self.cover))[:, None]).astype(
            np.int32
        )
        return pack(
            (
                vars(self)
                | {
                    "children": child_offsets,
                    "node_no": np.diff(self.node_no, prepend=0),
                }
            ).items()
        )

    @classmethod
    def unpacked(cls, packed: bytes) -> "Trees":
        trees = cls.__new__(cls)
        vars(trees).update(unpack(packed))
        trees.children = trees.children + np.arange(len(trees.cover))[:, None]
        trees.node_no = trees.node_no.cumsum(dtype=np.int32)
        return trees

    @cached_property
    def shares(self) -> np.ndarray:
        """Class probabilities for every node. Internal nodes are aggregated bottom-up from their leaves."""
        probabilities = self.outputs[self.output_no]
        levels = []
        nodes = self.roots
        while len(splits := nodes[~self.is_leaf[nodes]]):
            levels.append(splits)
            nodes = self.children[splits].ravel()
        for splits in reversed(levels):
            children = self.children[splits]
            probabilities[splits] = (
                probabilities[children] * self.cover[children, None]
            ).sum(axis=1) / self.cover[splits, None]
        return probabilities

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return leaf class probabilities summed over trees, with shape (flows, classes)."""
        return forest_votes([self], values)

    def add_votes(self, total: np.ndarray, bitmaps: _SplitBitmaps) -> None:
        """Add :meth:`votes` to ``total``. A flow that reaches only pure leaves of one class needs a single addition."""
        tree_outputs = self._output_numbers(bitmaps)
        first_output = next(tree_outputs)
        is_unanimous = first_output < self.classes
        mixed_rows = np.flatnonzero(first_output >= self.classes)
        sums = np.empty(total.shape)
        sums[: len(mixed_rows)] = self.outputs.take(first_output[mixed_rows], axis=0)
        # Floating-point addition is order-dependent, so accumulate votes in tree order.
        for num_previous, output_idx in enumerate(tree_outputs, 1):
            newly_mixed = np.flatnonzero(is_unanimous & (output_idx != first_output))
            sums[len(mixed_rows) : len(mixed_rows) + len(newly_mixed)] = (
                num_previous * self.outputs.take(first_output[newly_mixed], axis=0)
            )
            is_unanimous[newly_mixed], mixed_rows = False, np.concatenate(
                [mixed_rows, newly_mixed]
            )
            sums[: len(mixed_rows)] += self.outputs.take(
                take_unchecked(output_idx, mixed_rows), axis=0
            )
        total[mixed_rows] += sums[: len(mixed_rows)]
        unanimous_rows = np.flatnonzero(is_unanimous)
        total.ravel()[
            unanimous_rows * self.classes + take_unchecked(first_output, unanimous_rows)
        ] += len(self.roots)

    def cut_votes(
        self,
        values: np.ndarray,
        tree_limits: Sequence[int],
        depth_limits: Sequence[int],
    ) -> np.ndarray:
        """Compute votes per depth limit, tree limit and class in one traversal. ``depth_limits`` must be ascending."""
        total = np.zeros(
            (len(values), len(depth_limits), len(tree_limits), self.classes)
        )
        tree_mask = (self.tree_no[self.roots] < np.array(tree_limits)[:, None]).astype(
            float
        )
        for rows, nodes in self._blocks(len(values)):
            for depth_idx, steps in enumerate(np.diff(depth_limits, prepend=0)):
                nodes = self._descend(values[rows], nodes, steps)
                votes = np.tensordot(tree_mask, self.shares.take(nodes, axis=0), axes=1)
                total[rows, depth_idx] = votes.swapaxes(0, 1)
        return total.reshape(len(values), -1)

    def leaf_numbers(self, values: np.ndarray, num_trees: int) -> np.ndarray:
        """Return the leaf's ``node_no`` per flow and tree of the forest, or 0 for trees in other shards."""
        leaf_ids = np.zeros((len(values), num_trees))
        for rows, start in self._blocks(len(values)):
            leaves = self._descend(values[rows], start)
            leaf_ids[rows, self.tree_no[self.roots]] = self.node_no[leaves].T
        return leaf_ids

    def disturbed_trees(
        self, values: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Count, per flow and feature, the trees in which the replacement value leads to a different leaf."""
        ranges = self.leaf_ranges
        counts = np.zeros(values.shape)
        leaves_by_tree = np.hstack(
            [
                self._descend(values[rows], start)
                for rows, start in self._blocks(len(values))
            ]
        )
        for feature in np.unique(ranges.feature):
            lower, upper = np.full(len(self.cover), -np.inf), np.full(
                len(self.cover), np.inf
            )
            mask, replacement = (
                ranges.feature == feature,
                replacements[:, feature].copy(),
            )
            lower[ranges.leaf[mask]], upper[ranges.leaf[mask]] = (
                ranges.lower[mask],
                ranges.upper[mask],
            )
            counts[:, feature] = sum(
                (replacement <= lower[leaves]) | (replacement > upper[leaves])
                for leaves in leaves_by_tree
            )
        return counts

    @cached_property
    def leaf_ranges(self) -> LeafRanges:
        """The decision path of every leaf, with repeated splits on a feature merged into one range."""
        internal_nodes = np.flatnonzero(~self.is_leaf)
        parent = np.full(len(self.cover), -1)
        parent[self.children[internal_nodes]] = internal_nodes[:, None]

        leaves = np.flatnonzero(self.is_leaf & (parent >= 0))
        ancestor_pairs = [np.stack([leaves, leaves])]
        while ancestor_pairs[-1].size:
            leaf, node = ancestor_pairs[-1]
            ancestor_pairs.append(
                np.stack([leaf, parent[node]])[:, parent[parent[node]] >= 0]
            )
        leaf, node = np.concatenate(ancestor_pairs, axis=1)

        group_key = leaf * (self.feature.max() + 1) + self.feature[parent[node]]
        order = np.argsort(group_key)
        leaf, node, split_node = leaf[order], node[order], parent[node[order]]
        group_starts = np.flatnonzero(np.diff(group_key[order], prepend=-1))
        is_left_child = self.children[split_node, 0] == node
        return LeafRanges(
            leaf=leaf[group_starts],
            feature=self.feature[split_node[group_starts]],
            lower=np.maximum.reduceat(
                np.where(is_left_child, -np.inf, self.threshold[split_node]),
                group_starts,
            ),
            upper=np.minimum.reduceat(
                np.where(is_left_child, self.threshold[split_node], np.inf),
                group_starts,
            ),
            passing_share=np.multiply.reduceat(
                self.cover[node] / self.cover[split_node], group_starts
            ),
            splits=np.diff(group_starts, append=len(node)),
        )

    def _blocks(self, flows: int):
        """Yield slices of the flows, each with a (trees, flows) matrix of root nodes to start from."""
        block_size = max(1, _TRAVERSAL_BATCH_SIZE // len(self.roots))
        for offset in range(0, flows, block_size):
            count = min(block_size, flows - offset)
            yield slice(offset, offset + count), np.repeat(
                self.roots[:, None], count, axis=1
            )

    def _output_numbers(self, bitmaps: _SplitBitmaps) -> Iterator[np.ndarray]:
        """Yield, for each tree, the ``output_no`` of the leaf that each flow reaches."""
        trees_per_batch = 1 + _TRAVERSAL_BATCH_SIZE // (len(bitmaps.values) + 1)
        for offset in range(0, len(self.roots), trees_per_batch):
            start = np.array(
                [
                    self._past_busy_splits(root, bitmaps)
                    for root in self.roots[offset : offset + trees_per_batch]
                ]
            )
            yield from take_unchecked(
                self.output_no, self._descend(bitmaps.values, start)
            )

    def _past_busy_splits(self, root: int, bitmaps: _SplitBitmaps) -> np.ndarray:
        """Route each flow with bitmaps to its first leaf or low-traffic node, estimating traffic from cover."""
        flows = len(bitmaps.values)
        if flows < _BITMAP_MIN_FLOWS:
            return np.full(flows, root)
        tree_slice = slice(root, self.tree_no.searchsorted(self.tree_no[root], "right"))
        hot_nodes = root + np.flatnonzero(
            (
                self.cover[tree_slice]
                > self.cover[root] * _HIGH_TRAFFIC_MIN_FLOWS / flows
            )
            & ~self.is_leaf[tree_slice]
        )
        columns = (
            column[hot_nodes].tolist()
            for column in (self.feature, self.threshold, self.children)
        )
        splits = dict(zip(hot_nodes.tolist(), zip(*columns)))
        exit_nodes = []

        # Exit nodes are numbered left to right in Gray code, so a split flips one bit for all flows to its right.
        all_flows = np.packbits(np.ones(flows, bool))
        bit_planes = {
            1 << power: np.zeros_like(all_flows)
            for power in range(len(hot_nodes).bit_length())
        }
        # Each entry is (node, flows exiting in its subtree or further right, flows exiting strictly further right).
        stack = [(root, all_flows, np.zeros_like(all_flows))]
        while stack:
            node, at_or_right, strictly_right = stack.pop()
            if exit_nodes:
                bit_planes[len(exit_nodes) & -len(exit_nodes)] ^= at_or_right
            while node in splits:
                feature, threshold, (node, right_child) = splits[node]
                not_left = at_or_right & bitmaps.going_right(feature, threshold)
                not_left |= strictly_right
                stack.append((right_child, not_left, strictly_right))
                strictly_right = not_left
            exit_nodes.append(node)

        gray_codes = np.zeros(flows, np.min_scalar_type(len(hot_nodes)))
        exit_idx = np.arange(len(exit_nodes))
        for bit_plane in reversed(bit_planes.values()):
            gray_codes += gray_codes
            gray_codes += np.unpackbits(bit_plane, count=flows)
        node_by_code = np.empty(1 << len(bit_planes), int)
        node_by_code[exit_idx ^ exit_idx >> 1] = exit_nodes
        return take_unchecked(node_by_code, gray_codes)

    def _descend(
        self, values: np.ndarray, start: np.ndarray, steps: float = np.inf
    ) -> np.ndarray:
        """Advance a (trees, flows) matrix of nodes by at most ``steps`` levels."""
        result = start.flatten()
        flat_values = values.ravel()
        children = self.children.ravel()
        active = np.flatnonzero(~self.is_leaf.take(result))
        node = take_unchecked(result, active)
        row_start = (active - active // len(values) * len(values)) * values.shape[1]
        while steps > 0 and active.size:
            for _ in range(int(min(steps, _STEPS_BETWEEN_CHECKS))):
                goes_right = flat_values.take(
                    row_start + take_unchecked(self.feature, node)
                ) > take_unchecked(self.threshold, node)
                node = children.take(node + node + goes_right)
            steps -= _STEPS_BETWEEN_CHECKS
            result[active] = node
            remaining = np.flatnonzero(~self.is_leaf.take(node))
            node = take_unchecked(node, remaining)
            active = take_unchecked(active, remaining)
            row_start = take_unchecked(row_start, remaining)
        return result.reshape(start.shape)


def forest_votes(shards: Iterable[Trees], values: np.ndarray) -> np.ndarray:
    """Sum :meth:`Trees.votes` over the shards of a forest, reusing one bitmap cache across shards."""
    total, bitmaps = None, _SplitBitmaps(values)
    for trees in shards:
        total = np.zeros((len(values), trees.classes)) if total is None else total
        trees.add_votes(total, bitmaps)
    return total
