"""Exact path-dependent Shapley values for one batch of flows.

At a split on a known feature the flow follows its own branch; on an unknown feature it follows both,
weighted by training cover. For a leaf with output ``v``, let ``z[j]`` be the fraction of training weight
that passes the splits on feature ``j`` of its path, and ``o[j]`` be 1 if the flow passes them, else 0.
The leaf's contribution to feature ``i`` is::

    v * (o[i] - z[i]) * integral over t in [0, 1] of product over j != i of (z[j] + (o[j] - z[j]) t)

With ``d`` features on the path the integrand is a polynomial of degree ``d - 1``, so
Gauss-Legendre quadrature on ``ceil(d / 2)`` points is exact. In log space the product is linear
in ``o``, so many leaves and flows can be evaluated with matrix products. Since ``o`` has only
``2 ** d`` possible values, large batches precompute them all in a lookup table.
"""

from functools import cache

import numpy as np

from flowlens.functions.trees import Trees

_LEAF_BATCH_SIZE = 2048
_LOOKUP_TABLE_THRESHOLD = 5000
# Number of (leaf, feature, flow) cells per batch, sized to fit in the CPU cache.
_MAX_CELLS_PER_BATCH = 1 << 15


def shapley_sums(trees: Trees, values: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return Shapley values for each flow's class, summed over trees, with shape (flows, features)."""
    sums = np.zeros(values.shape)
    path_width = np.bincount(trees.leaf_ranges.leaf, minlength=len(trees.cover))
    path_start = np.cumsum(path_width) - path_width
    quadrature = cache(np.polynomial.legendre.leggauss)
    for class_id in np.intersect1d(class_ids, np.arange(trees.classes)):
        rows = np.flatnonzero(class_ids == class_id)
        values_by_feature = np.ascontiguousarray(values[rows].T)
        total = np.zeros(values_by_feature.shape)
        # Most leaves have zero output for a given class, so skip them.
        output = trees.outputs[trees.output_no, int(class_id)]
        nonzero_leaves = np.flatnonzero((path_width > 0) & (output > 0))
        for width in np.unique(path_width[nonzero_leaves]).tolist():
            same_width_leaves = nonzero_leaves[path_width[nonzero_leaves] == width]
            for leaves in np.array_split(
                same_width_leaves, -(-len(same_width_leaves) // _LEAF_BATCH_SIZE)
            ):
                range_idx = path_start[leaves, None] + np.arange(width)
                factors = _PathFactors(
                    trees, range_idx, output[leaves], *quadrature((width + 1) // 2)
                )
                factors.add_to(total, values_by_feature)
        sums[rows] = total.T
    return sums


def shapley_sums_of_all_classes(trees: Trees, values: np.ndarray) -> np.ndarray:
    """Compute :func:`shapley_sums` for every class and concatenate the results column-wise in class order."""
    return np.hstack(
        [
            shapley_sums(trees, values, np.full(len(values), gt))
            for gt in range(trees.classes)
        ]
    )


class _PathFactors:
    """Precomputed flow-independent factors for leaves with the same number of path features."""

    def __init__(
        self,
        trees: Trees,
        range_idx: np.ndarray,
        output: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray,
    ):
        ranges = trees.leaf_ranges
        self.feature = ranges.feature[range_idx]
        self.lower = ranges.lower[range_idx, None]
        self.upper = ranges.upper[range_idx, None]

        t = (points + 1) / 2
        z = ranges.passing_share[range_idx, None]
        fail_factor = z * (1 - t)
        pass_factor = fail_factor + t
        scale = (
            output[:, None, None]
            * weights
            / 2
            * fail_factor.prod(axis=1, keepdims=True)
        )
        self.log_gain = np.log(pass_factor / fail_factor).swapaxes(1, 2).copy()
        self.if_failing = -scale / (1 - t)
        self.more_if_passing = scale * (1 - z) / pass_factor - self.if_failing

    def add_to(self, total: np.ndarray, values_by_feature: np.ndarray) -> None:
        """Add these leaves' contributions to ``total`` in place. Both matrices have shape (features, flows)."""
        (num_leaves, width), num_flows = self.feature.shape, values_by_feature.shape[1]
        if num_flows >= _LOOKUP_TABLE_THRESHOLD and 2**width <= min(num_flows, 2**16):
            self._look_up(total, values_by_feature)
            return
        one_hot = np.eye(len(total))
        batch_size = max(1, _MAX_CELLS_PER_BATCH // (width * num_flows))
        for offset in range(0, num_leaves, batch_size):
            batch = slice(offset, offset + batch_size)
            path_values = values_by_feature.take(self.feature[batch], axis=0)
            contributions = self._parts(
                batch,
                (path_values > self.lower[batch]) & (path_values <= self.upper[batch]),
            )
            total += one_hot[:, self.feature[batch].ravel()] @ contributions.reshape(
                -1, num_flows
            )

    def _look_up(self, total: np.ndarray, values_by_feature: np.ndarray) -> None:
        width = self.feature.shape[1]
        all_patterns = np.indices([2] * width).reshape(width, -1)
        for leaf, features in enumerate(self.feature.tolist()):
            pattern = np.zeros(total.shape[1], np.uint8 if width <= 8 else np.uint16)
            for feature, lower, upper in zip(
                features, self.lower[leaf, :, 0], self.upper[leaf, :, 0]
            ):
                pattern += pattern
                pattern += (
                    (values_by_feature[feature] > lower)
                    & (values_by_feature[feature] <= upper)
                ).view(np.uint8)
            pattern = pattern.astype(np.intp)
            for feature, lookup_table in zip(features, self._parts(leaf, all_patterns)):
                total[feature] += lookup_table[pattern]

    def _parts(self, leaf_idx: slice | int, in_range: np.ndarray) -> np.ndarray:
        """Evaluate the formula in the module docstring per leaf, path feature and column of ``in_range`` (``o``)."""
        in_range = in_range.astype(float)
        product = np.exp(self.log_gain[leaf_idx] @ in_range)
        contributions = self.more_if_passing[leaf_idx] @ product
        contributions *= in_range
        contributions += self.if_failing[leaf_idx] @ product
        return contributions
