"""Brute-force reference implementations of forest outputs and Shapley values, computed per flow."""

from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np

from flowlens.schema import RUN_ID_LENGTH, TEST_SET_PREFIX


class ReferenceForest:
    def __init__(self, model: dict, nodes: list[dict]):
        self.name = model["model_name"]
        self.labels = model["class_labels"]
        self.split_mode = model["split_mode"]
        self.features = model["feature_names"]
        self.trees = defaultdict(dict)
        for node in nodes:
            if node["model_name"] == self.name:
                self.trees[node["tree_no"]][node["node_no"]] = node

    def own_rows(self, test_rows: list[dict]) -> list[dict]:
        test_dir = TEST_SET_PREFIX + self.name[-RUN_ID_LENGTH:]
        return [row for row in test_rows if row["test_dir"] == test_dir]

    def probability(self, flow: dict, known=None) -> np.ndarray:
        known = self.features if known is None else known
        return np.mean(
            [self._value(tree, 0, flow, known) for tree in self.trees.values()], axis=0
        )

    def prediction(self, flow: dict) -> int:
        probability = self.probability(flow)
        return int(np.flatnonzero(probability >= probability.max() - 1e-9)[0])

    def shapley(self, flow: dict) -> dict[str, np.ndarray]:
        """Compute each feature's per-class Shapley values by enumerating all feature subsets."""
        phi = {name: np.zeros(len(self.labels)) for name in self.features}
        for tree in self.trees.values():
            split_features = {
                self.features[n["feature_no"]]
                for n in tree.values()
                if n["left_no"] != -1
            }
            subsets = (
                frozenset(s)
                for size in range(len(split_features) + 1)
                for s in combinations(split_features, size)
            )
            subset_values = {
                subset: self._value(tree, 0, flow, subset) for subset in subsets
            }
            for subset in subset_values:
                for name in split_features - subset:
                    inverse_weight = len(split_features) * comb(
                        len(split_features) - 1, len(subset)
                    )
                    phi[name] += (
                        (subset_values[subset | {name}] - subset_values[subset])
                        / inverse_weight
                        / len(self.trees)
                    )
        return phi

    def _value(self, tree: dict, node_no: int, flow: dict, known) -> np.ndarray:
        node = tree[node_no]
        cover = sum(node["class_counts"])
        if node["left_no"] == -1:
            return np.array(node["class_counts"]) / cover
        children = node["left_no"], node["right_no"]
        name = self.features[node["feature_no"]]
        if name in known:
            return self._value(
                tree, children[int(flow[name] > node["threshold"])], flow, known
            )
        return sum(
            self._value(tree, child, flow, known)
            * sum(tree[child]["class_counts"])
            / cover
            for child in children
        )


def weighted_f1(pairs: list[tuple[int, int]]) -> float:
    """Compute the support-weighted F1 score from (true class, prediction) pairs."""
    total = 0.0
    for gt in {actual for actual, _ in pairs}:
        n_true = sum(actual == gt for actual, _ in pairs)
        n_predicted = sum(predicted == gt for _, predicted in pairs)
        total += n_true * 2 * pairs.count((gt, gt)) / (n_true + n_predicted)
    return total / len(pairs)


def pr_area(scores: np.ndarray, is_positive: np.ndarray) -> float:
    order = np.argsort(-scores)
    threshold_indices = np.flatnonzero(np.diff(scores[order], append=-1))
    true_positives = is_positive[order].cumsum()[threshold_indices]
    precision = true_positives / (threshold_indices + 1)
    recall = true_positives / is_positive.sum()
    trapezoid_heights = (precision + np.append(precision[0], precision[:-1])) / 2
    return float(np.diff(recall, prepend=0) @ trapezoid_heights)
