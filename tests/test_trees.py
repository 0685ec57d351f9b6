"""Unit tests for executor-side tree helpers, run without Spark."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.functions.shapley import shapley_sums
from flowlens.functions.trees import Trees
from flowlens.schema import FEATURES
from tests.brute_force import ReferenceForest
from tests.odd_tables import make_arrow_table, generate_random_tree

MODEL = {
    "model_name": "m",
    "split_mode": "random",
    "feature_names": FEATURES,
    "class_labels": "abc",
}


def make_node(node_no, class_counts, split=(-1, -1, -1, 0.0)) -> dict:
    split_fields = dict(zip(["left_no", "right_no", "feature_no", "threshold"], split))
    return {
        "model_name": "m",
        "tree_no": 0,
        "node_no": node_no,
        "class_counts": class_counts,
        **split_fields,
    }


def generate_random_forest(seed: int, depths: list[int]) -> list[dict]:
    rng = random.Random(seed)
    return [
        node | {"model_name": "m", "tree_no": tree_no}
        for tree_no, depth in enumerate(depths)
        for node in generate_random_tree(rng, list(FEATURES), [0, 2], 3, depth)
    ]


def test_votes_and_shapley_values_match_known_values():
    nodes = [
        make_node(0, [5, 5], (1, 2, 0, 0.5)),
        make_node(1, [4, 0]),
        make_node(2, [1, 5], (3, 4, 1, 0.5)),
        make_node(3, [1, 1]),
        make_node(4, [0, 4]),
    ]
    trees = Trees(make_arrow_table("forest_nodes", nodes))
    flows = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    expected = np.array(
        [[-2 / 5, -1 / 10], [-11 / 20, 1 / 20], [4 / 15, -4 / 15], [11 / 30, 2 / 15]]
    )
    assert trees.votes(flows)[:, 1].tolist() == [0, 0, 0.5, 1]
    assert shapley_sums(trees, flows, np.full(4, 1)) == pytest.approx(
        expected, abs=1e-14
    )
    assert shapley_sums(trees, flows, np.full(4, 0)) == pytest.approx(
        -expected, abs=1e-14
    )
    assert not shapley_sums(trees, flows, np.full(4, 9)).any()


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    depths=st.lists(st.integers(0, 7), min_size=1, max_size=3),
)
def test_votes_and_shapley_values_match_reference_implementation(seed, depths):
    nodes = generate_random_forest(seed, depths)
    trees = Trees(make_arrow_table("forest_nodes", nodes))
    reference = ReferenceForest(MODEL, nodes)
    values = np.random.default_rng(seed).choice(
        [-0.0, 1.0, 1.5, 1.7, 3.0], (3, len(FEATURES))
    )
    phi = shapley_sums(trees, values, np.arange(3)) / len(depths)
    for class_id, row in enumerate(values):
        flow = dict(zip(FEATURES, row))
        expected = [
            phi_by_class[class_id] for phi_by_class in reference.shapley(flow).values()
        ]
        assert phi[class_id] == pytest.approx(expected, abs=1e-13)
        assert trees.votes(values)[class_id] / len(depths) == pytest.approx(
            reference.probability(flow)
        )


def test_counts_trees_whose_leaf_changes_when_feature_is_replaced():
    trees = Trees(
        make_arrow_table("forest_nodes", generate_random_forest(3, [6, 0, 4, 7]))
    )
    values, replacements = np.random.default_rng(0).choice(
        [0.0, 1.0, 1.5, 1.7, 3.0], (2, 200, len(FEATURES))
    )
    counts = trees.disturbed_trees(values, replacements)
    assert counts.any()
    for feature_no in range(len(FEATURES)):
        perturbed_values = np.where(
            np.arange(len(FEATURES)) == feature_no, replacements, values
        )
        leaf_changed = trees.leaf_numbers(perturbed_values, 4) != trees.leaf_numbers(
            values, 4
        )
        assert (counts[:, feature_no] == leaf_changed.sum(axis=1)).all()


def test_shapley_additivity_holds_on_path_through_all_features_with_tiny_covers():
    depth = 2 * len(FEATURES)
    class_counts, nodes = np.array([0.0, 1.0]), []
    nodes.append(make_node(depth, class_counts.tolist()))
    for level in reversed(range(depth)):
        leaf_counts = np.array([1.6 ** (depth - level), 1.0])
        class_counts = class_counts + leaf_counts
        nodes.append(make_node(100 + level, leaf_counts.tolist()))
        nodes.append(
            make_node(
                level,
                class_counts.tolist(),
                (100 + level, level + 1, level % 32, level // 32),
            )
        )
    trees = Trees(make_arrow_table("forest_nodes", nodes))
    flows = np.vstack(
        [np.full(32, 2.0), np.random.default_rng(0).choice([0.0, 1, 2, 2, 2], (50, 32))]
    )
    reconstructed_votes = class_counts[1] / class_counts.sum() + shapley_sums(
        trees, flows, np.full(51, 1)
    ).sum(axis=1)
    assert reconstructed_votes == pytest.approx(trees.votes(flows)[:, 1], abs=1e-11)
    assert reconstructed_votes[0] == pytest.approx(1)


def test_results_are_independent_of_batch_size():
    trees = Trees(
        make_arrow_table("forest_nodes", generate_random_forest(7, [8, 0, 5]))
    )
    rng = np.random.default_rng(0)
    values = rng.uniform(-1, 3, (20_000, len(FEATURES)))
    classes = rng.integers(0, 3, 20_000)
    subset = slice(None, None, 997)
    assert (trees.votes(values)[subset] == trees.votes(values[subset])).all()
    subset_phi = shapley_sums(trees, values[subset], classes[subset])
    assert shapley_sums(trees, values, classes)[subset] == pytest.approx(
        subset_phi, abs=1e-13
    )
