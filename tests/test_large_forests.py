import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions import trees as flat_trees
from flowlens.functions.trees import Trees
from flowlens.operators import deep_trees, training
from flowlens.operators.training import ForestSettings, fit_forest
from flowlens.plans.experiment import run_experiment
from flowlens.plans.prepare import prepare_table
from flowlens.session import ROWS_PER_TASK
from tests.support import assert_same_rows, to_records
from tests.test_deep_trees import DEEP_FOREST_SETTINGS, LABELS, noise


@pytest.fixture(scope="module")
def nodes(spark):
    return fit_forest(noise(spark, 300), LABELS, ForestSettings(4, 9)).nodes


def make_boundary_flows(trees: Trees, num_rows: int) -> np.ndarray:
    """Generate synthetic flows with about half of the feature values exactly on a split threshold."""
    rng = np.random.default_rng(0)
    return rng.choice(trees.threshold[~trees.is_leaf], (num_rows, 5)) + rng.integers(
        2, size=(num_rows, 5)
    )


def compute_reference_votes(nodes, values: np.ndarray) -> np.ndarray:
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes.collect()}
    votes = np.zeros((len(values), len(LABELS)))

    def visit(tree_no: int, node_no: int, row_indices: np.ndarray) -> None:
        node = nodes_by_id[tree_no, node_no]
        if node.left_no < 0:
            votes[row_indices] += np.array(node.class_counts) / sum(node.class_counts)
            return
        left_mask = values[row_indices, node.feature_no] <= node.threshold
        visit(tree_no, node.left_no, row_indices[left_mask])
        visit(tree_no, node.right_no, row_indices[~left_mask])

    for tree_no in sorted({tree_no for tree_no, _ in nodes_by_id}):
        visit(tree_no, 0, np.arange(len(values)))
    return votes


def test_large_batch_skips_most_per_row_traversals(nodes, monkeypatch):
    trees = Trees(nodes.toArrow())
    traversal_counts = []
    original_descend = Trees._descend

    def descend_spy(self, values, start_nodes):
        traversal_counts.append(np.count_nonzero(~self.is_leaf[start_nodes]))
        return original_descend(self, values, start_nodes)

    monkeypatch.setattr(Trees, "_descend", descend_spy)
    values = make_boundary_flows(trees, 100_003)
    np.testing.assert_array_equal(
        trees.votes(values), compute_reference_votes(nodes, values)
    )
    assert sum(traversal_counts) < len(values) * len(trees.roots) / 4


@pytest.mark.parametrize(
    "flows, bitmaps_kept", [(0, 3), (1, 3), (1999, 3), (2001, 3), (30_005, 2048)]
)
def test_shards_with_shared_bitmaps_match_reference_votes(
    nodes, monkeypatch, flows, bitmaps_kept
):
    monkeypatch.setattr(flat_trees, "_BITMAPS_KEPT", bitmaps_kept)
    shard_dfs = [nodes.where("tree_no < 3"), nodes.where("tree_no = 3")]
    shards = [Trees(shard_df.toArrow()) for shard_df in shard_dfs]
    values = make_boundary_flows(shards[0], flows)
    expected = sum(compute_reference_votes(shard_df, values) for shard_df in shard_dfs)
    np.testing.assert_array_equal(flat_trees.forest_votes(shards, values), expected)


def test_last_large_branches_are_grown_without_full_scans(spark, monkeypatch):
    expected = to_records(fit_forest(noise(spark), LABELS, DEEP_FOREST_SETTINGS).nodes)
    session = spark.newSession()
    rows_per_task = 200
    split_calls = []
    original_split_level = deep_trees._split_level
    session.conf.set(ROWS_PER_TASK, rows_per_task)
    monkeypatch.setattr(
        deep_trees,
        "_split_level",
        lambda *args: split_calls.append(1) or original_split_level(*args),
    )
    actual = fit_forest(noise(session), LABELS, DEEP_FOREST_SETTINGS).nodes
    assert_same_rows(actual, expected, tolerance=0)

    depths, large_node_depths = {}, set()
    for node in actual.orderBy("node_no").collect():
        depth = depths.get((node.tree_no, node.node_no), 0)
        depths |= {
            (node.tree_no, child): depth + 1 for child in (node.left_no, node.right_no)
        }
        if sum(node.class_counts) > rows_per_task and node.left_no >= 0:
            large_node_depths.add(depth)
    assert 0 < len(split_calls) < len(large_node_depths)


def test_holdout_run_fits_same_trees_without_rematerializing_flows(
    spark, workspace, monkeypatch
):
    flows = prepare_table(
        workspace,
        "noise",
        noise(spark, 300).withColumn("label", F.col("gt").cast("string")),
    )
    expected = fit_forest(
        flows.where("gt != 2"), LABELS, DEEP_FOREST_SETTINGS
    ).nodes.drop("model_name")
    monkeypatch.setattr(
        training, "pin", lambda _: pytest.fail("the stored flows were stored again")
    )
    run = run_experiment(
        workspace, "noise", "holdout", settings=DEEP_FOREST_SETTINGS, classes=[2]
    )
    assert_same_rows(
        run.forest.nodes.drop("model_name"), to_records(expected), tolerance=0
    )
