from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions.gini import NUM_BINS, SplitConfig
from flowlens.operators.training import Examples, ForestSettings, fit_forest
from flowlens.plans import studies
from flowlens.plans.experiment import run_experiment
from tests.support import assert_same_rows, count_spark_jobs, to_records
from tests.test_training import check_node_table

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS = ["a", "b", "c"]
DEEP_FOREST_SETTINGS = ForestSettings(num_trees=2, max_depth=30)
# With adaptive query execution, the job count can vary slightly for the same queries.
JOB_COUNT_TOLERANCE = 6


def noise(spark, num_rows: int = 1500):
    """Generate synthetic flows with random labels, so that trees grow as deep as the settings allow."""
    features = (f"double(hash(id, {i})) AS feature{i}" for i in range(5))
    return spark.range(num_rows).selectExpr(
        "id AS row_id", *features, "pmod(hash(id), 3) AS gt"
    )


def count_jobs_added_by_depth(spark, train_fn) -> int:
    shallow_job_count = count_spark_jobs(
        spark, lambda: train_fn(replace(DEEP_FOREST_SETTINGS, max_depth=10))
    )
    assert shallow_job_count > 0
    return (
        count_spark_jobs(spark, lambda: train_fn(DEEP_FOREST_SETTINGS))
        - shallow_job_count
    )


def test_depth_adds_no_jobs_when_nodes_are_small(spark):
    assert (
        count_jobs_added_by_depth(
            spark, lambda settings: fit_forest(noise(spark), LABELS, settings)
        )
        <= JOB_COUNT_TOLERANCE
    )


@pytest.mark.parametrize("min_leaf", [0, 12])
def test_every_node_uses_best_split_among_candidate_features(min_leaf):
    rng = np.random.default_rng(0)
    config = SplitConfig(seed=1, features=9, classes=4, max_depth=9, min_leaf=min_leaf)
    bins = rng.integers(NUM_BINS, size=(9, 300), dtype=np.uint8)
    gt = rng.integers(3, size=300)
    weight = rng.integers(1, 4, size=300)
    nodes = {
        path: fields
        for path, *fields in zip(*config.finish(0, np.ones(300, int), gt, weight, bins))
    }

    def weighted_gini(mask: np.ndarray) -> float:
        counts = np.bincount(gt[mask], weight[mask])
        return counts.sum() - (counts**2).sum() / counts.sum()

    def split_gain(mask: np.ndarray, feature: int, threshold: int) -> float:
        child_masks = mask & (bins[feature] <= threshold), mask & (
            bins[feature] > threshold
        )
        if min(weight[child_mask].sum() for child_mask in child_masks) < max(
            1, min_leaf
        ):
            return 0
        return (weighted_gini(mask) - sum(map(weighted_gini, child_masks))) / weight[
            mask
        ].sum()

    def check_and_count_nodes(path: int, mask: np.ndarray) -> int:
        feature, threshold, gain, counts = nodes[path]
        candidates = config.tried(0, np.array([path]))[0] if path < 2**9 else []
        assert counts.tolist() == np.bincount(gt[mask], weight[mask], 4).tolist()
        assert gain == pytest.approx(
            max(
                (split_gain(mask, f, t) for f in candidates for t in range(NUM_BINS)),
                default=0,
            )
        )
        if feature < 0:
            return 1
        assert (
            gain == pytest.approx(split_gain(mask, feature, threshold))
            and feature in candidates
        )
        right_mask = mask & (bins[feature] > threshold)
        return (
            1
            + check_and_count_nodes(2 * path, mask & ~right_mask)
            + check_and_count_nodes(2 * path + 1, right_mask)
        )

    assert check_and_count_nodes(1, np.ones(300, bool)) == len(nodes) > 20


def test_nodes_sample_six_of_32_features_uniformly():
    config = SplitConfig(seed=1, features=32, classes=2, max_depth=30, min_leaf=0)
    paths = np.arange(1, 32_001)
    candidates = config.tried(0, paths)
    assert {len(set(features)) for features in candidates.tolist()} == {6}
    assert np.bincount(candidates.ravel()) == pytest.approx([6000] * 32, rel=0.06)
    assert (candidates == config.tried(1, paths)).mean() == pytest.approx(
        1 / 32, rel=0.1
    )


def test_trees_are_independent_of_task_size(spark, cramped_spark):
    default_nodes, constrained_nodes = (
        to_records(
            Examples.of(noise(session), LABELS, partition_bytes=40_000)
            .fit(replace(DEEP_FOREST_SETTINGS, max_depth=12))
            .nodes
        )
        for session in (spark, cramped_spark)
    )
    check_node_table(constrained_nodes, 2, 12, len(LABELS), 1500)
    assert_same_rows(constrained_nodes, default_nodes, tolerance=0)


@pytest.mark.parametrize("rows", [1, 2, 200])
def test_single_class_produces_single_leaf_trees(cramped_spark, rows):
    flows = noise(cramped_spark, rows).withColumn("gt", F.lit(1))
    nodes = to_records(
        fit_forest(flows, LABELS, replace(DEEP_FOREST_SETTINGS, num_trees=13)).nodes
    )
    check_node_table(nodes, 13, 0, len(LABELS), rows)


def test_trees_with_empty_bootstrap_sample_still_vote(spark):
    flows = noise(spark, 2).withColumn("gt", F.col("row_id"))
    check_node_table(
        to_records(
            fit_forest(flows, LABELS, replace(DEEP_FOREST_SETTINGS, num_trees=39)).nodes
        ),
        39,
        1,
        len(LABELS),
        2,
    )


def test_depth_adds_no_jobs_to_cross_validation(spark):
    assert (
        count_jobs_added_by_depth(
            spark, partial(studies.cross_validate, noise(spark), LABELS, 2)
        )
        <= JOB_COUNT_TOLERANCE
    )


def test_depth_adds_no_jobs_to_port_ablation(spark):
    assert (
        count_jobs_added_by_depth(
            spark, partial(studies.port_ablation, noise(spark), LABELS)
        )
        <= JOB_COUNT_TOLERANCE
    )
