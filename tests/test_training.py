import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowlens.operators.joins import measure_size_bytes
from flowlens.operators.scoring import score_flows
from flowlens.operators.splits import select_test_rows, random_split, select_train_rows
from flowlens.operators.training import (
    Examples,
    ForestSettings,
    fit_forest,
    quantile_thresholds,
)
from flowlens.queries import experiments
from flowlens.queries.flows_sql import PREPARE_FLOWS
from flowlens.schema import FEATURES
from flowlens.sources.mllib import export_forest
from flowlens.sources.storage import new_scratch_folder
from tests.brute_force import ReferenceForest
from tests.support import assert_same_rows, to_records, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS = ["a", "b", "c", "never seen"]
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=3, max_depth=12)


def make_banded_flows(spark, num_rows: int = 600):
    """Build flows whose class is the first feature modulo 3, which takes several tree levels to learn."""
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        "id % 12 AS dst_port",
        "sin(id) AS `Avg. Size`",
        "int(id % 12 % 3) AS gt",
    )


def check_node_table(
    nodes: list[dict], num_trees: int, max_depth: int, num_classes: int, num_rows: int
):
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}
    thresholds = defaultdict(set)

    def check_and_count_subtree(tree_no: int, node_no: int, depth: int) -> int:
        node = nodes_by_id[tree_no, node_no]
        assert (
            len(node["class_counts"]) == num_classes and sum(node["class_counts"]) > 0
        )
        if node["left_no"] == -1:
            assert node["right_no"] == node["feature_no"] == -1 and depth <= max_depth
            return 1
        assert node["gain"] > 0 and math.isfinite(node["threshold"])
        thresholds[node["feature_no"]].add(node["threshold"])
        children = node["left_no"], node["right_no"]
        child_class_counts = np.sum(
            [nodes_by_id[tree_no, child]["class_counts"] for child in children], axis=0
        )
        assert child_class_counts.tolist() == node["class_counts"]
        return 1 + sum(
            check_and_count_subtree(tree_no, child, depth + 1) for child in children
        )

    assert sum(
        check_and_count_subtree(tree_no, 0, 0) for tree_no in range(num_trees)
    ) == len(nodes)
    assert all(len(values) <= 31 for values in thresholds.values())
    for tree_no in range(num_trees):
        assert abs(
            sum(nodes_by_id[tree_no, 0]["class_counts"]) - num_rows
        ) <= 6 * math.sqrt(num_rows)


def test_default_forest_has_valid_node_table_and_fits_training_data(spark, medium_dir):
    flows = to_records(run_sql(PREPARE_FLOWS, medium_dir))
    num_classes = len({flow["gt"] for flow in flows})
    nodes = to_records(
        experiments.fit_forest(spark, medium_dir).withColumn("model_name", F.lit("m"))
    )
    check_node_table(nodes, 100, 30, num_classes, len(flows))
    assert (
        len({tuple(node["class_counts"]) for node in nodes if node["node_no"] == 0})
        == 100
    )
    constant_features = {
        i for i, name in enumerate(FEATURES) if len({flow[name] for flow in flows}) == 1
    }
    assert not constant_features & {node["feature_no"] for node in nodes}

    model = {
        "model_name": "m",
        "split_mode": "",
        "feature_names": FEATURES,
        "class_labels": range(num_classes),
    }
    forest = ReferenceForest(model, nodes)
    assert np.mean([forest.prediction(flow) == flow["gt"] for flow in flows]) >= 0.97


def test_trees_depend_on_rows_and_seed_only(spark):
    nodes = to_records(
        fit_forest(make_banded_flows(spark), LABELS, SMALL_FOREST_SETTINGS).nodes
    )
    reordered_df = (
        make_banded_flows(spark).repartition(5).sortWithinPartitions(F.desc("row_id"))
    )
    assert_same_rows(
        fit_forest(reordered_df, LABELS, SMALL_FOREST_SETTINGS).nodes,
        nodes,
        tolerance=0,
    )
    reseeded_nodes = to_records(
        fit_forest(
            make_banded_flows(spark), LABELS, replace(SMALL_FOREST_SETTINGS, seed=1)
        ).nodes
    )
    assert any(node not in nodes for node in reseeded_nodes)


@pytest.mark.parametrize("num_trees", [3, 27], ids=["one group", "groups in turn"])
def test_fit_over_many_partitions_generalizes(cramped_spark, num_trees):
    flows = random_split(make_banded_flows(cramped_spark, 900))
    examples = Examples.of(select_train_rows(flows), LABELS, partition_bytes=1200)
    assert examples.rows.rdd.getNumPartitions() > 8
    forest = examples.fit(replace(SMALL_FOREST_SETTINGS, num_trees=num_trees))
    check_node_table(
        to_records(forest.nodes),
        num_trees,
        12,
        len(LABELS),
        select_train_rows(flows).count(),
    )
    scored_df = score_flows(select_test_rows(flows), forest)
    assert scored_df.selectExpr("avg(int(prediction = gt))").first()[0] >= 0.97


def test_partitions_stay_within_target_size_with_few_features(spark):
    examples = Examples.of(
        make_banded_flows(spark, 4000), LABELS, ["dst_port"], partition_bytes=50_000
    )
    assert (
        measure_size_bytes(examples.rows) / examples.rows.rdd.getNumPartitions()
        <= 50_000
    )


@pytest.mark.parametrize("rows", [1, 2])
def test_tiny_input_produces_valid_trees(spark, rows):
    forest = fit_forest(
        make_banded_flows(spark, rows), LABELS[:rows], ForestSettings(20, 3)
    )
    check_node_table(to_records(forest.nodes), 20, 3, rows, rows)
    assert sum(
        score_flows(make_banded_flows(spark, 1), forest).first().probability
    ) == pytest.approx(1)


def test_min_leaf_share_limits_tree_size_on_random_labels(spark):
    random_label_df = make_banded_flows(spark, 2000).withColumn(
        "gt", F.pmod(F.hash("row_id"), F.lit(3))
    )
    leaves_df = fit_forest(
        random_label_df, LABELS, ForestSettings(1, 30, min_leaf_share=0.05)
    ).nodes.where("left_no = -1")
    leaf_sizes = [sum(leaf.class_counts) for leaf in leaves_df.collect()]
    assert 1 < len(leaf_sizes) <= 20 and min(leaf_sizes) >= 100


def test_empty_input_produces_no_trees_and_null_predictions(spark):
    forest = fit_forest(make_banded_flows(spark, 0), LABELS)
    assert forest.card.num_trees == forest.nodes.count() == 0
    assert score_flows(make_banded_flows(spark, 1), forest).first().prediction is None


@pytest.mark.parametrize(
    "column, value, complaint",
    [
        ("gt", 4, "position"),
        ("dst_port", "80", "not numeric"),
        ("dst_port", math.nan, "clean the flows"),
    ],
)
def test_rejects_invalid_input(spark, column, value, complaint):
    with pytest.raises(Exception, match=complaint):
        fit_forest(
            make_banded_flows(spark).withColumn(column, F.lit(value)),
            LABELS,
            SMALL_FOREST_SETTINGS,
        )


def test_trees_are_independent_of_resource_limits_and_concurrency(spark, cramped_spark):
    settings = replace(
        SMALL_FOREST_SETTINGS, num_trees=6, trees_per_fit=2, threshold_rows=300
    )
    baseline_forest = fit_forest(make_banded_flows(spark, 2000), LABELS, settings)
    constrained_forest = fit_forest(
        make_banded_flows(cramped_spark, 2000), LABELS, settings, fits_at_once=8
    )
    assert_same_rows(constrained_forest.nodes, baseline_forest.nodes, tolerance=0)


def test_fit_on_filtered_examples_matches_fit_on_filtered_flows(spark):
    predicate = F.col("row_id") % 5 > 0
    forest = (
        Examples.of(make_banded_flows(spark), LABELS)
        .where(predicate)
        .fit(SMALL_FOREST_SETTINGS)
    )
    assert_same_rows(
        forest.nodes,
        fit_forest(
            make_banded_flows(spark).where(predicate), LABELS, SMALL_FOREST_SETTINGS
        ).nodes,
        tolerance=0,
    )


def test_thresholds_are_distinct_quantiles_per_feature(spark):
    sample_df = spark.range(10_000).selectExpr(
        "array(5D, double(id % 3 * 2), double(id)) AS features"
    )
    constant, low_cardinality, continuous = quantile_thresholds(sample_df)
    assert (constant, low_cardinality) == ([5.0], [0.0, 2.0, 4.0])
    assert continuous == pytest.approx([10_000 * i / 32 for i in range(1, 32)], abs=1)


def test_exported_forest_loads_in_mllib_with_matching_scores(spark):
    forest = fit_forest(make_banded_flows(spark), LABELS, ForestSettings(5, 3))
    export_dir = new_scratch_folder(spark, "export")
    export_forest(forest, export_dir)
    scored_df = score_flows(make_banded_flows(spark), forest)
    vectors_df = scored_df.select(
        array_to_vector("features").alias("features"),
        F.col("probability").alias("ours"),
    )
    for row in (
        RandomForestClassificationModel.load(export_dir.path)
        .transform(vectors_df)
        .collect()
    ):
        assert list(row.probability) == pytest.approx(row.ours)
