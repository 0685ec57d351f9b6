"""Tests that each study detects a known effect in synthetic flows."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators.training import ForestSettings
from flowlens.plans import studies

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS = ["BENIGN", "Flood", "Flood too", "Quiet", "Single"]
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=15, max_depth=6)


@pytest.fixture(scope="module")
def flows(spark):
    """Return flows where both floods are high-volume, "Quiet" differs from benign only by port, and "Single" has one row."""
    return (
        spark.range(801)
        .selectExpr("id", "int(if(id = 800, 4, id % 4)) AS gt")
        .selectExpr(
            "id AS row_id",
            "if(gt = 3, 22, 80) AS dst_port",
            "if(gt IN (1, 2), 1000 * gt, 0) AS fwd_bytes",
            "if(gt IN (1, 2), 10 * gt, 0) AS fwd_packets",
            "0 AS urg_count",
            "gt",
        )
        .withColumn("label", F.lit(LABELS)[F.col("gt")])
    )


def test_held_out_attack_is_flagged_only_if_similar_to_another_attack(flows):
    rows_by_label = {
        row.label: row
        for row in studies.leave_one_attack_out(
            flows, LABELS, SMALL_FOREST_SETTINGS
        ).collect()
    }
    actual = {
        label: (row.n_train, row.n_test, row.flagged, row.taken_for)
        for label, row in rows_by_label.items()
    }
    assert actual == {
        "Flood": (601, 200, 200, 2),
        "Flood too": (601, 200, 200, 1),
        "Quiet": (601, 200, 0, 0),
        "Single": (800, 1, 0, 0),
    }
    assert all(
        row.train_accuracy > 0.99 and row.taken_for != row.gt
        for row in rows_by_label.values()
    )


def test_detection_and_false_alarm_rates(flows):
    detections_df = studies.detect_unseen_attacks(flows, [2, 3], SMALL_FOREST_SETTINGS)
    split_assignments = {(row.gt, row.side) for row in detections_df.collect()}
    assert split_assignments == {
        (0, "train"),
        (0, "test"),
        (1, "train"),
        (2, "test"),
        (3, "test"),
        (4, "train"),
    }
    rates = {
        row.gt: (row.measure, row.rate)
        for row in studies.detection_rates(detections_df).collect()
    }
    assert rates == {
        0: ("false_alarm_rate", 0),
        2: ("detection_rate", 1),
        3: ("detection_rate", 0),
    }


def test_port_ablation_identifies_class_separable_only_by_port(flows):
    ablation_df = studies.port_ablation(flows, LABELS, SMALL_FOREST_SETTINGS)
    assert ablation_df.count() == 801
    recall_by_class = {
        row.gt: row
        for row in studies.recall_with_and_without_ports(ablation_df).collect()
    }
    assert [recall_by_class[gt].recall for gt in range(4)] == [1, 1, 1, 1]
    assert recall_by_class[1].recall_without_ports == 1
    assert (
        recall_by_class[0].recall_without_ports
        + recall_by_class[3].recall_without_ports
        == 1
    )


def test_cross_validation_scores_each_flow_once_out_of_fold(flows):
    predictions_df = studies.cross_validate(
        flows, LABELS, folds=3, settings=SMALL_FOREST_SETTINGS
    )
    rows = sorted(predictions_df.collect())
    assert [row.row_id for row in rows] == list(range(801))
    assert [
        (row.gt, row.gt_probability) for row in rows if row.prediction != row.gt
    ] == [(4, 0)]
    scores_df = studies.fold_scores(predictions_df)
    assert sorted(row.fold for row in scores_df.collect()) == [0, 1, 2]
    summary = studies.summarize_fold_scores(scores_df).first()
    assert 0.99 < summary.mean_accuracy < 1 and 0 < summary.std_f1 < 0.01


def test_transfer_matches_classes_by_label_text(flows):
    full_df = flows.where("gt < 4").drop("gt").withColumn("dataset", F.lit("whole"))
    subset_df = full_df.where("label IN ('BENIGN', 'Quiet')").withColumn(
        "dataset", F.lit("part")
    )
    rows = studies.cross_dataset_transfer(
        full_df.union(subset_df), SMALL_FOREST_SETTINGS
    ).collect()
    assert {(row.train_dataset, row.label): row[3:] for row in rows} == {
        ("whole", "BENIGN"): (200, 200, 200, 0),
        ("whole", "Quiet"): (200, 200, 200, 200),
        ("part", "BENIGN"): (200, 200, 200, 0),
        ("part", "Quiet"): (200, 200, 200, 200),
        ("part", "Flood"): (0, 200, 0, 0),
        ("part", "Flood too"): (0, 200, 0, 0),
    }


def test_retraining_keeps_top_half_of_features_each_round(flows):
    rows = sorted(
        studies.retrain_on_top_features(
            flows, LABELS, fits=3, settings=SMALL_FOREST_SETTINGS
        ).collect()
    )
    first_round, second_round, third_round = (
        [row for row in rows if row.round_no == round_no] for round_no in (1, 2, 3)
    )
    assert (first_round[-1].feature, first_round[-1].importance) == ("urg_count", 0)
    assert {row.feature for row in second_round} == {
        row.feature for row in first_round[:2]
    }
    assert [row.feature for row in third_round] == [second_round[0].feature]
    assert first_round[0].test_f1 > 0.99 > third_round[0].test_f1
