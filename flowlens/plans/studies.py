"""Validation studies that fit multiple forests to assess the reliability of an experiment's metrics.

Input flows should be processed and either stored or staged, because each fit rereads them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.values import sum_where, string_array_literal
from flowlens.operators import metrics
from flowlens.operators.cleaning import feature_columns, with_row_id
from flowlens.operators.forests import Forest, Forests
from flowlens.operators.importance import mean_abs_shap
from flowlens.operators.labels import (
    class_labels,
    encode_labels,
    build_label_dictionary,
)
from flowlens.operators.scoring import score, score_flows
from flowlens.operators.splits import (
    assign_folds,
    select_test_rows,
    random_split,
    select_train_rows,
)
from flowlens.operators.training import (
    FULL_FOREST,
    QUICK_FOREST,
    Examples,
    ForestSettings,
    fit_forest,
)
from flowlens.plans.experiment import with_unscored_train_rows
from flowlens.schema import BENIGN_CLASS, BENIGN_LABEL, TEST, TRAIN, HELDOUT_CLASSES
from flowlens.session import local_table, map_concurrently, run_concurrently
from flowlens.sources.storage import pin

PORT_FEATURES = ("src_port", "dst_port")
# Bypass MLlib, which would bin the flows several times and cache a copy for each of the many fits.
PER_ATTACK_FOREST = replace(QUICK_FOREST, mllib_depth=0)


def _fit_leave_one_out(
    flows: DataFrame,
    group_column: str,
    groups: Sequence[int],
    labels: Sequence[str],
    settings: ForestSettings,
    parallelism: int,
) -> Forests:
    """Fit one forest per group on all flows outside that group, using the group as the model name."""
    examples = Examples.of(
        flows.withColumn("_part", F.col(group_column)),
        labels,
        feature_columns(flows),
        ["_part"],
    )

    def fit_without_group(group: int) -> Forest:
        train_examples = examples.where(F.col("_part") != group)
        return train_examples.fit(
            settings, str(group), fits_at_once=min(parallelism, len(groups))
        )

    return Forests.of(
        map_concurrently(flows.sparkSession, fit_without_group, groups, parallelism)
    )


def leave_one_attack_out(
    flows: DataFrame,
    labels: Sequence[str],
    settings: ForestSettings = PER_ATTACK_FOREST,
    parallelism: int = 8,
) -> DataFrame:
    """Hold out each attack class in turn and count how many of its flows are still flagged as attacks."""
    attack_ids = range(BENIGN_CLASS + 1, len(labels))
    if not attack_ids:
        count_fields = "n_train bigint, n_test bigint, flagged bigint"
        schema = f"gt int, label string, {count_fields}, taken_for int, train_accuracy double"
        return local_table(flows.sparkSession, [], schema)

    forests = _fit_leave_one_out(flows, "gt", attack_ids, labels, settings, parallelism)
    scored_df = score(
        forests.assigned_inputs(
            flows, F.explode(string_array_literal(map(str, attack_ids)))
        ),
        forests,
    )
    is_held_out = F.col("gt") == F.col("held_out")
    n_train_correct = sum_where(
        ~is_held_out & (F.col("gt") == F.col("prediction")), "n_rows"
    )
    return (
        scored_df.groupBy(
            F.col("model_name").cast("int").alias("held_out"), "gt", "prediction"
        )
        .agg(F.count("*").alias("n_rows"))
        .groupBy("held_out")
        .agg(
            string_array_literal(labels)[F.col("held_out")].alias("label"),
            sum_where(~is_held_out, "n_rows").alias("n_train"),
            sum_where(is_held_out, "n_rows").alias("n_test"),
            sum_where(
                is_held_out & (F.col("prediction") > BENIGN_CLASS), "n_rows"
            ).alias("flagged"),
            F.max_by(
                "prediction",
                F.when(is_held_out, F.struct("n_rows", -F.col("prediction"))),
            ).alias("taken_for"),
            F.try_divide(n_train_correct, sum_where(~is_held_out, "n_rows")).alias(
                "train_accuracy"
            ),
        )
        .withColumnRenamed("held_out", "gt")
    )


def detect_unseen_attacks(
    flows: DataFrame,
    heldout_classes: Sequence[int] = HELDOUT_CLASSES,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Score all flows with a binary attack/benign forest trained without ``heldout_classes``.

    A quarter of the benign flows is also held out to measure the false alarm rate.
    """
    gt = F.col("gt")
    side = (
        F.when(gt.isin(list(heldout_classes)), TEST)
        .when(gt == BENIGN_CLASS, F.col("side"))
        .otherwise(TRAIN)
    )
    flows = random_split(flows, seed=settings.seed).withColumn("side", side)
    binary_train_df = select_train_rows(flows).withColumn(
        "gt", (gt > BENIGN_CLASS).cast("int")
    )
    forest = fit_forest(binary_train_df, ["benign", "attack"], settings)
    attack_score = F.col("probability")[1]
    return score_flows(flows, forest).select(
        "row_id",
        "gt",
        (gt > BENIGN_CLASS).alias("is_attack"),
        "side",
        attack_score.alias("attack_score"),
        (attack_score > 0.5).alias("flagged"),
    )


def detection_rates(detections: DataFrame) -> DataFrame:
    """Return the detection rate per attack class and the benign false alarm rate on the test set."""
    measure = F.when(F.col("is_attack"), "detection_rate").otherwise("false_alarm_rate")
    return (
        select_test_rows(detections)
        .groupBy("gt", measure.alias("measure"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.col("flagged").cast("int")).alias("rate"),
        )
    )


def port_ablation(
    flows: DataFrame, labels: Sequence[str], settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Return test predictions from forests trained with and without port features on the same split."""
    flows = random_split(flows, seed=settings.seed)
    features = feature_columns(flows)
    full_forest, ablated_forest = map_concurrently(
        flows.sparkSession,
        lambda feature_set: fit_forest(
            select_train_rows(flows), labels, settings, feature_set, fits_at_once=2
        ),
        [features, [name for name in features if name not in PORT_FEATURES]],
    )
    ablated_df = score_flows(select_test_rows(flows), ablated_forest)
    scored_df = score_flows(
        ablated_df.withColumnRenamed("prediction", "prediction_without_ports"),
        full_forest,
    )
    test_predictions = scored_df.select(
        "row_id", "gt", "side", "prediction", "prediction_without_ports"
    )
    return with_unscored_train_rows(test_predictions, flows)


def recall_with_and_without_ports(ablation_df: DataFrame) -> DataFrame:
    """Compute per-class recall for both forests from :func:`port_ablation`."""
    return (
        select_test_rows(ablation_df)
        .groupBy("gt")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("avg(int(prediction = gt))").alias("recall"),
            F.expr("avg(int(prediction_without_ports = gt))").alias(
                "recall_without_ports"
            ),
        )
    )


def cross_validate(
    flows: DataFrame,
    labels: Sequence[str],
    folds: int = 4,
    settings: ForestSettings = FULL_FOREST,
    parallelism: int = 4,
) -> DataFrame:
    """Run k-fold cross-validation and return one out-of-fold prediction per flow."""
    flows = assign_folds(flows, folds, settings.seed)
    forests = _fit_leave_one_out(
        flows, "fold", range(folds), labels, settings, parallelism
    )
    scored_df = score(
        forests.assigned_inputs(flows, F.col("fold").cast("string")), forests
    )
    return scored_df.selectExpr(
        "row_id", "gt", "fold", "prediction", "probability[gt] AS gt_probability"
    )


def fold_scores(predictions: DataFrame) -> DataFrame:
    """Compute per-fold accuracy and weighted F1 from the output of :func:`cross_validate`."""
    return metrics.accuracy_and_f1(
        metrics.confusion_counts(predictions, ["fold"]), ["fold"]
    )


def summarize_fold_scores(scores: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of the metrics from :func:`fold_scores`."""
    return scores.selectExpr(
        "avg(accuracy) AS mean_accuracy",
        "stddev_samp(accuracy) AS std_accuracy",
        "avg(f1) AS mean_f1",
        "stddev_samp(f1) AS std_f1",
    )


def cross_dataset_transfer(
    flows: DataFrame, settings: ForestSettings = FULL_FOREST, parallelism: int = 2
) -> DataFrame:
    """Fit a forest on each ``dataset`` of cleaned flows and evaluate it per label on the other datasets.

    Class ids differ between datasets, so classes are matched by label text.
    """
    flows = with_row_id(flows)
    label_counts = pin(
        flows.groupBy("dataset", "label").agg(F.count("*").alias("n_train"))
    )
    datasets = sorted(
        row.dataset for row in label_counts.select("dataset").distinct().collect()
    )
    group_keys = ["train_dataset", "test_dataset", "label"]
    count_columns = ["n_train", "n_test", "n_correct", "flagged"]
    if len(datasets) < 2:
        schema = [f"{name} string" for name in group_keys] + [
            f"{name} bigint" for name in count_columns
        ]
        return local_table(flows.sparkSession, [], ", ".join(schema))

    def fit_on_dataset(dataset: str) -> Forest:
        in_dataset = F.col("dataset") == dataset
        label_dictionary = build_label_dictionary(label_counts.where(in_dataset))
        train_df = encode_labels(flows.where(in_dataset), label_dictionary)
        labels = class_labels(label_dictionary)
        return fit_forest(
            train_df, labels, settings, model_name=dataset, fits_at_once=parallelism
        )

    forests = Forests.of(
        map_concurrently(flows.sparkSession, fit_on_dataset, datasets, parallelism)
    )
    other_datasets = F.explode(
        F.array_except(string_array_literal(datasets), F.array("dataset"))
    )
    return (
        score(forests.assigned_inputs(flows, other_datasets), forests)
        .withColumnsRenamed({"model_name": "train_dataset", "dataset": "test_dataset"})
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("predicted_label") == F.col("label")).alias("n_correct"),
            F.count_if(F.col("predicted_label") != BENIGN_LABEL).alias("flagged"),
        )
        .join(
            label_counts.withColumnRenamed("dataset", "train_dataset"),
            ["train_dataset", "label"],
            "left",
        )
        .fillna(0, ["n_train"])
        .select(*group_keys, *count_columns)
    )


def retrain_on_top_features(
    flows: DataFrame,
    labels: Sequence[str],
    fits: int = 4,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Run recursive feature elimination, keeping the top half by mean absolute Shapley value each round.

    If the explanations are faithful, the test F1 should degrade only slowly.
    """
    spark = flows.sparkSession
    flows = random_split(flows, seed=settings.seed)
    train_df = select_train_rows(flows)
    test_df = select_test_rows(flows)
    features, results = feature_columns(flows), []
    for round_no in range(1, fits + 1):
        forest = fit_forest(train_df, labels, settings, features)
        importance_df = mean_abs_shap(forest.inputs(train_df), forest, F.col("gt"))
        metrics_df = metrics.accuracy_and_f1(
            metrics.confusion_counts(score_flows(test_df, forest))
        )
        importance_rows, test_metrics = run_concurrently(
            spark, importance_df.collect, metrics_df.first
        )
        ranked_rows = sorted(
            importance_rows, key=lambda row: (-row.mean_abs_phi, row.feature)
        )
        results += [
            (round_no, rank, *row, test_metrics.f1)
            for rank, row in enumerate(ranked_rows, start=1)
        ]
        features = [row.feature for row in ranked_rows[: max(1, len(ranked_rows) // 2)]]
    schema = "round_no int, feature_rank int, feature string, importance double, test_f1 double"
    return local_table(spark, results, schema)
