"""Experiment and study queries that train random forests.

Each query runs in a new workspace in the shared folder. Queries that save models or reports accept
a ``root`` argument to use a specific workspace instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import training, tuning
from flowlens.operators.metrics import REPORT_METRICS
from flowlens.operators.scoring import score_flows
from flowlens.operators.splits import (
    HOLDOUT,
    RANDOM,
    select_test_rows,
    random_split,
    select_train_rows,
)
from flowlens.plans import experiment, studies
from flowlens.plans.prepare import prepare_folder
from flowlens.queries.inputs import (
    DATASET,
    create_capture_workspace,
    load_captured_flows,
    build_processed_workspace,
)
from flowlens.schema import TEST, TRAIN
from flowlens.session import local_table, map_concurrently
from flowlens.sources.storage import stage_as_parquet

_PREDICTION_COLUMNS = ["row_id", "gt", "side", "prediction"]


def _run_experiment(
    spark: SparkSession, data_dir: str, root: str | None, split: str, **options
) -> experiment.ExperimentResult:
    return experiment.run_experiment(
        build_processed_workspace(spark, data_dir, root), DATASET, split, **options
    )


def _predictions_with_best_params(result: experiment.ExperimentResult) -> DataFrame:
    model_card = result.forest.card
    best_params = {
        "best_depth": F.lit(model_card.max_depth),
        "best_trees": F.lit(model_card.num_trees),
    }
    return result.predictions.select(*_PREDICTION_COLUMNS).withColumns(best_params)


def fixed_experiment(
    spark: SparkSession, data_dir: str, split: str = RANDOM, root: str | None = None
) -> DataFrame:
    """Run the baseline experiment with default hyperparameters and return its metrics."""
    return _run_experiment(spark, data_dir, root, split).metrics


def fixed_experiment_random(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return per-flow predictions from the baseline experiment on a 75/25 random split."""
    return _run_experiment(spark, data_dir, root, RANDOM).predictions.select(
        *_PREDICTION_COLUMNS, "confidence"
    )


def fixed_experiment_holdout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return per-flow predictions from the baseline experiment on held-out attack classes."""
    return _run_experiment(spark, data_dir, root, HOLDOUT).predictions.select(
        *_PREDICTION_COLUMNS, "confidence"
    )


def tuned_experiment_random(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return per-flow predictions on a 75/25 split, using the best of nine grid search candidates."""
    return _predictions_with_best_params(
        _run_experiment(spark, data_dir, root, RANDOM, grid=tuning.Grid())
    )


def tuned_experiment_holdout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return per-flow predictions on held-out attacks, using the best of nine grid search candidates."""
    return _predictions_with_best_params(
        _run_experiment(spark, data_dir, root, HOLDOUT, grid=tuning.Grid())
    )


def fixed_experiment_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline experiment end to end from raw CSV files and return metrics per dataset."""
    workspace = create_capture_workspace(spark, data_dir)

    def evaluate_dataset(dataset: str) -> tuple | None:
        if prepare_folder(workspace, dataset, require_usable_file=False).isEmpty():
            return None
        result = experiment.run_experiment(workspace, dataset)
        counts_by_split = dict(result.predictions.groupBy("side").count().collect())
        split_sizes = counts_by_split.get(TRAIN, 0), counts_by_split.get(TEST, 0)
        metric_values = result.metrics.select(*REPORT_METRICS).first()
        return (
            dataset,
            sum(split_sizes),
            len(result.forest.card.class_labels),
            *split_sizes,
            *metric_values,
        )

    summaries = filter(
        None,
        map_concurrently(spark, evaluate_dataset, workspace.datasets(), parallelism=2),
    )
    base_schema = (
        "dataset string, flows bigint, classes int, n_train bigint, n_test bigint"
    )
    return local_table(
        spark,
        summaries,
        base_schema + "".join(f", {metric} double" for metric in REPORT_METRICS),
    )


def fit_forest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit the default forest on all prepared flows, save it, and return its node table."""
    workspace = build_processed_workspace(spark, data_dir, root)
    model_name = f"{DATASET}-{workspace.claim_run_id()}"
    forest = training.fit_forest(
        *experiment.load_processed(workspace, DATASET), model_name=model_name
    )
    return workspace.save_model(forest).nodes.drop("model_name")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 of nine grid search candidates on the training set, flagging the best."""
    flows, labels = experiment.load_processed(
        build_processed_workspace(spark, data_dir), DATASET
    )
    return tuning.tune_forest(select_train_rows(random_split(flows)), labels)


def explain_test_set(
    spark: SparkSession, data_dir: str, sample_size: int | None = None
) -> DataFrame:
    """Fit a small forest on a 70/30 split and return SHAP values for every test flow."""
    workspace = build_processed_workspace(spark, data_dir)
    return experiment.explain_test_set(workspace, DATASET, sample_size=sample_size)


def save_and_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a forest's test predictions before saving with those from the reloaded run."""
    workspace = build_processed_workspace(spark, data_dir)
    flows, labels = experiment.load_processed(workspace, DATASET)
    flows = random_split(flows)
    forest = training.fit_forest(
        select_train_rows(flows), labels, training.QUICK_FOREST
    )
    original_df = score_flows(select_test_rows(flows), forest).select(
        *_PREDICTION_COLUMNS, "confidence"
    )
    model_name = experiment.save_run(
        workspace, DATASET, forest, select_test_rows(flows)
    )
    reloaded_df = experiment.rescore_run(workspace, model_name).selectExpr(
        "row_id",
        "prediction AS reloaded_prediction",
        "confidence AS reloaded_confidence",
    )
    return experiment.with_unscored_train_rows(
        original_df.join(reloaded_df, "row_id", "left"), flows
    )


def leave_one_attack_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each attack class is still detected when excluded from training."""
    workspace = build_processed_workspace(spark, data_dir)
    return studies.leave_one_attack_out(*experiment.load_processed(workspace, DATASET))


def attack_detector_holdout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Evaluate a binary detector on held-out attacks and benign flows; write score and rate reports."""
    workspace = build_processed_workspace(spark, data_dir, root)
    flows, _ = workspace.processed_flows(DATASET)
    detections = workspace.write_report(
        "detector", "scores", studies.detect_unseen_attacks(flows)
    )
    workspace.write_report("detector", "rates", studies.detection_rates(detections))
    return detections


def port_ablation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare predictions with and without port features and write a per-class recall report."""
    workspace = build_processed_workspace(spark, data_dir, root)
    predictions = studies.port_ablation(*experiment.load_processed(workspace, DATASET))
    predictions = workspace.write_report("port_ablation", "predictions", predictions)
    workspace.write_report(
        "port_ablation", "recall", studies.recall_with_and_without_ports(predictions)
    )
    return predictions


def cross_validated_predictions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return 4-fold out-of-fold predictions and write reports of per-fold metrics and their spread."""
    workspace = build_processed_workspace(spark, data_dir, root)
    predictions = studies.cross_validate(*experiment.load_processed(workspace, DATASET))
    fold_metrics = workspace.write_report(
        "cross_validation", "folds", studies.fold_scores(predictions)
    )
    workspace.write_report(
        "cross_validation", "spread", studies.summarize_fold_scores(fold_metrics)
    )
    return predictions


def retrain_on_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on only the top features by SHAP importance and return the resulting metrics."""
    workspace = build_processed_workspace(spark, data_dir)
    return studies.retrain_on_top_features(
        *experiment.load_processed(workspace, DATASET)
    )


def cross_dataset_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forests across datasets to detect overfitting to one dataset's flow meter artifacts."""
    return studies.cross_dataset_transfer(
        stage_as_parquet(load_captured_flows(spark, data_dir))
    )
