"""Queries over logged predictions: evaluate runs, compare them and select rows for inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import curves, exemplars, metrics, runs, tuning
from flowlens.operators.joins import join_lookup
from flowlens.operators.splits import HOLDOUT, filter_classes
from flowlens.schema import HELDOUT_CLASSES
from flowlens.sources.tables import load

_RUN_KEY = ["run_id"]


def _confusion_counts(scored_df: DataFrame) -> DataFrame:
    return metrics.confusion_counts(
        metrics.deduplicate_predictions(scored_df, "prediction"), _RUN_KEY
    )


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, weighted F1, benign precision and recall, and PR AUC."""
    report = metrics.metric_report(
        _confusion_counts(load(spark, data_dir, "scored_rows")), _RUN_KEY
    )
    return metrics.fill_missing_runs(
        load(spark, data_dir, "scoring_runs").select("run_id"), report
    )


def heldout_class_report(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Compute each run's metrics on the held-out classes only, whether or not it was trained on them."""
    heldout_df = filter_classes(load(spark, data_dir, "scored_rows"), classes)
    report = metrics.alert_report(_confusion_counts(heldout_df), _RUN_KEY).drop(
        "false_alarms", "missed"
    )
    runs_df = load(spark, data_dir, "scoring_runs").select("run_id", "split_mode")
    return metrics.fill_missing_runs(runs_df, report)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class, to show performance on rare attacks."""
    return metrics.per_class_metrics(
        _confusion_counts(load(spark, data_dir, "scored_rows")), _RUN_KEY
    )


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix in long format."""
    return metrics.confusion_table(
        _confusion_counts(load(spark, data_dir, "scored_rows")), _RUN_KEY
    )


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hyperparameter combinations of each logged grid search by validation F1."""
    grid_runs = load(spark, data_dir, "scoring_runs").where("run_stage = 'validation'")
    scored_df = join_lookup(
        load(spark, data_dir, "scored_rows"),
        grid_runs.select(*_RUN_KEY),
        _RUN_KEY,
        "left_semi",
    )
    grid_scores = grid_runs.join(
        metrics.accuracy_and_f1(_confusion_counts(scored_df), _RUN_KEY), "run_id"
    ).select("run_id", "experiment", "max_depth", "num_trees", "n_rows", "f1")
    return tuning.rank_grid_points(grid_scores, ["experiment"], last_resort=_RUN_KEY)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs in an experiment on their shared flows, using McNemar's statistic."""
    return runs.compare_runs(
        load(spark, data_dir, "scored_rows"), load(spark, data_dir, "scoring_runs")
    )


def attack_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's attack-versus-benign precision-recall curve from its predicted probabilities."""
    return curves.attack_pr_curve(load(spark, data_dir, "scored_rows"))


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes attack recall for each run and false alarm budget."""
    return curves.alert_thresholds(load(spark, data_dir, "scored_rows"))


def approx_class_pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-vs-rest PR AUC per run and class."""
    return curves.estimate_class_pr_areas(load(spark, data_dir, "scored_rows"))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy per run and confidence bin."""
    return curves.calibration_bins(load(spark, data_dir, "scored_rows"))


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confident misclassifications per run and class, for explanation or relabeling."""
    return curves.most_confident_errors(load(spark, data_dir, "scored_rows"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly mislabeled flows, which all runs of an experiment misclassify as the same class."""
    return runs.find_suspect_labels(
        load(spark, data_dir, "scored_rows"), load(spark, data_dir, "scoring_runs")
    )


def first_correct_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row, and the first correctly predicted row with its position, per run and class."""
    scored_df = load(spark, data_dir, "scored_rows").drop("probability")
    return exemplars.first_correct_positions(scored_df, _RUN_KEY)


def class_exemplars(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Select one exemplar per test run and attack class, requiring a correct prediction except in hold-out runs."""
    test_runs = load(spark, data_dir, "scoring_runs").where("run_stage = 'test'")
    scored_df = join_lookup(
        load(spark, data_dir, "scored_rows"), test_runs, _RUN_KEY
    ).selectExpr(
        "run_id",
        "gt",
        "row_id",
        "int(prediction) AS prediction",
        "probability[gt] AS gt_probability",
        "split_mode",
    )
    exemplars_df = exemplars.class_exemplars(
        scored_df, classes, _RUN_KEY, F.col("split_mode") != HOLDOUT
    )
    return exemplars_df.drop("split_mode")
