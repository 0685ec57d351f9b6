"""Queries that audit saved forests, inspect their structure and rescore their test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import runs, scoring, splits, structure
from flowlens.queries.inputs import load_saved_forests, load_saved_test_sets
from flowlens.schema import HELDOUT_CLASSES
from flowlens.sources.tables import load


def match_models_to_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match models to their test sets, flagging missing, orphaned and shared test sets."""
    models = load(spark, data_dir, "saved_models")
    return runs.match_models_to_test_sets(models, load(spark, data_dir, "test_rows"))


def split_class_audit(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Count the flows of the given attack classes in each saved test set."""
    return splits.class_counts(
        load(spark, data_dir, "test_rows"), classes, ["test_dir"]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each saved test row into the feature vector that its model expects."""
    models = load(spark, data_dir, "saved_models")
    assembled = scoring.assemble_features(load(spark, data_dir, "test_rows"), models)
    return assembled.select("model_name", "row_id", "features", "gt")


def rescore_saved_runs(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Rescore the named model's saved test set with its stored trees; defaults to all models."""
    forests = load_saved_forests(spark, data_dir)
    if model_name is not None:
        forests = forests.named(model_name)
    inputs = forests.paired_inputs(load(spark, data_dir, "test_rows"))
    return scoring.score(inputs, forests).selectExpr(
        "model_name",
        "row_id",
        "gt",
        "prediction",
        "predicted_label",
        "confidence",
        "prediction = gt AS correct",
    )


def unseen_attack_outcomes(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Return the distribution of predicted classes for attacks held out of training."""
    forests = load_saved_forests(spark, data_dir).where(
        F.col("split_mode") == splits.HOLDOUT
    )
    inputs = forests.paired_inputs(load(spark, data_dir, "test_rows"))
    return scoring.unseen_attack_outcomes(inputs, forests, classes)


def smaller_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate accuracy with fewer or shallower trees, without retraining."""
    return scoring.evaluate_truncated_forests(*load_saved_test_sets(spark, data_dir))


def tree_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and depth of every saved tree."""
    return structure.tree_shapes(load_saved_forests(spark, data_dir))


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a readable detection rule from every leaf of the saved trees."""
    return structure.leaf_rules(load_saved_forests(spark, data_dir))


def split_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity decrease, as a cheap check on the SHAP ranking."""
    return structure.split_gain_importance(load_saved_forests(spark, data_dir))
