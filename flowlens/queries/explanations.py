"""Explainability queries for the saved forests, evaluated on their own test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import explain, importance
from flowlens.operators.exemplars import class_exemplars
from flowlens.operators.scoring import score
from flowlens.operators.splits import DEFAULT_SEED, HOLDOUT, filter_classes
from flowlens.queries.inputs import load_saved_forests, load_saved_test_sets
from flowlens.schema import BENIGN_CLASS, HELDOUT_CLASSES
from flowlens.sources.tables import load


def base_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forest's SHAP base value (expected output) per class."""
    return explain.base_values(load_saved_forests(spark, data_dir))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the probability of each test row's true class."""
    return explain.shap_values(*load_saved_test_sets(spark, data_dir))


def shap_values_wide(
    spark: SparkSession, data_dir: str, class_id: int = BENIGN_CLASS
) -> DataFrame:
    """Return each test row's SHAP values for one class, with one column per feature."""
    return explain.shap_values_wide(*load_saved_test_sets(spark, data_dir), class_id)


def contribution_table(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Return force plot data for one example of each of the given attack classes."""
    inputs, forests = load_saved_test_sets(spark, data_dir)
    scored = forests.with_catalogue(
        score(filter_classes(inputs, classes), forests), "split_mode"
    )
    examples = class_exemplars(
        scored, classes, ["model_name"], F.col("split_mode") != HOLDOUT
    )
    return explain.contribution_table(examples, forests)


def shap_additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the base value and SHAP values sum to the forest's output for each test row."""
    return explain.additivity_check(*load_saved_test_sets(spark, data_dir))


def shap_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by SHAP importance for each forest and class."""
    return importance.shap_feature_ranking(*load_saved_test_sets(spark, data_dir))


def missed_attack_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features that contribute most to attacks being misclassified as benign."""
    return explain.missed_attack_drivers(*load_saved_test_sets(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how a feature's SHAP value for the benign class varies with the feature's value."""
    return explain.shap_dependence(
        load(spark, data_dir, "test_rows"), load_saved_forests(spark, data_dir)
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the accuracy drop from permuting each feature, as an independent check on SHAP."""
    return importance.permutation_importance(
        *load_saved_test_sets(spark, data_dir), seed
    )
