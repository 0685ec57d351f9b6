"""Individual pipeline steps, exposed as standalone queries for inspecting their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import cleaning, curves, exemplars, labels, metrics, splits
from flowlens.queries.inputs import load_prepared_flows
from flowlens.schema import BENIGN_CLASS, HELDOUT_CLASSES
from flowlens.sources.tables import load


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the flow id, IP address and timestamp columns from the raw flows."""
    return cleaning.drop_identifiers(load(spark, data_dir, "raw_flows"))


def null_infinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace infinite values in the raw flows with null."""
    return cleaning.replace_infinities_with_null(load(spark, data_dir, "raw_flows"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw flows with a null label or any null or non-finite feature."""
    return cleaning.drop_incomplete_rows(load(spark, data_dir, "raw_flows"))


def exclude_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw flows labelled as failed attack attempts."""
    return cleaning.exclude_labels(load(spark, data_dir, "raw_flows"))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the uncleaned raw flows, ignoring identifiers and keeping the first occurrence."""
    return cleaning.deduplicate(drop_identifiers(spark, data_dir))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the raw flows."""
    return cleaning.clean_flows(load(spark, data_dir, "raw_flows"))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label in the cleaned flows to its class id."""
    return labels.build_label_dictionary(clean_flows(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row id and feature columns of each saved test row."""
    return cleaning.select_features(load(spark, data_dir, "test_rows"), keep=["row_id"])


def gather_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared flows in the held-out attack classes."""
    return splits.filter_classes(load_prepared_flows(spark, data_dir), HELDOUT_CLASSES)


def remaining_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared flows left for training after excluding the held-out attack classes."""
    return splits.exclude_classes(load_prepared_flows(spark, data_dir), HELDOUT_CLASSES)


def class_counts(
    spark: SparkSession, data_dir: str, split: str = splits.RANDOM
) -> DataFrame:
    """Count the flows of the held-out attack classes in the train and test sets of a split."""
    flows = splits.split_flows(load_prepared_flows(spark, data_dir), split)
    return splits.class_counts(flows, by=["side"])


def head_rows(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the first ``count`` prepared flows as a preview."""
    return exemplars.head_rows(load_prepared_flows(spark, data_dir), count)


def first_of_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first logged row for each run and class."""
    scored = load(spark, data_dir, "scored_rows").drop("probability")
    return exemplars.first_row_per_class(scored, ["run_id"])


def first_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first correctly predicted row for each run and class."""
    scored = load(spark, data_dir, "scored_rows").drop("probability")
    return exemplars.first_correct_per_class(scored, ["run_id"])


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's attack-versus-benign area under the PR curve, ranking rows by probability."""
    benign_probability = F.col("probability")[BENIGN_CLASS].alias("benign")
    scored = metrics.deduplicate_predictions(
        load(spark, data_dir, "scored_rows"), benign_probability
    )
    return curves.area_under_pr(scored, -F.col("benign"), ["run_id"])
