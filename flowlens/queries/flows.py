"""Queries that clean, split and profile the raw flow table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import exemplars, quality, splits, statistics
from flowlens.operators.cleaning import clean_flows, filter_usable_flows
from flowlens.operators.labels import (
    resolve_class_ids,
    class_labels,
    encode_labels,
    build_label_dictionary,
)
from flowlens.plans.daily import FlowLedger, capture_day
from flowlens.plans.prepare import prepare_table
from flowlens.queries.inputs import DATASET
from flowlens.schema import FEATURES, HELDOUT_CLASSES
from flowlens.sources.storage import pin, new_scratch_folder
from flowlens.sources.tables import load
from flowlens.sources.workspace import Workspace


def prepare_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the raw flows, write them with their label dictionary, and read them back."""
    return prepare_table(
        Workspace.scratch(spark), DATASET, load(spark, data_dir, "raw_flows")
    )


def merge_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table incrementally by capture day; replaying a day is a no-op."""
    flows = load(spark, data_dir, "raw_flows")
    ledger = FlowLedger(new_scratch_folder(spark, "ledger"), flows.schema)
    for day in ledger.merge_days(flows)[:1]:
        ledger.merge_days(flows.where(capture_day() == day))
    return ledger.read().select(
        "row_id", "label", "gt", "copies", "first_day", "last_day"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows dropped by each cleaning step and the flows remaining, per label."""
    return quality.cleaning_funnel(load(spark, data_dir, "raw_flows"))


def bad_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid values per feature to show which features cause the most dropped rows."""
    return quality.profile_invalid_values(load(spark, data_dir, "raw_flows"))


def duplicate_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate groups, distinguishing redelivered records from distinct flows with equal features."""
    return quality.find_duplicate_groups(load(spark, data_dir, "raw_flows"))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows with identical features but different labels, which no classifier can separate."""
    return quality.find_conflicting_labels(load(spark, data_dir, "raw_flows"))


def identifier_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage from each identifier and port column."""
    return quality.measure_label_leakage(load(spark, data_dir, "raw_flows"))


def _load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize only the row ids and labels needed for a split, so features are read only once."""
    return pin(
        clean_flows(load(spark, data_dir, "raw_flows")).select("row_id", "label")
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = splits.DEFAULT_WEIGHTS,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Assign each prepared flow to train or test using a reproducible random split."""
    return splits.random_split(
        encode_labels(_load_labelled_ids(spark, data_dir)), weights, seed
    ).drop("label")


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test flows in the random split that match a training flow, ignoring the source port."""
    return quality.measure_split_overlap(
        splits.random_split(clean_flows(load(spark, data_dir, "raw_flows")))
    )


def holdout_split(
    spark: SparkSession, data_dir: str, classes: Sequence[int | str] = HELDOUT_CLASSES
) -> DataFrame:
    """Split the prepared flows by holding out whole classes, and write a report of their counts."""
    labelled_ids = _load_labelled_ids(spark, data_dir)
    label_dictionary = build_label_dictionary(labelled_ids)
    held_out_ids = resolve_class_ids(
        classes, class_labels(label_dictionary) if str in map(type, classes) else ()
    )
    flows = splits.holdout_split(
        encode_labels(labelled_ids, label_dictionary), held_out_ids
    )
    counts = splits.class_counts(splits.select_test_rows(flows), held_out_ids)
    Workspace.scratch(spark).write_report(DATASET, "held_out_counts", counts)
    return flows


def export_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the holdout test set as CSV under a run id, and read it back."""
    cleaned_df = clean_flows(load(spark, data_dir, "raw_flows"))
    test_df = splits.filter_classes(encode_labels(cleaned_df), HELDOUT_CLASSES)
    workspace = Workspace.scratch(spark)
    return workspace.export_test_set(workspace.claim_run_id(), test_df)


def working_sample(
    spark: SparkSession, data_dir: str, size: int = exemplars.WORKING_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` prepared flows for quick experiments, using the full table's class ids."""
    flows = load(spark, data_dir, "raw_flows")
    sample = encode_labels(
        exemplars.take_working_sample(flows, size),
        build_label_dictionary(filter_usable_flows(flows)),
    )
    return sample.select("row_id", "sample_no", *FEATURES, "gt")


def feature_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's min, max, mean, standard deviation and median per class."""
    return statistics.stats_by_class(
        pin(clean_flows(load(spark, data_dir, "raw_flows")))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations; redundant features share their SHAP attribution."""
    return statistics.compute_correlations(
        clean_flows(load(spark, data_dir, "raw_flows"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that divide each feature into 32 equal-frequency bins."""
    return statistics.estimate_quantiles(
        clean_flows(load(spark, data_dir, "raw_flows"))
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality per class; low cardinality suggests a tool's fingerprint."""
    return statistics.estimate_distinct_values(
        filter_usable_flows(load(spark, data_dir, "raw_flows"))
    )
