"""Audit saved runs and compare the predictions of logged runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.forests import model_test_dir
from flowlens.operators.joins import join_lookup
from flowlens.operators.metrics import deduplicate_predictions
from flowlens.schema import RUN_ID_LENGTH, RUN_ID_SPARK_FORMAT

_PAIR_COUNT_COLUMNS = [
    "shared_rows",
    "both_right",
    "only_a_right",
    "only_b_right",
    "both_wrong",
    "same_prediction",
]


def match_models_to_test_sets(models: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Join models to test sets by run id, flagging missing, orphaned and shared test sets."""
    dataset = F.expr(f"left(model_name, length(model_name) - {RUN_ID_LENGTH + 1})")
    model_dirs = models.select(model_test_dir(), "model_name", dataset.alias("dataset"))
    test_sets = test_rows.groupBy("test_dir").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("gt").cast("int").alias("n_classes"),
    )
    run_id = F.right("test_dir", F.lit(RUN_ID_LENGTH))
    status = (
        F.when(F.col("model_name").isNull(), "no_model")
        .when(F.col("n_rows") == 0, "no_test_set")
        .when(F.count("*").over(Window.partitionBy("test_dir")) > 1, "shared")
        .otherwise("ok")
    )
    latest_saved_at = F.max("saved_at").over(Window.partitionBy("dataset"))
    return (
        model_dirs.join(test_sets, "test_dir", "full")
        .fillna(0, ["n_rows", "n_classes"])
        .withColumn("saved_at", F.to_timestamp_ntz(run_id, F.lit(RUN_ID_SPARK_FORMAT)))
        .select(
            "test_dir",
            "model_name",
            "dataset",
            "saved_at",
            "n_rows",
            "n_classes",
            status.alias("status"),
            (
                F.col("model_name").isNotNull() & (F.col("saved_at") == latest_saved_at)
            ).alias("newest"),
        )
    )


def find_suspect_labels(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the flows that all runs of an experiment (at least two) misclassify as the same class.

    Different models rarely make the same error, so these flows may be mislabelled.
    """
    predictions = deduplicate_predictions(
        scored, "prediction", F.expr("probability[prediction] AS confidence")
    )
    return (
        join_lookup(predictions, runs.select("run_id", "experiment"), ["run_id"])
        .groupBy("experiment", "row_id", "gt")
        .agg(
            F.min("prediction").alias("taken_for"),
            F.max("prediction").alias("highest"),
            F.count("*").alias("runs"),
            F.avg("confidence").alias("mean_confidence"),
        )
        .where("runs > 1 AND taken_for = highest AND taken_for != gt")
        .drop("highest")
    )


def compare_runs(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each pair of runs in an experiment on their shared flows, including McNemar's statistic.

    Each flow is aggregated to one row with at most one outcome per run. Matrix products then count
    a batch of these rows for all runs at once, which avoids materializing a row per flow and run pair.
    """
    outcome = F.struct(
        "run_id",
        F.col("prediction").cast("int").alias("prediction"),
        (F.col("prediction") == F.col("gt")).alias("right"),
    )
    labelled = scored.where(F.col("gt").isNotNull())
    patterns = (
        join_lookup(labelled, runs.select("run_id", "experiment"), ["run_id"])
        .groupBy("experiment", "row_id")
        .agg(F.sort_array(F.collect_set(outcome)).alias("verdicts"))
        .where(F.size("verdicts") > 1)
        .groupBy("experiment", "verdicts")
        .agg(F.count("*").alias("flows"))
    )
    schema = ", ".join(
        f"{name} bigint" for name in ["run_a", "run_b", *_PAIR_COUNT_COLUMNS]
    )
    discordant_diff = (F.col("only_a_right") - F.col("only_b_right")).cast("double")
    return (
        patterns.mapInArrow(_count_pair_outcomes_in_batches, schema)
        .groupBy("run_a", "run_b")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS))
        .withColumn(
            "mcnemar",
            F.try_divide(
                discordant_diff * discordant_diff, F.expr("only_a_right + only_b_right")
            ),
        )
    )


def _count_pair_outcomes_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for experiment in batch["experiment"].unique():
            yield _count_pair_outcomes(
                batch.filter(pc.equal(batch["experiment"], experiment))
            )


def _count_pair_outcomes(patterns: pa.RecordBatch) -> pa.RecordBatch:
    """Compute pairwise counts for one experiment's runs from outcome patterns and their flow counts."""
    pattern_idx = pc.list_parent_indices(patterns["verdicts"]).to_numpy()
    run_id, prediction, is_correct = (
        field.to_numpy(zero_copy_only=False)
        for field in patterns["verdicts"].flatten().flatten()
    )
    run_ids, run_idx = np.unique(run_id, return_inverse=True)
    flow_counts = patterns["flows"].to_numpy()

    def build_indicator_matrix(mask: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(run_ids), len(patterns)))
        matrix[run_idx[mask], pattern_idx[mask]] = 1
        return matrix

    def count_joint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a * flow_counts) @ b.T).astype(np.int64)

    hits = build_indicator_matrix(is_correct)
    misses = build_indicator_matrix(~is_correct)
    cells = [
        count_joint(hits, hits),
        count_joint(hits, misses),
        count_joint(misses, hits),
        count_joint(misses, misses),
    ]
    class_indicators = (
        build_indicator_matrix(prediction == class_id)
        for class_id in np.unique(prediction)
    )
    pair_counts = [
        sum(cells),
        *cells,
        sum(count_joint(indicator, indicator) for indicator in class_indicators),
    ]
    a, b = np.nonzero(np.triu(pair_counts[0], 1))
    columns = [run_ids[a], run_ids[b], *(counts[a, b] for counts in pair_counts)]
    return pa.record_batch(columns, names=["run_a", "run_b", *_PAIR_COUNT_COLUMNS])
