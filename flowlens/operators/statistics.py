"""Feature distribution statistics that provide context for interpreting model explanations."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.batches import to_matrix
from flowlens.functions.values import feature_array, feature_name, quoted
from flowlens.operators.cleaning import feature_columns
from flowlens.operators.ordered import (
    group_by_task_batch,
    exact_quantiles,
    running_sums,
    approx_quantiles,
    slice_by_range,
)
from flowlens.session import local_table

# 2 ** 14 HyperLogLog registers give distinct counts with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14


def fill_missing_features(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``position`` key with the feature name, adding a row of nulls for each missing feature."""
    feature_names = local_table(
        stats.sparkSession, enumerate(features), "position int, feature string"
    )
    return feature_names.join(stats, "position", "left").drop("position")


def _explode_features(
    flows: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    return flows.select(
        *id_columns, F.posexplode(feature_array(features)).alias("position", "value")
    )


def stats_by_class(flows: DataFrame) -> DataFrame:
    """Compute min, max, mean, sample standard deviation and exact lower median per label and feature."""
    features = feature_columns(flows)
    is_constant = (F.count("*") > 1) & (F.min("value") == F.max("value"))
    moments = (
        _explode_features(flows, features, "label")
        .groupBy("label", "position")
        .agg(
            F.count("*").alias("flows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_samp("value"))
            .alias("std_value"),
        )
    )
    medians = exact_quantiles(flows, ["label"], features, parts=2)
    return moments.join(medians, ["label", "position"]).select(
        "label",
        feature_name(features),
        *moments.columns[2:],
        F.col("cuts")[0].alias("median_value"),
    )


def compute_correlations(flows: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either feature is constant.

    Each task reduces its partition to centred moments, which are then pooled. This takes a single
    pass over the flows and avoids losing precision on large values.
    """
    features = sorted(feature_columns(flows))
    pair_rows = (
        (pair_id, *pair) for pair_id, pair in enumerate(combinations(features, 2))
    )
    pairs = local_table(
        flows.sparkSession, pair_rows, "pair bigint, feature_a string, feature_b string"
    )
    moments = flows.select(feature_array(features)).mapInArrow(
        _centred_moments,
        "pair bigint, n bigint, mean_a double, mean_b double, aa double, ab double, bb double",
    )
    pair_window = Window.partitionBy("pair")

    def mean_delta(mean_column: str):
        """Return the partition mean minus the global mean, or exactly 0 if all partition means are equal."""
        global_mean = F.sum(F.col("n") * F.col(mean_column)).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)
        all_equal = F.min(mean_column).over(pair_window) == F.max(mean_column).over(
            pair_window
        )
        return F.when(all_equal, 0.0).otherwise(F.col(mean_column) - global_mean)

    coefficient = F.expr(
        "try_divide(sum(ab + n * gap_a * gap_b),"
        " sqrt(sum(aa + n * gap_a * gap_a)) * sqrt(sum(bb + n * gap_b * gap_b)))"
    )
    pooled = (
        moments.withColumns(
            {"gap_a": mean_delta("mean_a"), "gap_b": mean_delta("mean_b")}
        )
        .groupBy("pair")
        .agg(coefficient.alias("r"))
    )
    return pairs.join(pooled, "pair", "left").selectExpr(
        "feature_a", "feature_b", "if(abs(r) > 1, signum(r), r) AS correlation"
    )


def _centred_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, offset, mean, comoments = 0, None, 0.0, 0.0
    for batch in filter(len, batches):
        values = to_matrix(batch[0])
        # Subtract the first row so that a constant feature is exactly 0 in every row.
        offset = values[0].copy() if offset is None else offset
        values = values - offset
        batch_mean = values.mean(axis=0)
        values -= batch_mean
        delta = batch_mean - mean
        batch_weight = len(values) / (n + len(values))
        comoments = (
            comoments + values.T @ values + np.outer(delta, delta) * n * batch_weight
        )
        mean = mean + delta * batch_weight
        n = n + len(values)
    if n:
        a, b = np.triu_indices(len(offset), 1)
        mean = mean + offset
        yield pa.record_batch(
            {
                "pair": np.arange(len(a)),
                "n": np.full(len(a), n),
                "mean_a": mean[a],
                "mean_b": mean[b],
                "aa": comoments[a, a],
                "ab": comoments[a, b],
                "bb": comoments[b, b],
            }
        )


def measure_feature_shift(
    flows: DataFrame, dataset_a: str, dataset_b: str
) -> DataFrame:
    """Compare two datasets per feature by row count, mean and exact Kolmogorov-Smirnov distance."""
    features = feature_columns(flows)
    selected = flows.where(F.col("dataset").isin(dataset_a, dataset_b))
    counts = (
        _explode_features(
            selected.withColumn("_first", F.col("dataset") == dataset_a),
            features,
            "_first",
        )
        .groupBy("position", "value")
        .agg(F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b"))
    )
    sliced = slice_by_range(counts, ["position"], "value")
    ks_distance_sql = (
        "max(abs(try_divide(a_so_far, a_total) - try_divide(b_so_far, b_total)))"
    )
    stats = (
        running_sums(sliced, ["position"], "value", ["a", "b"])
        .groupBy("position")
        .agg(
            F.sum("a").alias("n_a"),
            F.sum("b").alias("n_b"),
            F.expr("try_divide(sum(a * value), sum(a))").alias("mean_a"),
            F.expr("try_divide(sum(b * value), sum(b))").alias("mean_b"),
            F.expr(ks_distance_sql).alias("ks_distance"),
        )
    )
    stat_columns = [
        f"{stat}_{dataset}"
        for stat in ("n", "mean")
        for dataset in (dataset_a, dataset_b)
    ]
    filled_stats = fill_missing_features(stats, features).fillna(0, ["n_a", "n_b"])
    return filled_stats.toDF("feature", *stat_columns, "ks_distance")


def estimate_quantiles(flows: DataFrame, bins: int = 32) -> DataFrame:
    """Estimate each feature's equal-frequency bin boundaries, with a rank error of about 0.1%."""
    features = feature_columns(flows)
    return (
        approx_quantiles(flows, [], features, [i / bins for i in range(1, bins)])
        .select(
            F.col("n").alias("flows"),
            F.posexplode("quantiles").alias("position", "cuts"),
        )
        .select("flows", "position", F.posexplode("cuts").alias("cut", "cut_value"))
        .select(
            feature_name(features),
            (F.col("cut") + 1).alias("cut_no"),
            "flows",
            "cut_value",
        )
    )


def estimate_distinct_values(flows: DataFrame) -> DataFrame:
    """Return an approximate distinct count and an exact ``is_constant`` flag per label and feature."""
    features = feature_columns(flows)

    def build_summary_sql(name: str) -> str:
        value_hash = f"xxhash64({quoted(name)})"
        sketch = f"hll_sketch_agg({value_hash}, {_DISTINCT_SKETCH_BITS})"
        return f"struct({sketch} AS sketch, min({value_hash}) AS least, max({value_hash}) AS greatest)"

    # Hashing a single number is collision-free, so equal hashes imply equal values.
    is_constant = F.min("summary.least") == F.max("summary.greatest")
    estimate = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")), F.lit(2)
    )
    return (
        group_by_task_batch(flows, ["label"])
        .agg(
            F.expr(f"array({', '.join(map(build_summary_sql, features))})").alias(
                "summaries"
            )
        )
        .select("label", F.posexplode("summaries").alias("position", "summary"))
        .groupBy("label", feature_name(features))
        .agg(
            F.when(is_constant, 1).otherwise(estimate).alias("distinct_values"),
            is_constant.alias("is_constant"),
        )
    )
