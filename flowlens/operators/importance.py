"""Global feature importance for forests: SHAP and permutation importance."""

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.shapley import shapley_sums_of_all_classes
from flowlens.functions.trees import Trees
from flowlens.functions.values import (
    all_finite,
    feature_name,
    in_sample,
    string_array_literal,
    to_nine_decimals,
)
from flowlens.operators.explain import explode_features, with_shapley_values
from flowlens.operators.forests import Forest, Forests
from flowlens.operators.joins import join_lookup
from flowlens.operators.scoring import score
from flowlens.operators.splits import DEFAULT_SEED
from flowlens.schema import BENIGN_CLASS
from flowlens.sources.storage import pin

_PERMUTATION_GROUP_SIZE = 1000


def shap_feature_ranking(inputs: DataFrame, forests: Forests) -> DataFrame:
    """Rank the features of every forest and class by mean absolute Shapley value."""
    group_cols = ["model_name", "class_id"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("mean_abs_phi"), "feature"
    )
    num_features = len(forests.features)
    means = forests.with_catalogue(
        forests.mean_over_inputs(inputs, shapley_sums_of_all_classes), "num_trees"
    )
    return (
        means.selectExpr(
            "*",
            f"int(position DIV {num_features}) AS class_id",
            f"position % {num_features} AS feature_no",
        )
        .select(
            *group_cols,
            feature_name(forests.features, "feature_no"),
            to_nine_decimals(F.expr("mean_abs / num_trees")).alias("mean_abs_phi"),
            to_nine_decimals(F.expr("mean / num_trees")).alias("mean_phi"),
        )
        .withColumn("feature_rank", F.row_number().over(rank_window))
    )


def mean_abs_shap(
    inputs: DataFrame, forest: Forest, class_id: Column | int
) -> DataFrame:
    """Compute each feature's mean absolute Shapley value over the inputs for the given class."""
    return (
        explode_features(with_shapley_values(inputs, forest, class_id))
        .groupBy("position")
        .agg(to_nine_decimals(F.avg(F.abs("phi"))).alias("mean_abs_phi"))
        .select(feature_name(forest.features), "mean_abs_phi")
    )


def required_sample_size(
    relative_error: float, absolute_error: float, means: int, risk: float
) -> int:
    """Return the sample size needed to estimate ``means`` means of values in [0, 1], for any distribution.

    By Bernstein's inequality, the probability that the estimate of any mean ``m`` is off by more than
    ``relative_error * m + absolute_error`` is then at most ``risk``.
    """
    worst_case_factor = 1 / (2 * relative_error * absolute_error) + 2 / (
        3 * absolute_error
    )
    return ceil(worst_case_factor * log(2 * means / risk))


def estimate_shap_importance(
    flows: DataFrame,
    forest: Forest,
    class_id: int = BENIGN_CLASS,
    relative_error: float = 0.05,
    absolute_error: float = 0.0005,
    risk: float = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate mean absolute Shapley values from a sample sized to meet the given error bounds."""
    finite_flows = flows.where(all_finite(flows, forest.features))
    num_flows = finite_flows.count()
    sample_size = required_sample_size(
        relative_error, absolute_error, len(forest.features), risk
    )
    sampled_flows = finite_flows.where(
        in_sample(F.col("row_id"), sample_size / max(1, num_flows), seed)
    )
    # Sampling leaves partitions nearly empty; repartition to one task per core to get full batches.
    sample_inputs = forest.inputs(sampled_flows).repartition(
        forest.spark.sparkContext.defaultParallelism, "row_id"
    )
    return mean_abs_shap(sample_inputs, forest, class_id).select(
        "feature", F.lit(num_flows).cast("bigint").alias("flows"), "mean_abs_phi"
    )


def permutation_importance(
    inputs: DataFrame, forests: Forests, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each forest's drop in accuracy when a feature's values are randomly permuted.

    A tree that reaches a different leaf reduces the predicted class's margin by at most two votes, so
    a row is rescored only for the features that affect enough trees to change its prediction.
    """
    is_correct = (F.col("prediction") == F.col("gt")).cast("int")
    margin = F.expr(
        "array_max(raw_prediction) - zeroifnull(get(sort_array(raw_prediction, false), 1))"
    )
    scored_cols = [
        "model_name",
        "row_id",
        "gt",
        "features",
        is_correct.alias("right"),
        margin.alias("lead"),
    ]
    scored = pin(score(inputs, forests).select(*scored_cols))
    baselines = pin(
        scored.groupBy("model_name").agg(
            F.count("*").alias("n"), F.avg("right").alias("accuracy")
        )
    )

    paired = _with_permuted_features(scored, baselines, seed)
    permuted_sql = ", ".join(
        f"if(position = {i}, lent, features[{i}])" for i in range(len(forests.features))
    )
    permuted_inputs = (
        forests.sum_over_trees(
            paired, "disturbed", Trees.disturbed_trees, F.col("donor")
        )
        .select("*", F.posexplode("donor").alias("position", "lent"))
        .where("disturbed[position] > 0 AND 2 * disturbed[position] + 1 > lead")
        .selectExpr(
            "model_name",
            "gt",
            "right",
            "position",
            f"array({permuted_sql}) AS features",
        )
    )
    losses = (
        score(permuted_inputs, forests)
        .groupBy("model_name", "position")
        .agg(F.sum(F.col("right") - is_correct).alias("lost"))
    )
    features = F.posexplode(string_array_literal(forests.features)).alias(
        "position", "feature"
    )
    # Scale by (n - 1) / n: a row is never its own donor here, but a uniform draw would pick it with probability 1 / n.
    accuracy_drop = F.expr("coalesce(lost, 0) / n * (n - 1) / n").alias("accuracy_drop")
    return (
        baselines.select("*", features)
        .join(losses, ["model_name", "position"], "left")
        .select("model_name", "feature", "accuracy", accuracy_drop)
    )


def _with_permuted_features(
    df: DataFrame, baselines: DataFrame, seed: int
) -> DataFrame:
    """Hash each model's rows into small groups and add ``donor``, the next row's features, wrapping around."""
    group_id = F.pmod(
        F.xxhash64("row_id", F.lit(seed)), F.ceil(F.col("n") / _PERMUTATION_GROUP_SIZE)
    )
    window = Window.partitionBy("model_name", "ring_no").orderBy(
        F.xxhash64(F.lit(seed), "row_id")
    )
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        join_lookup(df, baselines, ["model_name"])
        .withColumn("ring_no", group_id)
        .repartition(num_partitions, "model_name", "ring_no")
        .withColumn(
            "donor",
            F.coalesce(
                F.lead("features").over(window), F.first("features").over(window)
            ),
        )
    )
