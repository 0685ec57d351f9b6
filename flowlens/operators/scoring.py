"""Classify flows with stored trees."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.trees import Trees
from flowlens.functions.values import all_finite, argmax_class, string_array_literal
from flowlens.operators.forests import Forest, Forests, model_test_dir, packed_features
from flowlens.operators.joins import join_lookup, repartition_if_small
from flowlens.operators.splits import filter_classes
from flowlens.schema import BENIGN_CLASS, BENIGN_LABEL, FEATURES, HELDOUT_CLASSES

_MODELS_PER_PASS = 100


def assemble_features(
    test_rows: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Join test rows to their models and assemble ``features`` in the order each model expects.

    Fails if a feature is missing, non-numeric, null or NaN.
    """

    def get_feature_index(name):
        position = F.array_position(string_array_literal(features), name).cast("int")
        missing_error = F.raise_error(
            F.concat(F.lit("a model needs the missing feature "), name)
        )
        return F.when(position > 0, position - 1).otherwise(missing_error)

    def get_feature_value(index):
        value = F.col("table_order")[index]
        message = F.concat(
            F.lit("null or NaN in feature "), string_array_literal(features)[index]
        )
        return F.when(value <= float("inf"), value).otherwise(F.raise_error(message))

    feature_positions = models.select(
        model_test_dir(),
        "model_name",
        F.transform("feature_names", get_feature_index).alias("positions"),
    )
    packed = test_rows.withColumn("table_order", packed_features(test_rows, features))
    return (
        join_lookup(packed, feature_positions, ["test_dir"])
        .withColumn("features", F.transform("positions", get_feature_value))
        .drop("table_order", "positions")
    )


def score(inputs: DataFrame, forests: Forests) -> DataFrame:
    """Add each row's votes, probabilities, prediction, predicted label and confidence."""
    with_votes = forests.with_votes(inputs, "raw_prediction")
    votes = F.col("raw_prediction")
    num_trees = F.col("num_trees")
    prediction = F.col("prediction")
    return (
        forests.with_catalogue(with_votes, "num_trees", "class_labels")
        .withColumns(
            {
                "probability": F.transform(votes, lambda vote: vote / num_trees),
                "prediction": argmax_class("raw_prediction", "num_trees"),
            }
        )
        .withColumns(
            {
                "predicted_label": F.col("class_labels")[prediction],
                "confidence": F.try_divide(votes[prediction], num_trees),
            }
        )
        .drop("num_trees", "class_labels")
    )


def score_flows(flows: DataFrame, forest: Forest) -> DataFrame:
    """Score the flows whose features are all finite, regardless of label."""
    packed_features(flows, forest.features)
    return score(forest.inputs(flows.where(all_finite(flows, forest.features))), forest)


def select_unscorable_flows(flows: DataFrame, forest: Forest) -> DataFrame:
    """Return the flows that :func:`score_flows` skips."""
    return flows.where(~all_finite(flows, forest.features))


def score_flows_or_null(flows: DataFrame, forest: Forest) -> DataFrame:
    """Return all flows with their scores, which are null for flows that cannot be scored."""
    scored = score_flows(flows, forest).drop("model_name", "features")
    return scored.unionByName(
        select_unscorable_flows(flows, forest), allowMissingColumns=True
    )


def predict_with_truncated_forests(
    inputs: DataFrame,
    forests: Forests,
    tree_limits: Iterable[int],
    depth_limits: Iterable[int],
) -> DataFrame:
    """Predict with the first N trees truncated to a maximum depth, one row per input and pair of limits."""
    tree_limits = sorted(set(tree_limits))
    depth_limits = sorted(set(depth_limits))
    vote_fn = partial(
        Trees.cut_votes, tree_limits=tree_limits, depth_limits=depth_limits
    )
    limit_pairs = list(product(depth_limits, tree_limits))
    limit_structs = ", ".join(
        f"named_struct('cut_no', {index}, 'tree_limit', {tree_limit}, 'depth_limit', {depth_limit})"
        for index, (depth_limit, tree_limit) in enumerate(limit_pairs)
    )
    num_classes = (F.array_size("all_votes") / len(limit_pairs)).cast("int")
    with_votes = forests.with_catalogue(
        forests.sum_over_trees(inputs, "all_votes", vote_fn), "num_trees"
    )
    return (
        with_votes.selectExpr("*", f"inline(array({limit_structs}))")
        .withColumn(
            "votes",
            F.slice("all_votes", F.col("cut_no") * num_classes + 1, num_classes),
        )
        .withColumn("trees_used", F.least("tree_limit", "num_trees"))
        .withColumn("prediction", argmax_class("votes", "trees_used"))
        .drop("all_votes", "votes", "cut_no", "num_trees")
    )


def evaluate_truncated_forests(
    inputs: DataFrame,
    forests: Forests,
    tree_limits: Iterable[int] = (5, 20, 50, 100),
    depth_limits: Iterable[int] = (2, 5, 10, 30),
) -> DataFrame:
    """Compute each forest's accuracy when limited to fewer or shallower trees."""
    return (
        predict_with_truncated_forests(inputs, forests, tree_limits, depth_limits)
        .groupBy("model_name", "tree_limit", "depth_limit", "trees_used")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("gt")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def evaluate_by_day(flows: DataFrame, forests: Forests) -> DataFrame:
    """Evaluate every forest per day on complete, labelled flows, comparing labels as strings."""
    packed = repartition_if_small(flows).select(
        F.col("flow_time").cast("date").alias("flow_day"),
        "label",
        packed_features(flows, forests.features).alias("features"),
    )
    is_attack = F.col("label") != BENIGN_LABEL
    is_alert = F.col("prediction") > BENIGN_CLASS

    def evaluate_models(model_names: list[str]) -> DataFrame:
        inputs = packed.withColumn(
            "model_name", F.explode(string_array_literal(model_names))
        )
        return (
            score(inputs, forests.where(F.col("model_name").isin(model_names)))
            .groupBy("model_name", "flow_day")
            .agg(
                F.count("*").alias("flows"),
                F.count_if(F.col("label") == F.col("predicted_label")).alias("correct"),
                F.count_if(is_attack).alias("attacks"),
                F.count_if(is_attack & ~is_alert).alias("missed"),
                F.count_if(~is_attack & is_alert).alias("false_alarms"),
            )
        )

    model_names = [
        row.model_name for row in forests.models.select("model_name").toLocalIterator()
    ]
    metrics = evaluate_models(model_names[:_MODELS_PER_PASS])
    for start in range(_MODELS_PER_PASS, len(model_names), _MODELS_PER_PASS):
        metrics = metrics.unionByName(
            evaluate_models(model_names[start : start + _MODELS_PER_PASS])
        )
    return metrics


def unseen_attack_outcomes(
    inputs: DataFrame, forests: Forests, classes: Iterable[int] = HELDOUT_CLASSES
) -> DataFrame:
    """Return each forest's distribution of predictions for the flows of held-out classes."""
    attack_score = F.expr(
        "aggregate(slice(probability, 2, size(probability)), 0D, (a, b) -> a + b)"
    )
    class_total = F.sum("n_rows").over(Window.partitionBy("model_name", "gt"))
    return (
        score(filter_classes(inputs, classes), forests)
        .groupBy("model_name", "gt", "prediction", "predicted_label")
        .agg(F.count("*").alias("n_rows"), F.avg(attack_score).alias("attack_score"))
        .withColumn("share_of_true", F.col("n_rows") / class_total)
        .withColumn("mean_attack_score", F.col("attack_score"))
        .drop("attack_score")
    )
