"""Explain forest predictions with exact Shapley values and reports derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.shapley import shapley_sums
from flowlens.functions.values import feature_name, quoted, to_nine_decimals
from flowlens.operators.forests import Forests
from flowlens.operators.joins import join_lookup, repartition_if_small
from flowlens.operators.ordered import exact_quantiles, top_n_per_group
from flowlens.operators.scoring import score
from flowlens.operators.structure import cover
from flowlens.schema import BENIGN_CLASS
from flowlens.sources.storage import pin

ADDITIVITY_TOLERANCE = 1e-6


def with_shapley_values(
    inputs: DataFrame, forests: Forests, class_id: Column | int
) -> DataFrame:
    """Add ``phi``: each feature's contribution to a class probability, relative to the base value."""
    summed = forests.sum_over_trees(
        inputs, "phi", shapley_sums, F.lit(class_id).cast("int")
    )
    return _mean_over_trees(summed, forests)


def _mean_over_trees(summed: DataFrame, forests: Forests) -> DataFrame:
    mean = F.transform("phi", lambda total: total / F.col("num_trees"))
    return (
        forests.with_catalogue(summed, "num_trees")
        .withColumn("phi", mean)
        .drop("num_trees")
    )


def explain_all_classes(inputs: DataFrame, forests: Forests) -> DataFrame:
    """Return one row per input and ``class_id`` of its model, with ``phi``. Intended for small inputs."""
    class_ids = F.sequence(F.lit(0), F.size("class_labels") - 1)
    exploded = forests.with_catalogue(inputs, "class_labels").withColumn(
        "class_id", F.explode(class_ids)
    )
    summed = forests.sum_over_shards(
        exploded.drop("class_labels"), "phi", shapley_sums, F.col("class_id")
    )
    return _mean_over_trees(summed, forests)


def explode_features(explained: DataFrame, *keep: str) -> DataFrame:
    """Explode each row into one row per feature ``position``, with ``feature_value`` and ``phi``."""
    exploded = explained.select(
        *keep, "features", F.posexplode_outer("phi").alias("position", "phi")
    )
    value = F.col("features")[F.col("position")].alias("feature_value")
    return exploded.where(F.col("position").isNotNull()).select(
        *keep, "position", value, "phi"
    )


def base_values(forests: Forests) -> DataFrame:
    """Return each forest's expected output per class: the mean class proportion at its root nodes."""
    root_stats = (
        forests.nodes.where(F.col("node_no") == 0)
        .withColumn("cover", cover())
        .select(
            "model_name",
            "cover",
            F.posexplode("class_counts").alias("class_id", "weight"),
        )
        .groupBy("model_name", "class_id")
        .agg(
            F.avg(F.col("weight") / F.col("cover")).alias("base_value"),
            F.count_if(F.col("weight") > 0).cast("int").alias("trees_with_class"),
        )
    )
    label = F.col("class_labels")[F.col("class_id")].alias("label")
    return forests.with_catalogue(root_stats, "class_labels").select(
        "model_name", "class_id", label, "base_value", "trees_with_class"
    )


def with_base_value(df: DataFrame, forests: Forests, class_column: str) -> DataFrame:
    """Add the ``base_value`` of the class in ``class_column``, or 0 if the model lacks that class."""
    lookup = base_values(forests).select(
        "model_name", F.col("class_id").alias(class_column), "base_value"
    )
    joined = join_lookup(df, pin(lookup), ["model_name", class_column], "left")
    return joined.withColumn("base_value", F.zeroifnull("base_value"))


def shap_values(inputs: DataFrame, forests: Forests) -> DataFrame:
    """Return one row per input and feature, with its Shapley value for the input's true class."""
    explained = with_shapley_values(inputs, forests, F.col("gt"))
    return explode_features(explained, "model_name", "row_id", "gt").select(
        "model_name",
        "row_id",
        feature_name(forests.features),
        "gt",
        "feature_value",
        to_nine_decimals(F.col("phi")).alias("phi"),
    )


def shap_values_wide(
    inputs: DataFrame, forests: Forests, class_id: int = BENIGN_CLASS
) -> DataFrame:
    """Return the Shapley values for one class in wide format: one row per input, one column per feature."""
    explained = with_shapley_values(inputs, forests, class_id)
    columns = (
        f"phi[{position}] AS {quoted(name)}"
        for position, name in enumerate(forests.features)
    )
    return explained.withColumn("phi", F.transform("phi", to_nine_decimals)).selectExpr(
        "model_name", "row_id", *columns
    )


def contribution_table(examples: DataFrame, forests: Forests) -> DataFrame:
    """Build force plot data for each example and class.

    Features are ranked by absolute contribution, and ``running_total`` accumulates from the class's
    base value to its predicted probability.
    """
    plot_keys = ["model_name", "row_id", "class_id"]
    inputs = examples.select("model_name", "row_id", "gt", "features")
    explained = with_base_value(
        explain_all_classes(inputs, forests), forests, "class_id"
    )
    rounded_phi = to_nine_decimals(F.col("phi"))
    rank_window = Window.partitionBy(*plot_keys).orderBy(
        F.abs("shown").desc(), "feature"
    )
    cumulative_phi = F.sum("phi").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        explode_features(explained, *plot_keys, "gt", "base_value")
        .select("*", feature_name(forests.features), rounded_phi.alias("shown"))
        .withColumn("feature_rank", F.row_number().over(rank_window))
        .withColumn(
            "running_total", to_nine_decimals(F.col("base_value") + cumulative_phi)
        )
        .select(
            *plot_keys,
            "feature",
            "gt",
            "feature_value",
            F.col("shown").alias("phi"),
            F.signum("shown").cast("int").alias("direction"),
            "feature_rank",
            "running_total",
        )
    )


def additivity_check(inputs: DataFrame, forests: Forests) -> DataFrame:
    """Check that each prediction's base value plus its positive and negative contributions equals its probability."""
    scored = score(inputs, forests)
    explained = with_shapley_values(scored, forests, F.col("prediction"))

    def sum_contributions(clamp_fn) -> Column:
        zero = F.lit(0.0)
        return to_nine_decimals(
            F.aggregate("phi", zero, lambda acc, phi: acc + clamp_fn(phi, zero))
        )

    abs_error = F.expr("abs(base_value + push_up + push_down - probability)")
    return (
        with_base_value(explained, forests, "prediction")
        .select(
            "model_name",
            "row_id",
            "prediction",
            F.col("confidence").alias("probability"),
            "base_value",
            sum_contributions(F.greatest).alias("push_up"),
            sum_contributions(F.least).alias("push_down"),
        )
        .withColumn("additive", abs_error <= ADDITIVITY_TOLERANCE)
    )


def top_contributing_features(
    scored: DataFrame, forests: Forests, count: int = 3
) -> DataFrame:
    """Return the ``count`` features that contribute most to each row's prediction, ranked within the row."""
    explained = with_shapley_values(scored, forests, F.col("prediction"))
    # Encode phi (to nine decimals) and the feature name tiebreaker in one numeric sort key; structs sort slowly.
    sorted_names = sorted(forests.features)
    sort_keys = ", ".join(
        f"rint(get(phi, {position}) * 1e9) * {len(sorted_names)} - {sorted_names.index(name)}"
        for position, name in enumerate(forests.features)
    )
    top_keys = F.posexplode_outer(
        F.slice(F.sort_array("keys", asc=False), 1, count)
    ).alias("place", "key")
    return (
        explained.withColumn("keys", F.expr(f"array({sort_keys})"))
        .select("*", top_keys)
        .withColumn("position", F.expr("int(array_position(keys, key)) - 1"))
        .select(
            "row_id",
            (F.col("place") + 1).alias("reason_rank"),
            "predicted_label",
            feature_name(forests.features),
            F.expr("features[position] AS feature_value"),
            to_nine_decimals(F.expr("phi[position]")).alias("phi"),
        )
    )


def missed_attack_drivers(
    inputs: DataFrame, forests: Forests, count: int = 5
) -> DataFrame:
    """Return the features that contribute most to false negatives, per forest and attack class."""
    attacks = score(inputs.where(F.col("gt") > BENIGN_CLASS), forests)
    false_negatives = attacks.where(F.col("prediction") == BENIGN_CLASS)
    feature_means = (
        explode_features(
            with_shapley_values(false_negatives, forests, BENIGN_CLASS),
            "model_name",
            "gt",
        )
        .groupBy("model_name", "gt", "position")
        .agg(
            F.count("*").alias("misses"),
            to_nine_decimals(F.avg("phi")).alias("mean_phi"),
            F.avg("feature_value").alias("mean_value"),
        )
        .select("*", feature_name(forests.features))
    )
    order_by = [F.desc("mean_phi"), "feature"]
    return top_n_per_group(
        feature_means, ["model_name", "gt"], order_by, count, "driver_rank"
    ).select(
        "model_name", "gt", "driver_rank", "feature", "misses", "mean_phi", "mean_value"
    )


def shap_dependence(
    test_rows: DataFrame, forests: Forests, class_id: int = BENIGN_CLASS
) -> DataFrame:
    """Summarize each feature's Shapley values for a class by decile of the feature value.

    A value's decile is the number of exact decile boundaries below it, which avoids sorting the test set.
    """
    decile_cuts = exact_quantiles(
        repartition_if_small(test_rows), ["test_dir"], forests.features, parts=10
    )
    by_position = F.sort_array(F.collect_list(F.struct("position", "cuts")))
    cuts_by_test_set = pin(
        decile_cuts.groupBy("test_dir").agg(by_position["cuts"].alias("cuts"))
    )
    explained = with_shapley_values(forests.paired_inputs(test_rows), forests, class_id)
    decile = F.expr(
        " + ".join(f"int(cuts[position][{i}] < feature_value)" for i in range(9))
    )
    return (
        explode_features(
            join_lookup(explained, cuts_by_test_set, ["test_dir"]), "model_name", "cuts"
        )
        .groupBy("model_name", "position", decile.alias("decile"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("feature_value").alias("min_value"),
            F.max("feature_value").alias("max_value"),
            to_nine_decimals(F.avg("phi")).alias("mean_phi"),
            to_nine_decimals(F.min("phi")).alias("min_phi"),
            to_nine_decimals(F.max("phi")).alias("max_phi"),
        )
        .withColumn("position", feature_name(forests.features))
        .withColumnRenamed("position", "feature")
    )
