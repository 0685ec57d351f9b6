"""Compute precision-recall curves, alert thresholds and calibration from logged probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.joins import join_lookup
from flowlens.operators.metrics import deduplicate_predictions, pr_trapezoid_area
from flowlens.operators.ordered import (
    add_slice_offsets,
    top_n_per_group,
    running_sums,
    slice_by_range,
    running_sums_within_slices,
    with_count_below,
)
from flowlens.schema import BENIGN_CLASS
from flowlens.sources.storage import pin

_RUN_KEYS = ["run_id"]
_NUM_SCORE_QUANTILES = 1023


def _cumulative_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count ``rows`` and ``attacks`` per distinct value, with running sums in ascending value order."""
    counts = df.groupBy(*by, value_col).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("gt") > BENIGN_CLASS).alias("attacks"),
        F.lit(1).alias("points"),
    )
    return running_sums(
        slice_by_range(counts, by, value_col),
        by,
        value_col,
        ["rows", "attacks", "points"],
    )


def _cumulative_counts_by_benign_probability(scored: DataFrame) -> DataFrame:
    benign_probability = F.col("probability")[BENIGN_CLASS].alias("benign_probability")
    return _cumulative_counts(
        deduplicate_predictions(scored, benign_probability),
        _RUN_KEYS,
        "benign_probability",
    )


def area_under_pr(
    scored: DataFrame, score: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact attack-versus-benign ``pr_area`` for any score that is higher for attacks."""
    labelled = scored.where(F.col("gt").isNotNull()).withColumn("_descending", -score)
    area = F.sum(pr_trapezoid_area("rows", "attacks")).alias("pr_area")
    return _cumulative_counts(labelled, by, "_descending").groupBy(*by).agg(area)


def attack_pr_curve(scored: DataFrame) -> DataFrame:
    """Compute each run's precision-recall curve, flagging flows at or below each benign probability."""
    points = _cumulative_counts_by_benign_probability(scored).withColumn(
        "area", pr_trapezoid_area("rows", "attacks")
    )
    points = pin(
        running_sums_within_slices(points, _RUN_KEYS, "benign_probability", ["area"])
    )
    return add_slice_offsets(points, points, _RUN_KEYS, ["area"]).selectExpr(
        "run_id",
        "points_so_far AS point_no",
        "benign_probability",
        "rows_so_far AS flagged",
        "attacks_so_far AS caught",
        "attacks_so_far / rows_so_far AS alert_precision",
        "coalesce(try_divide(attacks_so_far, attacks_total), 0) AS alert_recall",
        "area_so_far",
    )


def alert_thresholds(
    scored: DataFrame, budgets: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Find each run's highest threshold within each budget of false positives per 1,000 benign flows."""
    false_positives = F.col("rows_so_far") - F.col("attacks_so_far")
    benign_count = F.col("rows_total") - F.col("attacks_total")
    within_budget = 1000 * false_positives <= F.col("budget_per_mille") * benign_count
    true_positives = F.zeroifnull(F.max(F.when(within_budget, F.col("attacks_so_far"))))
    return (
        _cumulative_counts_by_benign_probability(scored)
        .withColumn("budget_per_mille", F.explode(F.lit(list(budgets))))
        .groupBy("run_id", "budget_per_mille")
        .agg(
            F.max(F.when(within_budget, F.col("benign_probability"))).alias(
                "threshold"
            ),
            F.zeroifnull(F.max(F.when(within_budget, false_positives))).alias(
                "false_alarms"
            ),
            true_positives.alias("caught"),
            F.try_divide(true_positives, F.max("attacks_total")).alias("attack_recall"),
        )
    )


def estimate_class_pr_areas(scored: DataFrame) -> DataFrame:
    """Estimate each true class's one-vs-rest precision-recall AUC to within 0.01.

    Scores are binned at quantiles of the class's positive rows, with one bin per cut point and one
    per interval between them. An interval holds at most about 0.1% of the positives, which bounds the
    error however rare the class is. With fewer positives than cut points, the area is exact.
    """
    curve_keys = ["run_id", "class_id"]
    positive_scores = deduplicate_predictions(
        scored, F.col("probability")[F.col("gt")].alias("score")
    )
    quantiles_sql = ", ".join(
        f"{i / (_NUM_SCORE_QUANTILES - 1)!r}D" for i in range(_NUM_SCORE_QUANTILES)
    )
    cut_points = positive_scores.groupBy("run_id", F.col("gt").alias("class_id")).agg(
        F.expr(
            f"array_distinct(percentile_approx(score, array({quantiles_sql}), 20000))"
        ).alias("cuts")
    )
    scores = (
        join_lookup(
            deduplicate_predictions(scored, "probability"), pin(cut_points), _RUN_KEYS
        ).withColumn("score", F.zeroifnull(F.get("probability", "class_id")))
        # Rows scoring below every positive add no area, because recall has already reached 1.
        .where("score >= cuts[0]")
    )
    bin_no = F.expr("2 * below + int(get(cuts, below) <=> score)").alias("bin_no")
    curve_window = Window.partitionBy(*curve_keys)
    cumulative_window = curve_window.orderBy(F.desc("bin_no"))
    return (
        with_count_below(scores, "below", "cuts", "score", _NUM_SCORE_QUANTILES)
        .groupBy(*curve_keys, bin_no)
        .agg(
            F.count("*").alias("rows"), F.expr("count_if(gt = class_id)").alias("hits")
        )
        .withColumns(
            {
                "rows_so_far": F.sum("rows").over(cumulative_window),
                "hits_so_far": F.sum("hits").over(cumulative_window),
                "hits_total": F.sum("hits").over(curve_window),
            }
        )
        .groupBy(*curve_keys)
        .agg(
            F.sum("hits").alias("positives"),
            F.least(F.sum(pr_trapezoid_area("rows", "hits")), F.lit(1.0)).alias(
                "pr_area"
            ),
        )
    )


def _confidence() -> Column:
    return F.col("probability")[F.col("prediction")].alias("confidence")


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy per run and confidence bin."""
    bin_no = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return (
        deduplicate_predictions(scored, "prediction", _confidence())
        .groupBy("run_id", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("gt")).alias("n_correct"),
            F.avg("confidence").alias("mean_confidence"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def most_confident_errors(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-confidence misclassifications per run and true class."""
    gt_probability = F.col("probability")[F.col("gt")].alias("gt_probability")
    misclassified = scored.where(F.col("prediction") != F.col("gt"))
    errors = deduplicate_predictions(
        misclassified, "prediction", _confidence(), gt_probability
    )
    order_by = [F.desc("confidence"), "row_id"]
    return top_n_per_group(
        errors, ["run_id", "gt"], order_by, top_n, "error_rank"
    ).select(
        "run_id",
        "gt",
        "error_rank",
        "row_id",
        "prediction",
        "confidence",
        "gt_probability",
    )
