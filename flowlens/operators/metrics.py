"""Classification metrics, all derived from one confusion matrix so that predictions are read once.

``group_cols`` names the columns that identify a run. Everything downstream of :func:`confusion_counts`
works on at most one row per run, true class and predicted class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.values import sum_where
from flowlens.schema import BENIGN_CLASS

REPORT_METRICS = ("accuracy", "f1", "precision_0", "recall_0", "pr_area")


def deduplicate_predictions(scored: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate logged predictions with a known true class, keeping the ids, ``gt`` and ``columns``."""
    labelled = scored.where(F.col("gt").isNotNull())
    normalized = labelled.withColumn("prediction", F.col("prediction").cast("int"))
    return normalized.select("run_id", "row_id", "gt", *columns).distinct()


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``n_rows`` per true and predicted class, ignoring rows where either is null."""
    return (
        scored.where(F.col("gt").isNotNull() & F.col("prediction").isNotNull())
        .groupBy(*group_cols, "gt", F.col("prediction").cast("int").alias("prediction"))
        .agg(F.count("*").alias("n_rows"))
    )


def confusion_table(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each cell's share of its true class and of its predicted class."""

    def share_of(column: str) -> Column:
        return F.col("n_rows") / F.sum("n_rows").over(
            Window.partitionBy(*group_cols, column)
        )

    return _repartition_by_run(confusion, group_cols).withColumns(
        {"share_of_true": share_of("gt"), "share_of_predicted": share_of("prediction")}
    )


def _repartition_by_run(confusion: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition once so that later aggregations and windows within a run need no further shuffle."""
    return (
        confusion.repartition(*group_cols) if group_cols else confusion.repartition(1)
    )


def _class_totals(confusion: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix's marginal totals and the metrics for every true or predicted class."""
    is_actual = F.col("gt") == F.col("class_id")
    is_predicted = F.col("prediction") == F.col("class_id")
    return (
        _repartition_by_run(confusion, group_cols)
        .withColumn(
            "class_id", F.explode(F.array_distinct(F.array("gt", "prediction")))
        )
        .groupBy(*group_cols, "class_id")
        .agg(
            sum_where(is_actual, "n_rows").alias("n_true"),
            sum_where(is_predicted, "n_rows").alias("n_predicted"),
            sum_where(is_actual & is_predicted, "n_rows").alias("n_correct"),
            sum_where(is_predicted & (F.col("gt") > BENIGN_CLASS), "n_rows").alias(
                "attacks"
            ),
        )
        .withColumns(
            {
                "class_precision": F.expr(
                    "coalesce(try_divide(n_correct, n_predicted), 0)"
                ),
                "class_recall": F.expr("try_divide(n_correct, n_true)"),
                "class_f1": F.expr("2 * n_correct / (n_true + n_predicted)"),
            }
        )
    )


def per_class_metrics(
    confusion: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every true class."""
    totals = _class_totals(confusion, group_cols).where("n_true > 0")
    return totals.withColumnRenamed("class_id", "gt").drop("attacks")


def _overall_metric_exprs() -> list[Column]:
    return [
        F.expr("coalesce(sum(n_true), 0) AS n_rows"),
        F.expr("sum(n_correct) / sum(n_true) AS accuracy"),
        F.expr("sum(n_true * class_f1) / sum(n_true) AS f1"),
    ]


def accuracy_and_f1(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and support-weighted ``f1``."""
    return (
        _class_totals(confusion, group_cols)
        .groupBy(*group_cols)
        .agg(*_overall_metric_exprs())
    )


def pr_trapezoid_area(count_col: str, positives_col: str) -> Column:
    """Return the area that one distinct score contributes under the precision-recall curve.

    Requires that score's ``count_col`` and ``positives_col``, their running sums ``<name>_so_far``, and
    ``<positives_col>_total``. The curve starts at recall 0 with the first score's precision.
    """
    precision = f"try_divide({positives_col}_so_far, {count_col}_so_far)"
    prev_precision = f"coalesce(try_divide({positives_col}_so_far - {positives_col}, {count_col}_so_far - {count_col}), {precision})"
    return F.expr(
        f"if({positives_col} = 0, 0D, {positives_col} / {positives_col}_total * ({precision} + {prev_precision}) / 2)"
    )


def metric_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and the five standard metrics, which are null for empty input.

    ``f1`` is weighted by class support. Precision and recall are for the benign class, and null if
    no row is benign. ``pr_area`` treats attacks as positive and ranks rows by predicted class id;
    use :func:`flowlens.operators.curves.area_under_pr` to rank by any other score.
    """
    run_window = Window.partitionBy(*(group_cols or [F.lit(0)]))
    cumulative_window = run_window.orderBy(F.desc("class_id"))
    is_benign = (F.col("class_id") == BENIGN_CLASS) & (F.col("n_true") > 0)
    pr_area = F.sum(pr_trapezoid_area("n_predicted", "attacks"))
    return (
        _class_totals(confusion, group_cols)
        .withColumns(
            {
                "n_predicted_so_far": F.sum("n_predicted").over(cumulative_window),
                "attacks_so_far": F.sum("attacks").over(cumulative_window),
                "attacks_total": F.sum("attacks").over(run_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            *_overall_metric_exprs(),
            F.max(F.when(is_benign, F.col("class_precision"))).alias("precision_0"),
            F.max(F.when(is_benign, F.col("class_recall"))).alias("recall_0"),
            F.when(pr_area > 1, 1.0).otherwise(pr_area).alias("pr_area"),
        )
    )


def alert_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, weighted F1 and alert statistics, treating any predicted attack as an alert."""
    is_attack = F.col("class_id") > BENIGN_CLASS
    return (
        _class_totals(confusion, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_overall_metric_exprs(),
            (sum_where(is_attack, "n_predicted") / F.sum("n_true")).alias(
                "detected_share"
            ),
            (
                sum_where(is_attack, "n_predicted") - sum_where(is_attack, "attacks")
            ).alias("false_alarms"),
            sum_where(~is_attack, "attacks").alias("missed"),
        )
    )


def fill_missing_runs(runs: DataFrame, report: DataFrame) -> DataFrame:
    """Left-join the report onto ``runs``, setting ``n_rows`` to 0 for runs without predictions."""
    return runs.join(report, "run_id", "left").fillna(0, ["n_rows"])
