import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from flowlens.operators.curves import area_under_pr
from flowlens.operators.metrics import REPORT_METRICS, confusion_counts, metric_report
from flowlens.session import local_table

pytestmark = pytest.mark.usefixtures("side_by_side")

MIXED_PREDICTIONS = [(0, 0)] * 3 + [
    (0, 1),
    (1, 1),
    (1, 1),
    (1, 2),
    (2, 0),
    (2, 0),
    (2, 2),
]


def compute_report_metrics(scored_df) -> tuple:
    return tuple(
        metric_report(confusion_counts(scored_df)).select(*REPORT_METRICS).first()
    )


@pytest.mark.parametrize(
    "pairs, expected",
    [
        (MIXED_PREDICTIONS, (0.6, 0.586667, 0.6, 0.75, 0.866667)),
        ([(7, 0), (10, 0), (10, 4), (11, 2)], (0, 0, None, None, 1)),
        ([(0, 1), (1, 1)], (0.5, 0.333333, 0, 0, 0.5)),
        ([(0, 0), (0, 1)], (0.5, 0.666667, 1, 0.5, 0)),
        ([(None, 0), (0, None)], (None,) * 5),
    ],
    ids=[
        "mixed",
        "held out",
        "benign never predicted",
        "no attacks",
        "nothing to count",
    ],
)
def test_metrics_match_known_values(spark, pairs, expected):
    assert compute_report_metrics(
        local_table(spark, pairs, "gt int, prediction int")
    ) == pytest.approx(expected, abs=1e-6)


def test_metrics_match_mllib_evaluators(spark):
    rng = random.Random(0)
    classes = rng.choices(range(6), weights=[9, 3, 2, 1, 1, 0], k=500)
    rows = [
        (gt, rng.choice([gt, gt, rng.randrange(6)]), rng.randrange(9) + min(gt, 2))
        for gt in classes
    ]
    scored_df = local_table(spark, rows, "gt int, prediction double, score double")
    metric_names = ["accuracy", "f1", "precisionByLabel", "recallByLabel"]
    evaluators = [
        MulticlassClassificationEvaluator(labelCol="gt", metricName=name)
        for name in metric_names
    ]
    expected = [evaluator.evaluate(scored_df) for evaluator in evaluators]

    def compute_mllib_pr_auc(score_col: str) -> float:
        options = {
            "labelCol": "gt",
            "rawPredictionCol": score_col,
            "metricName": "areaUnderPR",
        }
        return BinaryClassificationEvaluator(**options).evaluate(scored_df)

    assert compute_report_metrics(scored_df) == pytest.approx(
        (*expected, compute_mllib_pr_auc("prediction"))
    )
    assert area_under_pr(scored_df, F.col("score")).first().pr_area == pytest.approx(
        compute_mllib_pr_auc("score")
    )
