"""Full-size tests for the predefined experiment queries: output schema, accuracy and saved artifacts."""

import pandas as pd
import pytest

from flowlens.queries import experiments
from flowlens.queries.captures_sql import PREPARE_FLOW_FOLDERS
from flowlens.queries.flows_sql import PREPARE_FLOWS
from flowlens.schema import FEATURES, HELDOUT_CLASSES
from flowlens.sources.workspace import Workspace
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

PREDICTION_SCHEMA = "row_id:bigint,gt:int,side:string,prediction:int"
PARAM_GRID = [(depth, trees) for depth in (10, 20, 30) for trees in (50, 100, 150)]


@pytest.fixture(scope="module")
def flows(medium_dir) -> pd.DataFrame:
    return run_sql(PREPARE_FLOWS, medium_dir).to_pandas()


def run_query(
    query, spark, data_dir: str, expected_schema: str
) -> tuple[pd.DataFrame, Workspace]:
    """Run a query, check its schema and that it has one row per prepared flow, and return the result and workspace."""
    workspace = Workspace.scratch(spark)
    result_df = query(spark, data_dir, root=workspace.root.path)
    assert result_df.schema.simpleString() == f"struct<{expected_schema}>"
    rows = result_df.toPandas()
    prepared = run_sql(PREPARE_FLOWS, data_dir).to_pandas()
    assert sorted(zip(rows.row_id, rows["gt"])) == sorted(
        zip(prepared.row_id, prepared["gt"])
    )
    return rows, workspace


def accuracy(rows: pd.DataFrame, column: str = "prediction") -> float:
    return (rows[column] == rows["gt"]).mean()


def select_best_params(scores: pd.DataFrame) -> tuple[int, int]:
    assert (
        sorted(zip(scores.max_depth, scores.num_trees)) == PARAM_GRID
        and scores.f1.between(0.8, 1).all()
    )
    _, *best_params = min(zip(-scores.f1.round(9), scores.max_depth, scores.num_trees))
    assert scores[scores.chosen][["max_depth", "num_trees"]].to_numpy().tolist() == [
        best_params
    ]
    return tuple(best_params)


@pytest.mark.parametrize(
    "query, data, floor",
    [
        (experiments.tuned_experiment_random, "medium", 0.95),
        (experiments.tuned_experiment_holdout, "small", 0.95),
        (experiments.fixed_experiment_random, "medium", 0.95),
        (experiments.fixed_experiment_holdout, "small", 0.97),
    ],
)
def test_experiment_scores_explains_and_saves_artifacts(
    spark, data_dirs, query, data, floor
):
    is_tuned = query.__name__.startswith("tuned")
    is_holdout = query.__name__.endswith("holdout")
    expected_schema = f"{PREDICTION_SCHEMA},{'best_depth:int,best_trees:int' if is_tuned else 'confidence:double'}"
    rows, workspace = run_query(query, spark, data_dirs[data], expected_schema)
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    assert (
        set(rows.prediction.dropna()) <= set(train["gt"])
        and test.prediction.notna().all()
    )
    if is_holdout:
        assert (
            rows["gt"].isin(HELDOUT_CLASSES) == (rows.side == "test")
        ).all() and accuracy(train) >= floor
    else:
        assert train.prediction.isna().all() and accuracy(test) >= floor

    (model_name,) = workspace.model_names()
    card = workspace.load_model(model_name).card
    expected_params = (30, 100)
    if is_tuned:
        expected_params = select_best_params(
            workspace.read_report(model_name, "grid_scores").toPandas()
        )
        assert set(zip(rows.best_depth, rows.best_trees)) == {expected_params}
    assert (card.max_depth, card.num_trees) == expected_params and tuple(
        card.feature_names
    ) == tuple(FEATURES)
    assert len(card.class_labels) == rows["gt"].nunique()

    exported_df = spark.read.csv(
        f"{workspace.root}/test_sets/test_data-{model_name[-15:]}", header=True
    )
    assert (exported_df.columns, exported_df.count()) == ([*FEATURES, "gt"], len(test))
    assert workspace.read_report(model_name, "metrics").first().accuracy == accuracy(
        test
    )
    assert workspace.read_report(
        model_name, "confusion"
    ).toPandas().n_rows.sum() == len(test)
    class_counts = {
        row.gt: row.class_rows
        for row in workspace.read_report(model_name, "class_counts").collect()
    }
    assert class_counts == {gt: (test["gt"] == gt).sum() for gt in HELDOUT_CLASSES}
    candidates = test[
        test["gt"].isin(HELDOUT_CLASSES)
        & ((test.prediction == test["gt"]) | is_tuned | is_holdout)
    ]
    contributions = workspace.read_report(model_name, "contributions").toPandas()
    assert (
        set(contributions.row_id) == set(candidates.groupby("gt").row_id.min()) != set()
    )


def test_grid_search_reports_all_scores_and_best_params(spark, small_dir):
    select_best_params(experiments.tune_forest(spark, small_dir).toPandas())


def test_cross_validation(spark, medium_dir):
    expected_schema = (
        "row_id:bigint,gt:int,fold:int,prediction:int,gt_probability:double"
    )
    rows, workspace = run_query(
        experiments.cross_validated_predictions, spark, medium_dir, expected_schema
    )
    assert accuracy(rows) >= 0.95 and rows.gt_probability.between(0, 1).all()
    fold_accuracy = pd.Series(
        {fold: accuracy(rows[rows.fold == fold]) for fold in range(4)}
    )
    report_df = workspace.read_report("cross_validation", "folds").select(
        "fold", "accuracy"
    )
    assert dict(report_df.collect()) == pytest.approx(fold_accuracy.to_dict())
    summary = workspace.read_report("cross_validation", "spread").first()
    assert (summary.mean_accuracy, summary.std_accuracy) == pytest.approx(
        (fold_accuracy.mean(), fold_accuracy.std())
    )


def test_port_ablation(spark, medium_dir):
    rows, workspace = run_query(
        experiments.port_ablation,
        spark,
        medium_dir,
        f"{PREDICTION_SCHEMA},prediction_without_ports:int",
    )
    test = rows[rows.side == "test"]
    recall = workspace.read_report("port_ablation", "recall").toPandas()
    for suffix, min_accuracy in [("", 0.95), ("_without_ports", 0.92)]:
        column = f"prediction{suffix}"
        assert (rows[column].isna() == (rows.side == "train")).all() and accuracy(
            test, column
        ) >= min_accuracy
        expected = {
            gt: accuracy(class_rows, column) for gt, class_rows in test.groupby("gt")
        }
        assert dict(zip(recall["gt"], recall[f"recall{suffix}"])) == pytest.approx(
            expected
        )


def test_attack_detector(spark, medium_dir):
    expected_schema = "row_id:bigint,gt:int,is_attack:boolean,side:string,attack_score:double,flagged:boolean"
    rows, workspace = run_query(
        experiments.attack_detector_holdout, spark, medium_dir, expected_schema
    )
    train = rows[rows.side == "train"]
    flag_rates = rows[rows.side == "test"].groupby("gt").flagged.mean()
    assert (rows.flagged == (rows.attack_score > 0.5)).all() and not train["gt"].isin(
        HELDOUT_CLASSES
    ).any()
    assert (train.flagged == train.is_attack).mean() >= 0.98 and flag_rates[0] <= 0.03
    report_df = workspace.read_report("detector", "rates").select("gt", "rate")
    assert dict(report_df.collect()) == pytest.approx(flag_rates.to_dict())


def test_leave_one_attack_out(spark, medium_dir, flows):
    rows = (
        experiments.leave_one_attack_out(spark, medium_dir).toPandas().sort_values("gt")
    )
    assert list(rows) == [
        "gt",
        "label",
        "n_train",
        "n_test",
        "flagged",
        "taken_for",
        "train_accuracy",
    ]
    assert (
        dict(zip(rows.label, rows.n_test))
        == flows[flows["gt"] > 0].label.value_counts().to_dict()
    )
    assert (rows.n_train + rows.n_test == len(flows)).all() and rows.flagged.between(
        0, rows.n_test
    ).all()
    assert (rows.taken_for != rows["gt"]).all() and (rows.train_accuracy >= 0.85).all()


def test_retrain_on_top_features(spark, medium_dir):
    rows = (
        experiments.retrain_on_top_features(spark, medium_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert list(rows) == [
        "round_no",
        "feature_rank",
        "feature",
        "importance",
        "test_f1",
    ]
    rounds = [round_rows for _, round_rows in rows.groupby("round_no")]
    assert (
        list(map(len, rounds)) == [32, 16, 8, 4]
        and rows[rows.round_no <= 2].test_f1.min() >= 0.8
    )
    for current_round, next_round in zip(rounds, rounds[1:]):
        assert current_round.importance.is_monotonic_decreasing and set(
            next_round.feature
        ) == set(current_round.feature[: len(next_round)])


def test_cross_dataset_transfer(spark, medium_dir):
    rows = experiments.cross_dataset_transfer(spark, medium_dir).toPandas()
    assert list(rows) == [
        "train_dataset",
        "test_dataset",
        "label",
        "n_train",
        "n_test",
        "n_correct",
        "flagged",
    ]
    label_counts = (
        run_sql(PREPARE_FLOW_FOLDERS, medium_dir)
        .to_pandas()
        .groupby(["dataset", "label"])
        .size()
    )
    assert (
        dict(zip(zip(rows.test_dataset, rows.label), rows.n_test))
        == label_counts.to_dict()
    )
    assert rows.n_train.tolist() == [
        label_counts.get(key, 0) for key in zip(rows.train_dataset, rows.label)
    ]
    assert not rows.n_correct[rows.n_train == 0].any()
    assert all(
        group.n_correct.sum() >= 0.85 * group.n_test.sum()
        for _, group in rows.groupby("train_dataset")
    )


def test_baseline_report(spark, small_dir):
    (report,) = experiments.fixed_experiment(spark, small_dir).collect()
    assert list(report.asDict()) == [
        "n_rows",
        "accuracy",
        "f1",
        "precision_0",
        "recall_0",
        "pr_area",
    ]
    assert all(0.85 <= score <= 1 for score in report[1:])
