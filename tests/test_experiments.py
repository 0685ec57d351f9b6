"""End-to-end experiment tests: test-set accuracy and the artifacts saved to the workspace."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flowlens.operators.forests import Forest
from flowlens.operators.splits import select_test_rows, random_split
from flowlens.operators.training import ForestSettings
from flowlens.plans.experiment import explain_test_set, rescore_run, run_experiment
from flowlens.queries import experiments
from flowlens.queries.flows_sql import PREPARE_FLOWS
from flowlens.queries.inputs import DATASET, build_processed_workspace
from flowlens.schema import FEATURES, HELDOUT_CLASSES
from flowlens.sources.tables import load
from flowlens.sources.workspace import Workspace
from tests.brute_force import weighted_f1
from tests.support import assert_same_rows, to_records, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

RUN_ID = "29-02-2024-1200"
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=4, max_depth=6)


@pytest.fixture(scope="module")
def prepared(spark, medium_dir) -> Workspace:
    return build_processed_workspace(spark, medium_dir)


@pytest.fixture(scope="module")
def baseline(prepared):
    return run_experiment(prepared, DATASET, run_id=RUN_ID)


def test_baseline_scores_only_test_rows_and_meets_accuracy_threshold(
    baseline, medium_dir
):
    rows = baseline.predictions.toPandas()
    flows = run_sql(PREPARE_FLOWS, medium_dir).to_pandas()
    assert sorted(zip(rows.row_id, rows["gt"])) == sorted(
        zip(flows.row_id, flows["gt"])
    )
    assert (rows.prediction.isna() == (rows.side == "train")).all()

    test_rows = rows[rows.side == "test"]
    metrics = baseline.metrics.first()
    assert (
        metrics.n_rows == len(test_rows)
        and test_rows.confidence.between(0, 1, "right").all()
    )
    assert metrics.accuracy == (test_rows.prediction == test_rows["gt"]).mean() >= 0.95
    assert metrics.f1 == pytest.approx(
        weighted_f1(list(zip(test_rows["gt"], test_rows.prediction)))
    )
    class_counts = {row.gt: row.class_rows for row in baseline.class_counts.collect()}
    assert class_counts == {gt: (test_rows["gt"] == gt).sum() for gt in HELDOUT_CLASSES}


def test_baseline_explains_first_correct_prediction_per_target_class(baseline):
    correct_df = baseline.predictions.where("prediction = gt AND gt IN (7, 10, 11)")
    expected = correct_df.groupBy("gt").agg(
        F.min("row_id").alias("row_id"),
        F.min_by("confidence", "row_id").alias("running_total"),
    )
    final_totals_df = baseline.contributions.where(
        "class_id = gt AND feature_rank = 32"
    )
    assert expected.count() == 3
    assert_same_rows(final_totals_df.select(*expected.columns), expected)


def test_run_reloaded_by_name_reproduces_scores(spark, prepared, baseline):
    reopened = Workspace(spark.newSession(), prepared.root.path)
    assert reopened.model_names() == [baseline.model_name] == [f"{DATASET}-{RUN_ID}"]
    assert reopened.load_test_set(baseline.model_name).columns == [*FEATURES, "gt"]
    score_cols = ["gt", "prediction", "confidence"]
    expected = baseline.predictions.where("side = 'test'").select(*score_cols)
    assert_same_rows(
        rescore_run(reopened, baseline.model_name).select(*score_cols),
        expected,
        tolerance=0,
    )
    assert_same_rows(
        reopened.read_report(baseline.model_name, "metrics"), baseline.metrics
    )


def test_existing_run_cannot_be_overwritten(prepared, baseline):
    with pytest.raises(FileExistsError):
        run_experiment(prepared, DATASET, settings=SMALL_FOREST_SETTINGS, run_id=RUN_ID)
    single_tree_forest = Forest(
        replace(baseline.forest.card, num_trees=1),
        baseline.forest.nodes.where("tree_no = 0"),
    )
    with pytest.raises(FileExistsError):
        prepared.save_model(single_tree_forest)
    assert prepared.load_model(baseline.model_name).card == baseline.forest.card


def test_every_test_flow_is_explained(spark, medium_dir):
    rows = to_records(experiments.explain_test_set(spark, medium_dir))
    test_rows = [row for row in rows if row["side"] == "test"]
    assert len(rows) == len(run_sql(PREPARE_FLOWS, medium_dir))
    assert len(test_rows) / len(rows) == pytest.approx(0.3, abs=0.03)
    assert all((row["phi"] is None) == (row["side"] == "train") for row in rows)
    assert sum(row["prediction"] == row["gt"] for row in test_rows) >= 0.85 * len(
        test_rows
    )
    for row in test_rows:
        assert row["base_value"] + sum(row["phi"]) == pytest.approx(
            row["probability"], abs=1e-9
        )


def test_sample_size_limits_explanations_to_working_sample(prepared, medium_dir):
    explained_df = explain_test_set(
        prepared, DATASET, sample_size=200, settings=SMALL_FOREST_SETTINGS
    )
    expected = run_sql(
        f"SELECT row_id, gt FROM ({PREPARE_FLOWS}) ORDER BY row_id LIMIT 200",
        medium_dir,
    )
    assert_same_rows(explained_df.select("row_id", "gt"), expected)


def test_scores_are_unchanged_after_save_and_reload(spark, odd_dir):
    rows = experiments.save_and_reload_run(spark, odd_dir).collect()
    assert len(rows) == len(run_sql(PREPARE_FLOWS, odd_dir))
    for row in rows:
        assert (row.prediction is None) == (row.side == "train")
        assert (row.prediction, row.confidence) == (
            row.reloaded_prediction,
            row.reloaded_confidence,
        )


def test_experiment_from_files_handles_tiny_and_unusable_datasets(spark, odd_dir):
    reports = {
        row.dataset: row
        for row in experiments.fixed_experiment_from_files(spark, odd_dir).collect()
    }
    assert set(reports) == {"original", "corrected", "_tiny set=1"}
    assert all(row.n_train + row.n_test == row.flows for row in reports.values())
    assert (
        reports["_tiny set=1"].flows == 1 and reports["_tiny set=1"][5:] == (None,) * 5
    )
    num_correct = reports["original"].accuracy * reports["original"].n_test
    assert num_correct == pytest.approx(round(num_correct))


@pytest.mark.parametrize(
    "query",
    [
        experiments.tuned_experiment_random,
        experiments.fixed_experiment_holdout,
        experiments.fixed_experiment_from_files,
        experiments.explain_test_set,
        experiments.leave_one_attack_out,
        experiments.cross_dataset_transfer,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
