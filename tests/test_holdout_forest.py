import pytest
from pyspark.sql import functions as F

from flowlens.operators import forests
from flowlens.operators.scoring import score_flows
from flowlens.plans.experiment import run_experiment
from flowlens.plans.prepare import prepare_table
from tests.support import assert_same_rows, to_records
from tests.test_deep_trees import DEEP_FOREST_SETTINGS, noise


def test_holdout_run_matches_saved_model_scores_without_repacking(
    spark, workspace, monkeypatch
):
    flows = prepare_table(
        workspace,
        "noise",
        noise(spark, 300).withColumn("label", F.col("gt").cast("string")),
    )
    with monkeypatch.context() as patch:
        for func_name in ("_pack_models", "_pack_nodes"):
            patch.setattr(
                forests, func_name, lambda *_: pytest.fail("a node table was packed")
            )
        run = run_experiment(
            workspace, "noise", "holdout", settings=DEEP_FOREST_SETTINGS, classes=[2]
        )
    expected = score_flows(flows, workspace.load_model(run.model_name)).select(
        "row_id", "probability"
    )
    assert_same_rows(
        run.predictions.select("row_id", "probability"),
        to_records(expected),
        tolerance=0,
    )
