import pytest

from flowlens.operators import forests
from flowlens.plans.studies import cross_validate
from tests.test_deep_trees import DEEP_FOREST_SETTINGS, LABELS, noise


def test_cross_validation_scores_folds_without_packing_node_table(spark, monkeypatch):
    for function_name in ("_pack_models", "_pack_nodes"):
        monkeypatch.setattr(
            forests, function_name, lambda *_: pytest.fail("a node table was read")
        )
    flows = noise(spark, 300).selectExpr("row_id", "gt", "double(gt) AS telling")
    predictions = cross_validate(flows, LABELS, 2, DEEP_FOREST_SETTINGS).collect()
    assert len(predictions) == 300 and all(
        row.prediction == row.gt for row in predictions
    )
