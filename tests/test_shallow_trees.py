import pytest

from flowlens.operators import deep_trees
from flowlens.operators.training import ForestSettings, fit_forest
from tests.support import assert_same_rows, to_records
from tests.test_deep_trees import LABELS, noise


def test_shallow_fit_on_large_input_produces_same_trees_without_shuffling_rows(
    spark, cramped_spark, monkeypatch
):
    settings = ForestSettings(num_trees=3, max_depth=6, mllib_depth=0)
    expected = to_records(fit_forest(noise(spark), LABELS, settings).nodes)
    monkeypatch.setattr(
        deep_trees,
        "_finish_branches",
        lambda *_: pytest.fail("rows were shuffled for each tree"),
    )
    assert_same_rows(
        fit_forest(noise(cramped_spark), LABELS, settings).nodes, expected, tolerance=0
    )
