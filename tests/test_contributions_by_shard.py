import numpy as np
from pyspark import TaskContext

from flowlens.operators import explain
from flowlens.operators.training import ForestSettings, fit_forest
from tests.test_deep_trees import LABELS, noise


def test_large_forest_explains_row_with_one_task_per_shard(cramped_spark, monkeypatch):
    def fake_shapley_sums(trees, values: np.ndarray, _) -> np.ndarray:
        tree_counts = np.zeros(values.shape)
        tree_counts[:, TaskContext.get().partitionId()] = len(trees.roots)
        return tree_counts

    flows = noise(cramped_spark, 60)
    forest = fit_forest(flows, LABELS, ForestSettings(4, 30))
    monkeypatch.setattr(explain, "shapley_sums", fake_shapley_sums)
    shap_df = explain.explain_all_classes(
        forest.inputs(flows.where("row_id = 0")).repartition(1), forest
    )
    assert sorted(shap_df.select("class_id", "phi").collect()) == [
        (gt, [0.25] * 4 + [0]) for gt in range(3)
    ]
