import pytest
from pyspark.ml.classification import RandomForestClassifier

from flowlens.plans import studies


def test_leave_one_attack_out_does_not_cache_flows_per_attack(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib caches the flows of each fit"),
    )
    flows = spark.range(300).selectExpr(
        "id AS row_id", "id % 3 AS dst_port", "int(id % 3) AS gt"
    )
    results_df = studies.leave_one_attack_out(flows, ["a", "b", "c"]).select(
        "gt", "n_train", "n_test", "train_accuracy"
    )
    assert sorted(results_df.collect()) == [(1, 200, 100, 1.0), (2, 200, 100, 1.0)]
