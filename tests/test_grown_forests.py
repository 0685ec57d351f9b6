import pytest
from pyspark.sql import functions as F

from flowlens.operators.forests import Forest
from flowlens.operators.scoring import score_flows
from flowlens.operators.training import ForestSettings, fit_forest
from flowlens.session import FOREST_BYTES
from tests.support import assert_same_rows, to_records
from tests.test_deep_trees import LABELS, noise


@pytest.mark.parametrize("forest_bytes", [200_000, 128 << 20])
def test_fitted_forest_matches_reloaded_scores_without_reading_node_table(
    spark, forest_bytes
):
    session = spark.newSession()
    session.conf.set(FOREST_BYTES, forest_bytes)
    flows = noise(session, 600)
    fitted = fit_forest(flows, LABELS, ForestSettings(8, 9))
    reloaded = Forest(fitted.card, fitted.nodes)
    fitted.nodes = fitted.nodes.where(
        F.assert_true(F.col("node_no") < 0, "the node table was read").isNull()
    )
    actual, expected = (
        score_flows(flows, forest).select("row_id", "probability")
        for forest in (fitted, reloaded)
    )
    assert_same_rows(actual, to_records(expected), tolerance=0)
