import numpy as np
import pytest

from flowlens.functions.trees import Trees
from flowlens.operators.cleaning import drop_incomplete_rows
from flowlens.operators.joins import measure_size_bytes
from flowlens.operators.scoring import score_flows
from flowlens.queries.inputs import SERVING_MODEL, load_live_traffic
from flowlens.session import FOREST_BYTES
from tests.support import assert_same_rows, to_records


@pytest.fixture(scope="module")
def forest(spark, small_dir):
    return load_live_traffic(spark, small_dir, SERVING_MODEL)[1]


def test_packing_reduces_size_and_is_lossless(forest):
    trees = Trees(forest.nodes.toArrow())
    assert len(trees.packed()) < measure_size_bytes(forest.nodes) / 5
    np.testing.assert_equal(vars(Trees.unpacked(trees.packed())), vars(trees))


def test_large_forest_nodes_are_not_collected_to_driver(
    spark, small_dir, forest, monkeypatch
):
    def compute_scores(session):
        return score_flows(
            *load_live_traffic(session, small_dir, SERVING_MODEL)
        ).select("row_id", "probability")

    sharded_spark = spark.newSession()
    sharded_spark.conf.set(FOREST_BYTES, measure_size_bytes(forest.nodes) // 2)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(forest.nodes),
            "toArrow",
            lambda _: pytest.fail("a node table was fetched"),
        )
        sharded_scores_df = compute_scores(sharded_spark)
    assert_same_rows(sharded_scores_df, to_records(compute_scores(spark)))


def test_shard_reads_are_amortized_across_batches_when_forest_exceeds_memory(
    cramped_spark, small_dir
):
    flows, forest = load_live_traffic(cramped_spark, small_dir, SERVING_MODEL)
    inputs_df = forest.inputs(drop_incomplete_rows(flows)).coalesce(1)

    def compute_trees_read_per_row(trees: Trees, values: np.ndarray) -> np.ndarray:
        return np.full((len(values), 1), len(trees.roots) / len(values))

    reads_df = forest.sum_over_trees(inputs_df, "share", compute_trees_read_per_row)
    row_count, trees_read = reads_df.selectExpr("count(share)", "sum(share[0])").first()
    assert row_count == inputs_df.count() > 100 and trees_read == pytest.approx(
        2 * forest.card.num_trees
    )
