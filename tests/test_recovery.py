"""Tests that results are unchanged after repeated loss of all executor state."""

from flowlens.operators.training import ForestSettings, fit_forest
from flowlens.queries import (
    evaluation,
    evaluation_sql,
    flows,
    flows_sql,
    traffic,
    traffic_sql,
)
from flowlens.session import map_concurrently
from flowlens.sources.tables import load
from tests.odd_tables import LABELS
from tests.support import assert_same_rows, executor_losses, to_records, run_sql


def test_sliced_salted_and_sharded_queries_recover_from_executor_loss(
    cramped_spark, odd_dir
):
    sql_by_query = {
        evaluation.attack_pr_curve: evaluation_sql.ATTACK_PR_CURVE,
        flows.working_sample: flows_sql.WORKING_SAMPLE,
        traffic.alert_episodes: traffic_sql.ALERT_EPISODES,
    }
    with executor_losses(cramped_spark):
        results = map_concurrently(
            cramped_spark,
            lambda query: to_records(query(cramped_spark, odd_dir)),
            sql_by_query,
        )
    for result, sql in zip(results, sql_by_query.values()):
        assert_same_rows(result, run_sql(sql, odd_dir))


def test_fit_produces_same_trees_after_executor_loss(cramped_spark, small_dir):
    train_df = load(cramped_spark, small_dir, "test_rows")
    settings = ForestSettings(2, 9)
    with executor_losses(cramped_spark):
        actual = to_records(fit_forest(train_df, LABELS, settings).nodes)
    assert_same_rows(actual, fit_forest(train_df, LABELS, settings).nodes, tolerance=0)
