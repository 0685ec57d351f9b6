"""Tests that skew handling gives exact results and that physical plans scale to large inputs."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators import ordered
from flowlens.operators.explain import with_shapley_values
from flowlens.operators.joins import join_lookup, measure_size_bytes, salted_join
from flowlens.operators.scoring import score_flows
from flowlens.queries import evaluation, explanations, steps, traffic
from flowlens.queries.flows import (
    approx_distinct_values,
    approx_feature_quantiles,
    conflicting_labels,
    duplicate_flow_groups,
)
from flowlens.queries.inputs import SERVING_MODEL, load_live_traffic
from flowlens.session import FOREST_BYTES
from flowlens.sources.storage import pin
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def skewed(cramped_spark):
    """Return a skewed DataFrame where 80% of the rows are exact duplicates with key 0."""
    key_expr = "CASE WHEN id % 5 > 0 THEN 0 WHEN id > 20 THEN id END AS key"
    return cramped_spark.range(0, 3000, 1, 12).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = skewed.sparkSession.range(400).selectExpr(
        "id DIV 2 AS key", "id AS value"
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(skewed):
    joined_df = join_lookup(skewed, skewed.sparkSession.range(400).toDF("key"), ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_measured_size_includes_strings_and_nested_arrays(spark):
    for value_expr in [
        "repeat('x', 8000)",
        "array(array_repeat(1D, 1000))",
        "array(struct(repeat('x', 8000)))",
    ]:
        assert (
            80_000
            <= measure_size_bytes(spark.range(10).selectExpr(f"{value_expr} AS v"))
            <= 81_000
        )


def test_running_sums_over_slices_match_single_window(cramped_spark):
    df = cramped_spark.range(900).selectExpr(
        "int(id % 9 = 0) AS g", "sin(id) AS o", "id % 7 AS n"
    )
    sliced_df = ordered.slice_by_range(df, ["g"], "o")
    assert sliced_df.where("g = 0").select(ordered.SLICE).distinct().count() > 1
    window = Window.partitionBy("g")
    expected_cols = {
        "n_so_far": F.sum("n").over(window.orderBy("o")),
        "n_total": F.sum("n").over(window),
    }
    actual = ordered.running_sums(sliced_df, ["g"], "o", ["n"]).drop(ordered.SLICE)
    assert_same_rows(actual, df.withColumns(expected_cols))


def test_quantiles_are_exact_for_groups_much_larger_than_sketch(spark):
    rng = np.random.default_rng(0)
    groups = np.repeat(np.arange(7), [1, 2, 399, 1001, 2003, 4999, 150_000])
    columns = {
        "smooth": rng.normal(size=len(groups)),
        "tied": rng.poisson(2, len(groups)),
    }
    df = spark.createDataFrame(pa.table({"g": groups, **columns})).repartition(9)
    results = ordered.exact_quantiles(df, ["g"], list(columns), parts=10).collect()
    assert len(results) == 14
    for group, col_index, quantiles in results:
        values = np.sort(list(columns.values())[col_index][groups == group])
        assert quantiles == [
            values[-(-j * len(values) // 10) - 1] for j in range(1, 10)
        ]


@pytest.mark.parametrize("size", [1, 7, 8])
def test_binary_search_counts_cut_points_below_value(spark, size):
    df = spark.range(-1, 20).withColumn("cuts", F.lit(list(range(0, 2 * size, 2))))
    for row in ordered.with_count_below(df, "below", "cuts", "id", 8).collect():
        assert row.below == sum(cut < row.id for cut in row.cuts)


def test_cleaning_uses_one_pruned_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(steps.clean_flows(spark, small_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull" in plan and "partial_min" in plan
    assert "src_ip" not in plan and "Python" not in plan


def test_metrics_scan_predictions_once_and_prune_probability_column(spark, small_dir):
    plan = get_physical_plan(evaluation.metric_report(spark, small_dir))
    assert (
        len(re.findall(r"FileScan parquet \[row_id", plan)) == 1
        and "probability" not in plan
    )


def test_scoring_does_not_shuffle_flows(spark, small_dir):
    flows, forest = load_live_traffic(spark, small_dir, SERVING_MODEL)
    plan = get_physical_plan(score_flows(pin(flows), forest).where("prediction > 0"))
    assert "Exchange" not in plan and plan.count("sum_over_trees(") == 1


def test_sharded_forest_does_not_shuffle_flows(spark, small_dir):
    sharded_spark = spark.newSession()
    sharded_spark.conf.set(
        FOREST_BYTES,
        measure_size_bytes(load_live_traffic(spark, small_dir, SERVING_MODEL)[1].nodes)
        // 8,
    )
    results = []
    for flows, forest in (
        load_live_traffic(session, small_dir, SERVING_MODEL)
        for session in (spark, sharded_spark)
    ):
        shap_df = with_shapley_values(
            score_flows(flows.withColumnRenamed("row_id", "id"), forest), forest, 0
        )
        plan = get_physical_plan(shap_df)
        assert (
            "Exchange" not in plan
            and "ExistingRDD" not in plan
            and plan.count("FileScan") == 1
        )
        results.append(shap_df.select("id", "raw_prediction", "phi"))
    assert_same_rows(*results, tolerance=1e-12)


@pytest.mark.parametrize("query", [duplicate_flow_groups, conflicting_labels])
def test_duplicate_detection_uses_one_scan_without_shuffling_features(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        plan.count("Scan") == 1
        and "Join" not in plan
        and not re.search(r"Exchange.*src_port", plan)
    )


def test_first_correct_position_avoids_cross_joining_rows_with_classes(
    spark, small_dir
):
    plan = get_physical_plan(evaluation.first_correct_position(spark, small_dir))
    assert plan.count("Join") == 1 and re.search(
        r"Join.*row_id#\d+L < array_max\(marks", plan
    )


def test_feature_ranking_does_not_replicate_or_explode_rows(spark, small_dir):
    assert "Generate" not in get_physical_plan(
        explanations.shap_feature_ranking(spark, small_dir)
    )


@pytest.mark.parametrize("query", [approx_feature_quantiles, approx_distinct_values])
def test_sketches_are_merged_in_two_levels(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        re.search(r"Exchange hashpartitioning.*_task_batch", plan)
        and "Coalesce" not in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    errors_df = evaluation.most_confident_errors(spark, small_dir)
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(errors_df))
    assert "Window" not in get_physical_plan(
        traffic.alert_top_reasons(spark, small_dir)
    )
