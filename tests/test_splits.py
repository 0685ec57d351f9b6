import math

import pytest
from pyspark.sql import functions as F

from flowlens.functions.values import in_sample
from flowlens.operators import splits
from flowlens.session import local_table
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def flows(spark):
    return spark.range(20_000).selectExpr("id * 64 AS row_id", "int(id DIV 5000) AS gt")


def test_random_split_respects_weights_in_every_row_id_range(flows):
    train_df = splits.select_train_rows(splits.random_split(flows, (7, 3), seed=2024))
    for _, count in train_df.groupBy("gt").count().collect():
        assert abs(count - 3500) <= 5 * math.sqrt(0.21 * 5000)


def test_random_split_depends_on_seed_but_not_partitioning(flows):
    split_df = splits.random_split(flows)
    assert_same_rows(
        splits.random_split(flows.repartition(7).orderBy(F.desc("row_id"))), split_df
    )
    assert not splits.random_split(flows, seed=1).exceptAll(split_df).isEmpty()


def test_sample_is_independent_of_split_with_same_seed(flows):
    test_df = splits.select_test_rows(splits.random_split(flows, seed=1))
    assert test_df.where(
        in_sample(F.col("row_id"), 0.1, seed=1)
    ).count() == pytest.approx(500, abs=110)


@pytest.mark.parametrize("mode", [splits.RANDOM, splits.HOLDOUT])
def test_split_does_not_shuffle(flows, mode):
    assert "Exchange" not in get_physical_plan(splits.split_flows(flows, mode))


def test_filter_and_exclude_classes_are_multiset_complements(spark):
    flows = local_table(spark, [(0,), (1,), (1,), (2,), (2,), (None,)], "gt int")
    classes, labels = [1, "b", 9], ["a", "b", "c"]
    filtered_df = splits.filter_classes(flows, classes, labels)
    assert filtered_df.collect() == [(1,), (1,)]
    assert_same_rows(
        splits.exclude_classes(flows, classes, labels), flows.exceptAll(filtered_df)
    )


def test_holdout_of_missing_class_gives_empty_test_set_and_zero_counts(flows):
    test_df = splits.select_test_rows(splits.holdout_split(flows, [9]))
    assert [row[:4] for row in splits.class_counts(test_df, [9]).collect()] == [
        (9, 0, 0, None)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"mode": "stratified"},
        {"weights": (0, 0)},
        {"weights": (1, 2, 3)},
        {"mode": "holdout", "classes": ["no such label"]},
    ],
)
def test_rejects_invalid_options(flows, options):
    with pytest.raises(ValueError):
        splits.split_flows(flows, **options)
