"""Tests for joins where the lookup table is too large to broadcast but its key filter is not."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.joins import fits_broadcast, join_sparse, join_wide
from flowlens.operators.key_filter import KeyFilter
from tests.support import assert_same_rows, collect_shuffle_metrics

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_skewed_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame where one hot key covers a third of the rows and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 20 WHEN id % 100 <> 1 THEN id END AS key"
    return spark.range(0, 6000, 1, 6).selectExpr(key_expr, "string(id % 7) AS `a.b`")


def make_sparse_keys_df(spark: SparkSession, key_type: str = "long") -> DataFrame:
    return spark.range(0, 6000, 20).selectExpr(
        f"cast(nullif(id, 0) AS {key_type}) AS key", "-id AS value"
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    key_filter = KeyFilter.for_join(df, df.where("id % 5 = 0"), ["id"])
    candidate_keys, absent_keys = (
        {key for (key,) in filter_fn(df).collect()}
        for filter_fn in (key_filter.possible, key_filter.absent)
    )
    assert key_filter.blocks > 1 and candidate_keys == set(range(100_000)) - absent_keys
    assert (
        candidate_keys.issuperset(range(0, 100_000, 5)) and len(candidate_keys) < 21_000
    )


def test_filter_size_stays_within_broadcast_limit(snug_spark):
    within_limit_df = snug_spark.range(10_000)
    over_limit_df = snug_spark.range(11_000)
    bitmaps = KeyFilter.for_join(
        within_limit_df, within_limit_df, ["id"]
    ).bitmaps.collect()
    assert sum(len(bits) for _, bits in bitmaps) == 4096
    assert KeyFilter.for_join(over_limit_df, over_limit_df, ["id"]) is None


@pytest.mark.parametrize(
    "session, kind",
    [("roomy", "long"), ("snug", "long"), ("snug", "int"), ("cramped", "long")],
)
@pytest.mark.parametrize("join, how", [(join_sparse, "left"), (join_wide, "inner")])
def test_result_matches_plain_join(sessions, session, kind, join, how):
    df = make_skewed_df(sessions[session])
    lookup_df = make_sparse_keys_df(sessions[session], kind)
    assert_same_rows(join(df, lookup_df, ["key"]), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("join", [join_sparse, join_wide])
def test_unmatched_rows_are_not_shuffled(snug_spark, join):
    df = snug_spark.range(60_000).selectExpr("id * 7 % 60000 AS key")
    lookup_df = make_sparse_keys_df(snug_spark)
    assert not fits_broadcast(lookup_df)
    assert (
        299
        <= max(
            shuffled_rows
            for shuffled_rows, _ in collect_shuffle_metrics(
                join(df, lookup_df, ["key"])
            )
        )
        < 400
    )
