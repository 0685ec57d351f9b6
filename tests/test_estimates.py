"""Tests that sketch-based estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pyarrow as pa
import pytest

from flowlens.operators.curves import estimate_class_pr_areas
from flowlens.operators.statistics import estimate_distinct_values, estimate_quantiles
from flowlens.queries import evaluation, flows
from flowlens.queries.flows_sql import PREPARE_FLOWS
from flowlens.schema import FEATURES
from tests.brute_force import pr_area
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

parametrize_datasets = pytest.mark.parametrize("data", ["odd", "medium", "empty"])


def check_quantiles(result_df, source_pdf, features):
    rows = sorted(result_df.collect())
    assert len(rows) == (31 * len(features) if len(source_pdf) else 0)
    assert rows == sorted(rows, key=lambda row: (row.feature, row.cut_value))
    for row in rows:
        values = source_pdf[row.feature].to_numpy()
        quantile = row.cut_no / 32
        assert row.flows == len(values) and row.cut_value in values
        assert (values < row.cut_value).sum() <= (quantile + 0.002) * len(values) + 1
        assert (values <= row.cut_value).sum() >= (quantile - 0.002) * len(values) - 1


def check_distinct_values(result_df, source_pdf, features):
    exact_counts = source_pdf.groupby("label")[list(features)].nunique()
    rows = result_df.collect()
    assert len(rows) == exact_counts.size
    for row in rows:
        exact_count = exact_counts.at[row.label, row.feature]
        assert abs(row.distinct_values - exact_count) <= 0.05 * exact_count + 2
        assert row.is_constant == (exact_count == 1) == (row.distinct_values == 1)


def check_pr_areas(result_df, scored_pdf):
    rows = result_df.collect()
    assert {(row.run_id, row.class_id) for row in rows} == set(
        zip(scored_pdf["run_id"], scored_pdf["gt"])
    )
    for row in rows:
        run_pdf = scored_pdf[scored_pdf["run_id"] == row.run_id]
        scores = np.array(
            [
                p[row.class_id] if row.class_id < len(p) else 0
                for p in run_pdf["probability"]
            ]
        )
        is_positive = (run_pdf["gt"] == row.class_id).to_numpy()
        assert row.positives == is_positive.sum()
        assert 0 <= row.pr_area <= 1
        assert row.pr_area == pytest.approx(pr_area(scores, is_positive), abs=0.01)


@parametrize_datasets
def test_quantiles(spark, data_dirs, data):
    data_dir = data_dirs[data]
    source_pdf = run_sql(PREPARE_FLOWS, data_dir).to_pandas()
    check_quantiles(
        flows.approx_feature_quantiles(spark, data_dir), source_pdf, FEATURES
    )


@parametrize_datasets
def test_distinct_values(spark, data_dirs, data):
    data_dir = data_dirs[data]
    source_pdf = run_sql(PREPARE_FLOWS, data_dir).to_pandas()
    check_distinct_values(
        flows.approx_distinct_values(spark, data_dir), source_pdf, FEATURES
    )


@parametrize_datasets
def test_class_pr_areas(spark, data_dirs, data):
    data_dir = data_dirs[data]
    scored_pdf = run_sql(
        "SELECT DISTINCT * FROM scored_rows WHERE gt IS NOT NULL", data_dir
    ).to_pandas()
    check_pr_areas(evaluation.approx_class_pr_areas(spark, data_dir), scored_pdf)


def test_feature_estimates_when_input_exceeds_sketch_capacity(spark):
    rng, size = np.random.default_rng(0), 200_000
    table = pa.table(
        {
            "label": rng.choice(["common", "rare"], size, p=[0.99, 0.01]),
            "smooth": rng.lognormal(0, 5, size),
            "lumpy": np.where(rng.random(size) < 0.6, 0, rng.integers(0, 50_000, size)),
        }
    )
    df = spark.createDataFrame(table).repartition(7)
    check_quantiles(estimate_quantiles(df), table.to_pandas(), ["smooth", "lumpy"])
    check_distinct_values(
        estimate_distinct_values(df), table.to_pandas(), ["smooth", "lumpy"]
    )


def test_class_pr_areas_with_scores_in_narrow_range(spark):
    rng, size = np.random.default_rng(0), 60_000
    gt = rng.choice(3, size, p=[0.8, 0.1995, 0.0005])
    scores = 0.3 + 1e-9 * (rng.normal(size=(size, 3)) + np.eye(3)[gt] * [1, 2, 4])
    table = pa.table(
        {
            "run_id": np.ones(size, int),
            "row_id": np.arange(size),
            "gt": gt.astype(np.int32),
            "prediction": scores.argmax(axis=1).astype(float),
            "probability": scores.tolist(),
        }
    )
    check_pr_areas(
        estimate_class_pr_areas(spark.createDataFrame(table)), table.to_pandas()
    )
