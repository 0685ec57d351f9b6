"""Queries that validate, read and preprocess raw CSV capture files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.values import plain_name
from flowlens.operators import labels, parsing, statistics
from flowlens.plans.prepare import prepare_folder
from flowlens.queries.inputs import create_capture_workspace, load_captured_flows
from flowlens.schema import FEATURES
from flowlens.session import local_table, map_concurrently
from flowlens.sources import captures
from flowlens.sources.tables import load
from flowlens.sources.workspace import Workspace


def read_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of all capture files into one DataFrame with the declared feature schema."""
    return captures.read_flow_files(create_capture_workspace(spark, data_dir).raw)


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of all capture files using schema inference."""
    flows = captures.read_flows(create_capture_workspace(spark, data_dir).raw)
    return flows.toDF(*map(plain_name, flows.columns))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for whitespace-padded, duplicate, missing and reordered columns."""
    return parsing.check_headers(load(spark, data_dir, "csv_lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file, to find non-numeric values that would break training."""
    return parsing.infer_column_types(load(spark, data_dir, "csv_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine report and return each line's location and rejection reason."""
    parsed_df = parsing.parse_lines(
        parsing.select_data_lines(load(spark, data_dir, "csv_lines"))
    )
    workspace = Workspace.scratch(spark)
    quarantine_df = workspace.write_report(
        "captures", "quarantine", parsing.select_malformed_lines(parsed_df)
    )
    return quarantine_df.select(
        "line_id", "dataset", "file_name", "line_no", "reason", "bad_column"
    )


def prepare_flow_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each dataset's raw CSV folder and return the union of the stored tables."""
    workspace = create_capture_workspace(spark, data_dir)

    def prepare_dataset(dataset: str) -> DataFrame:
        flows = prepare_folder(workspace, dataset, require_usable_file=False)
        return flows.withColumn("dataset", F.lit(dataset))

    feature_fields = ", ".join(f"{name} double" for name in FEATURES)
    empty_df = local_table(
        spark, [], f"dataset string, {feature_fields}, label string, gt int"
    )
    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, prepare_dataset, workspace.datasets()),
        empty_df,
    )


def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's class ids and check whether the well-known ids map to their expected labels."""
    return labels.compare_dictionaries(load_captured_flows(spark, data_dir))


def dataset_feature_shift(
    spark: SparkSession,
    data_dir: str,
    first_dataset: str = "original",
    second_dataset: str = "corrected",
) -> DataFrame:
    """Measure each feature's distribution shift between two datasets."""
    return statistics.measure_feature_shift(
        load_captured_flows(spark, data_dir), first_dataset, second_dataset
    )
